"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.workspace import run_folder

CHUNK_BYTES = 8 << 20

# The six white-space characters that separate words; bytes.split() splits at the same ones.
SPACES = " \t\n\x0b\x0c\r"


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row, 0 to ``folds`` - 1, from the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared run folder and read it back.

    Later steps start from the files, so a lost executor costs only the
    tasks it was running, and the rows do not change between two uses.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_chunks(keys: list, texts: list[bytes], size: int = CHUNK_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Cut a batch into runs of rows whose texts add up to about ``size`` bytes."""
    start = held = 0
    for end, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or end == len(texts):
            yield keys[start:end], texts[start:end]
            start, held = end, 0


def per_text(
    df: DataFrame,
    key: str,
    text: str,
    function: Callable[[list, list[bytes]], pd.DataFrame],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function(keys, texts)`` to runs of rows; a null text is passed as an empty one.

    The texts arrive as UTF-8 bytes.  ``function`` sees about ``size`` bytes
    at a time, so the memory of a task does not depend on its partition.
    """
    source = df.select(
        F.col(key).cast("long").alias("key"),
        F.coalesce(F.col(text).cast("string").cast("binary"), F.lit(b"")).alias("text"),
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, texts in in_chunks(batch["key"].tolist(), batch["text"].tolist(), size):
                yield function(keys, texts)

    return source.mapInPandas(run, schema)


def hashed_words(texts: list[bytes], end: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (A-Z in lower case) and the number of words per text.

    ``end`` adds that token after the last word of every text.
    """
    tail = [] if end is None else [end]
    words = [text.lower().split() + tail for text in texts]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    flat = np.empty(int(sizes.sum()), dtype=object)
    flat[:] = list(chain.from_iterable(words))
    return pd.util.hash_array(flat, categorize=False), sizes


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
