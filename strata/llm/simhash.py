"""Near-duplicate components by SimHash.

A fingerprint has one bit for each bit of the shingles' hashes, set if most
shingles set it, so texts that share most shingles differ in few bits.

Fingerprints at a small Hamming distance are found by pigeonring
filtering.  The bits form a ring of segments.  If two fingerprints differ
in at most ``DISTANCE`` bits, there is a segment from which on every chain
of consecutive segments stays within its proportional share of these bits.
Short chains have a share below one bit and must be equal: they are the key
that candidates are joined on.  The longer chains are then tested one after
another, the whole ring last.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected_components
from strata.llm.texts import per_text, stored

SHINGLE_WORDS = 3
SEED = 42
BITS = 64
DISTANCE = 2
SEGMENTS = 5
SMALL_BUCKET = 32


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every shingle, repeats included; a text of fewer words is one shingle."""
    tokens = text.lower().split()
    if len(tokens) < words:
        shingles = [b" ".join(tokens)] if tokens else []
    else:
        shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words))))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)


def majority_bits(hashes: np.ndarray, block: int = 1 << 16) -> int:
    """The bits that more than half of the hashes set, as a signed integer; zero without hashes."""
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), block):
        part = hashes[start : start + block].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def text_fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` of every row's whole text; a null text counts as empty."""

    def sketch(keys: list, texts: list[bytes]) -> pd.DataFrame:
        prints = [majority_bits(shingle_hashes(t, words)) for t in texts]
        return pd.DataFrame({"key": pd.array(keys, dtype="Int64"), "fingerprint": np.array(prints, dtype=np.int64)})

    return per_text(df, key, text, sketch, "key long, fingerprint long").withColumnRenamed("key", key)


def chain_mask(start: int, length: int) -> int:
    """The bits of ``length`` consecutive segments of the ring, as a signed integer."""
    ends = [BITS * k // SEGMENTS for k in range(SEGMENTS + 1)]
    mask = 0
    for k in range(start, start + length):
        low, high = ends[k % SEGMENTS], ends[k % SEGMENTS + 1]
        mask |= (1 << high) - (1 << low)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _within_budgets(difference: Column, start: Column) -> Column:
    """Whether all chains from segment ``start`` on have at most their share of differing bits."""
    fits = F.lit(True)
    for length in range(1, SEGMENTS + 1):
        masks = F.array(*[F.lit(chain_mask(k, length)).cast("long") for k in range(SEGMENTS)])
        fits = fits & (F.bit_count(difference.bitwiseAND(masks[start])) <= length * DISTANCE // SEGMENTS)
    return fits


def _linked_through_neighbours(prints: DataFrame) -> DataFrame:
    """Links that join all ``prints`` at a distance of two bits or less.

    Two such fingerprints are both at most one bit from a common value.  At
    most 65 fingerprints are that near to a value, so groups stay small
    however alike the fingerprints are.
    """
    flips = [F.lit(1 << k if k < BITS - 1 else -(1 << k)).cast("long") for k in range(BITS)]
    near = F.array("f", *[F.col("f").bitwiseXOR(flip) for flip in flips])
    groups = prints.select("f", F.explode(near).alias("value")).groupBy("value").agg(F.collect_list("f").alias("group"))
    return groups.where(F.size("group") > 1).select(F.array_min("group").alias("a"), F.explode("group").alias("b"))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints ``f`` within ``DISTANCE`` bits of each other.

    Buckets of many near-equal fingerprints would give too many pairs;
    their fingerprints are linked through common neighbours instead.
    """
    key_segments = (SEGMENTS - 1) // DISTANCE  # the longest chain whose share is below one bit
    keys = F.array(*[F.col("f").bitwiseAND(F.lit(chain_mask(k, key_segments)).cast("long")) for k in range(SEGMENTS)])
    members = prints.select("f", F.posexplode(keys).alias("start", "chain"))
    sizes = members.groupBy("start", "chain").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(sizes, ["start", "chain"]), "chains")
    small = members.where(F.col("size") <= SMALL_BUCKET)
    pairs = small.withColumnRenamed("f", "a").join(small.select("start", "chain", F.col("f").alias("b")), ["start", "chain"])
    pairs = pairs.where((F.col("a") < F.col("b")) & _within_budgets(F.col("a").bitwiseXOR(F.col("b")), F.col("start")))
    crowded = members.where(F.col("size") > SMALL_BUCKET).select("f").distinct()
    return pairs.select("a", "b").unionByName(_linked_through_neighbours(crowded))


def simhash_components(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key reachable over links, for every row.

    Null and empty texts have fingerprint zero and are linked like any
    other.  Rows without a key get the component of their fingerprint, null
    if no row of it has a key.
    """
    sketches = stored(text_fingerprints(df, key, text).select(F.col(key).alias("key"), "fingerprint"), "fingerprints")
    firsts = stored(sketches.groupBy(F.col("fingerprint").alias("f")).agg(F.min("key").alias("first")), "distinct-fingerprints")
    labels = connected_components(fingerprint_links(firsts.select("f")))
    members = firsts.join(labels.withColumnRenamed("node", "f"), "f", "left").withColumn("label", F.coalesce("label", "f"))
    smallest = members.groupBy("label").agg(F.min("first").alias("component_id"))
    components = members.join(smallest, "label").select(F.col("f").alias("fingerprint"), "component_id")
    return sketches.join(components, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
