"""Scores of texts by an interpolated bigram language model.

The probability of a word after another mixes the bigram's, the word's and
a uniform estimate.  The weights depend on how often the preceding word
occurred in training and are learned by expectation-maximisation on
held-out counts: every training token is predicted from counts that leave
out its own occurrence (deleted interpolation).

Counts of a large corpus fit neither a driver nor one task.  Texts are
therefore packed into blocks of a few megabytes.  A block asks for the
counts of just the words and bigrams in it, already summed over the block,
so a frequent word is one entry per block.  The requests are dealt out by
key range, summed there and answered, and each block is scored with its
answers.

The number of key ranges grows with the corpus, and rows from every block to
every range would grow with its square.  A block therefore sends at most
``FANOUT`` rows of each kind.  Where there are more ranges, relays merge the
requests of many blocks for one part of the keys, ask the ranges within that
part, and hand the answers back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import hashed_words, in_chunks, mixed, stored

END = b"\n"  # no word: it is white space
STEP = np.uint64(0x9E3779B97F4A7C15)
WORDS, BIGRAMS = 0, 1
FANOUT = 4096  # a block's row then holds some hundred keys

ASKED = "block long, kind int, bucket long, keys binary, counts binary"
ANSWERED = "block long, kind int, bucket long, size int, counts binary, total long, distinct long"

BLOCK = "block long, docs array<long>, training array<boolean>, sizes array<int>, text binary, bytes long"


def pack_blocks(df: DataFrame, key: str, text: str, training: Column) -> DataFrame:
    """Rows packed into blocks of about eight megabytes of text, compressed."""
    source = df.select(
        F.col(key).cast("long").alias("key"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.coalesce(F.col(text).cast("string").cast("binary"), F.lit(b"")).alias("text"),
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, rows, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pd.DataFrame:
            joined = b"".join(texts)
            return pd.DataFrame(
                {
                    "block": [number],
                    "docs": [[doc for doc, _ in rows]],
                    "training": [[known for _, known in rows]],
                    "sizes": [[len(t) for t in texts]],
                    "text": [pa.compress(joined, codec="zstd", asbytes=True)],
                    "bytes": [len(joined)],
                }
            )

        for batch in batches:
            keys = [None if pd.isna(k) else int(k) for k in batch["key"]]
            for part, some in in_chunks(list(zip(keys, batch["training"].tolist())), batch["text"].tolist(), 1 << 20):
                rows += part
                texts += some
                held += sum(map(len, some))
                if held >= 8 << 20:
                    yield block()
                    number, rows, texts, held = number + 1, [], [], 0
        if rows:
            yield block()

    return source.mapInPandas(pack, BLOCK)


class BlockTokens:
    """The tokens of a block and the sorted distinct keys it needs counts of."""

    def __init__(self, row: pd.Series):
        text = pa.decompress(row["text"], decompressed_size=int(row["bytes"]), codec="zstd", asbytes=True)
        ends = np.cumsum(row["sizes"])
        texts = [text[end - size : end] for end, size in zip(ends, row["sizes"])]
        tokens, self.sizes = hashed_words(texts, END)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.training = np.repeat(np.asarray(row["training"], dtype=bool), self.sizes)
        before = np.roll(tokens, 1)  # a text follows the end of another one
        before[self.starts] = tokens[-1]
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.bigrams, self.bigram = np.unique(mixed(before * STEP + tokens), return_inverse=True)
        self.context = np.searchsorted(self.words, before)

    def requests(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Kind, keys and training counts within the block."""
        for kind, keys, index in ((WORDS, self.words, self.word), (BIGRAMS, self.bigrams, self.bigram)):
            yield kind, keys, np.bincount(index[self.training], minlength=len(keys)).astype(np.uint32)


def packed(values: np.ndarray) -> bytes:
    """Non-negative integers in the smallest type that holds them all; most counts take one byte."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The ``size`` integers of ``packed``."""
    return np.frombuffer(data, dtype=f"u{len(data) // max(size, 1) or 1}").astype(np.int64)


def _slices(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each key; sorted keys get ascending buckets."""
    return (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def _requests(sender: int, kind: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pd.DataFrame:
    """One row for each bucket that has any of the sorted ``keys``."""
    number, first = np.unique(_slices(keys, buckets), return_index=True)
    return pd.DataFrame(
        {
            "block": sender,
            "kind": kind,
            "bucket": number,
            "keys": [part.tobytes() for part in np.split(keys, first[1:])],
            "counts": [packed(part) for part in np.split(counts, first[1:])],
        }
    )


def _summed(asked: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys of all requests, their summed counts, each asked key's place there and keys per request."""
    keys = [np.frombuffer(x, dtype=np.uint64) for x in asked["keys"]]
    distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([unpacked(x, len(k)) for x, k in zip(asked["counts"], keys)])
    total = np.bincount(index, weights=counts, minlength=len(distinct)).astype(np.int64)
    return distinct, total, index, np.array([len(k) for k in keys])


def _answers(asked: pd.DataFrame, counts: np.ndarray, sizes: np.ndarray, total: int, distinct: int) -> pd.DataFrame:
    """``counts`` cut up among the requests; the first answer carries ``total`` and ``distinct``."""
    out = asked[["block", "kind", "bucket"]].copy()
    out["size"] = sizes
    out["counts"] = [packed(part) for part in np.split(counts, np.cumsum(sizes)[:-1])]
    out["total"], out["distinct"] = 0, 0
    out.iloc[0, out.columns.get_loc("total")] = int(total)
    out.iloc[0, out.columns.get_loc("distinct")] = int(distinct)
    return out


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Answers of one key range to all its requests."""
    _, total, index, sizes = _summed(asked)
    return _answers(asked, total[index], sizes, total.sum(), (total > 0).sum())


def count_tokens(blocks: DataFrame, n_blocks: int, fanout: int | None = None) -> DataFrame:
    """Training counts for every block's keys: (``block``, ``kind``, ``bucket``, ``size``, ``counts``).

    Some answers also carry a ``total`` count and a number of ``distinct``
    keys seen in training, which add up to those of the corpus.
    """
    fanout = fanout or FANOUT
    # A key range takes about as much room as the requests of two blocks.
    ranges = max(-(-n_blocks // 2), 1)
    buckets = min(ranges, fanout)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                for kind, keys, counts in BlockTokens(row).requests():
                    yield _requests(row["block"], kind, keys, counts, buckets)

    asked = blocks.mapInPandas(ask, ASKED)
    if ranges <= fanout:
        return asked.groupBy("kind", "bucket").applyInPandas(_answer, ANSWERED)

    # Every bucket is cut into equally many ranges.  A relay merges what about
    # ``fanout`` blocks ask of one bucket: as many keys as one block has.
    finer = -(-ranges // buckets)
    relay = F.pmod(F.xxhash64("block"), F.lit(-(-n_blocks // fanout)))
    asked = stored(asked.withColumn("relay", relay), "token-requests")

    def merge(asked: pd.DataFrame) -> pd.DataFrame:
        keys, counts, _, _ = _summed(asked)
        first = asked.iloc[0]
        return _requests(first["relay"], first["kind"], keys, counts, buckets * finer)

    def hand_back(asked: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        _, _, index, sizes = _summed(asked)
        answers = answers.sort_values("bucket")
        counts = np.concatenate([unpacked(data, size) for data, size in zip(answers["counts"], answers["size"])])
        return _answers(asked, counts[index], sizes, answers["total"].sum(), answers["distinct"].sum())

    merged = asked.groupBy("relay", "kind", "bucket").applyInPandas(merge, ASKED)
    answers = (
        merged.groupBy("kind", "bucket")
        .applyInPandas(_answer, ANSWERED)
        .withColumn("part", F.floor(F.col("bucket") / finer))
    )
    return (
        asked.groupBy("relay", "kind", "bucket")
        .cogroup(answers.groupBy("block", "kind", "part"))
        .applyInPandas(hand_back, ANSWERED)
    )


def _with_counts(block: pd.DataFrame, answers: pd.DataFrame) -> tuple[BlockTokens, np.ndarray, np.ndarray, np.ndarray]:
    """The block's tokens with the training counts of each token, its context and their bigram."""
    tokens = BlockTokens(block.iloc[0])
    answers = answers.sort_values("bucket")
    word, bigram = (
        np.concatenate([unpacked(data, size) for data, size in zip(own["counts"], own["size"])])
        for own in (answers[answers["kind"] == kind] for kind in (WORDS, BIGRAMS))
    )
    return tokens, word[tokens.word], word[tokens.context], bigram[tokens.bigram]


def frequency_bucket(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the binary logarithm of its count."""
    return np.frexp(context.astype(float))[1]


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(len(part)), where=whole > 0)


def fit_weights(cells: pd.DataFrame, uniform: float, rounds: int = 100) -> np.ndarray:
    """Weights (bigram, word, uniform) per frequency bucket from counts of held-out estimates.

    ``cells`` has ``bucket``, ``bigram`` and ``word`` (estimates) and ``n``
    tokens.  Buckets without any tokens weigh all estimates alike.
    """
    weights = np.full((65, 3), 1 / 3)
    for bucket, own in cells.groupby("bucket"):
        given = np.stack([own["bigram"], own["word"], np.full(len(own), uniform)], axis=1)
        mix = weights[int(bucket)]
        for _ in range(rounds):
            share = given * mix
            share /= share.sum(axis=1, keepdims=True)
            mix = own["n"].to_numpy(dtype=float) @ share
            mix /= mix.sum()
        weights[int(bucket)] = 0.999 * mix + 0.001 / 3  # no estimate is ruled out
    return weights


def score_texts(df: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text; the model learns from rows where ``training`` holds.

    Words are separated by white space and compared with A-Z in lower
    case; every text ends in one end token, so a null or empty text is
    just that.  Returns ``key``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one word model) and
    ``score`` (the interpolated model).
    """
    blocks = stored(pack_blocks(df, key, text, training), "text-blocks")
    answers = stored(count_tokens(blocks, blocks.count()), "token-counts")
    total, distinct = answers.where(F.col("kind") == WORDS).agg(F.sum("total"), F.sum("distinct")).first()
    total, distinct = total or 0, distinct or 0
    uniform = 1 / (distinct + 1)

    def held_out(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        tokens, word, context, bigram = _with_counts(block, answers)
        seen = tokens.training
        word, context, bigram = word[seen] - 1, context[seen] - 1, bigram[seen] - 1
        # Estimates are rounded to quarters of a power of two, so the table stays small at any size.
        with np.errstate(divide="ignore"):
            cells = pd.DataFrame(
                {
                    "bucket": frequency_bucket(context),
                    "bigram": np.maximum(np.round(4 * np.log2(_ratio(bigram, context))), -999),
                    "word": np.maximum(np.round(4 * np.log2(word / max(total - 1, 1))), -999),
                }
            ).astype("int32")
        return cells.groupby(["bucket", "bigram", "word"]).size().reset_index(name="n")

    cells = (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(held_out, "bucket int, bigram int, word int, n long")
        .groupBy("bucket", "bigram", "word")
        .agg(F.sum("n").alias("n"))
        .toPandas()
        .sort_values(["bucket", "bigram", "word"])
    )
    for name in ("bigram", "word"):
        cells[name] = np.where(cells[name] == -999, 0.0, 2.0 ** (cells[name] / 4))
    weights = fit_weights(cells, uniform)

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        tokens, word, context, bigram = _with_counts(block, answers)
        mix = weights[frequency_bucket(context)]
        estimate = mix[:, 0] * _ratio(bigram, context) + mix[:, 1] * word / max(total, 1) + mix[:, 2] * uniform
        base = np.log10((word + 1) / (total + distinct + 1))
        return pd.DataFrame(
            {
                "key": pd.array(block["docs"].iloc[0], dtype="Int64"),
                "n_tokens": tokens.sizes,
                "n_known": np.add.reduceat((word > 0).astype(np.int64), tokens.starts),
                "train_tokens": total,
                "base_score": np.add.reduceat(base, tokens.starts),
                "score": np.add.reduceat(np.log10(estimate), tokens.starts),
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(
            score, "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        )
        .withColumnRenamed("key", key)
    )
