"""Near-duplicate classes by ProbMinHash.

A text is a weighted set of word shingles; a shingle that recurs weighs
more, but only by so little that texts with similar sets stay candidates
however often one of them repeats a line.  ProbMinHash lets every shingle send arrivals of a Poisson
process, whose rate is its weight, to random registers; a register keeps
the shingle that arrives first.  Two texts agree in a register with the
probability that is their probability Jaccard similarity (the Jaccard
similarity, if all weights are equal).  Arrivals later than the last
register's first one can't matter, so the process ends early.

Registers are grouped into bands; texts that share a band are candidates,
and a candidate pair is a link if the exact Jaccard similarity of its
shingle sets reaches the threshold.  Classes are the connected components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.texts import hashed_words, mixed, per_text, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 5
SMALL_BUCKET = 12
SKETCH_BYTES = 1 << 20  # signatures take twenty to thirty times the room of their texts
# Whichever shingles recur, two texts of Jaccard similarity 0.8 agree in a register with a probability
# of at least 0.775, so 24 bands of 5 miss fewer than one such pair in 2000.
MAX_WEIGHT = 1.0625

STEP = np.uint64(0x9E3779B97F4A7C15)
KEY_BITS = 40


def weighted_shingles(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner (position of the text), 40-bit hash and count of each distinct shingle; a hash of each whole text."""
    hashes, sizes = hashed_words(texts)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(hashes)) - np.repeat(ends - sizes, sizes)
    whole = np.zeros(len(texts), dtype=np.uint64)
    np.add.at(whole, owner, mixed(hashes + mixed(place.astype(np.uint64) * STEP)))
    runs = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for k in range(words):
        runs = runs * STEP + hashes[k : k + len(runs)]
    inside = place[: len(runs)] <= np.repeat(sizes, sizes)[: len(runs)] - words
    shift = np.uint64(KEY_BITS)
    keys = (owner[: len(runs)][inside].astype(np.uint64) << shift) | (mixed(runs[inside]) >> np.uint64(64 - KEY_BITS))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> shift).astype(np.int64), keys & np.uint64((1 << KEY_BITS) - 1), counts, whole


def prob_min_hash(
    owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, sets: int, registers: int
) -> np.ndarray:
    """ProbMinHash signatures, one row per set; ``owner`` numbers the set of each element.

    A set without elements keeps zeros.  Each round draws twice as many
    arrivals of every element that can still reach a register in time.
    """
    first = np.full(sets * registers, np.inf)
    winner = np.zeros(sets * registers, dtype=np.uint64)
    time, drawn, count = np.zeros(len(elements)), 0, 1
    while len(elements):
        number = np.arange(drawn + 1, drawn + count + 1, dtype=np.uint64) * STEP
        random = mixed(elements[:, None] + number[None, :])
        uniform = ((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
        arrivals = time[:, None] + np.cumsum(-np.log(uniform) / weights[:, None], axis=1)
        slots = owner[:, None] * registers + (mixed(random) % np.uint64(registers)).astype(np.int64)
        flat, times = slots.ravel(), arrivals.ravel()
        np.minimum.at(first, flat, times)
        won = first[flat] == times
        winner[flat[won]] = np.repeat(elements, count)[won]
        time = arrivals[:, -1]
        alive = time < first.reshape(sets, registers).max(axis=1)[owner]
        owner, elements, weights, time = owner[alive], elements[alive], weights[alive], time[alive]
        drawn, count = drawn + count, min(2 * count, 64)
    return winner.reshape(sets, registers)


def sketch_texts(df: DataFrame, key: str, text: str, words: int, bands: int, band_rows: int) -> DataFrame:
    """Per row: ``key``, hash of the ``whole`` text's words, ``bands`` and the set of ``shingles`` (32-bit hashes)."""

    def sketch(keys: list, texts: list[bytes]) -> pd.DataFrame:
        owner, elements, counts, whole = weighted_shingles(texts, words)
        weights = np.minimum(1 + np.log2(counts), MAX_WEIGHT)
        registers = prob_min_hash(owner, elements, weights, len(texts), bands * band_rows)
        band = np.zeros((len(texts), bands), dtype=np.uint64)
        for k in range(band_rows):
            band = mixed(band * STEP + registers[:, k::band_rows])
        cuts = np.searchsorted(owner, np.arange(1, len(texts)))
        sets = np.split((elements & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), cuts)
        return pd.DataFrame(
            {
                "key": pd.array(keys, dtype="Int64"),
                "whole": whole.view(np.int64),
                "bands": [row if len(own) else row[:0] for row, own in zip(band.view(np.int64), sets)],
                "shingles": sets,
            }
        )

    schema = "key long, whole long, bands array<long>, shingles array<int>"
    return per_text(df, key, text, sketch, schema, SKETCH_BYTES)


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets have at least that Jaccard similarity."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("key").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.where(common / union >= similarity).select("a", "b")


def _first_tests(members: DataFrame) -> DataFrame:
    """Pairs to test first, of texts (``key``) that share a ``bucket`` of known ``size``.

    In a bucket of up to ``SMALL_BUCKET`` texts that is every pair.  A
    larger one mostly holds edited copies of one original.  The original is
    in the crowded buckets of all bands and its copies only in some, so the
    text found in most crowded buckets is the bucket's centre, and each
    text is tested against it.
    """
    large = members.where(F.col("size") > SMALL_BUCKET)
    small = members.where(F.col("size") <= SMALL_BUCKET)
    pairs = small.select("bucket", F.col("key").alias("a")).join(
        small.select("bucket", F.col("key").alias("b")), "bucket"
    )
    crowded = large.groupBy("key").agg(F.count(F.lit(1)).alias("crowded"))
    centres = (
        large.join(crowded, "key")
        .groupBy("bucket")
        .agg(F.max(F.struct("crowded", (-F.col("key")).alias("key"))).alias("top"))
        .select("bucket", (-F.col("top.key")).alias("centre"))
    )
    tests = large.join(centres, "bucket").select(F.least("key", "centre").alias("a"), F.greatest("key", "centre").alias("b"))
    return pairs.select("a", "b").unionByName(tests).where("a < b").distinct()


def _undecided(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members, with their ``label``, of buckets whose texts are not yet all in one class."""
    known = members.drop("label").join(labels.withColumnRenamed("node", "key"), "key", "left")
    known = known.withColumn("label", F.coalesce("label", "key"))
    mixed_up = known.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return known.join(mixed_up.where("low < high").select("bucket"), "bucket")


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """Each text's rarest shingles as buckets, as many as two similar texts need to have one in common.

    Of n shingles a similar text has at least ``similarity`` * n, so it
    can't miss all of the n - ``similarity`` * n + 1 rarest.  A passage that
    many texts share is not among them.
    """
    each = sets.select("key", F.explode("shingles").alias("bucket"))
    counts = each.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    ranked = each.join(counts, "bucket").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("size", "bucket"))).alias("all"))
    length = F.size("all")
    needed = length - F.ceil(length * similarity - 1e-6).cast("int") + 1
    rare = ranked.select("key", length.alias("length"), F.posexplode(F.slice("all", F.lit(1), needed)).alias("before", "rare"))
    # ``rest`` counts the shingle and all more frequent ones.
    shared = rare.where("rare.size > 1").select("key", "length", (F.col("length") - F.col("before")).alias("rest"), "rare.bucket")
    sizes = shared.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return shared.join(sizes, "bucket")


def _classes(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Classes (``node``, ``label``) of the texts (``key``) linked to one that shares their ``bucket``.

    Texts of one class need no further test, which settles most crowded
    buckets after the first tests.  The texts of the others are dealt out
    again by their rare shingles.  There, a growing part of each bucket is
    tested against all texts of other classes, until every pair is in one
    class or tested.
    """
    crowds = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(crowds, "bucket"), "buckets")
    labels = connected_components(_similar(_first_tests(members), sets, similarity))
    left = _undecided(members.where(F.col("size") > SMALL_BUCKET), labels).select("key").distinct()
    left = stored(sets.join(left, "key", "left_semi"), "crowded")
    if left.isEmpty():
        return labels
    members = _rare_shingles(left, similarity)
    # A text's place in a bucket is random but fixed; those before ``done`` are tested against all others.
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30) * F.col("size")
    done, end = 0, SMALL_BUCKET
    # The rarest shingle that two similar texts share leaves room for all that they must have in common.
    common = (F.col("length") + F.col("other_length")) * (similarity / (1 + similarity)) - 1e-6
    while True:
        members = stored(_undecided(members.where((F.col("size") > done) & (place >= done)), labels), "undecided")
        if members.isEmpty():
            return labels
        chosen = members.where(place < end).select(
            "bucket", *[F.col(c).alias(f"other_{c}") for c in ("key", "label", "length", "rest")]
        )
        tests = members.join(chosen, "bucket").where(
            (F.col("label") != F.col("other_label")) & (F.least("rest", "other_rest") >= common)
        )
        tests = tests.select(F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b")).distinct()
        links = stored(_similar(tests, left, similarity), "links")
        if not links.isEmpty():
            labels = connected_components(links.unionByName(labels.select(F.col("node").alias("a"), F.col("label").alias("b"))))
        done, end = end, end * 16


def near_duplicate_classes(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """``key`` and ``class_id``, the smallest key among the row's near duplicates, for every row.

    Words are compared in any case and with any white space between them.
    Texts of the same words are one class, also null and empty ones and
    those shorter than a shingle, which have no other near duplicates.
    Rows without a key get the class of their text, null if no other row
    has it.
    """
    sketches = stored(sketch_texts(df, key, text, words, bands, band_rows), "sketches")
    copies = stored(sketches.groupBy("whole").agg(F.min("key").alias("first")), "copies")
    firsts = copies.where("first IS NOT NULL").select(F.col("first").alias("key")).distinct()
    members = (
        sketches.where(F.size("bands") > 0)
        .select("key", "bands")
        .join(firsts, "key", "left_semi")
        .select("key", F.posexplode("bands").alias("band", "value"))
        .select("key", F.xxhash64("band", "value").alias("bucket"))
        .distinct()
    )
    sets = sketches.where("key IS NOT NULL").select("key", "shingles")
    labels = _classes(members, sets, similarity)
    return (
        sketches.select("key", "whole")
        .join(copies, "whole")
        .join(labels.withColumnRenamed("node", "first"), "first", "left")
        .select(F.col("key").alias(key), F.coalesce("label", "first").alias("class_id"))
    )
