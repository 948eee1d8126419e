"""Search for benchmark items inside training documents.

A test item is short and a document may be a thousand times longer, so
their Jaccard similarity says little; what counts is the share of the
item's word shingles that the document contains.  Items are partitioned by
size.  An item of a partition is represented by its smallest shingle hashes
(its MinHash sketch), one more than an item of that size may miss and still
be contained, so every document that contains it shares at least one of
them.  These candidates are then verified with all shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def shingle_rows(df: DataFrame, key: str, text: str, name: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """(``name``, ``shingle``) rows: hashes of all runs of ``words`` words, in any letter case.

    Null texts and those of fewer words have none.
    """
    tokens = F.array_remove(F.split(F.lower(F.col(text)), r"[\x20\x09-\x0D]+"), "")
    runs = F.transform(
        F.sequence(F.lit(0), F.size("hashes") - words),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(words)]),
    )
    return (
        df.select(F.col(key).alias(name), F.transform(tokens, lambda word: F.xxhash64(word)).alias("hashes"))
        .where(F.size("hashes") >= words)
        .select(name, F.explode(runs).alias("shingle"))
    )


def find_contained_items(
    df: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    containment: float = CONTAINMENT,
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Pairs (``key``, ``item_key``, ``containment``) of documents and the items they contain.

    Containment is the share of the item's distinct shingles found in the
    document.  Items of fewer than ``words`` words are too short to tell
    from chance and are never reported, nor are rows without an id.  Rows
    that repeat an id are taken together as one document or item.
    """
    wanted = stored(
        shingle_rows(items.where(F.col(item_key).isNotNull()), item_key, item_text, "item", words).distinct(),
        "benchmark-shingles",
    )
    sizes = wanted.groupBy("item").agg(
        F.count(F.lit(1)).alias("size"), F.array_sort(F.collect_list("shingle")).alias("sorted")
    )
    # Partition p holds items of 2 ** p up to 2 ** (p + 1) - 1 shingles.
    largest = F.pow(F.lit(2.0), F.floor(F.log2("size")) + 1) - 1
    missable = F.floor(F.lit(1 - containment) * largest + 1e-9).cast("int")
    sketches = stored(
        sizes.select("item", "size", F.explode(F.slice("sorted", 1, missable + 1)).alias("shingle")),
        "benchmark-sketches",
    )
    docs = df.where(F.col(key).isNotNull())
    candidates = stored(
        shingle_rows(docs, key, text, "doc", words)
        .join(sketches, "shingle")
        .select("doc", "item", "size")
        .distinct(),
        "leak-candidates",
    )
    suspects = docs.join(candidates.select(F.col("doc").alias(key)).distinct(), key, "left_semi")
    return (
        shingle_rows(suspects, key, text, "doc", words)
        .join(wanted, "shingle")
        .distinct()
        .groupBy("doc", "item")
        .agg(F.count(F.lit(1)).alias("found"))
        .join(candidates, ["doc", "item"])
        .withColumn("containment", F.col("found") / F.col("size"))
        .where(F.col("containment") >= containment)
        .select(F.col("doc").alias(key), F.col("item").alias(item_key), "containment")
    )
