"""From raw documents to token shards in five stages.

Every stage takes (spark, docs, tables_dir) and returns the documents it
keeps, with the columns of its input; the last one returns what the token
shards hold.  ``run`` writes each stage's result, so a failed run can go on
from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_contained_items
from strata.llm.mixing import mix_sources
from strata.llm.near_dedup import near_duplicate_classes
from strata.llm.quality_ranking import rank_quality
from strata.llm.texts import stored
from strata.llm.token_output import read_tokens, word_tokenizer_file, write_tokens
from strata.sources.tables import read_table
from strata.workspace import run_folder


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but those whose id is rejected; documents without an id stay."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = rank_quality(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, scored.where(~F.col("accepted")))


def keep_one_of_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each class of near duplicates.

    Rows are told apart by a hash of their id and text, and the smallest hash
    stays, so copies that share an id or have none are dropped like any
    other.  Rows equal in both are reduced to one.
    """
    row = "row of the stage"
    named = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    classes = stored(near_duplicate_classes(named, key=row), "classes")
    stays = F.col(row) == F.col("class_id")
    kept = named.join(classes.where(~stays).select(row).distinct(), row, "left_anti")
    repeated = stored(classes.where(stays).groupBy(row).count().where("count > 1").select(row), "repeated")
    if not repeated.isEmpty():
        equal = kept.join(repeated, row, "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(repeated, row, "left_anti").unionByName(equal)
    return kept.select(docs.columns)


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, find_contained_items(docs, read_table(spark, tables_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in training order, those of small sources up to twice."""
    plan = mix_sources(docs, max_repeats=2.0).dropDuplicates(["doc_id", "pass"]).select("doc_id", "block", "rank")
    rows = docs.select(F.struct("*").alias("row"))  # whatever its columns are called
    return (
        rows.join(plan, F.col("row.doc_id") == F.col("doc_id"), "left")
        .repartitionByRange("block", "rank")
        .sortWithinPartitions("block", "rank")
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token shards; per document its first token's position and its number of tokens."""
    path = f"{run_folder(spark, 'corpus')}/shards"
    write_tokens(docs, path, word_tokenizer_file())
    return read_tokens(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality", keep_good),
    ("near_dedup", keep_one_of_class),
    ("decontamination", keep_clean),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
