"""Removal of lines that many documents share.

The lines seen so far live in an index of sorted runs, as in a
log-structured merge tree.  Documents are taken in batches; a batch is
merge-anti-joined with the runs, so lines already known to be common are
not stored again, and what remains becomes a new run.  Whenever a level
holds ``FANOUT`` runs they are merged into one run of the next level.
Runs are bucketed and sorted by line hash, so the anti-join has to shuffle
only the new batch, not the index.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import SPACES, stored
from strata.workspace import run_folder

FANOUT = 3
MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4

KEY = ["h1", "h2"]


class LineIndex:
    """Levelled sorted runs of (line hash, number of documents, largest document id)."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, buckets: int | None = None):
        self.spark = spark
        self.min_docs = min_docs
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = run_folder(spark, "line-index")
        self.levels: list[list[str]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (``h1``, ``h2``, ``doc``) rows whose ids are all below those added before."""
        new = lines.distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last"))
        for run in self.runs():
            new = new.join(self.spark.table(run).where(F.col("docs") >= self.min_docs), KEY, "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= FANOUT:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._merge(merged), level + 1)
            self._forget(merged)
            level += 1

    def runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def common(self) -> DataFrame:
        """Lines found in at least ``min_docs`` documents, with the largest document id holding each."""
        return self._merge(self.runs()).where(F.col("docs") >= self.min_docs).select(*KEY, "last")

    def close(self) -> None:
        """Take the runs out of the session's catalog; their files stay in the run folder."""
        self._forget(self.runs())
        self.levels = []

    def _merge(self, runs: list[str]) -> DataFrame:
        # Read as plain files: a union of bucketed tables may be summed without lining up their buckets.
        schema = self.spark.table(runs[0]).schema
        merged = self.spark.read.schema(schema).parquet(*[f"{self.folder}/{run}" for run in runs])
        return merged.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            rows.repartition(self.buckets, *KEY)
            .write.bucketBy(self.buckets, *KEY)
            .sortBy(*KEY)
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def _forget(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    stripped = F.btrim(line, F.lit(SPACES))
    return F.translate(stripped, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _batches(lines: DataFrame, number: int) -> list[Column]:
    """Conditions that cut the document ids into ranges of similar size, largest ids first."""
    cuts = lines.agg(F.percentile_approx("doc", [i / number for i in range(1, number)], 1000)).first()[0]
    doc, below, ranges = F.col("doc"), None, []
    for cut in sorted(set(cuts or []), reverse=True):
        ranges.append(doc > cut if below is None else (doc > cut) & (doc <= below))
        below = cut
    return [*ranges, F.lit(True) if below is None else doc <= below]


def drop_common_lines(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = BATCHES,
) -> DataFrame:
    """``key``, ``kept_text``, ``n_lines`` and ``n_dropped`` for every row of ``df``.

    A line whose key (see ``line_key``) has at least ``min_chars`` code
    points and occurs in at least ``min_docs`` documents stays only in the
    document with the largest id.  A null or empty text is one empty line.
    Rows without an id keep all their lines and are not counted; rows that
    repeat an id count as one document, each with its own text.
    """
    spark = df.sparkSession
    docs = df.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    split = F.split("text", "\n", -1)
    lines = stored(
        docs.where(F.col("doc").isNotNull())
        .select("doc", "version", F.posexplode(F.transform(split, line_key)).alias("pos", "line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc", "version", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")),
        "line-keys",
    )
    index = LineIndex(spark, min_docs)
    for condition in _batches(lines, batches):
        index.add(lines.where(condition).select(*KEY, "doc"))
    common = stored(index.common(), "common-lines")
    index.close()
    drops = (
        lines.join(common, KEY)
        .where(F.col("doc") < F.col("last"))
        .groupBy("doc", "version")
        .agg(F.collect_set("pos").alias("drops"))
    )
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(numbers, "drops"), lambda i: F.get("lines", i))
    return (
        docs.join(drops, ["doc", "version"], "left")
        .withColumn("lines", split)
        .select(
            F.col("doc").alias(key),
            F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
