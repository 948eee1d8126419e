"""Parquet layers: whole-layer replacement, partitioned sinks and readers.

Every sink replaces what it owns and never appends, so rerunning a job
after a stop gives the same layer as one clean run.  Row counts are taken
with ``observe`` while the data is written, not by a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_layer(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace the layer at ``path`` with ``df``; return the rows written.

    With ``partition_by`` there is one folder per value; folders of values
    absent from ``df`` disappear (static overwrite)."""
    obs = Observation("layer_write")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_layer_observing(df: DataFrame, path: str, *metrics: Column) -> dict:
    """Replace the layer at ``path`` with ``df`` and return ``metrics``
    (aggregate expressions, e.g. a bounded ``collect_set``) computed while
    writing, plus ``rows``, without a second pass over the data."""
    obs = Observation("layer_write_metrics")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics)
    observed.write.mode("overwrite").parquet(path)
    return dict(obs.get)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Other partition folders stay untouched (dynamic overwrite), so
    re-delivering a day replaces that day alone."""
    obs = Observation("partition_write")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return int(obs.get["rows"])


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored layer, with a declared schema when one is given.

    A partitioned layer read with a schema comes back with the schema's
    column order, and an empty layer reads as no rows rather than failing."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
        return reader.parquet(path).select(*[f.name for f in schema.fields])
    return reader.parquet(path)


def partition_counts(spark: SparkSession, path: str, column: str, schema: T.StructType) -> DataFrame:
    """Rows per partition folder of a partitioned layer."""
    return read_layer(spark, path, schema).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)
