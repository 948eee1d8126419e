"""Profiles of raw tables: missing values, duplicates, hot keys, volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import is_blank


def column_null_profile(df: DataFrame) -> DataFrame:
    """One row per column, in table order: null_count, nan_count (floating
    columns) and blank_count (string columns: empty or only spaces).

    All counts come from one aggregation, reshaped into rows."""
    aggs: list[Column] = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count(F.when(F.isnan(c), 1)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(is_blank(c), 1)).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
                F.col(f"x{i}").cast("bigint").alias("nan_count"),
                F.col(f"b{i}").cast("bigint").alias("blank_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def repeated_keys(
    df: DataFrame, key: str, compare_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Keys (non-NULL) held by more than one row, and how the copies differ.

    Columns: key, row_count, distinct_rows (over all columns, NULLs equal),
    status_values (distinct non-NULL ``value_column``), conflicting (the
    rows differ in ``compare_columns``).

    Exact copies are first collapsed with a count, so a key repeated
    millions of times is reduced map-side before any distinct counting.
    """
    all_cols = df.columns
    copies = df.where(F.col(key).isNotNull()).groupBy(*all_cols).agg(F.count(F.lit(1)).alias("__n"))
    per_key = copies.groupBy(key).agg(
        F.sum("__n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.col(value_column)).alias("status_values"),
        F.count_distinct(F.struct(*[F.col(c) for c in compare_columns])).alias("__variants"),
    )
    return per_key.where(F.col("row_count") > 1).select(
        key,
        F.col("row_count").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        F.col("status_values").cast("bigint"),
        (F.col("__variants") > 1).alias("conflicting"),
    )


def batch_profile(df: DataFrame, batch: str, key: str, bad_value: Column) -> DataFrame:
    """Per ``batch``: row_count, distinct_orders (non-NULL keys), resent_rows
    (rows whose key already arrived in an earlier batch) and bad_dates (rows
    where ``bad_value`` holds).

    Rows are first reduced to one per (batch, key); each key then holds at
    most one row per batch, so the per-key window stays small however often
    a key repeats inside a batch.
    """
    per = df.groupBy(batch, key).agg(
        F.count(F.lit(1)).alias("__n"), F.count(F.when(bad_value, 1)).alias("__bad")
    )
    first = F.min(batch).over(Window.partitionBy(key))
    per = per.withColumn("__first", first)
    resent = F.when(F.col(key).isNotNull() & (F.col(batch) > F.col("__first")), F.col("__n")).otherwise(0)
    return per.groupBy(batch).agg(
        F.sum("__n").cast("bigint").alias("row_count"),
        F.count(F.col(key)).cast("bigint").alias("distinct_orders"),
        F.sum(resent).cast("bigint").alias("resent_rows"),
        F.sum("__bad").cast("bigint").alias("bad_dates"),
    )


def hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Non-NULL keys holding at least ``min_share`` of the non-NULL rows.

    Columns: key, row_count, share.  The total is one scalar aggregate;
    at most ``1 / min_share`` keys can qualify."""
    present = df.where(F.col(key).isNotNull())
    total = present.agg(F.count(F.lit(1))).first()[0]
    counts = present.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    if not total:
        return counts.where(F.lit(False)).withColumn("share", F.lit(0.0))
    return counts.where(F.col("row_count") >= F.lit(min_share) * F.lit(total)).select(
        key, "row_count", (F.col("row_count") / F.lit(total)).alias("share")
    )


def approx_key_surplus(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Estimate rows minus distinct keys (NULL counting as one key) without
    an exact distinct count: a HyperLogLog++ sketch per partition, merged."""
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        (
            F.approx_count_distinct(F.col(key), rsd)
            + F.coalesce(F.max(F.when(F.col(key).isNull(), 1).otherwise(0)), F.lit(0))
        ).alias("distinct_estimate"),
    )
    return agg.select(
        F.col("row_count").cast("bigint"),
        F.col("distinct_estimate").cast("bigint"),
        (F.col("row_count") - F.col("distinct_estimate")).cast("bigint").alias("surplus_estimate"),
    ).withColumn("passed", F.col("surplus_estimate") <= 0)
