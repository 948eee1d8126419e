"""Grouped revenue summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import cents_to_double, money_to_cents, rounded_average_cents

SUMMARY_KEYS = ("country", "product", "category")


TOTAL_COLUMNS = ("cents", "net_rows", "units", "unit_rows", "order_count")


def revenue_totals(
    df: DataFrame,
    keys: Sequence[str] = SUMMARY_KEYS,
    net: str = "net_revenue",
    quantity: str = "quantity",
) -> DataFrame:
    """Additive totals per group of ``keys`` (NULL is a group of its own).

    ``cents`` is the exact sum of ``net`` in cents over ``net_rows`` non-NULL
    values, ``units`` the sum of ``quantity`` over ``unit_rows`` non-NULL
    values, ``order_count`` the number of rows.  Every column is a plain
    sum, so totals of disjoint row sets add up, and subtracting the totals
    of removed rows undoes them: Gold can be maintained from deltas.

    Sums run over integer cents, so Spark's partial (map-side) aggregation
    keeps every hot group down to one row per partition before the shuffle.
    """
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(money_to_cents(F.col(net))), F.lit(0)).cast("bigint").alias("cents"),
        F.count(F.col(net)).alias("net_rows"),
        F.coalesce(F.sum(F.col(quantity)), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.col(quantity)).alias("unit_rows"),
        F.count(F.lit(1)).alias("order_count"),
    )


def summary_from_totals(totals: DataFrame, keys: Sequence[str] = SUMMARY_KEYS, keep_totals: bool = False) -> DataFrame:
    """Summary columns from additive totals.

    ``total_revenue`` is NULL when no row had a net value and
    ``units_sold`` when no row had a quantity; ``avg_order_value`` =
    total / order_count rounded half away from zero to cents, counting rows
    with a NULL net in its denominator (so it is not ``avg(net)``)."""
    cents = F.when(F.col("net_rows") > 0, F.col("cents"))
    out = [
        *keys,
        cents_to_double(cents).alias("total_revenue"),
        F.when(F.col("unit_rows") > 0, F.col("units")).cast("bigint").alias("units_sold"),
        F.col("order_count").cast("bigint").alias("order_count"),
        cents_to_double(rounded_average_cents(cents, F.col("order_count"))).alias("avg_order_value"),
    ]
    if keep_totals:
        out += list(TOTAL_COLUMNS[:-1])
    return totals.select(*out)


def revenue_summary(
    df: DataFrame,
    keys: Sequence[str] = SUMMARY_KEYS,
    net: str = "net_revenue",
    quantity: str = "quantity",
) -> DataFrame:
    """One row per group of ``keys``: total_revenue (exact sum of ``net``,
    NULL if all are NULL), units_sold, order_count and avg_order_value."""
    return summary_from_totals(revenue_totals(df, keys, net, quantity), keys)


def revenue_ordering(keys: Sequence[str] = SUMMARY_KEYS, measure: str = "total_revenue") -> list[Column]:
    """Highest ``measure`` first (NULLs last), ties by the keys ascending, NULLs last."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_n_per_group(
    df: DataFrame, group: str, ordering: Sequence[Column], n: int, name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each ``group`` under ``ordering``, numbered 1..n.

    Spark applies the limit inside every map partition before the shuffle,
    so a group with many rows sends at most ``n`` rows per partition.
    """
    w = Window.partitionBy(group).orderBy(*ordering)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
