"""Filters, standardisation, date parsing and keyed de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import standardize, strict_date
from strata.workspace import shared_folder


def drop_missing_required(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL, or NaN in a floating column.  Blank strings stay."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, T.FractionalType) and not isinstance(df.schema[c].dataType, T.DecimalType):
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def filter_allowed_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly; NULL is dropped."""
    return df.where(F.col(column).isin(list(values)))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals ``value``."""
    return df.where(F.col(column) == F.lit(value))


def standardize_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Upper-case and strip spaces from each of ``columns`` in place."""
    return df.withColumns({c: standardize(F.col(c)) for c in columns})


def parse_dates(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by its strict ``yyyy-MM-dd`` date; bad text gives NULL."""
    return df.withColumn(column, strict_date(F.col(column)))


def survivor_ordering(
    columns: Sequence[str], key: str, recency: str | None = None
) -> list[Column]:
    """Ordering that picks one row per key.

    The latest ``recency`` value wins; ties (or every row, when there is no
    recency column) go to the first row in ascending order of the other
    columns in table order, NULLs last.  Text compares by code point.
    """
    order: list[Column] = []
    if recency is not None:
        order.append(F.col(recency).desc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in columns if c not in (key, recency)]
    return order


def dedupe_by_key(df: DataFrame, key: str, ordering: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row under ``ordering``.

    Planned as one hash shuffle on the key.  Spark keeps only each key's
    first row in every map partition before the shuffle, so repeated
    copies of a hot key are collapsed early instead of all landing on one
    reducer.
    """
    w = Window.partitionBy(key).orderBy(*ordering)
    rn = "__survivor_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def distinct_values(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """Each distinct value of ``column`` (NULL is one value) with its row count."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def survivor_rank(columns: Sequence[str], key: str, recency: str | None) -> Column:
    """A struct whose ascending order is the survivor ordering: latest
    ``recency`` first, then each other column ascending with NULLs last."""
    fields: list[Column] = []
    if recency is not None:
        fields.append(F.coalesce(-F.unix_micros(F.col(recency)), F.lit(2**62)).alias("__r"))
    for i, c in enumerate(x for x in columns if x not in (key, recency)):
        fields.append(F.col(c).isNull().alias(f"__z{i}"))
        fields.append(F.col(c).alias(f"__v{i}"))
    return F.struct(*fields)


def non_survivors(
    candidates: DataFrame,
    standardized: dict[str, Column],
    key: str,
    recency: str | None = None,
) -> DataFrame:
    """Rows of ``candidates`` that lose the per-key survivor choice, with
    their original values.

    ``standardized`` maps column names to the expressions the survivor
    ordering compares (the values after cleaning).  Every row gets a row id
    (materialised once with a checkpoint, an action);
    the survivor of each key is found by a min-aggregate over
    (ordering struct, row id), which Spark combines map-side, so a key with
    millions of copies never gathers in one task; the losers are the rows
    whose id is not a survivor id (an anti join on the unique id, free of
    key skew).
    """
    rid = "__rid"
    # The ids are used twice (survivor choice and anti join), so they are
    # written once: recomputing them from an input whose row order can vary
    # (a round-robin repartition, say) would give different ids.
    shared_folder(candidates.sparkSession)
    with_id = candidates.withColumn(rid, F.monotonically_increasing_id()).checkpoint(eager=True)
    ordered = with_id.select(
        F.col(key), F.col(rid), *[expr.alias(name) for name, expr in standardized.items()]
    )
    order_struct = survivor_rank(list(standardized), key, recency)
    winners = ordered.groupBy(key).agg(
        F.min(F.struct(order_struct.alias("o"), F.col(rid).alias("id"))).alias("__w")
    ).select(F.col("__w.id").alias(rid))
    return with_id.join(winners, rid, "left_anti").drop(rid)
