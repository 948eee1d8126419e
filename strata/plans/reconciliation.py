"""Comparisons of the daily extract with the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import standardize
from strata.operators.changes import change_ordering, versions
from strata.operators.cleaning import dedupe_by_key, parse_dates, standardize_text
from strata.plans import orders as preset
from strata.plans.orders import DEFAULT_RULES, OrderRules


def reconcile_sources(records: DataFrame, changes: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """One row per order of either source: ``order_id``, ``result`` and ``differing_columns``.

    The extract's latest delivery meets the feed's latest event.  Deletes
    stay visible: an order deleted in the feed but still extracted is
    ``deleted_in_feed``, not missing.  Text is standardised on both sides,
    but no row is filtered out.  Values are compared null-safely and NaN
    equals itself.  The columns that differ are listed in table order; the
    list is empty for equal orders and NULL where one side has no order.
    """
    key = rules.key
    compared = [c for c in preset.ORDER_COLUMNS if c != key]

    def standardized(rows: DataFrame) -> DataFrame:
        return parse_dates(standardize_text(rows.where(F.col(key).isNotNull()), rules.text_columns), rules.date_column)

    extract = standardized(records)
    extract = dedupe_by_key(extract, key, preset.order_survivor_ordering(extract, rules))
    feed = standardized(dedupe_by_key(changes, key, change_ordering()))
    sides = extract.select(key, F.struct(*compared).alias("extract")).join(
        feed.select(key, (F.col("op") == "delete").alias("deleted"), F.struct(*compared).alias("feed")), key, "full"
    )
    in_extract, in_feed = F.col("extract").isNotNull(), F.col("feed").isNotNull()
    different = [F.when(~F.col(f"extract.{c}").eqNullSafe(F.col(f"feed.{c}")), F.lit(c)) for c in compared]
    found = sides.where(in_extract | ~F.col("deleted")).withColumn(
        "differing_columns", F.when(in_extract & in_feed & ~F.col("deleted"), F.array_compact(F.array(*different)))
    )
    result = (
        F.when(~in_feed, "only_extract")
        .when(~in_extract, "only_feed")
        .when(F.col("deleted"), "deleted_in_feed")
        .when(F.size("differing_columns") > 0, "different")
        .otherwise("equal")
    )
    return found.select(key, result.alias("result"), "differing_columns")


def stale_deliveries(records: DataFrame, changes: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Delivered records whose status differs from what the feed said at that moment.

    Records and the feed's versions are sorted into one timeline per order,
    on which each record sees the last version before it.  The ``reason`` is
    ``outdated`` if an earlier version had the delivered status, else
    ``unexpected``.  Records of orders that the feed did not have at the time
    are left out.
    """
    key, moment = rules.key, rules.recency_column

    def comparable(status):
        return F.coalesce(F.concat(F.lit("="), standardize(status)), F.lit(""))  # NULL equals only NULL

    states = versions(changes, ["status"], key).select(
        key, F.col("valid_from").alias("at"), F.struct("valid_from", "valid_to", "status").alias("version")
    )
    delivered = records.select(key, F.col(moment).alias("at"), F.struct("batch_date", moment, "status").alias("record"))
    timeline = Window.partitionBy(key).orderBy("at", F.col("record").isNotNull())
    timeline = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = states.unionByName(delivered.where(F.col(key).isNotNull()), allowMissingColumns=True).select(
        key,
        "record",
        F.last("version", ignorenulls=True).over(timeline).alias("version"),
        F.collect_set(F.when(F.col("version").isNotNull(), comparable(F.col("version.status")))).over(timeline).alias("statuses"),
    )
    ended = F.coalesce(F.col("version.valid_to") <= F.col(f"record.{moment}"), F.lit(False))
    known = seen.where(F.col("record").isNotNull() & F.col("version").isNotNull() & ~ended)
    own = comparable(F.col("record.status"))
    return known.where(own != comparable(F.col("version.status"))).select(
        key,
        "record.batch_date",
        f"record.{moment}",
        F.col("record.status").alias("delivered_status"),
        F.col("version.status").alias("feed_status"),
        F.col("version.valid_from").alias("feed_since"),
        F.when(F.array_contains("statuses", own), "outdated").otherwise("unexpected").alias("reason"),
    )
