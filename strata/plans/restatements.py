"""How figures change with the rows that arrive, and with the rules applied to them.

These reports compare several states of the orders: as known at each month
end, with and without late rows, by the present status rule and another.
Each order's best row per state is found by minimum over its rank, which
Spark combines before the shuffle, so an order delivered millions of times
stays small.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import cents_to_double, money_to_cents
from strata.operators.cleaning import survivor_rank
from strata.operators.summary import SUMMARY_KEYS, revenue_totals
from strata.plans import jobs
from strata.plans import orders as preset
from strata.plans.orders import DEFAULT_RULES, OrderRules
from strata.workspace import run_folder

LATE_AFTER_DAYS = 30


def _ranked(rows: DataFrame, rules: OrderRules) -> Column:
    """A row of cleaned orders as a struct that is smaller the better the row; ``row`` holds its columns."""
    recency = rules.recency_column if rules.recency_column in rows.columns else None
    return F.struct(survivor_rank(rows.columns, rules.key, recency).alias("rank"), F.struct(*rows.columns).alias("row"))


def revenue_as_reported(records: DataFrame, rules: OrderRules = DEFAULT_RULES, batch: str = "batch_date") -> DataFrame:
    """Completed revenue per order month as it stood at every month end.

    Each order's best row of a month's drops may replace the best one so
    far.  Only such replacements count: they take the old row out of its
    order month and add the new one.  A month end's figures are the sum of
    all changes up to it, so no state is rebuilt from the rows behind it.
    """
    last = F.lit(records.agg(F.last_day(F.max(batch))).first()[0]).cast("date")
    rows = preset.filter_orders(records.where(F.col(batch).isNotNull()), rules)
    monthly = rows.groupBy(rules.key, F.last_day(batch).alias("as_of")).agg(F.min(_ranked(rows, rules)).alias("best"))
    history = Window.partitionBy(rules.key).orderBy("as_of")
    before = F.min("best").over(history.rowsBetween(Window.unboundedPreceding, -1))
    replaced = monthly.withColumn("before", before).where(F.col("before").isNull() | (F.col("best") < F.col("before")))
    changes = replaced.select(
        "as_of",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("sign"), F.col("best.row").alias("row")),
                F.struct(F.lit(-1).alias("sign"), F.col("before.row").alias("row")),
            )
        ).alias("change"),
    ).select("as_of", "change.sign", "change.row.*")
    counted = preset.completed_orders(preset.price_orders(changes, rules), rules).where(F.col("order_date").isNotNull())
    deltas = counted.groupBy("as_of", F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.coalesce(F.sum(F.col("sign") * money_to_cents(F.col("net_revenue"))), F.lit(0)).alias("cents"),
        F.coalesce(F.sum(F.when(F.col("net_revenue").isNotNull(), F.col("sign"))), F.lit(0)).alias("net_rows"),
        F.sum("sign").alias("orders"),
    )
    # A few rows per month and order month; each one counts at its own month end and all later ones.
    steps = F.sequence(F.trunc("as_of", "month"), last, F.expr("INTERVAL 1 MONTH"))
    reported = deltas.withColumn("as_of", F.explode(steps)).groupBy("as_of", "order_month").agg(
        *[F.sum(name).alias(name) for name in ("cents", "net_rows", "orders")]
    )
    return reported.where("orders > 0").select(
        F.last_day("as_of").alias("as_of"),
        "order_month",
        cents_to_double(F.when(F.col("net_rows") > 0, F.col("cents"))).alias("total_revenue"),
        F.col("orders").alias("order_count"),
    )


def gold_differences(totals: DataFrame, side: str, names: dict[bool, tuple[str, str, str]]) -> DataFrame:
    """Revenue, units and orders of each Gold group on two sides, as one row per group.

    ``totals`` holds additive totals with the boolean column ``side``;
    ``names`` gives the three output columns for each of its values.  A side
    without the group has NULL revenue and units and no orders.
    """
    metrics = []
    for value, (revenue, units, orders) in names.items():
        here = F.col(side) == F.lit(value)
        metrics += [
            cents_to_double(F.sum(F.when(here & (F.col("net_rows") > 0), F.col("cents")))).alias(revenue),
            F.sum(F.when(here & (F.col("unit_rows") > 0), F.col("units"))).cast("long").alias(units),
            F.coalesce(F.sum(F.when(here, F.col("order_count"))), F.lit(0)).cast("long").alias(orders),
        ]
    return totals.groupBy(*SUMMARY_KEYS).agg(*metrics)


def late_row_impact(
    records: DataFrame, rules: OrderRules = DEFAULT_RULES, days: int = LATE_AFTER_DAYS, batch: str = "batch_date"
) -> DataFrame:
    """Gold groups that change when rows delivered more than ``days`` after their order date are included.

    Rows without a valid order date are not late.  Both states of an order,
    with and without its late rows, come from one grouping.
    """
    rows = preset.filter_orders(records, rules)
    late = F.coalesce(F.datediff(batch, rules.date_column) > days, F.lit(False))
    ranked = _ranked(rows, rules)
    best = rows.groupBy(rules.key).agg(F.min(ranked).alias("all"), F.min(F.when(~late, ranked)).alias("on_time"))
    states = best.select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("with_late"), F.col("all.row").alias("row")),
                F.struct(F.lit(False).alias("with_late"), F.col("on_time.row").alias("row")),
            )
        ).alias("state")
    ).select("state.with_late", "state.row.*")
    completed = preset.completed_orders(preset.price_orders(states, rules), rules)
    names = {
        True: ("total_revenue", "units_sold", "order_count"),
        False: ("on_time_revenue", "on_time_units", "on_time_order_count"),
    }
    compared = gold_differences(revenue_totals(completed, (*SUMMARY_KEYS, "with_late")), "with_late", names)
    same = F.lit(True)
    for one, other in zip(*names.values()):
        same = same & F.col(one).eqNullSafe(F.col(other))
    return compared.where(~same)


def replay_status_rule(spark: SparkSession, paths: jobs.LayerPaths, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Gold of stored Bronze if statuses were standardised before the allow-list, beside live Gold.

    The replayed Silver and Gold go to a run folder of their own; the live
    layers are only read.  One row per group found in either Gold.
    """
    shadow = replace(jobs.LayerPaths.under(run_folder(spark, "status-replay")), bronze=paths.bronze)
    relaxed = replace(rules, standardize_status_first=True)
    jobs.refine(spark, shadow.bronze, shadow.silver, relaxed)
    jobs.publish(spark, shadow.silver, shadow.gold, relaxed)
    sides = [
        jobs.read_gold_totals(spark, gold).drop("__folder").withColumn("replayed", F.lit(replayed))
        for gold, replayed in ((shadow.gold, True), (paths.gold, False))
    ]
    names = {True: ("total_revenue", "units", "order_count"), False: ("live_revenue", "live_units", "live_order_count")}
    return gold_differences(sides[0].unionByName(sides[1]), "replayed", names).drop("units", "live_units")
