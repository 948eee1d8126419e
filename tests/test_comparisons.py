"""Reports that compare states and sources of the orders, on small made-up orders with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.changes import versions
from strata.operators.quality import QualityCheckError
from strata.plans import jobs, reports, restatements
from strata.plans import orders as preset
from strata.plans.reconciliation import reconcile_sources
from strata.plans.orders import ORDER_COLUMNS, RAW_ORDER_SCHEMA, OrderRules
from tests.test_incremental import CHANGE_SCHEMA
from tests.test_layers_and_runs import RECORD_SCHEMA

BASE = dict(
    customer_id=1, product="Pen", category="Home", quantity=1, unit_price=10.0, order_date="2024-01-05",
    country="Peru", status="Completed",
)
FEW = OrderRules(min_rows=1)


def records(spark, *rows):
    """Records from (order_id, day delivered, changed columns)."""
    data = []
    for order_id, day, changes in rows:
        values = dict(BASE, order_id=order_id, **changes)
        date = dt.date.fromisoformat(day)
        data.append((*[values[c] for c in ORDER_COLUMNS], date, dt.datetime(date.year, date.month, date.day, 6)))
    return spark.createDataFrame(data, RECORD_SCHEMA)


def csv_orders(spark, *rows):
    return spark.createDataFrame([tuple(dict(BASE, order_id=i, **changes)[c] for c in ORDER_COLUMNS) for i, changes in rows], RAW_ORDER_SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_revenue_as_reported_follows_resends_over_months_without_drops(spark):
    found = restatements.revenue_as_reported(records(
        spark,
        (1, "2024-01-06", {}),
        (1, "2024-01-06", {}),
        (2, "2024-01-07", {"quantity": None}),
        (1, "2024-03-02", {"order_date": "2024-02-01", "quantity": 3}),  # moves to February
        (2, "2024-04-01", {"status": "Cancelled"}),  # leaves
        (3, "2024-04-02", {"order_date": "no date"}),
        (4, "2024-05-09", {"status": "Pending"}),
    ))
    day = dt.date
    assert rows_of(found) == sorted([
        (day(2024, 1, 31), "2024-01", 10.0, 2),
        (day(2024, 2, 29), "2024-01", 10.0, 2),
        (day(2024, 3, 31), "2024-01", None, 1),
        (day(2024, 3, 31), "2024-02", 30.0, 1),
        (day(2024, 4, 30), "2024-02", 30.0, 1),
        (day(2024, 5, 31), "2024-02", 30.0, 1),
    ], key=repr)


def test_comparisons_accept_no_rows(spark):
    none = records(spark, (1, "2024-01-06", {})).limit(0)
    assert restatements.revenue_as_reported(none).count() == 0
    assert restatements.late_row_impact(none).count() == 0
    assert reconcile_sources(none, spark.createDataFrame([], CHANGE_SCHEMA)).count() == 0


def change(change_id, order_id, op, hour, **changes):
    values = dict(BASE, **changes) if op != "delete" else dict.fromkeys(BASE)
    order = ("customer_id", "product", "category", "quantity", "unit_price", "order_date", "country", "status")
    return (change_id, order_id, op, dt.datetime(2024, 1, 1, hour), *[values[c] for c in order])


def test_versions_last_until_the_next_event(spark):
    events = [
        change(5, 1, "update", 3, status="Pending"),
        change(1, 1, "insert", 0),
        change(1, 1, "insert", 0),
        change(2, 1, "update", 1, quantity=2),
        change(3, 1, "update", 1, quantity=3),  # same time, higher id: this one counts
        change(4, 1, "delete", 2),
        change(6, 2, "insert", 0),
        change(7, 2, "delete", 0),  # never valid
    ]
    found = versions(spark.createDataFrame(events, CHANGE_SCHEMA), ["change_id", "quantity"])
    at = [dt.datetime(2024, 1, 1, h) for h in range(4)]
    assert rows_of(found) == [(1, 1, at[0], at[1], 1, 1), (1, 2, at[1], at[2], 3, 3), (1, 3, at[3], None, 5, 1)]


def test_reconciliation_names_lost_deleted_and_differing_orders(spark):
    extract = records(
        spark,
        (1, "2024-01-06", {"product": " pen ", "unit_price": float("nan")}),
        (2, "2024-01-06", {}),
        (2, "2024-01-07", {"country": None, "quantity": 5}),
        (3, "2024-01-06", {}),
        (4, "2024-01-06", {"status": "unknown"}),
        (None, "2024-01-06", {}),
    )
    feed = spark.createDataFrame([
        change(1, 1, "insert", 0, unit_price=float("nan")),
        change(2, 2, "insert", 0),
        change(3, 3, "insert", 0),
        change(4, 3, "delete", 1),
        change(5, 5, "insert", 0),
        change(6, 6, "delete", 0),
    ], CHANGE_SCHEMA)
    assert rows_of(reconcile_sources(extract, feed)) == [
        (1, "equal", []),
        (2, "different", ["quantity", "country"]),
        (3, "deleted_in_feed", None),
        (4, "only_extract", None),
        (5, "only_feed", None),
    ]


def test_late_rows_change_only_their_groups(spark):
    found = restatements.late_row_impact(records(
        spark,
        (1, "2024-01-06", {}),
        (1, "2024-03-01", {"status": "Cancelled"}),  # a late row takes the order out
        (2, "2024-02-04", {"country": "Chile"}),  # 30 days: on time
        (3, "2024-02-05", {"country": "Cuba", "quantity": 2}),  # 31 days: late
        (4, "2024-09-01", {"country": "Fiji", "order_date": "long ago"}),  # no date: never late
    ))
    assert rows_of(found) == [
        ("CUBA", "PEN", "Home", 20.0, 2, 1, None, None, 0),
        ("PERU", "PEN", "Home", None, None, 0, 10.0, 1, 1),
    ]


def test_replayed_status_rule_leaves_live_layers_alone(spark, tmp_folder):
    paths = jobs.LayerPaths.under(tmp_folder)
    jobs.ingest_records(records(
        spark,
        (1, "2024-01-06", {}),
        (1, "2024-01-07", {"status": " cancelled"}),
        (2, "2024-01-06", {"status": "completed ", "country": ""}),
        (3, "2024-01-06", {"status": "Returned"}),
        (4, "2024-01-06", {"status": None}),
    ), paths.bronze)
    jobs.refine(spark, paths.bronze, paths.silver)
    jobs.publish(spark, paths.silver, paths.gold)
    before = rows_of(jobs.read_gold_exact(spark, paths.gold)), rows_of(jobs.read_silver(spark, paths.silver))
    found = restatements.replay_status_rule(spark, paths)
    assert rows_of(found) == [("", "PEN", "Home", 10.0, 1, None, 0), ("PERU", "PEN", "Home", None, 0, 10.0, 1)]
    assert (rows_of(jobs.read_gold_exact(spark, paths.gold)), rows_of(jobs.read_silver(spark, paths.silver))) == before


@pytest.mark.parametrize("slices", [1, 32])
def test_missed_discounts_follow_the_majority_of_a_product(spark, slices):
    lamp = {"product": "Lamp", "category": "Electronics"}
    found = reports.missed_discounts(preset.price_orders(preset.clean_orders(records(
        spark,
        *[(i, "2024-01-06", lamp) for i in (1, 2, 3)],
        (4, "2024-01-06", dict(lamp, category=None, unit_price=1.05)),
        (5, "2024-01-06", dict(lamp, category="electronics", quantity=-1, status="Pending")),
        (6, "2024-01-06", {"product": "Mug", "category": "Electronics"}),  # half is no majority
        (7, "2024-01-06", {"product": "Mug"}),
    ))), slices=slices)
    assert rows_of(found) == [
        (4, "LAMP", None, "COMPLETED", 1.05, 0.105, 0.95),
        (5, "LAMP", "electronics", "PENDING", -10.0, -1.0, -9.0),
    ]


def test_country_trend_does_not_bridge_months(spark):
    monthly = spark.createDataFrame(
        [("2023-12", None, 0.0, 1), ("2024-01", None, 5.0, 1), ("2024-02", None, 7.5, 1), ("2024-04", None, 1.0, 1), ("2024-02", "", 2.0, 1)],
        "order_month string, country string, total_revenue double, order_count long",
    )
    assert rows_of(reports.country_revenue_trend(monthly)) == sorted([
        ("2023-12", None, 0.0, None, None, None),
        ("2024-01", None, 5.0, 0.0, 5.0, None),
        ("2024-02", None, 7.5, 5.0, 2.5, 0.5),
        ("2024-04", None, 1.0, None, None, None),
        ("2024-02", "", 2.0, None, None, None),
    ], key=repr)


def test_combined_run_quarantines_rows_that_break_a_check(spark, tmp_folder):
    paths = jobs.LayerPaths.under(tmp_folder)
    from_csv = csv_orders(spark, (1, {"quantity": 9}), (2, {"quantity": 2}), (3, {"quantity": -1}), (4, {"country": ""}))
    extract = records(spark, (1, "2024-01-06", {}), (5, "2024-01-06", {"country": None}), (6, "2024-01-06", {"unit_price": -1.0}))
    gold = jobs.combined_run(spark, from_csv, extract, paths, FEW)
    assert rows_of(gold) == sorted([
        ("PERU", "PEN", "Home", 30.0, 3, 2, 15.0, 1),
        ("", "PEN", "Home", 10.0, 1, 1, 10.0, 1),
        (None, "PEN", "Home", 10.0, 1, 1, 10.0, 0),
    ], key=repr)
    quarantined = spark.read.parquet(paths.quarantine).select("order_id", "failed_check")
    assert rows_of(quarantined) == [(3, "non_negative"), (6, "non_negative")]
    assert jobs.read_silver(spark, paths.silver).count() == 4
    with pytest.raises(QualityCheckError, match="min_rows"):
        jobs.combined_run(spark, from_csv, extract, paths)
    assert jobs.read_silver(spark, paths.silver).count() == 4


def test_run_log_records_every_outcome(spark, tmp_folder):
    def log(name, rows, rules=FEW):
        return jobs.logged_run(spark, name, rows, jobs.LayerPaths.under(f"{tmp_folder}/{name}"), rules)

    good = records(spark, (1, "2024-01-06", {}), (1, "2024-01-06", {}), (2, "2024-01-06", {"status": None}))
    nothing = [None] * 3
    assert log("good", good) == [
        ("good", 1, "ingest", "done", 3, 11, None, *nothing),
        ("good", 2, "refine", "done", 1, 14, 2, *nothing),
        ("good", 3, "check", "done", 1, 14, None, *nothing),
        ("good", 4, "publish", "done", 1, 7, None, *nothing),
    ]
    negative = csv_orders(spark, (1, {"quantity": -1}), (2, {"quantity": -2}))
    assert log("negative", negative)[2:] == [
        ("negative", 3, "check", "failed", *nothing, "non_negative", "net_revenue", 2),
        ("negative", 4, "publish", "skipped", *nothing, *nothing),
    ]
    pending = good.withColumn("status", F.lit("Pending"))
    assert log("good", pending)[3] == ("good", 4, "publish", "failed", *nothing, "any_match", "status", 0)
    assert jobs.read_gold_exact(spark, f"{tmp_folder}/good/gold").count() == 1
