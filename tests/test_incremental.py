"""Merges, incremental Gold refresh, backfill resume and the change feed."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.operators.changes import current_state, latest_changes
from strata.plans import incremental, jobs
from strata.plans import orders as preset
from strata.sources.keyed import Marker
from tests.test_layers_and_runs import RECORD_SCHEMA


def _history(spark, n=120, seed=7):
    """Made-up drops over six days: re-sends with new status, country moves."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, 6)
    rows = []
    for i in range(n):
        oid = rnd.randint(1, 40)
        day = rnd.randint(0, 5)
        rows.append((
            oid, rnd.choice([1, 2, 3, None]), rnd.choice(["Pen", " pen", "Cup"]), rnd.choice(["Electronics", "Home", None]),
            rnd.choice([1, 2, -1, None]), rnd.choice([1.5, 2.25, float("nan")]), "2024-01-0%d" % (day + 1),
            rnd.choice(["Peru", "Chile", "", None]), rnd.choice(["Completed", "Pending", "completed"]),
            dt.date(2024, 1, 1 + day), base + dt.timedelta(days=day, minutes=rnd.randint(0, 3)),
        ))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=repr)


def test_merge_equals_rebuild_in_any_order(spark, tmp_folder):
    records = _history(spark)
    want = _rows(preset.silver_orders(records))
    days = [r[0] for r in records.select("batch_date").distinct().collect()]
    random.Random(1).shuffle(days)
    silver = incremental.silver_layer(spark, f"{tmp_folder}/silver")
    for d in days + days[:2]:
        incremental.merge_drop(records.where(F.col("batch_date") == d), silver)
    assert _rows(silver.read()) == want


def test_reading_some_keys_skips_files_outside_their_range(spark, tmp_folder, capsys):
    silver = incremental.silver_layer(spark, f"{tmp_folder}/silver")
    incremental.merge_drop(_history(spark), silver)
    everything = silver.read()
    wanted = [r.order_id for r in everything.orderBy("order_id").limit(3).collect()]
    found = silver.read(spark.createDataFrame([(key,) for key in wanted], "order_id bigint"))
    assert _rows(found) == _rows(everything.where(F.col("order_id").isin(wanted)))
    found.explain()
    assert f"LessThanOrEqual(order_id,{wanted[-1]})" in capsys.readouterr().out
    assert silver.read(spark.createDataFrame([], "order_id bigint")).count() == 0


def test_refresh_and_backfill_equal_full_gold(spark, tmp_folder):
    records = _history(spark)
    want = _rows(preset.gold_summary(preset.silver_orders(records)))
    root = f"{tmp_folder}/bf"
    incremental.backfill(spark, records, root, step="day", stop_after=2)
    assert incremental.read_progress(spark, f"{root}/progress") == dt.date(2024, 1, 2)
    gold = incremental.backfill(spark, records, root, step="day")
    assert _rows(jobs.read_gold_exact(spark, gold)) == want


CHANGE_SCHEMA = (
    "change_id bigint, order_id bigint, op string, changed_at timestamp, customer_id bigint, product string, "
    "category string, quantity int, unit_price double, order_date string, country string, status string"
)


def _changes(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 1, "insert", t, 5, "Pen", "Home", 1, 1.0, "2024-01-01", "Peru", "Pending"),
        (2, 1, "update", t + dt.timedelta(hours=1), 5, "Pen", "Home", 1, 1.0, "2024-01-01", "Peru", "Completed"),
        (2, 1, "update", t + dt.timedelta(hours=1), 5, "Pen", "Home", 1, 1.0, "2024-01-01", "Peru", "Completed"),
        (3, 2, "insert", t, 6, "Cup", "Home", 2, 2.0, "2024-01-01", "Chile", "Pending"),
        (4, 2, "delete", t + dt.timedelta(hours=2), None, None, None, None, None, None, None, None),
        (5, 3, "insert", t, 7, "Mug", "Home", 1, 3.0, "2024-01-01", "UK", "Pending"),
        (6, 3, "delete", t + dt.timedelta(hours=1), None, None, None, None, None, None, None, None),
        (7, 3, "update", t + dt.timedelta(hours=2), 7, "Mug", "Home", 1, 3.0, "2024-01-01", "UK", "Completed"),
        (8, 4, "insert", t, 8, "Hat", "Home", 1, 4.0, "2024-01-01", "UK", "Pending"),
        (9, 4, "update", t, 8, "Hat", "Home", 1, 4.0, "2024-01-01", "UK", "Cancelled"),
    ]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def test_change_feed_state_in_any_batching(spark):
    changes = _changes(spark)
    cols = ["order_id", "status", "change_id"]
    whole = current_state(latest_changes(changes), cols)
    want = [(1, "Completed", 2), (3, "Completed", 7), (4, "Cancelled", 9)]
    assert sorted(map(tuple, whole.collect())) == want
    late_first = changes.where("change_id >= 4")
    state = latest_changes(late_first)
    state = latest_changes(changes.where("change_id < 4"), state=state)
    state = latest_changes(changes.where("change_id = 1"), state=state)
    assert sorted(map(tuple, current_state(state, cols).collect())) == want


def test_step_stopped_after_staging_is_finished(spark, tmp_folder):
    """A stop after a step is staged (Silver and Gold not yet replaced) is
    completed on restart, and replaying the drop then changes nothing."""
    records = _history(spark)
    want = _rows(preset.gold_summary(preset.silver_orders(records)))
    silver = incremental.silver_layer(spark, f"{tmp_folder}/silver")
    gold = f"{tmp_folder}/gold"
    first = records.where("batch_date < date'2024-01-04'")
    rest = records.where("batch_date >= date'2024-01-04'")
    incremental.merge_and_refresh(spark, first, silver, gold, f"{tmp_folder}/work")
    # A run stopped here has recorded the step but changed neither layer.
    incremental.prepare_step(spark, rest, silver, gold, f"{tmp_folder}/work")
    incremental.merge_and_refresh(spark, rest, silver, gold, f"{tmp_folder}/work")
    assert _rows(jobs.read_gold_exact(spark, gold)) == want
    assert _rows(silver.read()) == _rows(preset.silver_orders(records))


def test_a_list_of_parts_cut_short_keeps_the_layer(spark, tmp_folder, monkeypatch):
    """A stop after the new list is written but before it is published."""
    records = _history(spark)
    silver = incremental.silver_layer(spark, f"{tmp_folder}/silver")
    incremental.merge_drop(records.where("batch_date = date'2024-01-01'"), silver)
    incremental.merge_drop(records.where("batch_date = date'2024-01-02'"), silver)
    before = _rows(silver.read())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(Marker, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.merge_drop(records.where("batch_date > date'2024-01-02'"), silver)
    assert _rows(silver.read()) == before
    incremental.merge_drop(records.where("batch_date > date'2024-01-02'"), silver)
    assert _rows(silver.read()) == _rows(preset.silver_orders(records))


def test_replayed_drop_rewrites_no_gold_folder(spark, tmp_folder):
    records = _history(spark)
    silver, gold = incremental.silver_layer(spark, f"{tmp_folder}/silver"), f"{tmp_folder}/gold"
    incremental.merge_and_refresh(spark, records, silver, gold, f"{tmp_folder}/work")
    files = sorted(str(f) for f in Path(gold).rglob("*.parquet"))
    incremental.merge_and_refresh(spark, records.where("batch_date = date'2024-01-02'"), silver, gold, f"{tmp_folder}/work")
    assert sorted(str(f) for f in Path(gold).rglob("*.parquet")) == files


def test_refine_backfill_and_publish_share_one_silver(spark, tmp_folder):
    records = _history(spark)
    paths = jobs.LayerPaths.under(tmp_folder)
    jobs.ingest_records(records.where("batch_date <= date'2024-01-03'"), paths.bronze)
    jobs.refine(spark, paths.bronze, paths.silver)
    jobs.publish(spark, paths.silver, paths.gold)
    incremental.backfill(spark, records.where("batch_date > date'2024-01-03'"), tmp_folder, step="day")
    want = _rows(preset.gold_summary(preset.silver_orders(records)))
    assert _rows(jobs.read_gold_exact(spark, paths.gold)) == want
    jobs.publish(spark, paths.silver, paths.gold)
    assert _rows(jobs.read_gold_exact(spark, paths.gold)) == want
