"""Layer sinks and readers, pruning, the gated and staged runs."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from strata.plans import jobs
from strata.plans.orders import GOLD_SCHEMA, ORDER_COLUMNS, RAW_ORDER_SCHEMA, OrderRules
from strata.sources.keyed import KeyedLayer
from strata.sources.layers import partition_counts, read_layer, write_layer
from tests.fixtures import edge_rows
from tests.test_quality import plan_text

RECORD_SCHEMA = T.StructType(
    RAW_ORDER_SCHEMA.fields
    + [T.StructField("batch_date", T.DateType()), T.StructField("ingested_at", T.TimestampType())]
)


def _records(spark, rows=None):
    base = dt.datetime(2024, 3, 1, 6, 0)
    rows = rows or edge_rows()
    data = [r + (dt.date(2024, 3, 1 + i % 3), base + dt.timedelta(hours=i)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def test_bronze_round_trip_keeps_every_row(spark, tmp_folder):
    df = _records(spark)
    dup = df.unionByName(df.limit(3))
    assert jobs.ingest_records(dup, f"{tmp_folder}/bronze") == dup.count()
    back = read_layer(spark, f"{tmp_folder}/bronze")
    assert back.schema == RECORD_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, dup.collect()), key=repr)


def test_rerun_replaces_layer(spark, tmp_folder):
    path = f"{tmp_folder}/layer"
    write_layer(spark.range(10), path)
    write_layer(spark.range(3), path)
    assert read_layer(spark, path).count() == 3


def test_publish_replaces_stale_partitions(spark, tmp_folder):
    paths = jobs.LayerPaths.under(tmp_folder)
    stale = spark.createDataFrame([("ATLANTIS", "X", "Home", 1.0, 1, 1, 1.0)], GOLD_SCHEMA)
    write_layer(stale, paths.gold, ["country"])
    jobs.ingest_records(_records(spark), paths.bronze)
    counts = jobs.refine(spark, paths.bronze, paths.silver)
    assert counts == {"rows_before": 16, "rows_after": 9, "rows_dropped": 7}
    jobs.publish(spark, paths.silver, paths.gold)
    got = {r.country: r.row_count for r in partition_counts(spark, paths.gold, "country", GOLD_SCHEMA).collect()}
    assert got == {"PERU": 3, None: 1}
    exact = {(r.country, r.product, r.category) for r in jobs.read_gold_exact(spark, paths.gold).collect()}
    assert (None, "PEN", "Accessories") in exact


def test_pruned_read_scans_one_folder(spark, tmp_folder):
    paths = jobs.LayerPaths.under(tmp_folder)
    jobs.ingest_records(_records(spark), paths.bronze)
    jobs.refine(spark, paths.bronze, paths.silver)
    jobs.publish(spark, paths.silver, paths.gold)
    one = jobs.read_gold(spark, paths.gold).where(F.col("country") == "PERU")
    plan = plan_text(one)
    assert "PartitionFilters: [isnotnull(country" in plan and "= PERU)" in plan
    assert one.columns == list(GOLD_SCHEMA.fieldNames())
    assert one.count() == 3
    assert jobs.read_gold(spark, paths.gold).where(F.col("country") == "NOWHERE").count() == 0


def test_empty_gold_reads_as_no_rows(spark, tmp_folder):
    paths = jobs.LayerPaths.under(tmp_folder)
    rows = [r for r in edge_rows() if r[8] != "Completed"]
    jobs.ingest_records(_records(spark, rows), paths.bronze)
    jobs.refine(spark, paths.bronze, paths.silver)
    assert jobs.publish(spark, paths.silver, paths.gold) == 0
    assert jobs.read_gold(spark, paths.gold).count() == 0


def test_small_drop_leaves_stored_files_alone(spark, tmp_folder):
    layer = KeyedLayer(spark, f"{tmp_folder}/k", "k", lambda _: [F.col("v").desc()])
    assert layer.read() is None
    keys = random.Random(3).sample(range(10**12), 40)
    layer.merge(spark.createDataFrame([(k, 1) for k in keys], "k long, v int"))
    files = {f: f.stat().st_mtime_ns for f in Path(tmp_folder).rglob("*.parquet")}
    drop = spark.createDataFrame([(keys[3], 5), (keys[20], 0), (-1, 2)], "k long, v int")
    layer.merge(drop)
    layer.merge(drop)
    assert files.items() <= {f: f.stat().st_mtime_ns for f in Path(tmp_folder).rglob("*.parquet")}.items()
    want = {**dict.fromkeys(keys, 1), keys[3]: 5, -1: 2}
    assert dict(map(tuple, layer.read().collect())) == want
    assert dict(map(tuple, layer.read(drop.select("k")).collect())) == {keys[3]: 5, keys[20]: 1, -1: 2}
    layer.merge(spark.createDataFrame([(k, 0) for k in keys], "k long, v int"))
    assert len(layer.parts()) == 1 and dict(map(tuple, layer.read().collect())) == want


def test_runs_keep_a_blank_country_apart_from_a_missing_one(spark, tmp_folder):
    landing = f"{tmp_folder}/landing"
    header = ",".join(f.name for f in RAW_ORDER_SCHEMA.fields[:9])
    lines = [
        header,
        '1,1,Pen,Home,1,2.0,2024-01-01,"  ",Completed',
        "2,1,Pen,Home,1,3.0,2024-01-01,,Completed",
    ]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(landing)
    paths = jobs.LayerPaths.under(f"{tmp_folder}/run")
    gold = {r.country: r.total_revenue for r in jobs.gated_run(spark, landing, paths, OrderRules(min_rows=1)).collect()}
    assert gold == {"": 2.0, None: 3.0}
