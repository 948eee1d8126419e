"""Erasing customers from the layers and compacting appended layers, on small made-up orders."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import erasure, jobs
from strata.plans import orders as preset
from strata.sources.appended import AppendedLayer
from strata.sources.layers import read_layer
from tests.test_comparisons import records, rows_of


def build(spark, rows, root):
    paths = jobs.LayerPaths.under(root)
    jobs.ingest_records(rows, paths.bronze)
    jobs.refine(spark, paths.bronze, paths.silver)
    jobs.publish(spark, paths.silver, paths.gold)
    return paths


def ids(spark, *customers):
    return spark.createDataFrame([(c,) for c in customers], "customer_id long")


def state(spark, paths):
    layers = read_layer(spark, paths.bronze), jobs.read_silver(spark, paths.silver), jobs.read_gold_exact(spark, paths.gold)
    return [rows_of(layer) for layer in layers]


def orders(spark):
    return records(
        spark,
        (1, "2024-01-06", {"customer_id": 1}),
        (2, "2024-01-06", {"customer_id": 1}),  # order 2 went to customer 7 later
        (2, "2024-01-07", {"customer_id": 7}),
        (3, "2024-01-06", {"customer_id": 7}),  # order 3 went to customer 1 later
        (3, "2024-01-07", {"customer_id": 1, "quantity": 3}),
        (4, "2024-01-06", {"customer_id": None}),
        (None, "2024-01-06", {"customer_id": 7}),
        (5, "2024-01-06", {"customer_id": 7, "status": "unknown"}),
        (6, "2024-01-06", {"customer_id": 1, "status": "Pending"}),
        (6, "2024-01-06", {"customer_id": 1, "status": "Pending"}),
    )


def test_erased_orders_do_not_return_from_older_deliveries(spark, tmp_folder):
    paths = build(spark, orders(spark), tmp_folder)
    report = erasure.erase_customers(spark, ids(spark, 7, None, 99), paths)
    assert report.columns == ["layer", "rows_before", "rows_after", "revenue_after"]
    # Left in Bronze: order 1, the newer row of order 3, order 4 and order 6 twice.
    assert rows_of(report) == [("bronze", 10, 5, None), ("gold", 1, 1, 40.0), ("silver", 4, 3, 50.0)]
    bronze, silver, _ = state(spark, paths)
    assert sorted(r[0] for r in bronze) == [1, 3, 4, 6, 6]
    assert silver == rows_of(preset.silver_orders(read_layer(spark, paths.bronze)))
    again = erasure.erase_customers(spark, ids(spark, 7), paths)
    assert rows_of(again) == [("bronze", 5, 5, None), ("gold", 1, 1, 40.0), ("silver", 3, 3, 50.0)]


def test_erasing_every_customer_leaves_empty_layers(spark, tmp_folder):
    paths = build(spark, orders(spark).where("customer_id is not null"), tmp_folder)
    report = erasure.erase_customers(spark, ids(spark, 1, 7), paths)
    assert rows_of(report) == [("bronze", 9, 0, None), ("gold", 1, 0, None), ("silver", 4, 0, None)]


@pytest.mark.parametrize("step", ["silver_layer", "publish"])
def test_stopped_erasure_is_finished_by_the_next_one(spark, tmp_folder, monkeypatch, step):
    want = build(spark, orders(spark), f"{tmp_folder}/whole")
    erasure.erase_customers(spark, ids(spark, 7), want)
    paths = build(spark, orders(spark), f"{tmp_folder}/stopped")
    with monkeypatch.context() as patched:
        real = getattr(jobs, step)

        def stop(spark, *args):
            if not os.path.exists(f"{paths.bronze}_erasure/1"):
                return real(spark, *args)
            raise InterruptedError

        patched.setattr(jobs, step, stop)
        with pytest.raises(InterruptedError):
            erasure.erase_customers(spark, ids(spark, 7), paths)
    erasure.erase_customers(spark, ids(spark, 7), paths)
    assert state(spark, paths) == state(spark, want)


def test_erasure_reaches_merged_drops_and_partitioned_bronze(spark, tmp_folder):
    rows = orders(spark)
    paths = jobs.LayerPaths.under(tmp_folder)
    silver = jobs.silver_layer(spark, paths.silver)
    for day in ("2024-01-06", "2024-01-07"):
        drop = rows.where(F.col("batch_date") == day)
        jobs.ingest_drops(drop, paths.bronze)
        silver.merge(preset.silver_orders(drop))
    jobs.publish(spark, paths.silver, paths.gold)
    erasure.erase_customers(spark, ids(spark, 7), paths, bronze_partitions=["batch_date"])
    for layer in (paths.bronze, paths.silver, f"{paths.silver}_drops"):
        stored = spark.read.option("recursiveFileLookup", True).parquet(layer)
        assert stored.where("customer_id = 7").isEmpty() and not stored.isEmpty()
    assert os.path.exists(f"{paths.bronze}/batch_date=2024-01-06")
    assert sorted(r.order_id for r in jobs.read_silver(spark, paths.silver).collect()) == [1, 3, 6]


def test_compaction_keeps_rows_and_rewrites_crowded_days_only(spark, tmp_folder):
    rows = orders(spark).withColumn("batch_date", F.when(F.col("customer_id").isNotNull(), F.col("batch_date")))
    layer = AppendedLayer(spark, f"{tmp_folder}/bronze", "batch_date")
    assert layer.compact() == 0
    layer.append(rows.repartition(3))
    layer.append(rows.where("order_id = 1").repartition(1))
    layer.append(rows.limit(0))
    want = rows_of(rows.unionByName(rows.where("order_id = 1")))
    assert layer.compact() == 2  # the day without a date has one file
    assert layer.read().schema.simpleString() == rows.schema.simpleString()
    assert rows_of(layer.read()) == want
    assert sorted(r.file_count for r in layer.partition_sizes().collect()) == [1, 1, 1]
    assert layer.compact() == 0
    layer.append(rows.where("order_id = 4"))
    assert layer.compact() == 1
    assert rows_of(layer.read()) == sorted(want + rows_of(rows.where("order_id = 4")), key=repr)
    with pytest.raises(ValueError, match="other columns"):
        layer.append(rows.drop("country"))


def test_large_days_get_several_files_and_a_stop_loses_nothing(spark, tmp_folder, monkeypatch):
    rows = spark.range(6000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), (F.col("id") % 3).alias("day"))
    layer = AppendedLayer(spark, f"{tmp_folder}/layer", "day")
    for half in (0, 1):
        layer.append(rows.where(F.col("id") % 2 == half).repartition(4))
    write = layer._write
    written = []

    def stopping(*args):
        part = write(*args)
        written.append(part)
        if len(written) == 2:
            raise InterruptedError  # written, but not yet published
        return part

    monkeypatch.setattr(layer, "_write", stopping)
    with pytest.raises(InterruptedError):
        layer.compact(file_bytes=60_000, job_files=1)
    assert rows_of(layer.read()) == rows_of(rows)
    assert layer.compact(file_bytes=60_000, job_files=1) == 2
    sizes = [(r.row_count, r.file_count) for r in layer.partition_sizes().collect()]
    assert all(count == 2000 and 2 <= files <= 4 for count, files in sizes)
    assert rows_of(layer.read()) == rows_of(rows)
    assert layer.compact(file_bytes=60_000) == 0
