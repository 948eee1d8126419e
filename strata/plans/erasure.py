"""Erasure of customers from the stored layers.

An order may have been delivered under several customers.  If only the rows
of an erased customer went, an older delivery would bring the order back
with the next refinement.  Bronze therefore loses every row of an order
whose current row belongs to an erased customer, so that cleaning and
pricing what is left gives exactly the Silver that is left.

The remaining rows are first written beside the layers, then noted in a
marker and only then put in place.  A stop before the marker changes
nothing; after it, the next run finishes the job before it starts its own.

Only the layers are covered.  Extracts, landed files and folders that other
jobs used for their work are up to whoever keeps them.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import cents_to_double, money_to_cents
from strata.plans import jobs
from strata.plans.orders import DEFAULT_RULES, OrderRules
from strata.sources.keyed import Marker
from strata.sources.layers import path_exists, read_layer, write_layer
from strata.workspace import run_folder

log = logging.getLogger(__name__)

CUSTOMER = "customer_id"


def _parts_holding(spark: SparkSession, folder: str, customers: DataFrame) -> list[str]:
    """Folders of merged drops under ``folder`` with rows of ``customers``, listed by their layer or not."""
    if not path_exists(spark, folder):
        return []
    rows = spark.read.option("recursiveFileLookup", True).parquet(folder)
    held = rows.select(CUSTOMER, F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1).alias("part"))
    return [f"{folder}/{r.part}" for r in held.join(customers, CUSTOMER, "left_semi").select("part").distinct().collect()]


def _put_in_place(
    spark: SparkSession, steps: dict, paths: jobs.LayerPaths, rules: OrderRules, bronze_partitions: Sequence[str]
) -> None:
    write_layer(read_layer(spark, steps["bronze"]), paths.bronze, bronze_partitions)
    jobs.silver_layer(spark, paths.silver, rules).replace(read_layer(spark, steps["silver"]))
    for part, staged in steps["parts"]:
        write_layer(read_layer(spark, staged), part)
    jobs.publish(spark, paths.silver, paths.gold, rules)


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def layer_sizes(spark: SparkSession, paths: jobs.LayerPaths, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """``layer``, ``row_count`` and exact ``revenue`` (null for Bronze, or with nothing to add) of the three layers."""
    count = F.count(F.lit(1)).alias("row_count")

    def size(layer: str, rows: DataFrame, money: str) -> DataFrame:
        revenue = cents_to_double(F.sum(money_to_cents(F.col(money))))
        return rows.agg(F.lit(layer).alias("layer"), count, revenue.alias("revenue"))

    bronze = read_layer(spark, paths.bronze)
    return (
        bronze.agg(F.lit("bronze").alias("layer"), count, F.lit(None).cast("double").alias("revenue"))
        .unionByName(size("silver", jobs.read_silver(spark, paths.silver, rules), "net_revenue"))
        .unionByName(size("gold", jobs.read_gold(spark, paths.gold), "total_revenue"))
    )


def erase_customers(
    spark: SparkSession,
    customers: DataFrame,
    paths: jobs.LayerPaths,
    rules: OrderRules = DEFAULT_RULES,
    bronze_partitions: Sequence[str] = (),
) -> DataFrame:
    """Erase ``customers`` (column ``customer_id``; nulls name nobody) from Bronze, Silver and Gold.

    Returns ``layer``, ``rows_before``, ``rows_after`` and ``revenue_after``
    per layer.  Layers that hold nothing to erase stay as they are.  Name
    the columns that Bronze is partitioned by in ``bronze_partitions``.
    """
    marker = Marker(spark, f"{paths.bronze}_erasure")
    pending = marker.read()
    if pending:
        steps = json.loads(pending)
        _put_in_place(spark, steps, paths, rules, steps["bronze_partitions"])
        marker.write("")
        log.warning("finished a stopped erasure; its work folder %s can be removed", steps["folder"])

    before = [tuple(row) for row in layer_sizes(spark, paths, rules).select("layer", "row_count").collect()]
    customers = customers.select(CUSTOMER).where(F.col(CUSTOMER).isNotNull()).distinct()
    folder = run_folder(spark, "erasure")
    try:
        write_layer(customers, f"{folder}/customers")
        customers = read_layer(spark, f"{folder}/customers")
        silver = jobs.read_silver(spark, paths.silver, rules)
        write_layer(silver.join(customers, CUSTOMER, "left_semi").select(rules.key), f"{folder}/orders")
        orders = read_layer(spark, f"{folder}/orders")

        def remaining(rows: DataFrame) -> DataFrame:
            kept = rows.join(customers, CUSTOMER, "left_anti").join(orders, rules.key, "left_anti")
            return kept.select(rows.columns)

        steps = {
            "folder": folder,
            "bronze": f"{folder}/bronze",
            "silver": f"{folder}/silver",
            "bronze_partitions": list(bronze_partitions),
            "parts": [],
        }
        left = write_layer(remaining(read_layer(spark, paths.bronze)), steps["bronze"])
        parts = _parts_holding(spark, f"{paths.silver}_drops", customers)
        if left < dict(before)["bronze"] or parts or not orders.isEmpty():
            write_layer(remaining(silver), steps["silver"])
            for number, part in enumerate(parts):
                staged = f"{folder}/parts/{number}"
                write_layer(remaining(read_layer(spark, part)), staged)
                steps["parts"].append((part, staged))
            marker.write(json.dumps(steps))
            _put_in_place(spark, steps, paths, rules, bronze_partitions)
            marker.write("")
    finally:
        # After a stop between the two markers, the staged rows may be all there is.
        if not marker.read():
            _remove(spark, folder)

    was = spark.createDataFrame(before, "layer string, rows_before long")
    return was.join(layer_sizes(spark, paths, rules), "layer").select(
        "layer", "rows_before", F.col("row_count").alias("rows_after"), F.col("revenue").alias("revenue_after")
    )
