"""Dashboard tables on small made-up orders with results worked out by hand, and their laws on the given tables."""

import os
import uuid

from pyspark.sql import functions as F

from strata.operators.summary import revenue_totals
from strata.plans import catalog, layer_queries, marts
from strata.plans import orders as preset
from tests.test_comparisons import records, rows_of


def silver(spark, *rows):
    return preset.silver_orders(records(spark, *rows))


def test_members_keep_their_keys_from_load_to_load(spark, tmp_folder):
    first = silver(spark, (1, "2024-01-06", {}), (2, "2024-01-06", {"country": None, "category": None}))
    marts.load_warehouse(first, tmp_folder)
    before = {r.order_id: (r.product_key, r.country_key) for r in marts.read_warehouse(spark, tmp_folder).collect()}
    more = silver(
        spark, (1, "2024-01-06", {}), (2, "2024-01-06", {"country": None, "category": None}),
        (3, "2024-01-07", {"country": "", "category": ""}), (4, "2024-01-07", {"product": "pen"}),
    )
    for _ in range(2):
        marts.load_warehouse(more, tmp_folder)
        after = {r.order_id: (r.product_key, r.country_key) for r in marts.read_warehouse(spark, tmp_folder).collect()}
        assert {i: after[i] for i in before} == before
        assert after[4] == after[1] and len(set(after.values())) == 3
        assert spark.read.parquet(f"{tmp_folder}/dim_product").count() == 3
        assert rows_of(marts.read_warehouse(spark, tmp_folder).select(more.columns)) == rows_of(more)


def test_warehouse_load_computes_silver_once(spark, tmp_folder):
    # Products that are new in every computation would not be found among the members of another one.
    new_name = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    orders = silver(spark, *[(i, "2024-01-06", {}) for i in range(20)]).withColumn("product", new_name())
    assert marts.load_warehouse(orders, tmp_folder).count() == 20


def test_warehouse_holds_all_priced_orders(spark, data_dir):
    for tables in ("sf0.001", "odd"):
        loaded = layer_queries.warehouse_load(spark, os.path.join(data_dir, tables))
        columns = [c for c in loaded.columns if not c.endswith("_key")]
        priced = catalog.priced_orders(spark, os.path.join(data_dir, tables)).select(columns)
        assert rows_of(loaded.select(columns)) == rows_of(priced)


def test_spellings_give_way_to_the_most_frequent_one(spark, tmp_folder):
    rows = silver(
        spark,
        (1, "2024-01-06", {"category": "Home"}),
        (2, "2024-01-06", {"category": "Home", "product": "Big\tPen"}),
        (3, "2024-01-06", {"category": " HOME ", "product": "Big  Pen"}),
        (4, "2024-01-06", {"category": "home", "product": "Big Pen", "country": None}),
        (5, "2024-01-06", {"category": None}),
        (6, "2024-01-06", {"category": "Home", "status": "Pending"}),
    )
    gold = marts.conform_gold(revenue_totals(preset.completed_orders(rows)), tmp_folder)
    assert rows_of(gold) == sorted([
        ("PERU", "PEN", "Home", 10.0, 1, 1, 10.0, 1),
        ("PERU", "BIG\tPEN", "Home", 20.0, 2, 2, 10.0, 2),
        (None, "BIG\tPEN", "Home", 10.0, 1, 1, 10.0, 1),
        ("PERU", "PEN", None, 10.0, 1, 1, 10.0, 1),
    ], key=repr)


def test_conformed_gold_adds_up_to_gold(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    sums = [F.sum("order_count"), F.sum("units_sold"), F.round(F.sum("total_revenue"), 2)]
    gold = catalog.completed_revenue_summary(spark, tables)
    conformed = layer_queries.conformed_gold(spark, tables)
    assert conformed.agg(*sums, F.sum("merged_groups")).first()[:] == gold.agg(*sums, F.count(F.lit(1))).first()[:]
    keys = [marts.spelling_key(F.col(c)).alias(c) for c in ("country", "product", "category")]
    assert conformed.select(*keys).distinct().count() == conformed.count() < gold.count()


def test_products_bought_together_in_slices_of_any_size(spark, tmp_folder):
    baskets = {2: "abc", 3: "ab", 4: "c", 5: "b", 1: "abcd"}
    orders = [(c * 10 + i, "2024-01-06", {"customer_id": c, "product": p}) for c, ps in baskets.items() for i, p in enumerate(ps)]
    want = [("A", "B", 2, 2, 3, 2 * 4 / 6), ("A", "C", 1, 2, 2, 1.0), ("B", "C", 1, 3, 2, 4 / 6)]
    for size in (1, 1000):
        found = marts.bought_together(silver(spark, *orders), f"{tmp_folder}/{size}", basket_slice=size)
        assert rows_of(found) == want
