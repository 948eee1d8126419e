"""The cleaning and pricing behaviour on the six sample orders."""

from decimal import Decimal

import pytest

from strata.plans import orders as preset
from tests.fixtures import EDGE_GOLD, SAMPLE_ROWS, SAMPLE_SCHEMA, edge_rows
from strata.plans.orders import RAW_ORDER_SCHEMA


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame(SAMPLE_ROWS, SAMPLE_SCHEMA)


def test_sample_silver(sample):
    priced = preset.price_orders(preset.clean_orders(sample))
    columns = ["order_id", "product", "country", "status", "total_revenue", "discount", "net_revenue"]
    assert {tuple(r) for r in priced.select(*columns).collect()} == {
        (1001, "LAPTOP", "INDIA", "COMPLETED", Decimal("1998"), Decimal("199.8"), Decimal("1798.2")),
        (1002, "PHONE", "USA", "CANCELLED", Decimal("499"), Decimal("49.9"), Decimal("449.1")),
        (1003, "KEYBOARD", "UK", "PENDING", Decimal("147"), Decimal("0"), Decimal("147")),
        (1005, "MONITOR", "CANADA", "COMPLETED", Decimal("398"), Decimal("0"), Decimal("398")),
    }
    assert priced.count() == 4


def test_sample_gold(sample):
    gold = preset.guarded_gold_summary(preset.price_orders(preset.clean_orders(sample)))
    got = {(r.country, r.product, r.category): tuple(r[3:]) for r in gold.collect()}
    assert got == {
        ("INDIA", "LAPTOP", "Electronics"): (1798.2, 2, 1, 1798.2),
        ("CANADA", "MONITOR", "Accessories"): (398.0, 2, 1, 398.0),
    }


def test_edge_rows_silver_and_gold(spark):
    raw = spark.createDataFrame(edge_rows(), RAW_ORDER_SCHEMA)
    silver = preset.price_orders(preset.clean_orders(raw))
    rows = {r.order_id: r for r in silver.collect()}
    assert sorted(rows) == [6, 7, 8, 9, 10, 11, 12, 13, 14]
    assert (rows[6].product, rows[6].country, rows[6].net_revenue) == ("PEN", "PERU", Decimal("1.00"))
    assert rows[7].order_date is None and rows[7].net_revenue == Decimal("1.01")
    assert rows[8].total_revenue is None and rows[8].discount == 0 and rows[8].net_revenue is None
    assert rows[9].discount == Decimal("1.005") and rows[9].net_revenue == Decimal("9.05")
    assert rows[10].discount == 0 and rows[10].net_revenue == Decimal("10.05")
    assert rows[11].status == "PENDING" and rows[11].customer_id == 2
    assert rows[12].customer_id == 3 and rows[12].status == "CANCELLED"
    assert rows[13].net_revenue == Decimal("-2.00")
    assert rows[14].discount == 0 and rows[14].net_revenue == Decimal("0.00")
    gold = preset.gold_summary(silver).collect()
    assert {(r.country, r.product, r.category): tuple(r[3:]) for r in gold} == EDGE_GOLD


def test_latest_ingested_row_survives(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, 6, 0)
    rows = [
        (1, 5, "a", "Home", 1, 1.0, "2024-01-01", "X", "Pending", dt.date(2024, 1, 1), t0),
        (1, 4, "a", "Home", 1, 1.0, "2024-01-01", "X", "Completed", dt.date(2024, 1, 2), t0 + dt.timedelta(days=1)),
        (1, 3, "a", "Home", 1, 1.0, "2024-01-01", "X", "Cancelled", dt.date(2024, 1, 2), t0 + dt.timedelta(days=1)),
    ]
    from pyspark.sql import types as T

    schema = T.StructType(
        RAW_ORDER_SCHEMA.fields
        + [T.StructField("batch_date", T.DateType()), T.StructField("ingested_at", T.TimestampType())]
    )
    r = preset.clean_orders(spark.createDataFrame(rows, schema)).collect()
    assert len(r) == 1 and r[0].customer_id == 3 and r[0].status == "CANCELLED"


def test_guard_fails_without_completed(spark):
    from strata.operators.quality import QualityCheckError

    raw = spark.createDataFrame([r for r in edge_rows() if r[8] != "Completed"], RAW_ORDER_SCHEMA)
    with pytest.raises(QualityCheckError):
        preset.guarded_gold_summary(preset.price_orders(preset.clean_orders(raw)))
