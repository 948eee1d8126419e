"""Column expressions against brute-force Python versions."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import (
    cents_to_double,
    money_to_cents,
    rounded_average_cents,
    standardize,
    strict_date,
)
from strata.operators.cleaning import drop_missing_required


def _strict_date_py(s):
    if s is None or len(s) != 10 or s[4] != "-" or s[7] != "-":
        return None
    if not (s[:4] + s[5:7] + s[8:]).isdigit():
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


def test_strict_date(spark):
    texts = ["2024-01-05", "2024-1-5", "01/05/2024", "2024-01-05 10:00", " 2024-01-05", "2024-02-30",
             "2024-02-29", "2023-02-29", "not-a-date", "", None, "2024-13-45", "20240-01-05"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(strict_date(F.col("s")).alias("d")).collect()]
    assert got == [_strict_date_py(t) for t in texts]


def test_standardize(spark):
    # Made-up product and country texts with padding, tabs and non-ASCII letters.
    texts = ["  pen ", "Straße", "crème\t", " x ", "", None, "Türkiye"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.s for r in df.select(standardize(F.col("s")).alias("s")).collect()]
    assert got == ["PEN", "STRASSE", "CRÈME\t", " X", "", None, "TÜRKIYE"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_rounded_average_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "c long, n long")
    got = [r.a for r in df.select(rounded_average_cents(F.col("c"), F.col("n")).alias("a")).collect()]
    want = [int((Decimal(c) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for c, n in pairs]
    assert got == want


def test_cents_round_trip(spark):
    vals = ["0.00", "1798.20", "-2.00", "0.01", "123456789012.34", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select(F.col("v").cast("decimal(18,2)").alias("v"))
    rows = df.select(money_to_cents(F.col("v")).alias("c"), cents_to_double(money_to_cents(F.col("v"))).alias("d")).collect()
    assert [r.c for r in rows] == [0, 179820, -200, 1, 12345678901234, None]
    assert [r.d for r in rows] == [0.0, 1798.2, -2.0, 0.01, 123456789012.34, None]


def test_required_columns_drop_nan_in_floating_columns(spark):
    rows = [(1.0, "a"), (float("nan"), "b"), (None, "c"), (0.0, None), (2.0, "")]
    kept = drop_missing_required(spark.createDataFrame(rows, "x double, s string"), ["x", "s"])
    assert [tuple(r) for r in kept.collect()] == [(1.0, "a"), (2.0, "")]
