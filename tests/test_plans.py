"""Plan properties: operators are lazy, stay in the JVM and ignore partitioning."""

import pytest
from pyspark.sql import functions as F

from strata.operators.quality import quality_report
from strata.operators.summary import top_n_per_group
from strata.plans import orders as preset
from strata.plans import reports
from strata.plans.orders import RAW_ORDER_SCHEMA
from tests.fixtures import edge_rows
from tests.test_quality import plan_text


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(edge_rows() * 3, RAW_ORDER_SCHEMA)


def _build_all(raw):
    cleaned = preset.clean_orders(raw)
    priced = preset.price_orders(cleaned)
    return [
        cleaned,
        priced,
        preset.gold_summary(priced),
        quality_report(priced, preset.silver_full_rules()),
        preset.orders_cleaning_audit(raw),
        reports.revenue_rollup(priced),
        reports.customer_revenue_summary(priced),
        reports.status_transitions(raw.withColumn("ingested_at", F.current_timestamp())),
    ]


def test_operators_run_no_job(spark, raw):
    sc = spark.sparkContext
    group = "build-only"
    sc.setJobGroup(group, "building plans")
    try:
        _build_all(raw)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(group) == []


def test_no_python_in_plans(raw):
    for df in _build_all(raw):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_results_ignore_partitioning(raw):
    def rows(df):
        return sorted(map(repr, df.collect()))

    for a, b in zip(_build_all(raw)[:7], _build_all(raw.repartition(7))[:7]):
        assert rows(a) == rows(b)
    assert rows(reports.rejected_records(raw)) == rows(reports.rejected_records(raw.repartition(7)))


def test_dedupe_and_top_n_limit_before_the_shuffle(spark, raw):
    text = plan_text(preset.clean_orders(raw))
    assert "WindowGroupLimit" in text and "Partial" in text
    top = top_n_per_group(raw, "country", [F.col("quantity").desc()], 2)
    assert "WindowGroupLimit" in plan_text(top)


def test_summary_aggregates_partially(raw):
    text = plan_text(preset.gold_summary(preset.price_orders(preset.clean_orders(raw))))
    assert "partial_sum" in text and "partial_count" in text
