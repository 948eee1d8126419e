"""Catalog queries on the sf0.001 tables against their reference SQL (DuckDB)."""

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.plans import catalog, layer_queries, operator_queries as ops
from strata.plans import catalog_sql as sql
from strata.plans import comparison_sql
from strata.plans import orders as preset

PAIRS = {
    "cleaned": (catalog.cleaned_orders, sql.CLEANED_ORDERS_SQL),
    "priced": (catalog.priced_orders, sql.PRICED_ORDERS_SQL),
    "gold": (catalog.completed_revenue_summary, sql.GOLD_SUMMARY_SQL),
    "ranked": (catalog.summary_ranked_by_revenue, sql.SUMMARY_BY_REVENUE_SQL),
    "audit": (catalog.cleaning_audit, sql.CLEANING_AUDIT_SQL),
    "profile": (catalog.input_table_profile, sql.INPUT_TABLE_PROFILE_SQL),
    "statuses": (catalog.raw_status_values, sql.RAW_STATUS_VALUES_SQL),
    "raw_checks": (catalog.raw_check_report, sql.RAW_CHECK_REPORT_SQL),
    "offenders": (catalog.status_offenders, sql.STATUS_OFFENDERS_SQL),
    "silver_suite": (catalog.silver_quality_suite, sql.SILVER_QUALITY_SUITE_SQL),
    "rule_table": (catalog.rule_table_report, sql.RULE_TABLE_REPORT_SQL),
    "monthly": (catalog.monthly_revenue_by_country, sql.MONTHLY_REVENUE_BY_COUNTRY_SQL),
    "top5": (catalog.top_products_per_country, sql.TOP_PRODUCTS_PER_COUNTRY_SQL),
    "customers": (catalog.customer_revenue_summary, sql.CUSTOMER_REVENUE_SUMMARY_SQL),
    "discounts": (catalog.discount_by_category, sql.DISCOUNT_BY_CATEGORY_SQL),
    "matrix": (catalog.country_status_matrix, sql.COUNTRY_STATUS_MATRIX_SQL),
    "rollup": (catalog.revenue_rollup, sql.REVENUE_ROLLUP_SQL),
    "hot": (catalog.hot_customers, sql.HOT_CUSTOMERS_SQL),
    "nulls": (catalog.column_null_profile, sql.COLUMN_NULL_PROFILE_SQL),
    "duplicates": (catalog.duplicate_orders, sql.DUPLICATE_ORDERS_SQL),
    "batches": (catalog.batch_profile, sql.BATCH_PROFILE_SQL),
    "lags": (catalog.arrival_lag_histogram, sql.ARRIVAL_LAG_HISTOGRAM_SQL),
    "rejected": (catalog.rejected_orders, sql.REJECTED_ORDERS_SQL),
    "transitions": (catalog.status_transitions, sql.STATUS_TRANSITIONS_SQL),
    "cohorts": (catalog.customer_cohorts, sql.CUSTOMER_COHORTS_SQL),
    "bronze": (layer_queries.records_to_bronze, sql.RECORDS_TO_BRONZE_SQL),
    "silver_layer": (layer_queries.bronze_to_silver, sql.PRICED_ORDERS_SQL),
    "gold_layer": (layer_queries.gold_layer_read, sql.GOLD_LAYER_READ_SQL),
    "gold_pruned": (layer_queries.gold_pruned_read, sql.GOLD_PRUNED_READ_SQL),
    "stored_checks": (layer_queries.stored_silver_checks, sql.STORED_SILVER_CHECKS_SQL),
    "changes": (layer_queries.apply_order_changes, sql.APPLY_ORDER_CHANGES_SQL),
    "gold_changes": (layer_queries.gold_from_changes, sql.GOLD_FROM_CHANGES_SQL),
    "refresh": (layer_queries.gold_incremental_refresh, sql.GOLD_SUMMARY_SQL),
    "as_reported": (catalog.revenue_as_reported, comparison_sql.REVENUE_AS_REPORTED_SQL),
    "history": (layer_queries.order_history, comparison_sql.ORDER_HISTORY_SQL),
    "reconciliation": (catalog.source_reconciliation, comparison_sql.SOURCE_RECONCILIATION_SQL),
    "late_rows": (catalog.late_row_impact, comparison_sql.LATE_ROW_IMPACT_SQL),
    "status_replay": (layer_queries.status_rule_replay, comparison_sql.STATUS_RULE_REPLAY_SQL),
    "missed_discounts": (catalog.missed_discounts, comparison_sql.MISSED_DISCOUNTS_SQL),
    "trend": (catalog.country_revenue_trend, comparison_sql.COUNTRY_REVENUE_TREND_SQL),
    "stale": (catalog.stale_deliveries, comparison_sql.STALE_DELIVERIES_SQL),
    "together": (catalog.products_bought_together, comparison_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "op_required": (ops.required_present, sql.REQUIRED_PRESENT_SQL),
    "op_allowed": (ops.allowed_status, sql.ALLOWED_STATUS_SQL),
    "op_completed": (ops.completed_priced, sql.COMPLETED_PRICED_SQL),
    "op_standardized": (ops.standardized_records, sql.STANDARDIZED_RECORDS_SQL),
    "op_dates": (ops.parsed_dates, sql.PARSED_DATES_SQL),
    "op_gross": (ops.gross_revenue, sql.GROSS_REVENUE_SQL),
    "op_discount": (ops.category_discount, sql.CATEGORY_DISCOUNT_SQL),
    "op_net": (ops.net_revenue, sql.NET_REVENUE_SQL),
    "op_latest": (ops.latest_per_order, sql.LATEST_PER_ORDER_SQL),
    "op_sales": (ops.sales_summary, sql.SALES_SUMMARY_SQL),
    "op_avg": (ops.average_order_value, sql.AVERAGE_ORDER_VALUE_SQL),
    "op_min_rows": (ops.min_rows_check, sql.MIN_ROWS_CHECK_SQL),
    "op_not_null": (ops.not_null_check, sql.NOT_NULL_CHECK_SQL),
    "op_unique": (ops.unique_key_check, sql.UNIQUE_KEY_CHECK_SQL),
    "op_accepted": (ops.accepted_values_check, sql.ACCEPTED_VALUES_CHECK_SQL),
    "op_non_negative": (ops.non_negative_check, sql.NON_NEGATIVE_CHECK_SQL),
    "op_any_match": (ops.any_match_check, sql.ANY_MATCH_CHECK_SQL),
}


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables}/{f}')")
    return con


@pytest.fixture(scope="module")
def duck(tables):
    return _duck(tables)


def _norm(v):
    import datetime as dt

    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, tables, duck, name):
    query, text = PAIRS[name]
    got = Counter(tuple(_norm(v) for v in r) for r in query(spark, tables).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck.sql(text).fetchall())
    assert got == want


ODD_NAMES = ["cleaned", "priced", "gold", "rule_table", "duplicates", "batches", "rejected", "nulls",
             "changes", "gold_changes", "refresh", "transitions", "op_latest", "raw_checks",
             "as_reported", "history", "reconciliation", "late_rows", "status_replay", "missed_discounts", "trend",
             "stale", "together"]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_odd_rows_match_reference_sql(spark, data_dir, name):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    query, text = PAIRS[name]
    got = Counter(tuple(_norm(v) for v in r) for r in query(spark, odd).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in _duck(odd).sql(text).fetchall())
    assert got == want


def test_summary_positions_follow_revenue(spark, tables):
    rows = catalog.summary_ranked_by_revenue(spark, tables).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    totals = [r.total_revenue for r in rows if r.total_revenue is not None]
    assert totals == sorted(totals, reverse=True)


def test_approximate_queries_within_bounds(spark, tables):
    priced = preset.price_orders(preset.clean_orders(spark.read.parquet(f"{tables}/order_records.parquet")))
    done = preset.completed_orders(priced)
    exact = {r.country: r.n for r in done.groupBy("country").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.country: r.distinct_customers for r in catalog.approx_distinct_customers(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(est[c] - n) <= (0.1 * n if n >= 1000 else 10)

    values = {}
    for r in done.where(F.col("net_revenue").isNotNull()).select("country", F.col("net_revenue").cast("double")).collect():
        values.setdefault(r[0], []).append(r[1])
    for r in catalog.approx_order_value_quantiles(spark, tables).collect():
        vs = sorted(values[r.country])
        n = len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)

    raw = spark.read.parquet(f"{tables}/order_records.parquet")
    distinct = raw.select(F.struct("order_id")).distinct().count()
    r = catalog.approx_unique_key_check(spark, tables).first()
    assert r.row_count == raw.count()
    assert abs(r.distinct_estimate - distinct) <= 0.05 * distinct
    assert r.surplus_estimate == r.row_count - r.distinct_estimate and r.passed == (r.surplus_estimate <= 0)


def test_csv_queries_agree(spark, tables):
    bronze = layer_queries.csv_to_bronze(spark, tables)
    scanned = ops.csv_scan(spark, tables)
    assert sorted(map(repr, bronze.collect())) == sorted(map(repr, scanned.collect()))
    lines = spark.read.parquet(f"{tables}/order_csv_lines.parquet")
    data_lines = lines.where("line_no > 1 AND line <> ''").count()
    assert bronze.count() == data_lines
    files = layer_queries.csv_file_validation(spark, tables)
    malformed = layer_queries.csv_malformed_lines(spark, tables)
    assert files.agg(F.sum("malformed_lines")).first()[0] == malformed.count()
    assert files.agg(F.sum("data_lines")).first()[0] == data_lines
    assert files.count() == lines.select("file_name").distinct().count()


def test_rejected_plus_cleaned_is_raw(spark, tables):
    raw = spark.read.parquet(f"{tables}/order_records.parquet").count()
    assert catalog.rejected_orders(spark, tables).count() + catalog.cleaned_orders(spark, tables).count() == raw
