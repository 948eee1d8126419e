"""Single-operator queries: each applies one step of the orders flow to the
whole input, so every operator can be run, inspected and tested alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.cleaning import (
    dedupe_by_key,
    drop_missing_required,
    filter_allowed_values,
    parse_dates,
    standardize_text,
    survivor_ordering,
)
from strata.operators.pricing import money_as_double
from strata.operators.quality import Rule
from strata.operators.summary import revenue_summary
from strata.plans import jobs
from strata.plans import orders as preset
from strata.plans.layer_queries import land_csv_drops
from strata.sources.tables import read_table
from strata.workspace import run_folder

RULES = preset.DEFAULT_RULES


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_records")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preset.clean_orders(_records(spark, tables_dir))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV drop files read with the declared nine-column schema."""
    return jobs.read_csv_orders(spark, land_csv_drops(spark, tables_dir, run_folder(spark, "csv-scan")))


def required_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with order_id, customer_id and product all present."""
    return drop_missing_required(_records(spark, tables_dir), RULES.required_columns)


def allowed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose raw status is exactly an allowed value."""
    return filter_allowed_values(_records(spark, tables_dir), "status", RULES.valid_statuses)


def completed_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced orders whose standardised status is COMPLETED."""
    return preset.completed_orders(preset.silver_orders(_records(spark, tables_dir)))


def standardized_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record with product, country and status standardised."""
    return standardize_text(_records(spark, tables_dir), RULES.text_columns)


def parsed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record with order_date parsed strictly (NULL when invalid)."""
    return parse_dates(_records(spark, tables_dir), RULES.date_column)


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return money_as_double(preset.price_orders(_cleaned(spark, tables_dir)))


def gross_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross revenue (quantity x price) per cleaned order."""
    return _priced(spark, tables_dir).select("order_id", "quantity", "unit_price", "total_revenue")


def category_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category discount per cleaned order."""
    return _priced(spark, tables_dir).select("order_id", "category", "total_revenue", "discount")


def net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded net revenue per cleaned order."""
    return _priced(spark, tables_dir).select("order_id", "total_revenue", "discount", "net_revenue")


def latest_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw record per order_id (NULL is one key), latest ingested_at first,
    ties by the other columns ascending, no other cleaning."""
    raw = _records(spark, tables_dir)
    return dedupe_by_key(raw, RULES.key, survivor_ordering(raw.columns, RULES.key, RULES.recency_column))


def sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed net revenue, units and order count per country, product, category."""
    done = preset.completed_orders(preset.price_orders(_cleaned(spark, tables_dir)))
    return revenue_summary(done).drop("avg_order_value")


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average completed order value per country, product and category."""
    done = preset.completed_orders(preset.price_orders(_cleaned(spark, tables_dir)))
    return revenue_summary(done).select("country", "product", "category", "avg_order_value")


def _check(spark: SparkSession, tables_dir: str, rules: list[Rule]) -> DataFrame:
    return preset.check_report(_records(spark, tables_dir), rules)


def min_rows_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records hold at least 100 rows."""
    return _check(spark, tables_dir, [Rule(1, "min_rows", threshold=RULES.min_rows)])


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the key columns of the raw records."""
    cols = ("order_id", "customer_id", "product", "status")
    return _check(spark, tables_dir, [Rule(i + 1, "not_null", c) for i, c in enumerate(cols)])


def unique_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows over distinct order_id values (NULL is one value)."""
    return _check(spark, tables_dir, [Rule(1, "unique_key", "order_id")])


def accepted_values_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL raw statuses outside the allow-list."""
    return _check(spark, tables_dir, [Rule(1, "accepted_values", "status", accepted_values=RULES.valid_statuses)])


def non_negative_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quantities and prices below zero."""
    return _check(spark, tables_dir, [Rule(1, "non_negative", "quantity"), Rule(2, "non_negative", "unit_price")])


def any_match_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At least one raw record has status exactly 'Completed'."""
    return _check(spark, tables_dir, [Rule(1, "any_match", "status", accepted_values=("Completed",))])

