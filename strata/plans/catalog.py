"""Ready-made queries over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns a DataFrame.  They are thin compositions
of the operators and the orders preset, and double as worked examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import distinct_values
from strata.operators.ordering import add_positions
from strata.operators.quality import offending_values, quality_report, rule_table_quality, with_first_failure
from strata.operators.summary import revenue_ordering
from strata.functions import strict_date
from strata.operators import profiling
from strata.plans import orders as preset
from strata.plans import marts, reconciliation, reports, restatements
from strata.plans.jobs import LayerPaths
from strata.sources.layers import write_layer
from strata.sources.tables import read_table
from strata.workspace import run_folder

ORDER_RECORDS = "order_records"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_RECORDS)


def cleaned_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One standardised row per order from the raw order records."""
    return preset.clean_orders(_records(spark, tables_dir))


def priced_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders with gross revenue, category discount and net revenue."""
    return preset.silver_orders(_records(spark, tables_dir))


def completed_revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: completed-order revenue per country, product and category.

    Fails when no cleaned order is completed."""
    silver = preset.price_orders(preset.clean_orders(_records(spark, tables_dir)))
    return preset.guarded_gold_summary(silver)


def summary_ranked_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows numbered 1..n by net revenue, highest first."""
    gold = completed_revenue_summary(spark, tables_dir)
    return add_positions(gold, revenue_ordering(), "position")


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after cleaning, and how many were dropped."""
    return preset.orders_cleaning_audit(_records(spark, tables_dir))


def input_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of each orders input table."""
    parts = []
    for name in ("order_records", "order_csv_lines", "order_changes", "quality_rules"):
        df = read_table(spark, tables_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw status values with their row counts."""
    return distinct_values(_records(spark, tables_dir), "status")


def raw_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules evaluated on the raw records, all reported."""
    return preset.check_report(_records(spark, tables_dir), preset.raw_rules())


def status_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw status values outside the allow-list, with row counts."""
    return offending_values(_records(spark, tables_dir), "status", preset.DEFAULT_RULES.valid_statuses)


def silver_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full Silver suite on cleaned, priced orders, one row per rule."""
    silver = preset.price_orders(preset.clean_orders(_records(spark, tables_dir)))
    return preset.check_report(silver, preset.silver_full_rules())


def rule_table_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule of the rule table evaluated over priced orders."""
    rules = read_table(spark, tables_dir, "quality_rules")
    silver = preset.price_orders(preset.clean_orders(_records(spark, tables_dir)))
    report = with_first_failure(rule_table_quality(silver, rules))
    return report.select(
        "rule_id", "rule_set", "position", "check_name", "column_name", "observed", "passed", "first_failure"
    )


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preset.price_orders(preset.clean_orders(_records(spark, tables_dir)))


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed net revenue and order count per order month and country."""
    return reports.monthly_revenue_by_country(_priced(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-revenue products of each country."""
    return reports.top_products_per_country(preset.gold_summary(_priced(spark, tables_dir)))


def customer_revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders, revenue and first and last order date per customer."""
    return reports.customer_revenue_summary(_priced(spark, tables_dir))


def discount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross, discount and net sums per raw category and status."""
    return reports.discount_by_category(_priced(spark, tables_dir))


def country_status_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per country with one column per allowed status."""
    return reports.country_status_matrix(_priced(spark, tables_dir))


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed net revenue per country and category, per country and overall."""
    return reports.revenue_rollup(_priced(spark, tables_dir))


def hot_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids holding at least 1% of the raw records."""
    return profiling.hot_keys(_records(spark, tables_dir), "customer_id", 0.01)


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers of completed orders per country."""
    return reports.approx_distinct_customers(_priced(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of completed net revenue per country."""
    return reports.approx_order_value_quantiles(_priced(spark, tables_dir))


def approx_unique_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated unique-key surplus of order_id on the raw records."""
    return profiling.approx_key_surplus(_records(spark, tables_dir), "order_id")


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, NaN and blank counts per raw column."""
    return profiling.column_null_profile(_records(spark, tables_dir)).drop("ordinal")


def duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered more than once, and whether their copies conflict."""
    return profiling.repeated_keys(
        _records(spark, tables_dir), "order_id", list(preset.ORDER_COLUMNS), "status"
    )


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, distinct orders, re-sends and unparseable dates per drop day."""
    bad = F.col("order_date").isNotNull() & strict_date(F.col("order_date")).isNull()
    return profiling.batch_profile(_records(spark, tables_dir), "batch_date", "order_id", bad)


def arrival_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per whole-day lag between order date and drop day."""
    return reports.arrival_lag_histogram(_records(spark, tables_dir))


def rejected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records the cleaning step drops, with the reason, kept in a
    quarantine folder and read back."""
    paths = LayerPaths.under(run_folder(spark, "rejected-orders"))
    write_layer(reports.rejected_records(_records(spark, tables_dir)), paths.quarantine)
    return spark.read.parquet(paths.quarantine)


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes between consecutive deliveries of re-sent orders."""
    return reports.status_transitions(_records(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue by first-order-month cohort and order month."""
    return reports.customer_cohorts(_priced(spark, tables_dir))


def country_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of completed net revenue per country."""
    return reports.country_revenue_trend(monthly_revenue_by_country(spark, tables_dir))


def missed_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of discounted products whose category was missing or written differently."""
    return reports.missed_discounts(_priced(spark, tables_dir))


def revenue_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed revenue per order month as it stood at every month end."""
    return restatements.revenue_as_reported(_records(spark, tables_dir))


def late_row_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold groups that rows delivered more than 30 days after their order date change."""
    return restatements.late_row_impact(_records(spark, tables_dir))


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost, deleted, differing and equal orders of the extract and the change feed."""
    return reconciliation.reconcile_sources(
        _records(spark, tables_dir), read_table(spark, tables_dir, "order_changes")
    )


def stale_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records whose status the change feed contradicted at that moment."""
    return reconciliation.stale_deliveries(_records(spark, tables_dir), read_table(spark, tables_dir, "order_changes"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products bought by the same customers, and how much more often than by chance."""
    return marts.bought_together(_priced(spark, tables_dir), f"{run_folder(spark, 'bought-together')}/baskets")
