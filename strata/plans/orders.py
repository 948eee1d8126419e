"""The orders preset: schemas, business rules and the Silver and Gold steps.

Silver cleaning, in this order (the order matters):

1. drop rows missing ``order_id``, ``customer_id`` or ``product``;
2. keep rows whose *raw* status is exactly one of the allowed values
   (so ``completed`` and `` Completed`` are dropped);
3. upper-case and strip ``product``, ``country`` and ``status``
   (``category`` is left as delivered);
4. parse ``order_date`` strictly as ``yyyy-MM-dd``, NULL otherwise;
5. keep one row per ``order_id``: the latest ``ingested_at`` when the
   input has it, ties (or every row, without it) broken by the other
   columns in table order, ascending, NULLs last.

Pricing adds exact decimal ``total_revenue``, ``discount`` (a rate on one
category) and rounded ``net_revenue``.  Gold sums completed orders per
country, product and category.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.cleaning import (
    dedupe_by_key,
    drop_missing_required,
    filter_allowed_values,
    filter_equals,
    parse_dates,
    standardize_text,
    survivor_ordering,
)
from strata.operators.pricing import add_revenue, money_as_double
from strata.operators.quality import QualityCheckError, Rule, quality_report
from strata.operators.summary import revenue_summary
from strata.workspace import shared_folder

# The nine columns of a delivered order, in file order.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product",
    "category",
    "quantity",
    "unit_price",
    "order_date",
    "country",
    "status",
)

RAW_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
    ]
)
GOLD_COLUMNS = tuple(f.name for f in GOLD_SCHEMA.fields)


@dataclass(frozen=True)
class OrderRules:
    """Business rules of the orders preset."""

    # Raw status values the cleaning step accepts, compared exactly.
    valid_statuses: tuple[str, ...] = ("Completed", "Pending", "Cancelled")
    # The same statuses after standardisation.
    standard_statuses: tuple[str, ...] = ("COMPLETED", "PENDING", "CANCELLED")
    completed_status: str = "COMPLETED"
    discount_rate: Decimal = Decimal("0.10")
    discount_category: str = "Electronics"
    required_columns: tuple[str, ...] = ("order_id", "customer_id", "product")
    text_columns: tuple[str, ...] = ("product", "country", "status")
    key: str = "order_id"
    date_column: str = "order_date"
    recency_column: str = "ingested_at"
    min_rows: int = 100
    # Compare statuses with the allow-list only after they are standardised, so that "completed" passes.
    standardize_status_first: bool = False


DEFAULT_RULES = OrderRules()


def filter_orders(df: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Steps 1-4 of cleaning: row filters, standardisation and date parsing."""
    df = drop_missing_required(df, rules.required_columns)
    if rules.standardize_status_first:
        df = filter_allowed_values(standardize_text(df, ["status"]), "status", rules.standard_statuses)
    else:
        df = filter_allowed_values(df, "status", rules.valid_statuses)
    df = standardize_text(df, [c for c in rules.text_columns if c in df.columns])
    return parse_dates(df, rules.date_column)


def order_survivor_ordering(df: DataFrame, rules: OrderRules = DEFAULT_RULES):
    """The survivor ordering for ``df``'s columns (see module docstring)."""
    recency = rules.recency_column if rules.recency_column in df.columns else None
    return survivor_ordering(df.columns, rules.key, recency)


def clean_orders(df: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Raw orders to one standardised row per order (lazy; one shuffle)."""
    filtered = filter_orders(df, rules)
    return dedupe_by_key(filtered, rules.key, order_survivor_ordering(filtered, rules))


def price_orders(df: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Add the three exact decimal revenue columns (no shuffle)."""
    return add_revenue(df, rules.discount_rate, rules.discount_category)


def silver_orders(df: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned and priced orders with money published as doubles."""
    return money_as_double(price_orders(clean_orders(df, rules), rules))


def completed_orders(df: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Rows of Silver whose standardised status is the completed status."""
    return filter_equals(df, "status", rules.completed_status)


def gold_summary(silver: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Completed-order revenue per country, product and category (no guard)."""
    return revenue_summary(completed_orders(silver, rules))


def completed_guard_rule(rules: OrderRules = DEFAULT_RULES, position: int = 1) -> Rule:
    """At least one row must be completed before Gold is built."""
    return Rule(position, "any_match", "status", accepted_values=(rules.completed_status,), rule_set="gold_guard")


def guarded_gold_summary(silver: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Gold summary that fails when no row is completed.

    Gold has a group for every completed row, so "no completed row" is
    exactly "Gold is empty".  Gold is computed once and checkpointed to the
    session's checkpoint folder (it is small next to its input); the guard
    then looks at the stored Gold instead of recomputing Silver."""
    shared_folder(silver.sparkSession)  # the checkpoint goes to the shared folder
    gold = gold_summary(silver, rules).checkpoint(eager=True)
    if gold.isEmpty():
        raise QualityCheckError("gold", "any_match", "status", 0)
    return gold


def silver_full_rules(rules: OrderRules = DEFAULT_RULES) -> list[Rule]:
    """The full Silver suite checked before Silver is written."""
    s = "silver_full"
    return [
        Rule(1, "min_rows", threshold=rules.min_rows, rule_set=s),
        Rule(2, "not_null", "order_id", rule_set=s),
        Rule(3, "not_null", "customer_id", rule_set=s),
        Rule(4, "not_null", "product", rule_set=s),
        Rule(5, "not_null", "status", rule_set=s),
        Rule(6, "unique_key", "order_id", rule_set=s),
        Rule(7, "accepted_values", "status", accepted_values=rules.standard_statuses, rule_set=s),
        Rule(8, "non_negative", "net_revenue", rule_set=s),
    ]


def silver_stored_rules(rules: OrderRules = DEFAULT_RULES) -> list[Rule]:
    """The reduced suite the staged run checks on stored Silver."""
    s = "silver_stored"
    return [
        Rule(1, "min_rows", threshold=rules.min_rows, rule_set=s),
        Rule(2, "not_null", "order_id", rule_set=s),
        Rule(3, "not_null", "product", rule_set=s),
        Rule(4, "not_null", "status", rule_set=s),
        Rule(5, "non_negative", "net_revenue", rule_set=s),
    ]


def raw_rules(rules: OrderRules = DEFAULT_RULES) -> list[Rule]:
    """Checks applied to raw records, so real failures show before cleaning."""
    s = "raw"
    return [
        Rule(1, "min_rows", threshold=rules.min_rows, rule_set=s),
        Rule(2, "not_null", "order_id", rule_set=s),
        Rule(3, "not_null", "customer_id", rule_set=s),
        Rule(4, "not_null", "product", rule_set=s),
        Rule(5, "not_null", "status", rule_set=s),
        Rule(6, "unique_key", "order_id", rule_set=s),
        Rule(7, "accepted_values", "status", accepted_values=rules.valid_statuses, rule_set=s),
        Rule(8, "non_negative", "quantity", rule_set=s),
    ]


def check_report(df: DataFrame, rules) -> DataFrame:
    """Report columns position, check_name, column_name, observed, threshold, passed."""
    return quality_report(df, rules).select(
        "position", "check_name", "column_name", "observed", "threshold", "passed"
    )


def orders_cleaning_audit(raw: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """rows_before, rows_after, rows_dropped of the cleaning step in one pass.

    rows_after is the number of distinct keys among rows that pass the
    filters, which is exactly the de-duplicated row count."""
    keep = F.lit(True)
    for c in rules.required_columns:
        keep = keep & F.col(c).isNotNull()
    keep = keep & F.col("status").isin(list(rules.valid_statuses))
    agg = raw.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(F.when(keep, F.col(rules.key))).alias("rows_after"),
    )
    return agg.select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped")
    )
