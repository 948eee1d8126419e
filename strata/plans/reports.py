"""Business reports over priced orders and profiles of the raw records."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import cents_to_double, money_to_cents, standardize, strict_date
from strata.operators.cleaning import non_survivors
from strata.operators.summary import top_n_per_group
from strata.plans.orders import DEFAULT_RULES, OrderRules, completed_orders


def _cents_total(net: str = "net_revenue"):
    return F.sum(money_to_cents(F.col(net)))


def monthly_revenue_by_country(priced: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Completed net revenue and order count per order month and country."""
    rows = completed_orders(priced, rules).where(F.col("order_date").isNotNull())
    agg = rows.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"), "country").agg(
        _cents_total().alias("__c"), F.count(F.lit(1)).alias("order_count")
    )
    return agg.select("order_month", "country", cents_to_double(F.col("__c")).alias("total_revenue"), "order_count")


def country_revenue_trend(monthly: DataFrame) -> DataFrame:
    """Change of each country's monthly revenue against the calendar month before.

    ``monthly`` is the report of :func:`monthly_revenue_by_country`.  A month
    without a row is not bridged: the month after it has no previous revenue.
    """
    month = F.to_date(F.concat("order_month", F.lit("-01")))
    history = Window.partitionBy("country").orderBy("order_month")
    follows = F.lag(month).over(history) == F.add_months(month, -1)
    trend = monthly.withColumn("previous_revenue", F.when(follows, F.lag("total_revenue").over(history)))
    change = money_to_cents(F.col("total_revenue")) - money_to_cents(F.col("previous_revenue"))
    return trend.select(
        "order_month",
        "country",
        "total_revenue",
        "previous_revenue",
        cents_to_double(change).alias("revenue_change"),
        F.try_divide(cents_to_double(change), "previous_revenue").alias("change_ratio"),
    )


def missed_discounts(priced: DataFrame, rules: OrderRules = DEFAULT_RULES, slices: int = 32) -> DataFrame:
    """Orders of a discounted product that got no discount because of how their category is written.

    A product belongs to the discounted category if more than half of its
    orders say so.  Only products on which orders disagree are joined back.
    Each of them is repeated for ``slices`` slices of the orders, so the
    orders of one popular product are dealt over as many tasks.
    """
    discounted = F.col("category") == F.lit(rules.discount_category)
    votes = priced.groupBy("product").agg(F.count(F.lit(1)).alias("all"), F.count(F.when(discounted, 1)).alias("for"))
    disputed = votes.where((2 * F.col("for") > F.col("all")) & (F.col("for") < F.col("all")))
    disputed = disputed.select("product", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    missed = priced.where(~F.coalesce(discounted, F.lit(False)) & F.col("total_revenue").isNotNull())
    missed = missed.withColumn("slice", F.pmod(F.xxhash64(rules.key), F.lit(slices)).cast("int"))
    discount = F.col("total_revenue") * F.lit(Decimal(str(rules.discount_rate)))
    return missed.join(disputed, ["product", "slice"]).select(
        rules.key,
        "product",
        "category",
        "status",
        F.col("net_revenue").cast("double").alias("net_revenue"),
        discount.cast("double").alias("missed_discount"),
        F.round(F.col("total_revenue") - discount, 2).cast("double").alias("corrected_net_revenue"),
    )


def top_products_per_country(gold: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue Gold rows per country (NULL is a country)."""
    ordering = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("product").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
    ]
    ranked = top_n_per_group(gold.where(F.col("total_revenue").isNotNull()), "country", ordering, n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def customer_revenue_summary(priced: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Completed orders, net revenue and first and last order date per customer.

    All aggregates combine map-side, so the guest account that dominates the
    data is reduced in every partition before the shuffle."""
    agg = completed_orders(priced, rules).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        _cents_total().alias("__c"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return agg.select(
        "customer_id",
        "order_count",
        cents_to_double(F.col("__c")).alias("total_revenue"),
        "first_order_date",
        "last_order_date",
    )


def discount_by_category(priced: DataFrame) -> DataFrame:
    """Exact gross, discount and net sums per raw category and status."""
    agg = priced.groupBy("category", "status").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("total_revenue").alias("gross_revenue"),
        F.sum("discount").alias("discount"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    return agg.select(
        "category",
        "status",
        "row_count",
        *[F.col(c).cast("double").alias(c) for c in ("gross_revenue", "discount", "net_revenue")],
    )


def country_status_matrix(priced: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Rows per country with one count column per standard status.

    Conditional counts in one aggregation: a pivot with the values known
    up front, without a job to discover them."""
    return priced.groupBy("country").agg(
        *[
            F.count(F.when(F.col("status") == s, 1)).alias(s.lower())
            for s in rules.standard_statuses
        ]
    )


def revenue_rollup(priced: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Completed net revenue per (country, category), per country and overall.

    The rows are first summed per (country, category); the rollup then runs
    over those partial sums, so the input is not tripled by the expansion."""
    base = completed_orders(priced, rules).groupBy("country", "category").agg(
        _cents_total().alias("__c"), F.count(F.lit(1)).alias("__n")
    )
    rolled = base.rollup("country", "category").agg(
        F.sum("__c").alias("__c"), F.sum("__n").alias("order_count"), F.grouping_id().alias("__g")
    )
    level = F.when(F.col("__g") == 0, "country_category").when(F.col("__g") == 1, "country").otherwise("total")
    return rolled.select(
        level.alias("level"),
        "country",
        "category",
        cents_to_double(F.col("__c")).alias("total_revenue"),
        F.col("order_count").cast("bigint"),
    )


def approx_distinct_customers(priced: DataFrame, rules: OrderRules = DEFAULT_RULES, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct customers of completed orders per country (HyperLogLog++)."""
    return completed_orders(priced, rules).groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("distinct_customers")
    )


def approx_order_value_quantiles(
    priced: DataFrame, rules: OrderRules = DEFAULT_RULES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate p50, p90 and p99 of completed net revenue per country.

    Each value is an actual net revenue whose rank is within n / accuracy
    of the exact rank; the sketches merge across partitions."""
    rows = completed_orders(priced, rules).where(F.col("net_revenue").isNotNull())
    q = rows.groupBy("country").agg(
        F.percentile_approx(F.col("net_revenue").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("__q")
    )
    return q.select("country", *[F.col("__q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def arrival_lag_histogram(records: DataFrame) -> DataFrame:
    """Rows per whole-day lag between the parsed order date and the drop day."""
    d = strict_date(F.col("order_date"))
    return (
        records.where(d.isNotNull())
        .groupBy(F.datediff(F.col("batch_date"), d).cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def rejected_records(records: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Every raw record the cleaning step drops, with its original values and
    a reason: missing_required, status_not_allowed or duplicate.

    The survivor is the cleaned row's choice; rows that tie after cleaning
    are ordered by their raw product, order_date, country and status text.

    Raw rows = cleaned rows + rejected rows."""
    missing = F.lit(False)
    for c in rules.required_columns:
        missing = missing | F.col(c).isNull()
    allowed = F.coalesce(F.col("status").isin(list(rules.valid_statuses)), F.lit(False))
    reason = F.when(missing, "missing_required").when(~allowed, "status_not_allowed")
    tagged = records.withColumn("reason", reason)
    filtered_out = tagged.where(F.col("reason").isNotNull())
    candidates = tagged.where(F.col("reason").isNull()).drop("reason")
    standardized = {}
    for c in candidates.columns:
        if c == rules.key:
            continue
        if c in rules.text_columns:
            standardized[c] = standardize(F.col(c))
        elif c == rules.date_column:
            standardized[c] = strict_date(F.col(c))
        else:
            standardized[c] = F.col(c)
    # Rows equal after cleaning are told apart by their raw text, so the
    # quarantined copy is always the same one.
    for c in candidates.columns:
        if c in rules.text_columns or c == rules.date_column:
            standardized[f"__raw_{c}"] = F.col(c)
    recency = rules.recency_column if rules.recency_column in candidates.columns else None
    losers = non_survivors(candidates, standardized, rules.key, recency).withColumn(
        "reason", F.lit("duplicate")
    )
    return filtered_out.unionByName(losers)


def status_transitions(records: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """How re-sent orders change status between deliveries.

    For every order delivered more than once, its distinct deliveries are
    ordered by ``ingested_at`` (ties by the other columns) and each change
    of standardised status between consecutive deliveries is one
    transition.  One row per (from_status, to_status) with the number of
    transitions and of orders showing it; NULL status is a value of its own.

    Exact copies are collapsed first (map-side), so an order delivered
    millions of times as identical rows costs one row in the window.
    """
    key = rules.key
    deliveries = records.where(F.col(key).isNotNull()).dropDuplicates()
    deliveries = deliveries.withColumn("__status", standardize(F.col("status")))
    ordering = [F.col(rules.recency_column).asc()] + [
        F.col(c).asc_nulls_last() for c in records.columns if c not in (key, rules.recency_column)
    ]
    w = Window.partitionBy(key).orderBy(*ordering)
    steps = deliveries.select(
        key,
        F.lag("__status").over(w).alias("from_status"),
        F.col("__status").alias("to_status"),
        F.row_number().over(w).alias("__n"),
    )
    changed = steps.where((F.col("__n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(key).alias("orders")
    )


def customer_cohorts(priced: DataFrame, rules: OrderRules = DEFAULT_RULES) -> DataFrame:
    """Completed revenue by customer cohort (month of first completed order)
    and order month, with the number of active customers.

    Rows are first summed per (customer, month) with map-side combining, so
    the per-customer window that finds the cohort sees at most one row per
    month of history, however many orders a dominant account places."""
    rows = completed_orders(priced, rules).where(F.col("order_date").isNotNull())
    monthly = rows.groupBy("customer_id", F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.sum(money_to_cents(F.col("net_revenue"))).alias("__c"), F.count(F.lit(1)).alias("__n")
    )
    cohort = F.min("order_month").over(Window.partitionBy("customer_id"))
    tagged = monthly.withColumn("cohort_month", cohort)
    agg = tagged.groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("__n").alias("order_count"), F.sum("__c").alias("__c")
    )
    return agg.select(
        "cohort_month", "order_month", "customers", F.col("order_count").cast("bigint"),
        cents_to_double(F.col("__c")).alias("total_revenue"),
    )
