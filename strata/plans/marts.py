"""Tables for dashboards: a star schema, Gold with conformed spellings and products bought together."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.summary import SUMMARY_KEYS, TOTAL_COLUMNS, summary_from_totals
from strata.plans.jobs import GOLD_COUNTRY_COPY
from strata.plans.orders import DEFAULT_RULES, OrderRules, completed_orders
from strata.sources.layers import path_exists, read_layer, write_layer
from strata.workspace import run_folder

PRODUCT_MEMBER = ("product", "category")
COUNTRY_MEMBER = ("country",)
BASKET_SLICE = 1000


def _same(columns: Sequence[str], prefix: str) -> Column:
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in columns])


def load_dimension(rows: DataFrame, path: str, columns: Sequence[str], key: str) -> DataFrame:
    """Add the members among ``rows`` that the dimension at ``path`` lacks; returns the dimension.

    A member is a distinct combination of ``columns``; NULL is a value of its
    own.  Stored members keep their keys and their files are not touched.
    New ones get keys above all stored ones, unique but not without gaps.
    """
    spark = rows.sparkSession
    new, first = rows.select(*columns).distinct(), 1
    if path_exists(spark, f"{path}/_SUCCESS"):  # a first load that was cut short counts for nothing
        stored = read_layer(spark, path)
        first = (stored.agg(F.max(key)).first()[0] or 0) + 1
        known = stored.select(*[F.col(c).alias(f"known_{c}") for c in columns])
        new = new.join(known, _same(columns, "known_"), "left_anti")
    keyed = new.withColumn(key, F.monotonically_increasing_id() + F.lit(first))
    keyed.write.mode("append").parquet(path)
    return read_layer(spark, path)


def load_warehouse(silver: DataFrame, root: str) -> DataFrame:
    """Load Silver into a star schema under ``root``; returns the fact table.

    The facts hold keys instead of product, category and country and are
    replaced whole.  The dimensions only grow, so a key means the same
    member after every load, and a repeated load changes nothing.  Silver is
    computed once and stored, as both dimensions and the facts read it.
    """
    staged = run_folder(silver.sparkSession, "warehouse-silver")
    write_layer(silver, staged)
    facts = silver = read_layer(silver.sparkSession, staged, silver.schema)
    for name, columns in (("product", PRODUCT_MEMBER), ("country", COUNTRY_MEMBER)):
        members = load_dimension(silver, f"{root}/dim_{name}", columns, f"{name}_key")
        members = members.select(f"{name}_key", *[F.col(c).alias(f"member_{c}") for c in columns])
        facts = facts.join(members, _same(columns, "member_")).drop(*columns, *[f"member_{c}" for c in columns])
    write_layer(facts, f"{root}/fact_orders")
    return read_layer(silver.sparkSession, f"{root}/fact_orders")


def read_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The facts with the members their keys stand for."""
    facts = read_layer(spark, f"{root}/fact_orders")
    for name in ("product", "country"):
        facts = facts.join(read_layer(spark, f"{root}/dim_{name}"), f"{name}_key")
    return facts


def spelling_key(value: Column) -> Column:
    """What all spellings of a value have in common: upper case and single spaces between its words."""
    return F.trim(F.regexp_replace(F.upper(value), r"\p{IsWhite_Space}+", " "))


def spellings(totals: DataFrame, columns: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """The values to replace: ``column_name``, ``spelling`` and its ``replacement``.

    A value gives way to the spelling that most orders have in that column
    (the first in code-point order, if several do).
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns]))
    counts = totals.select(pairs.alias("pair"), "order_count").where("pair.spelling IS NOT NULL").groupBy("pair").agg(
        F.sum("order_count").alias("n")
    )
    counts = counts.select("pair.*", "n", spelling_key(F.col("pair.spelling")).alias("same"))
    best = counts.groupBy("column_name", "same").agg(F.min(F.struct((-F.col("n")).alias("rank"), "spelling")).alias("best"))
    replaced = counts.join(best, ["column_name", "same"]).where("spelling <> best.spelling")
    return replaced.select("column_name", "spelling", F.col("best.spelling").alias("replacement"))


def conform_gold(totals: DataFrame, path: str) -> DataFrame:
    """Gold with one spelling per country, product and category, from the additive totals of Gold.

    Writes the table of spellings to ``path``/spellings and the result,
    partitioned by country, to ``path``/gold.  ``merged_groups`` counts the
    Gold rows behind each row.  Only values with another spelling are
    looked up, and Gold is far smaller than the orders behind it.
    """
    spark = totals.sparkSession
    write_layer(spellings(totals), f"{path}/spellings")
    known = read_layer(spark, f"{path}/spellings")
    for column in SUMMARY_KEYS:
        own = known.where(F.col("column_name") == column).select(F.col("spelling").alias(column), "replacement")
        totals = totals.join(own, column, "left").withColumn(column, F.coalesce("replacement", column)).drop("replacement")
    merged = totals.groupBy(*SUMMARY_KEYS).agg(
        *[F.sum(c).alias(c) for c in TOTAL_COLUMNS], F.count(F.lit(1)).alias("merged_groups")
    )
    names = [*SUMMARY_KEYS, "merged_groups"]
    rows = summary_from_totals(merged, names).withColumn(GOLD_COUNTRY_COPY, F.col("country"))
    write_layer(rows.repartitionByRange("country", "product"), f"{path}/gold", ["country"])
    stored = read_layer(spark, f"{path}/gold", rows.schema)
    summary = [c for c in rows.columns if c not in (*names, GOLD_COUNTRY_COPY)]
    return stored.select(F.col(GOLD_COUNTRY_COPY).alias("country"), "product", "category", *summary, "merged_groups")


def bought_together(
    priced: DataFrame, path: str, shared_accounts: Sequence[int] = (1,), rules: OrderRules = DEFAULT_RULES,
    basket_slice: int = BASKET_SLICE,
) -> DataFrame:
    """Pairs of products that a customer bought both of, and their ``lift`` over chance.

    ``shared_accounts`` are left out, as many people order through them.
    Each customer's distinct products are written to ``path`` and paired
    there.  A long list is cut into slices of about ``basket_slice``
    products, each paired with the whole list by a task of its own.
    """
    orders = completed_orders(priced, rules).where(~F.col("customer_id").isin(list(shared_accounts)))
    write_layer(orders.select("customer_id", "product").distinct(), path)
    bought = read_layer(priced.sparkSession, path)
    customers = bought.select("customer_id").distinct().count()
    slices = F.ceil(F.count(F.lit(1)) / basket_slice).cast("int")
    sliced = bought.join(bought.groupBy("customer_id").agg(slices.alias("slices")), "customer_id")
    left = sliced.select("customer_id", F.pmod(F.xxhash64("product"), "slices").cast("int").alias("slice"), F.col("product").alias("product_a"))
    right = sliced.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("product").alias("product_b"))
    pairs = left.join(right, ["customer_id", "slice"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers_both"))
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("product").alias(f"product_{side}"), F.col("buyers").alias(f"customers_{side}")), f"product_{side}")
    expected = F.col("customers_a").cast("double") * F.col("customers_b")
    lift = F.col("customers_both") * F.lit(float(customers)) / expected
    return pairs.select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))
