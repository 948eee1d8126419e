"""Row-level revenue columns in exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import to_price

MONEY_COLUMNS = ("total_revenue", "discount", "net_revenue")


def add_revenue(
    df: DataFrame,
    discount_rate: Decimal | str | float = Decimal("0.10"),
    discount_category: str = "Electronics",
    quantity: str = "quantity",
    unit_price: str = "unit_price",
    category: str = "category",
    price_precision: int = 18,
    price_scale: int = 4,
) -> DataFrame:
    """Add ``total_revenue``, ``discount`` and ``net_revenue`` as decimals.

    * ``total_revenue`` = quantity x price, the price rounded to
      ``price_scale`` places (NaN counts as NULL); NULL if a factor is NULL.
    * ``discount`` = total x rate when ``category`` equals
      ``discount_category`` exactly, else 0 (also for a NULL category).
    * ``net_revenue`` = total - discount rounded half away from zero to 2
      places.

    A pure projection: no shuffle, row count unchanged.
    """
    rate = Decimal(str(discount_rate))
    price = to_price(F.col(unit_price), price_precision, price_scale)
    gross = F.col(quantity).cast("decimal(10,0)") * price
    discount = F.when(
        F.col(category) == F.lit(discount_category), F.col("total_revenue") * F.lit(rate)
    ).otherwise(F.lit(0))
    net = F.round(F.col("total_revenue") - F.col("discount"), 2).cast("decimal(18,2)")
    return (
        df.withColumn("total_revenue", gross)
        .withColumn("discount", discount)
        .withColumn("net_revenue", net)
    )


def money_as_double(df: DataFrame, columns=MONEY_COLUMNS) -> DataFrame:
    """Convert exact money columns to their nearest doubles for publishing."""
    return df.withColumns({c: F.col(c).cast("double") for c in columns if c in df.columns})
