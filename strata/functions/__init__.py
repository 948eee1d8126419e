"""Column expressions shared by the operators (all built-in Spark functions)."""

from strata.functions.text import standardize, is_blank
from strata.functions.dates import strict_date
from strata.functions.money import (
    to_price,
    money_to_cents,
    cents_to_double,
    cents_to_decimal,
    rounded_average_cents,
)

__all__ = [
    "standardize",
    "is_blank",
    "strict_date",
    "to_price",
    "money_to_cents",
    "cents_to_double",
    "cents_to_decimal",
    "rounded_average_cents",
]
