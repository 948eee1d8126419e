"""Exact money arithmetic.

Row-level prices are exact decimals.  Sums run over whole cents held in
64-bit integers: exact, associative (the result does not depend on row
order or partitioning) and kept in Spark's primitive code paths, which
matters when billions of rows are aggregated.  Conversion to double
happens once per output value and yields the nearest double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_price(c: Column, precision: int = 18, scale: int = 4) -> Column:
    """A floating price as a decimal rounded half-up to ``scale`` places.

    NaN counts as missing.  A value outside the decimal's range raises,
    rather than silently turning into NULL; widen ``precision`` if needed.
    """
    return F.when(~F.isnan(c), c.cast(f"decimal({precision},{scale})"))


def money_to_cents(c: Column) -> Column:
    """A money value with at most two decimals as whole cents (bigint).

    Decimals are scaled exactly; doubles are read through their shortest
    decimal representation, which is exact for values already rounded to
    cents."""
    return (c.cast("decimal(20,2)") * F.lit(100)).cast("bigint")


def cents_to_decimal(c: Column) -> Column:
    """Whole cents back to a two-place decimal, exactly."""
    return (c.cast("decimal(20,0)") / F.lit(100)).cast("decimal(21,2)")


def cents_to_double(c: Column) -> Column:
    """Whole cents as the nearest double of the money value."""
    return cents_to_decimal(c).cast("double")


def rounded_average_cents(total_cents: Column, count: Column) -> Column:
    """``total / count`` in cents, rounded half away from zero.

    Integer arithmetic only, so the single rounding step is exact (a
    decimal division would first round to six places and could round
    twice).  NULL when the total is NULL or the count is zero."""
    n = count.cast("bigint")
    a = F.abs(total_cents) * 2 + n
    b = n * 2
    # a - a % b is an exact multiple of b, so the decimal quotient is exact.
    q = ((a - a % b).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("bigint")
    return F.when(n > 0, F.when(total_cents < 0, -q).otherwise(q))
