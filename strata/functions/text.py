"""Text standardisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def standardize(c: Column) -> Column:
    """Upper-case (full Unicode mapping, so ``ß`` becomes ``SS``) and strip
    leading and trailing U+0020 spaces.  Tabs and no-break spaces stay;
    NULL stays NULL."""
    return F.trim(F.upper(c))


def is_blank(c: Column) -> Column:
    """True when a string is empty or holds only U+0020 spaces."""
    return F.trim(c) == F.lit("")
