"""Strict date parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(c: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date.

    Only text of exactly that shape naming a real calendar day parses;
    anything else (``2024-1-5``, ``01/05/2024``, a trailing time, padding,
    ``2024-02-30``) gives NULL instead of raising, so the row is kept.
    """
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
