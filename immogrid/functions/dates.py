"""Day-first sale dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exactly two-digit day, two-digit month, four-digit year.
_DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_day_first_date(text: Column, fmt: str = "dd/MM/yyyy") -> Column:
    """``dd/MM/yyyy`` text to a date; NULL for any other shape or a day that does not exist."""
    return F.when(text.rlike(_DAY_FIRST), F.try_to_date(text, fmt))
