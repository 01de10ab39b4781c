"""Number text from the sale files.

Sale files print numbers with a decimal comma, and sometimes with thousands
separated by spaces or with a stray decimal point. The rule kept here: drop
every character that is neither a digit nor a comma, read the comma as the
decimal point and round half away from zero. Text that is then empty, has two
commas, or does not fit a 32-bit integer gives NULL.

The text is cast to a wide decimal (20 integer and 18 fractional digits), so
rounding happens in decimal arithmetic, never on a binary fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38,18)"


def parse_locale_int(text: Column) -> Column:
    """Decimal-comma text to a rounded ``int``; NULL when unreadable."""
    kept = F.regexp_replace(text, r"[^0-9,]", "")
    as_decimal = F.replace(kept, F.lit(","), F.lit(".")).try_cast(DECIMAL_TYPE)
    return F.round(as_decimal, 0).try_cast("int")


def ratio_half_even(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even; NULL when either side is NULL or the divisor is 0.

    Exact for integers below 2^31: the true quotient is either exactly a half
    (which a correctly rounded double division returns exactly) or at least
    2^-32 of its magnitude away from one, far above double precision, so the
    double quotient never lands on a tie it should not. Each input is
    referenced once, which keeps filters on the result small.
    """
    return F.bround(F.try_divide(num.cast("double"), den.cast("double")), 0).cast("bigint")
