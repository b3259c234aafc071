"""Typing rules for raw order-line text.

All rules are built from Spark SQL built-ins so they stay inside whole-stage
code generation, never raise under ANSI mode and give the same answer on every
executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A day-first date: day and month of one or two digits, a four-digit year,
# nothing else (no spaces, no other separators, no line break at the end).
DAY_FIRST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Surrounding white space, as Java regex \s sees it.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(c: str | Column) -> Column:
    """Text to date when it is exactly D/M/YYYY and a real calendar date, else null.

    The pattern check rejects padded, ISO and empty text. Day, month and year
    are then checked against the calendar (month lengths, leap years) before
    ``make_date`` builds the date, so impossible dates such as 31/2/2017 give
    null without a date parser: the rule does not depend on parser settings
    and stays plain arithmetic inside generated code.
    """
    c = _col(c)
    day = F.substring_index(c, "/", 1).try_cast("int")
    month = F.substring_index(F.substring_index(c, "/", 2), "/", -1).try_cast("int")
    year = F.substring_index(c, "/", -1).try_cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = (F.when(month == 2, F.when(leap, 29).otherwise(28))
                  .when(month.isin(4, 6, 9, 11), 30)
                  .otherwise(31))
    real = ((year >= 1) & (month >= 1) & (month <= 12) & (day >= 1) & (day <= month_days))
    return F.when(c.rlike(DAY_FIRST_DATE_PATTERN) & real, F.make_date(year, month, day))


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def plain_price(c: str | Column) -> Column:
    """Price text to double when it is a plain decimal number after trimming.

    Nothing is cleaned up: currency signs, thousands separators and
    placeholders such as 'n/a' give null.
    """
    s = strip_white_space(c)
    return F.when(s.rlike(PLAIN_NUMBER_PATTERN), s.try_cast("double"))


def profit_decimal(c: str | Column) -> Column:
    """Profit as DECIMAL(18,6); NaN, infinities and oversized values give null."""
    return _col(c).try_cast(DecimalType(18, 6))
