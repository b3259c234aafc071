"""Column expressions shared by every job: typing rules and money rounding."""

from ordermill.functions.parsing import (
    DAY_FIRST_DATE_PATTERN,
    PLAIN_NUMBER_PATTERN,
    day_first_date,
    plain_price,
    profit_decimal,
    strip_white_space,
)
from ordermill.functions.money import money, PROFIT_TYPE, SUM_TYPE

__all__ = [
    "DAY_FIRST_DATE_PATTERN",
    "PLAIN_NUMBER_PATTERN",
    "day_first_date",
    "plain_price",
    "profit_decimal",
    "strip_white_space",
    "money",
    "PROFIT_TYPE",
    "SUM_TYPE",
]
