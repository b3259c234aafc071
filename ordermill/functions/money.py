"""Money arithmetic: exact decimal sums, rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Profit per line and the type its sums are carried in.
PROFIT_TYPE = DecimalType(18, 6)
SUM_TYPE = DecimalType(38, 6)


def money(c: str | Column) -> Column:
    """Round an exact decimal to two places, halves away from zero, as double.

    ``round`` on a decimal uses HALF_UP, so 1.005 gives 1.01 and -2.675 gives
    -2.68; rounding a double instead would depend on its binary expansion.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast("double")
