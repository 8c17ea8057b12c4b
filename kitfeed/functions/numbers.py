"""Numeric coercions applied to text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading decimal number after optional white space: sign, digits with an
# optional point and fraction (or a point and digits), optional exponent.
LEADING_NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def leading_number(c: Column | str) -> Column:
    """Text to double the way the feed converts cost: its leading number, else 0.

    '12abc' gives 12, '1,200' gives 1, '' and '$12' give 0, and null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    num = F.regexp_extract(c, LEADING_NUMBER_PATTERN, 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(num == "", F.lit(0.0))
        .otherwise(F.coalesce(num.try_cast("double"), F.lit(0.0)))
    )
