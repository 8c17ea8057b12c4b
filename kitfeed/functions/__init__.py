"""Column expressions shared by the operators (all Spark built-ins)."""

from kitfeed.functions.text import (
    CI_COLLATION,
    base_part_of,
    ci,
    contains_any,
    part_key,
    starts_with_ci,
)
from kitfeed.functions.numbers import LEADING_NUMBER_PATTERN, leading_number

__all__ = [
    "CI_COLLATION",
    "LEADING_NUMBER_PATTERN",
    "base_part_of",
    "ci",
    "contains_any",
    "leading_number",
    "part_key",
    "starts_with_ci",
]
