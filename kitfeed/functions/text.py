"""Text expressions: case- and accent-insensitive comparison and part-number forms."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comparison that ignores case and accents but not spaces, as the catalogue,
# stock and listing names are matched.
CI_COLLATION = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """The value under the case- and accent-insensitive collation.

    Equality, grouping and joins on the result ignore case and accents.
    Collated keys plan as sort-based operators, so callers reduce rows to
    distinct exact spellings before comparing them this way.
    """
    return F.collate(_col(c), CI_COLLATION)


def part_key(c: Column | str) -> Column:
    """Common part number: the name with every '-' and ' ' removed."""
    return F.translate(_col(c), "- ", "")


def base_part_of(c: Column | str, sep: str = "_") -> Column:
    """Text before the first separator, or '' when there is none."""
    c = _col(c)
    return F.when(F.instr(c, sep) > 0, F.substring_index(c, sep, 1)).otherwise(F.lit(""))


def contains_any(c: Column | str, markers: Iterable[str]) -> Column:
    """True when the value contains any marker, ignoring case; an empty list matches nothing."""
    low = F.lower(_col(c))
    out = F.lit(False)
    for m in markers:
        out = out | low.contains(m.lower())
    return out


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    """True when the first len(prefix) characters equal prefix, ignoring case."""
    return F.upper(F.substring(_col(c), 1, len(prefix))) == prefix.upper()
