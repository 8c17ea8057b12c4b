"""Typed loads into fixed storage widths: long text cut, numbers narrowed, no row rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_table(df: DataFrame, widths: dict[str, int] | None = None,
                  floats: tuple[str, ...] = (), renames: dict[str, str] | None = None) -> DataFrame:
    """Cut text columns to their width (code points), store ``floats`` as 32-bit floats.

    Other columns pass unchanged; nulls stay null and shorter text is neither
    trimmed nor padded. ``renames`` maps input to output column names.
    """
    widths, renames = widths or {}, renames or {}
    cols = []
    for c in df.columns:
        col = F.col(c)
        if c in widths:
            col = F.substring(col, 1, widths[c])
        if c in floats:
            col = col.cast("float")
        cols.append(col.alias(renames.get(c, c)))
    return df.select(*cols)
