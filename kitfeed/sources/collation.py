"""Tables whose text columns carry the comparison rule themselves.

A column of a collated type compares without regard to case or accents wherever it is
used: plain equality, grouping, joins and filters need no expression of their own. The
rule is part of the column's type, so it is stored with the table and read back with it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitfeed.functions.text import CI_COLLATION


def _text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def collate_table(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """The table with the given text columns (default: all) compared without case and accents.

    Values stay as they are, character for character; spaces still count.
    """
    chosen = set(_text_columns(df.schema) if columns is None else columns)
    return df.select(*[F.collate(c, CI_COLLATION).alias(c) if c in chosen else F.col(c) for c in df.columns])


def plain_text(df: DataFrame) -> DataFrame:
    """The table with all text columns as plain strings, which compare exactly."""
    return df.select(*[F.collate(c, "UTF8_BINARY").alias(c) if c in _text_columns(df.schema) else F.col(c) for c in df.columns])
