"""Listing key grammar: space-separated ``<part>.<count>`` tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listing_key_tokens(listings: DataFrame) -> DataFrame:
    """One row per token of each non-null listing key: token_no, token, part and unit_count.

    Empty pieces between spaces are dropped before numbering. part is the text
    before the last '.', or the whole token; unit_count the digits after it,
    or null when they are not all ASCII digits.
    """
    pieces = F.filter(F.split(F.col("listing_key"), " "), lambda x: x != "")
    t = listings.where(F.col("listing_key").isNotNull()).select(
        "listing_id", "listing_key", F.posexplode(pieces).alias("pos", "token")
    )
    has_dot = F.instr("token", ".") > 0
    part = F.when(has_dot, F.regexp_extract("token", r"^(.*)\.[^.]*$", 1)).otherwise(F.col("token"))
    digits = F.regexp_extract("token", r"\.([0-9]+)$", 1)
    unit = F.when(digits != "", digits.try_cast("bigint"))
    return t.select(
        "listing_id", "listing_key", (F.col("pos") + 1).cast("int").alias("token_no"), "token",
        part.alias("part"), unit.alias("unit_count"),
    )
