"""Data-quality checks of the source tables.

``check_*`` gives every row of a table with the names of the checks that it fails.
``failed_checks`` turns that into one row per row and failed check. Checks that need
other rows count on distinct names first and join the small result back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.functions import ci, contains_any, starts_with_ci
from kitfeed.operators.assemblies import SLOTS
from kitfeed.operators.stock import class_representatives, match_names

DECIMAL = r"^ *-?\d+(\.\d+)? *$"
PART_COLUMNS = ("part_1", "part_2", "part_3", "part_4", "part_5")


def _checked(df: DataFrame, checks: dict[str, Column], cols: list[str]) -> DataFrame:
    names = F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()])
    return df.select(*cols, F.filter(names, lambda x: x.isNotNull()).alias("failed"))


def failed_checks(checked: DataFrame, *cols: str) -> DataFrame:
    """One row per row and failed check, with ``cols`` (default: all) and failed_check."""
    return checked.select(*(cols or [c for c in checked.columns if c != "failed"]), F.explode("failed").alias("failed_check"))


def _any(conditions: list[Column]) -> Column:
    return F.greatest(*[F.coalesce(c, F.lit(False)) for c in conditions])


def _filled(c: str) -> Column:
    return F.coalesce(F.col(c) != "", F.lit(False))


def _with_known(df: DataFrame, col: str, products: DataFrame, flag: str) -> DataFrame:
    """Add whether the value equals a catalogue part, ignoring case and accents."""
    parts = products.select("part").where(F.col("part").isNotNull())
    known = match_names(df, col, parts, "part").select(col).distinct().withColumn(flag, F.lit(True))
    return df.join(known, col, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _with_class_size(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add the number of rows whose value is equal ignoring case and accents; null for null."""
    spellings = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_n")).join(class_representatives(df, col), col)
    sizes = spellings.groupBy("_rep").agg(F.sum("_n").alias(name))
    return df.join(spellings.join(sizes, "_rep").select(col, name), col, "left")


def check_stock_levels(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Live stock records: names, places, quantities, flags and age."""
    name, q = F.col("name"), F.col("quantity_available")
    return _checked(_with_known(stock, "name", products, "_known"), {
        "null_name": name.isNull(),
        "blank_name": F.trim(name) == "",
        "padded_name": (F.trim(name) != "") & (F.trim(name) != name),
        "long_name": F.length(name) > 150,
        "unknown_item": name.isNotNull() & ~F.col("_known"),
        "null_location": ~_filled("location_id"),
        "null_quantity": q.isNull(),
        "negative_quantity": q < 0,
        "fractional_quantity": q != F.floor(q),
        "null_active": F.col("is_active").isNull(),
        "stale_record": F.expr("last_modified is null or last_modified < fetched_at - interval 24 hours"),
    }, stock.columns)


def check_product_details(products: DataFrame) -> DataFrame:
    """Catalogue rows: missing names, spellings of one part, and costs."""
    part, cost = F.col("part"), F.col("cost")
    return _checked(_with_class_size(products, "part", "_rows"), {
        "null_part": part.isNull(),
        "blank_part": F.trim(part) == "",
        "duplicate_part": F.col("_rows") > 1,
        "bad_cost": cost.isNull() | ~cost.rlike(DECIMAL),
        "zero_cost": cost.rlike(DECIMAL) & (F.trim(cost).try_cast("double") == 0),
        "legacy_part": starts_with_ci(part, "BIL") & contains_any(part, ["cc"]),
    }, products.columns)


def check_listing_sets(listings: DataFrame) -> DataFrame:
    """Listings: ids, keys, and single-unit keys that name none of the listing's parts."""
    key = F.col("listing_key")
    ids = listings.where("listing_id is not null").groupBy("listing_id").agg(F.count("*").alias("_rows"))
    named = F.substring_index(key, ".", -1) == "1"
    text = F.expr("left(listing_key, length(listing_key) - 2)")
    return _checked(listings.join(ids, "listing_id", "left"), {
        "null_id": F.col("listing_id").isNull(),
        "shared_id": F.col("_rows") > 1,
        "null_key": key.isNull(),
        "no_parts": ~_any([_filled(c) for c in PART_COLUMNS]),
        "key_part_mismatch": named & key.endswith(".1") & ~key.contains(" ") & ~_any([ci(text) == ci(c) for c in PART_COLUMNS]),
        "null_line": F.col("product_line").isNull(),
    }, listings.columns)


def check_kit_boms(boms: DataFrame, products: DataFrame) -> DataFrame:
    """Kit BOM rows: base parts, unknown components, and needs that do not fit them."""
    slots = [(c, n) for _, c, n, _, _ in SLOTS] + [(b, n) for _, _, _, b, n in SLOTS if b]
    df = _with_class_size(boms, "base_part", "_rows")
    for c in ["base_part", *(c for c, _ in slots)]:
        df = _with_known(df, c, products, f"_known_{c}")
    return _checked(df, {
        "null_base": F.col("base_part").isNull(),
        "duplicate_base": F.col("_rows") > 1,
        "unknown_base": F.col("base_part").isNotNull() & ~F.col("_known_base_part"),
        "unknown_component": _any([_filled(c) & ~F.col(f"_known_{c}") for c, _ in slots]),
        "missing_need": _any([_filled(c) & (F.col(n).isNull() | (F.col(n) <= 0)) for c, n in slots]),
        "orphan_need": _any([~_filled(c) & (F.col(n) > 0) for c, n in slots]),
        "self_backup": _any([ci(b) == ci(c) for _, c, _, b, _ in SLOTS if b]),
        "null_cost": F.col("kit_cost").isNull(),
    }, boms.columns)
