"""Live stock and catalogue: active records, stock figures per name and catalogue stock.

Names are matched ignoring case and accents. Collated comparison runs on
sort-based operators, so every match here is resolved once between the
*distinct* exact spellings of both sides, and the large tables are then
joined to that mapping on exact text with hash-based operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.functions import ci, leading_number, part_key
from kitfeed.operators.rules import Rules

# How the stock of a name is figured when it has several records.
POLICIES = ("min", "sum")

SHARE = 5_000_000  # about how many rows of one item are joined at a time


def active_inventory(stock_levels: DataFrame) -> DataFrame:
    """Active stock records (is_active > 0) with '' for a missing name or location and 0 for quantity."""
    return stock_levels.where(F.col("is_active") > 0).select(
        F.coalesce("name", F.lit("")).alias("item"),
        F.coalesce("location_id", F.lit("")).alias("location"),
        F.coalesce("quantity_available", F.lit(0.0)).alias("qty"),
    )


def kept_products(products: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Catalogue rows that survive the legacy-part filter; a null part is dropped too."""
    p = F.col("part")
    return products.where(p.isNotNull() & ~rules.is_legacy(p))


def legacy_parts_excluded(products: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Catalogue rows the legacy-part filter removes, including accidental matches like 'BIL-ACCENT-1'."""
    p = F.col("part")
    return products.where(p.isNull() | rules.is_legacy(p))


def product_cost_values(products: DataFrame) -> DataFrame:
    """Catalogue cost text and its numeric value: the leading number, 0 without one, null for null."""
    return products.select("part", "cost", leading_number("cost").alias("cost_value"))


def match_names(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Pairs of distinct exact spellings (left_col, right_col) that are equal ignoring case and accents."""
    ln = left.select(F.col(left_col).alias("_l")).where(F.col("_l").isNotNull()).distinct()
    rn = right.select(F.col(right_col).alias("_r")).where(F.col("_r").isNotNull()).distinct()
    return ln.join(rn, ci("_l") == ci("_r")).select(
        F.col("_l").alias(left_col), F.col("_r").alias(right_col)
    )


def name_stock(active: DataFrame, policy: str = "min") -> DataFrame:
    """Stock figure per class of item names equal ignoring case and accents.

    Returns (key, qty) with ``key`` collated. ``min`` keeps the smallest single
    record, ``sum`` adds all records. Rows are first reduced per exact name with
    a hash aggregate, so the collated regroup only sees distinct spellings and a
    name holding a large share of all records is combined map-side.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown stock policy {policy!r}; expected one of {POLICIES}")
    agg = F.min if policy == "min" else F.sum
    per_name = active.groupBy("item").agg(agg("qty").alias("qty"))
    return per_name.groupBy(ci("item").alias("key")).agg(agg("qty").alias("qty"))


def catalogue_stock(kept: DataFrame, figures: DataFrame) -> DataFrame:
    """stock(x) table: one row per kept catalogue class, (key, qty), 0 when it has no active stock."""
    classes = kept.select("part").distinct().select(ci("part").alias("key")).distinct()
    return classes.join(figures, "key", "left").select(
        "key", F.coalesce("qty", F.lit(0.0)).alias("qty")
    )


def stock_of_names(names: DataFrame, name_col: str, cat_stock: DataFrame) -> DataFrame:
    """(name_col, qty): stock of each distinct non-null exact name; names outside the catalogue are absent."""
    distinct = names.select(F.col(name_col).alias("_n")).where(F.col("_n").isNotNull()).distinct()
    return distinct.join(cat_stock, ci("_n") == cat_stock["key"]).select(
        F.col("_n").alias(name_col), F.col("qty")
    )


def catalogue_rows(kept: DataFrame, figures: DataFrame) -> DataFrame:
    """Every kept catalogue row with its stock figure (0 when unstocked); repeats kept."""
    stock = stock_of_names(kept, "part", figures.select("key", "qty"))
    return kept.join(stock, "part", "left").withColumn("qty", F.coalesce("qty", F.lit(0.0)))


def product_stock(products: DataFrame, active: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Catalogue rows joined to every matching active stock record (one row per pair).

    A product without a match gives one row with item null and qty 0; these are added by
    an anti join. The records of an item that gives very many rows are dealt into shares,
    and its products join each share, so that several tasks have a part of them.
    """
    kept = kept_products(products, rules)
    pairs = match_names(kept, "part", active, "item")
    records = active.select("item", "qty")
    wanted = kept.join(pairs, "part")
    sizes = records.groupBy("item").agg(F.count("*").alias("n")).join(wanted.groupBy("item").agg(F.count("*").alias("m")), "item")
    large = F.broadcast(sizes.select("item", F.ceil(F.col("n") * F.col("m") / SHARE).alias("shares")).where("shares > 1"))
    shares = F.coalesce("shares", F.lit(1))
    dealt = records.join(large, "item", "left").select("item", "qty", F.pmod(F.monotonically_increasing_id(), shares).alias("share"))
    wanted = wanted.join(large, "item", "left").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    matched = wanted.join(dealt, ["item", "share"])
    unmatched = kept.join(pairs.select("part").distinct(), "part", "left_anti").select(
        "*", F.lit(None).cast("string").alias("item"), F.lit(0.0).alias("qty")
    )
    cols = [
        "part", "item", "qty", "cost",
    ]
    return (
        matched.select(*cols)
        .unionByName(unmatched.select(*cols))
        .withColumn("part_key", part_key("part"))
    )


def location_totals(active: DataFrame) -> DataFrame:
    """(item, location, n, mn, mx, sm): records and quantities per exact item name and location."""
    return active.groupBy("item", "location").agg(
        F.count("*").alias("n"), F.min("qty").alias("mn"), F.max("qty").alias("mx"),
        F.sum("qty").alias("sm"),
    )


def combined_totals(per: DataFrame) -> DataFrame:
    """Per class of item names (ignoring case and accents), from the totals per name and location:
    records, locations and min/max/sum quantity."""
    return per.groupBy(ci("item").alias("key")).agg(
        F.min("item").alias("name"),
        F.sum("n").alias("stock_rows"),
        F.count_distinct(F.when(F.col("location") != "", F.col("location"))).alias("locations"),
        F.min("mn").alias("min_qty"), F.max("mx").alias("max_qty"), F.sum("sm").alias("sum_qty"),
    ).select("name", "stock_rows", "locations", "min_qty", "max_qty", "sum_qty")


def stock_totals_per_part(active: DataFrame) -> DataFrame:
    """Per class of item names: records, locations and min/max/sum quantity of active records."""
    return combined_totals(location_totals(active))


def class_representatives(df: DataFrame, col: str, rep: str = "_rep") -> DataFrame:
    """(col, rep): each distinct non-null spelling with the smallest spelling of its class.

    Classes are spellings equal ignoring case and accents. Only distinct
    spellings are compared under the collation; callers then group and join
    on the representative as plain text, with hash-based operators.
    """
    spellings = df.select(col).where(F.col(col).isNotNull()).distinct()
    classes = spellings.groupBy(ci(col).alias("_ck")).agg(F.min(col).alias(rep))
    return spellings.join(classes, ci(spellings[col]) == classes["_ck"]).select(col, rep)


def name_classes(*columns: DataFrame) -> DataFrame:
    """(name, rep) for every distinct non-null spelling among the given name columns.

    Each argument is a single-column DataFrame of names. Spellings equal
    ignoring case and accents form a class named by its smallest spelling.
    This is the only comparison under the collation: one grouped pass over
    the distinct spellings of all tables, after which every match is a join
    on ``rep`` as plain text, which hashes and broadcasts.
    """
    names = reduce(DataFrame.unionByName, [c.toDF("name") for c in columns])
    distinct = names.where(F.col("name").isNotNull()).distinct()
    classes = distinct.groupBy(ci("name").alias("_k")).agg(
        F.min("name").alias("rep"), F.collect_list("name").alias("_names")
    )
    return classes.select(F.explode("_names").alias("name"), "rep")


def with_rep(df: DataFrame, col: str, classes: DataFrame, rep: str = "rep") -> DataFrame:
    """df with the class representative of ``col`` (null when col is null)."""
    return df.join(classes.select(F.col("name").alias(col), F.col("rep").alias(rep)), col, "left")


def class_stock(active: DataFrame, classes: DataFrame, policy: str = "min") -> DataFrame:
    """(rep, qty): stock figure per name class, from per-name figures combined over the class."""
    if policy not in POLICIES:
        raise ValueError(f"unknown stock policy {policy!r}; expected one of {POLICIES}")
    agg = F.min if policy == "min" else F.sum
    per_name = active.groupBy("item").agg(agg("qty").alias("qty"))
    return with_rep(per_name, "item", classes).groupBy("rep").agg(agg("qty").alias("qty"))


def kept_class_stock(kept: DataFrame, classes: DataFrame, figures: DataFrame) -> DataFrame:
    """(rep, qty): stock(x) per kept catalogue class, 0 when the class has no active stock."""
    reps = with_rep(kept.select("part").distinct(), "part", classes).select("rep").distinct()
    return reps.join(figures, "rep", "left").select("rep", F.coalesce("qty", F.lit(0.0)).alias("qty"))


def stock_lookup(classes: DataFrame, kept_stock: DataFrame) -> DataFrame:
    """(name, qty): stock(x) of every known spelling in a kept catalogue class."""
    return classes.join(kept_stock, "rep").select("name", "qty")
