"""Stock, catalogue and BOM reports built on grouped aggregation.

Each report first reduces rows on exact text with hash aggregation (combined
map-side, so a name holding a large share of all records costs one partial
row per task), and only the reduced rows are compared ignoring case and
accents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.functions import ci, part_key
from kitfeed.operators.assemblies import SLOTS
from kitfeed.operators.stock import match_names
from kitfeed.sources.conform import conform_table

STOCK_COLUMNS = (
    "name", "location_id", "sublocation", "serial", "quantity_available", "is_active",
    "last_modified", "fetched_at",
)
BOM_ROLES = ("component_1", "component_2", "component_3", "backup_1", "backup_2")


def active_raw(stock_levels: DataFrame) -> DataFrame:
    """Active records as (name, location_id, qty), null name as '' and null quantity as 0."""
    return stock_levels.where(F.col("is_active") > 0).select(
        F.coalesce("name", F.lit("")).alias("name"),
        "location_id",
        F.coalesce("quantity_available", F.lit(0.0)).alias("qty"),
    )


def duplicate_stock_rows(stock_levels: DataFrame) -> DataFrame:
    """Groups of stock rows equal in all eight columns (nulls equal) that occur twice or more."""
    return (
        stock_levels.groupBy(*STOCK_COLUMNS).agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def stock_by_location(stock_levels: DataFrame) -> DataFrame:
    """Per location: records, active records, distinct item names, units on hand and negative records."""
    active = F.col("is_active") > 0
    q = F.coalesce("quantity_available", F.lit(0.0))
    per_name = stock_levels.groupBy("location_id", "name").agg(
        F.count("*").alias("n"),
        F.count(F.when(active, 1)).alias("a"),
        F.sum(F.when(active, q)).alias("s"),
        F.count(F.when(active & (F.col("quantity_available") < 0), 1)).alias("neg"),
    )
    return per_name.groupBy("location_id").agg(
        F.sum("n").alias("stock_rows"),
        F.sum("a").alias("active_rows"),
        F.count("name").alias("items"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("total_qty"),
        F.sum("neg").alias("negative_rows"),
    )


def negative_stock_report(stock_levels: DataFrame) -> DataFrame:
    """Item names with active records below zero: how many, how much, total stock and locations."""
    a = active_raw(stock_levels)
    neg = F.col("qty") < 0
    per = a.groupBy("name", "location_id").agg(
        F.count(F.when(neg, 1)).alias("nr"),
        F.sum(F.when(neg, F.col("qty"))).alias("nq"),
        F.sum("qty").alias("tq"),
    )
    return per.groupBy("name").agg(
        F.sum("nr").alias("negative_rows"),
        F.sum("nq").alias("negative_qty"),
        F.sum("tq").alias("total_qty"),
        F.count(F.when(F.col("nr") > 0, F.col("location_id"))).alias("locations"),
    ).where(F.col("negative_rows") > 0)


def orphan_stock_items(stock_levels: DataFrame, products: DataFrame) -> DataFrame:
    """Active stock under names the catalogue does not know (ignoring case and accents).

    key_match tells whether the name would match a part once '-' and ' ' are
    removed from both, a hint that the stock could be repaired.
    """
    a = active_raw(stock_levels)
    per_loc = a.groupBy("name", "location_id").agg(F.count("*").alias("n"), F.sum("qty").alias("q"))
    per_name = per_loc.groupBy("name").agg(
        F.sum("n").alias("stock_rows"), F.sum("q").alias("total_qty"),
        F.count(F.when(F.col("location_id") != "", F.col("location_id"))).alias("locations"),
    )
    parts = products.select("part").where(F.col("part").isNotNull()).distinct()
    known = match_names(per_name, "name", parts, "part").select("name").distinct()
    orphans = per_name.join(known, "name", "left_anti")
    keys_o = orphans.select("name", part_key("name").alias("_ok"))
    keys_p = parts.select(part_key("part").alias("_pk")).distinct()
    hit = match_names(keys_o, "_ok", keys_p, "_pk").select("_ok").distinct().withColumn("key_match", F.lit(True))
    return (
        orphans.join(keys_o, "name").join(hit, "_ok", "left")
        .select("name", "stock_rows", "total_qty", "locations",
                F.coalesce("key_match", F.lit(False)).alias("key_match"))
    )


def bom_missing_components(boms: DataFrame, products: DataFrame) -> DataFrame:
    """BOM components and substitutes the catalogue lacks, per base part and BOM column."""
    uses = reduce(DataFrame.unionByName, [
        boms.select("base_part", F.lit(r).alias("bom_role"), F.col(r).alias("component"))
        for r in BOM_ROLES
    ]).where(F.col("component").isNotNull() & (F.col("component") != ""))
    triples = uses.groupBy("base_part", "bom_role", "component").agg(F.count("*").alias("kit_rows"))
    parts = products.select("part").where(F.col("part").isNotNull())
    known = match_names(triples, "component", parts, "part").select("component").distinct()
    return triples.join(known, "component", "left_anti").select(
        "base_part", "bom_role", "component", "kit_rows"
    )


def kit_component_usage(boms: DataFrame) -> DataFrame:
    """How often each component is used as primary or substitute, by how many base parts, and total need."""
    prim = reduce(DataFrame.unionByName, [
        boms.select("base_part", F.col(c).alias("component"), F.col(n).alias("need"),
                    F.lit(True).alias("is_primary"))
        for _, c, n, _, _ in SLOTS
    ])
    back = reduce(DataFrame.unionByName, [
        boms.select("base_part", F.col(b).alias("component"), F.lit(None).cast("double").alias("need"),
                    F.lit(False).alias("is_primary"))
        for _, _, _, b, _ in SLOTS if b
    ])
    uses = prim.unionByName(back).where(F.col("component").isNotNull() & (F.col("component") != ""))
    per = uses.groupBy("component", "base_part").agg(
        F.count(F.when(F.col("is_primary"), 1)).alias("p"),
        F.count(F.when(~F.col("is_primary"), 1)).alias("b"),
        F.sum(F.when(F.col("is_primary"), F.col("need"))).alias("n"),
    )
    # Base parts are counted per class ignoring case and accents: reduce each
    # class of base spellings to one representative first.
    base_rep = per.select("base_part").where(F.col("base_part").isNotNull()).distinct().groupBy(
        ci("base_part").alias("_bk")).agg(F.collect_set("base_part").alias("_sp"), F.min("base_part").alias("_rep"))
    rep = base_rep.select(F.explode("_sp").alias("base_part"), "_rep")
    per = per.join(rep, "base_part", "left")
    return per.groupBy(ci("component").alias("_ck")).agg(
        F.min("component").alias("component"),
        F.count_distinct("_rep").alias("base_parts"),
        F.sum("p").alias("primary_uses"),
        F.sum("b").alias("backup_uses"),
        F.coalesce(F.sum("n"), F.lit(0.0)).alias("total_need"),
    ).select("component", "base_parts", "primary_uses", "backup_uses", "total_need")


def catalogue_name_collisions(products: DataFrame) -> DataFrame:
    """Part spellings that compare equal ignoring case and accents but differ as text."""
    per = products.where(F.col("part").isNotNull()).groupBy("part").agg(
        F.count("*").alias("product_rows")
    )
    classes = per.groupBy(ci("part").alias("_k")).agg(
        F.min("part").alias("group_key"), F.count("*").alias("spellings")
    ).where(F.col("spellings") >= 2)
    return per.join(classes, ci(per["part"]) == classes["_k"]).select(
        "part", "group_key", "spellings", "product_rows"
    )


def part_key_collisions(products: DataFrame) -> DataFrame:
    """Distinct parts that share a common part number once '-' and ' ' are removed."""
    parts = products.select("part").where(F.col("part").isNotNull()).distinct().withColumn(
        "part_key", part_key("part")
    )
    shared = parts.groupBy("part_key").agg(F.count("*").alias("n_parts")).where(F.col("n_parts") >= 2)
    return parts.join(shared, "part_key").select("part_key", "part", "n_parts")


def late_stock_rows(stock_levels: DataFrame, hours: float = 24.0) -> DataFrame:
    """Records read more than ``hours`` after they changed, or with no change time, and how late."""
    lag = (F.unix_micros("fetched_at") - F.unix_micros("last_modified")) / F.lit(3_600_000_000.0)
    return stock_levels.withColumn("lateness_hours", lag.cast("double")).where(
        F.col("last_modified").isNull() | (F.col("lateness_hours") > hours)
    )


def conform_stock_levels(stock_levels: DataFrame, item_width: int = 150, location_width: int = 25) -> DataFrame:
    """Stock in the stored widths of the old tables: text cut, quantity as a 32-bit float, no row rejected."""
    picked = stock_levels.select("name", "location_id", "quantity_available", "is_active")
    return conform_table(
        picked, widths={"name": item_width, "location_id": location_width},
        floats=("quantity_available",),
        renames={"name": "item", "location_id": "location", "quantity_available": "qty"},
    )
