"""Assembled kits: which kits are listed, their BOM, component stock and buildable quantity.

A kit part is named ``<base part>_<variant>``. Its BOM gives up to three
component slots; slots 1 and 2 may name a substitute (backup) component.
A slot allows ``floor(stock / need)`` kits, or the 999 ceiling when it needs
nothing, and a substitute adds its own separately floored capacity. The kit
can be built ``min(base stock, slot capacities)`` times unless a block rule
holds it out. Stock is not allocated: each variant and slot sees all units.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.functions import base_part_of, ci
from kitfeed.operators.rules import Rules
from kitfeed.operators.stock import match_names, stock_of_names, with_rep

PART_COLUMNS = ("part_1", "part_2", "part_3", "part_4", "part_5")
# (slot, component, need, backup, backup need); slot 3 has no substitute.
SLOTS = (
    (1, "component_1", "need_1", "backup_1", "backup_need_1"),
    (2, "component_2", "need_2", "backup_2", "backup_need_2"),
    (3, "component_3", "need_3", None, None),
)
BOM_COLUMNS = (
    "kit_cost", "component_1", "need_1", "component_2", "need_2", "component_3", "need_3",
    "backup_1", "backup_need_1", "backup_2", "backup_need_2",
)


def assembled_listings(listings: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Listings whose product line contains every assembly term, in any case and order."""
    return listings.where(rules.is_assembly_line(F.col("product_line")))


def listing_parts_unpivoted(listings: DataFrame, part_cols=PART_COLUMNS) -> DataFrame:
    """One row per listing and non-empty part column: (listing_id, listing_key, product_line, slot, part)."""
    ids = ["listing_id", "listing_key", "product_line"]
    long = listings.unpivot(ids, list(part_cols), "slot_name", "part")
    slot = F.array_position(F.array(*[F.lit(c) for c in part_cols]), F.col("slot_name")).cast("int")
    return long.where(F.col("part").isNotNull() & (F.col("part") != "")).select(
        *ids, slot.alias("slot"), "part"
    )


def distinct_assembly_parts(listings: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Distinct kit part numbers of assembled listings, with the base part they are built on.

    One row per class of spellings equal ignoring case and accents; the
    smallest spelling in binary order names the class.
    """
    parts = (
        assembled_listings(listings, rules)
        .unpivot([], list(PART_COLUMNS), "slot_name", "part")
        .select("part")
        .where(rules.is_assembly_part(F.col("part")))
        .distinct()
    )
    return (
        parts.groupBy(ci("part").alias("_k"))
        .agg(F.min("part").alias("part"))
        .select("part", base_part_of("part", rules.separator).alias("base_part"))
    )


def attach_bom(assemblies: DataFrame, boms: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Each assembly with every distinct BOM row of its base part (ignoring case and accents).

    An assembly without a BOM row keeps one row with null BOM columns. With
    ``classes`` (name, rep) both sides join on the class representative;
    without, the distinct base spellings are matched under the collation.
    """
    bom = boms.dropDuplicates().withColumnRenamed("base_part", "bom_base_part")
    if classes is not None:
        a = with_rep(assemblies, "base_part", classes, "_brep")
        b = with_rep(bom, "bom_base_part", classes, "_brep").drop("bom_base_part")
        return a.join(b, "_brep", "left").drop("_brep")
    pairs = match_names(assemblies, "base_part", bom, "bom_base_part")
    return (
        assemblies.join(pairs, "base_part", "left")
        .join(bom, "bom_base_part", "left")
        .drop("bom_base_part")
    )


def _stock_names(df: DataFrame, cols) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [df.select(F.col(c).alias("name")) for c in cols],
    )


STOCK_ROLES = [("base_qty", "base_part")] + [
    (f"stock_{s}", c) for s, c, _, _, _ in SLOTS
] + [(f"backup_stock_{s}", b) for s, _, _, b, _ in SLOTS if b]


def component_stock(asm: DataFrame, cat_stock: DataFrame | None = None,
                    lookup: DataFrame | None = None) -> DataFrame:
    """Adds base_qty, stock_1..3 and backup_stock_1..2 to kits with their BOM columns.

    ``lookup`` (name, qty) gives stock(x) per exact spelling; without it the
    distinct names used by the kits are resolved against the collated
    ``cat_stock`` table once. The six stock figures are then attached by exact
    name, so these joins hash and can broadcast.
    """
    roles = STOCK_ROLES
    if lookup is None:
        lookup = stock_of_names(_stock_names(asm, [c for _, c in roles]), "name", cat_stock)
    for fig, col in roles:
        look = lookup.select(F.col("name").alias(col), F.col("qty").alias(fig))
        asm = asm.join(look, col, "left").withColumn(fig, F.coalesce(fig, F.lit(0.0)))
    return asm


ACS_COLUMNS = (
    "part", "base_part", "kit_cost", "base_qty",
    "component_1", "need_1", "stock_1", "component_2", "need_2", "stock_2",
    "component_3", "need_3", "stock_3",
    "backup_1", "backup_need_1", "backup_stock_1",
    "backup_2", "backup_need_2", "backup_stock_2",
)


def assembly_component_stock(
    listings: DataFrame, boms: DataFrame, cat_stock: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Each listed kit with its BOM, kit cost and the stock of its base part, components and substitutes."""
    asm = attach_bom(distinct_assembly_parts(listings, rules), boms)
    out = component_stock(asm, cat_stock).withColumn("kit_cost", F.coalesce("kit_cost", F.lit(0.0)))
    return out.select(*ACS_COLUMNS)


def _floor_div(stock: Column, need: Column) -> Column:
    return F.floor(F.try_divide(stock, need)).cast("double")


def primary_capacity(stock: Column, need: Column, unlimited: float) -> Column:
    """Kits a component allows: floor(stock/need) when it is needed, else the ceiling."""
    return F.when(need > 0, _floor_div(stock, need)).otherwise(F.lit(float(unlimited)))


def backup_capacity(component: Column, backup: Column, bstock: Column, bneed: Column) -> Column:
    """Extra kits a substitute allows; nothing when it is the component itself."""
    return (
        F.when(ci(backup) == ci(component), F.lit(0.0))
        .when(bneed > 0, _floor_div(bstock, bneed))
        .otherwise(F.lit(0.0))
    )


def with_capacity(acs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Adds slot_1..3, unblocked_qty, buildable_qty and block_rule_id to assembly_component_stock rows."""
    out = acs
    for s, c, n, b, bn in SLOTS:
        cap = primary_capacity(F.col(f"stock_{s}"), F.col(n), rules.unlimited)
        if b:
            cap = cap + backup_capacity(F.col(c), F.col(b), F.col(f"backup_stock_{s}"), F.col(bn))
        out = out.withColumn(f"slot_{s}", cap)
    unblocked = F.least(F.col("base_qty"), *[F.col(f"slot_{s}") for s, *_ in SLOTS])
    blocked = rules.is_blocked(F.col("part"))
    return (
        out.withColumn("unblocked_qty", unblocked)
        .withColumn("block_rule_id", rules.block_rule_id(F.col("part")))
        .withColumn("buildable_qty", F.when(blocked, F.lit(0.0)).otherwise(F.col("unblocked_qty")))
        .withColumn("is_blocked", blocked)
    )


def assembly_availability(acs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Cost and buildable quantity of every listed kit."""
    return with_capacity(acs, rules).select(
        "part", "base_part", "kit_cost", "base_qty", "slot_1", "slot_2", "slot_3", "buildable_qty"
    )


def assembly_slot_capacity(acs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per kit and slot with primary, substitute and total capacity."""
    entries = []
    for s, c, n, b, bn in SLOTS:
        prim = primary_capacity(F.col(f"stock_{s}"), F.col(n), rules.unlimited)
        if b:
            back = backup_capacity(F.col(c), F.col(b), F.col(f"backup_stock_{s}"), F.col(bn))
            bcol, bncol = F.col(b), F.col(bn)
        else:
            back, bcol, bncol = F.lit(0.0), F.lit(None).cast("string"), F.lit(None).cast("double")
        entries.append(F.struct(
            F.lit(s).alias("slot"), F.col(c).alias("component"), F.col(n).alias("need"),
            prim.alias("primary_capacity"), bcol.alias("backup"), bncol.alias("backup_need"),
            back.alias("backup_capacity"), (prim + back).alias("slot_capacity"),
        ))
    return acs.select("part", "base_part", F.inline(F.array(*entries)))


def limiting_component(acs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """What limits each kit: 'blocked', 'base' or the first slot whose capacity equals the buildable quantity."""
    cap = with_capacity(acs, rules)
    b = F.col("buildable_qty")
    limiting = (
        F.when(F.col("is_blocked"), F.lit("blocked"))
        .when(F.col("base_qty") == b, F.lit("base"))
        .when(F.col("slot_1") == b, F.lit("slot_1"))
        .when(F.col("slot_2") == b, F.lit("slot_2"))
        .when(F.col("slot_3") == b, F.lit("slot_3"))
    )
    name = (
        F.when(limiting == "base", F.col("base_part"))
        .when(limiting == "slot_1", F.col("component_1"))
        .when(limiting == "slot_2", F.col("component_2"))
        .when(limiting == "slot_3", F.col("component_3"))
    )
    return cap.select("part", "base_part", "buildable_qty", limiting.alias("limiting"),
                      name.alias("limiting_name"))
