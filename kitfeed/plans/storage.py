"""The feed as the old tables stored it: cut text and 32-bit float quantities.

For parity checks against the old system, each stage keeps only what its
table could hold, and later stages read the stored values: stock item and
location cut to 150 and 25 characters, catalogue part to 75, cost text and
part number to 50, kit part and base part to 75 and then 50 once the BOM is
attached, BOM names to 50, and the output id and part to 60 and 99.
Quantities, costs and needs are rounded to 32-bit floats where stored, before
any division or floor, so floor(1 / 0.1) gives 9.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.functions import leading_number, part_key
from kitfeed.operators import assemblies as A
from kitfeed.operators import listings as L
from kitfeed.operators import stock as S
from kitfeed.operators.graph import ensure_checkpoint_dir
from kitfeed.plans.feed import FeedInputs


def cut(c: Column | str, n: int) -> Column:
    return F.substring(F.col(c) if isinstance(c, str) else c, 1, n)


def f32(c: Column | str) -> Column:
    """The value as stored in a 32-bit float column, read back as double."""
    return (F.col(c) if isinstance(c, str) else c).cast("float").cast("double")


def storage_faithful_feed(inputs: FeedInputs) -> DataFrame:
    rules = inputs.rules
    suffix = rules.listing_suffix
    active = S.active_inventory(inputs.stock).select(
        cut("item", 150).alias("item"), cut("location", 25).alias("location"), f32("qty").alias("qty")
    )
    kept = S.kept_products(inputs.products, rules)
    asm = A.distinct_assembly_parts(inputs.listings, rules).select(
        cut("part", 75).alias("part"), cut("base_part", 75).alias("base_part")
    )
    bom = inputs.boms.select(
        cut("base_part", 50).alias("base_part"), f32("kit_cost").alias("kit_cost"),
        *[e for s, c, n, b, bn in A.SLOTS for e in (cut(c, 50).alias(c), f32(n).alias(n))],
        *[e for s, c, n, b, bn in A.SLOTS if b for e in (cut(b, 50).alias(b), f32(bn).alias(bn))],
    )
    eligible = L.single_unit_listings(inputs.listings, rules)
    classes = S.name_classes(
        active.select("item"), kept.select("part"), kept.select(cut("part", 75)),
        asm.select("base_part"),
        *[bom.select(c) for c in ("base_part",) + tuple(n for _, c, _, b, _ in A.SLOTS for n in (c, b) if n)],
        eligible.select("listing_key"),
        kept.select(F.concat(F.trim(cut("part", 75)), F.lit(suffix))),
        asm.select(F.concat(F.trim(cut("part", 50)), F.lit(suffix))),
    )
    ensure_checkpoint_dir(classes.sparkSession)
    classes = classes.checkpoint()
    figures = S.class_stock(active, classes, "min")
    kept_rows = S.with_rep(kept, "part", classes).join(figures, "rep", "left")
    s2 = kept_rows.select(
        cut("part", 75).alias("part"), f32(F.coalesce("qty", F.lit(0.0))).alias("qty"),
        cut("cost", 50).alias("cost"), cut(part_key("part"), 50).alias("part_key"),
    )
    stored_stock = S.with_rep(s2.groupBy("part").agg(F.min("qty").alias("qty")), "part", classes).groupBy(
        "rep").agg(F.min("qty").alias("qty"))
    lookup = S.stock_lookup(classes, stored_stock).checkpoint()
    acs = A.component_stock(A.attach_bom(asm, bom, classes), lookup=lookup)
    figs = ["base_qty"] + [f"stock_{s}" for s, *_ in A.SLOTS] + [
        f"backup_stock_{s}" for s, _, _, b, _ in A.SLOTS if b]
    acs = acs.select(
        cut("part", 50).alias("part"), cut("base_part", 50).alias("base_part"),
        part_key("part").alias("assembly_key"),
        f32(F.coalesce("kit_cost", F.lit(0.0))).alias("kit_cost"),
        *[f32(c).alias(c) for c in figs],
        *[c for c in A.ACS_COLUMNS if c not in ("part", "base_part", "kit_cost", *figs)],
    )
    avail = A.with_capacity(acs, rules)
    stacked = s2.select(
        "part", "qty", f32(leading_number("cost")).alias("cost"), "part_key",
        F.lit("catalogue").alias("origin"),
    ).unionByName(avail.select(
        "part", F.col("buildable_qty").alias("qty"), f32("kit_cost").alias("cost"),
        F.col("assembly_key").alias("part_key"), F.lit("assembly").alias("origin"),
    ))
    sellable = L.sellable_stock(stacked, rules)
    picked = L.pick_per_listing(eligible, sellable, rules, classes)
    return picked.select(
        cut("listing_id", 60).alias("listing_id"), cut("part", 99).alias("part"),
        F.col("qty").cast("float").alias("qty"), F.lit(0.0).cast("float").alias("escrow_qty"),
    )
