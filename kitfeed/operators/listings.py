"""Sellable stock, listing eligibility, matching and the pick of one row per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.functions import ci, part_key
from kitfeed.operators.rules import Rules

# Origin of a sellable row, and its rank in the pick: catalogue stock wins over
# a kit of the same name, which wins over no match.
ORIGINS = ("catalogue", "assembly", "none")


def origin_rank(origin):
    return (
        F.when(origin == "catalogue", F.lit(0))
        .when(origin == "assembly", F.lit(1))
        .otherwise(F.lit(2))
    )


def stacked_stock(catalogue: DataFrame, availability: DataFrame) -> DataFrame:
    """Stocked catalogue rows and buildable kits in one table (part, qty, cost, part_key, origin).

    ``catalogue`` carries part, qty and cost_value; ``availability`` part,
    buildable_qty and kit_cost. Nothing is de-duplicated.
    """
    cat = catalogue.select(
        "part", "qty", F.col("cost_value").alias("cost"), F.lit("catalogue").alias("origin")
    )
    asm = availability.select(
        "part", F.col("buildable_qty").alias("qty"), F.col("kit_cost").alias("cost"),
        F.lit("assembly").alias("origin"),
    )
    return cat.unionByName(asm).select(
        "part", "qty", "cost", part_key("part").alias("part_key"), "origin"
    )


def sellable_stock(stacked: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Quantity after rules, tested on the untrimmed part; then the part is trimmed of spaces."""
    return stacked.select(
        F.trim("part").alias("part"),
        rules.sellable_qty(F.col("part"), F.col("qty")).alias("qty"),
        "cost", "part_key", "origin",
    )


def is_single_unit(key, suffix: str = ".1"):
    return ~key.contains(" ") & key.endswith(suffix)


def single_unit_listings(listings: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Listings of one part sold as one unit: the key has no space and ends in the suffix."""
    return listings.where(is_single_unit(F.col("listing_key"), rules.listing_suffix))


def rejected_listings(listings: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Listings the feed never sends, with the first reason that applies."""
    k = F.col("listing_key")
    reason = (
        F.when(k.isNull(), F.lit("null_key"))
        .when(k.contains(" "), F.lit("several_tokens"))
        .when(~k.endswith(rules.listing_suffix), F.lit("not_single_unit"))
    )
    return listings.select("listing_id", "listing_key", "product_line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _match_key(sellable: DataFrame, suffix: str) -> DataFrame:
    return sellable.withColumn("_key", F.concat("part", F.lit(suffix)))


def _key_pairs(keys: DataFrame, skeys: DataFrame, classes: DataFrame | None) -> DataFrame:
    """(listing_key, _key) pairs of distinct keys equal ignoring case and accents."""
    if classes is None:
        return keys.join(skeys, ci("listing_key") == ci("_key"))
    k = keys.join(classes.select(F.col("name").alias("listing_key"), "rep"), "listing_key")
    s = skeys.join(classes.select(F.col("name").alias("_key"), "rep"), "_key")
    return k.join(s, "rep").select("listing_key", "_key")


def listing_candidates(eligible: DataFrame, sellable: DataFrame, rules: Rules = Rules(),
                       classes: DataFrame | None = None) -> DataFrame:
    """Every sellable row each eligible listing matches, or one 'none' row with part '' and qty 0."""
    s = _match_key(sellable, rules.listing_suffix)
    keys = eligible.select("listing_key").distinct()
    skeys = s.select("_key").distinct()
    pairs = _key_pairs(keys, skeys, classes)
    matched = (
        eligible.select("listing_id", "listing_key")
        .join(pairs, "listing_key", "left")
        .join(s.select("_key", "part", "qty", "origin"), "_key", "left")
    )
    return matched.select(
        "listing_id", "listing_key",
        F.coalesce("part", F.lit("")).alias("part"),
        F.coalesce("qty", F.lit(0.0)).alias("qty"),
        F.coalesce("origin", F.lit("none")).alias("origin"),
    )


def best_per_key(sellable: DataFrame, rules: Rules = Rules(), classes: DataFrame | None = None) -> DataFrame:
    """Best sellable row per exact listing key value it can match: (listing_key, best).

    ``best`` is the smallest (rank, qty, part) among the sellable rows whose
    part plus suffix equals the key ignoring case and accents. Because the pick
    orders by rank, qty and part before the listing columns, reducing each key
    to this one candidate gives the same pick as comparing all candidates.
    """
    s = _match_key(sellable, rules.listing_suffix)
    per_exact = s.groupBy(F.xxhash64("_key").alias("_h"), "_key").agg(
        F.min(F.struct(origin_rank(F.col("origin")).alias("rank"), "qty", "part")).alias("best")
    ).drop("_h")
    if classes is None:
        return per_exact.groupBy(ci("_key").alias("_ck")).agg(F.min("best").alias("best"))
    keyed = per_exact.join(classes.select(F.col("name").alias("_key"), F.col("rep").alias("_ck")), "_key")
    return keyed.groupBy(F.xxhash64("_ck").alias("_h"), "_ck").agg(F.min("best").alias("best")).drop("_h")


def pick_per_listing(eligible: DataFrame, sellable: DataFrame, rules: Rules = Rules(),
                     classes: DataFrame | None = None) -> DataFrame:
    """One row per listing id (null ids as one): listing_id, listing_key, part, qty, origin.

    Over all eligible rows of an id and their candidates, the pick is the
    catalogue row before a kit before no match, then the smallest qty, then
    part, listing_key and listing_id in binary order. Distinct keys are matched
    against the per-key best candidate; the per-id choice is a grouped min,
    combined map-side, so a heavily repeated id does not land in one task whole.
    Struct minimums plan as sort-based aggregates; a hash of the key leads
    each grouping so that the sorts mostly compare longs.
    """
    best = best_per_key(sellable, rules, classes)
    keys = eligible.select("listing_key").distinct()
    if classes is None:
        keyed, cond = keys, ci("listing_key") == best["_ck"]
    else:
        keyed = keys.join(classes.select(F.col("name").alias("listing_key"), F.col("rep").alias("_lk")),
                          "listing_key", "left")
        cond = keyed["_lk"] == best["_ck"]
    key_best = keyed.join(best, cond, "left").select(
        "listing_key",
        F.coalesce("best", F.struct(
            F.lit(2).alias("rank"), F.lit(0.0).alias("qty"), F.lit("").alias("part")
        )).alias("best"),
    )
    rows = eligible.select("listing_id", "listing_key").dropDuplicates().join(key_best, "listing_key")
    picked = rows.groupBy(F.xxhash64("listing_id").alias("_h"), "listing_id").agg(
        F.min(F.struct(
            F.col("best.rank").alias("rank"), F.col("best.qty").alias("qty"),
            F.col("best.part").alias("part"), F.col("listing_key").alias("listing_key"),
        )).alias("p")
    )
    return picked.select(
        "listing_id", F.col("p.listing_key").alias("listing_key"),
        F.col("p.part").alias("part"), F.col("p.qty").alias("qty"),
        F.array(*map(F.lit, ORIGINS))[F.col("p.rank")].alias("origin"),
    )


def channel_feed(listing_stock: DataFrame) -> DataFrame:
    """The channel feed shaped from the listing stock table; escrow quantity is 0."""
    return listing_stock.select(
        "listing_id", "part", F.col("qty").cast("double").alias("qty"),
        F.lit(0.0).alias("escrow_qty"),
    )
