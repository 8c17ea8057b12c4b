"""Audits of the feed's rules and matches, for people who maintain the catalogue and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.functions import ci
from kitfeed.operators.listings import is_single_unit, origin_rank
from kitfeed.operators.rules import Rules


def missing_cost_audit(sellable: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Sellable rows whose cost is below the threshold; text without a number counts as 0, null is not listed."""
    return sellable.where(F.col("cost") < threshold)


def watchlist_audit(sellable: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Sellable rows of watched part families, in part order."""
    return sellable.where(rules.is_watched(F.col("part"))).orderBy(ci("part"), F.col("part"), "qty", "origin")


def destocked_parts(stacked: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Base parts the de-stock rules withhold, with the quantity they would have offered."""
    p = F.col("part")
    return stacked.where(rules.is_destocked(p)).select(
        F.trim(p).alias("part"), F.col("qty").alias("qty_before"),
        rules.destock_rule_id(p).alias("rule_id"), "origin",
    )


def capped_parts(stacked: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Parts and kits whose quantity a cap rule lowered, with quantity before and after."""
    p = F.col("part")
    cap = rules.cap_value(p)
    return stacked.where(~rules.is_destocked(p) & cap.isNotNull() & (F.col("qty") > cap)).select(
        F.trim(p).alias("part"), F.col("qty").alias("qty_before"),
        rules.cap_rule_id(p).alias("rule_id"), cap.alias("cap"), cap.alias("qty_after"), "origin",
    )


def blocked_assemblies(capacity: DataFrame) -> DataFrame:
    """Kits held out by block rules, with the quantity they could have been built in."""
    return capacity.where(F.col("is_blocked")).select(
        "part", "base_part", F.col("block_rule_id").alias("rule_id"), "unblocked_qty"
    )


def unmatched_listings(listing_stock: DataFrame, listings: DataFrame) -> DataFrame:
    """Single-unit listing ids sent with quantity 0 because no part or kit matches their key."""
    lines = listings.where(is_single_unit(F.col("listing_key"))).groupBy("listing_id").agg(
        F.min("product_line").alias("product_line")
    )
    return (
        listing_stock.where(F.col("part") == "")
        .join(lines, listing_stock["listing_id"].eqNullSafe(lines["listing_id"]), "left")
        .select(listing_stock["listing_id"], "listing_key", "product_line")
    )


def unlisted_stocked_parts(sellable: DataFrame, eligible: DataFrame, suffix: str = ".1") -> DataFrame:
    """Catalogue parts with sellable stock above 0 that no single-unit listing offers, with their largest quantity."""
    stocked = sellable.where((F.col("origin") == "catalogue") & (F.col("qty") > 0))
    names = stocked.select(F.concat("part", F.lit(suffix)).alias("_key")).distinct()
    keys = eligible.select("listing_key").where(F.col("listing_key").isNotNull()).distinct()
    listed = names.join(keys, ci("_key") == ci("listing_key"), "left_semi")
    return (
        stocked.withColumn("_key", F.concat("part", F.lit(suffix)))
        .join(listed, "_key", "left_anti")
        .groupBy("part").agg(F.max("qty").alias("qty"))
    )


def feed_summary_by_product_line(feed: DataFrame, eligible: DataFrame) -> DataFrame:
    """Feed totals per product line: listings, zero and positive listings, units offered."""
    lines = eligible.groupBy("listing_id").agg(F.min("product_line").alias("product_line"))
    joined = feed.join(lines, feed["listing_id"].eqNullSafe(lines["listing_id"]), "left")
    q = F.col("qty")
    return joined.groupBy("product_line").agg(
        F.count("*").alias("listings"),
        F.count(F.when(q == 0, 1)).alias("zero_listings"),
        F.count(F.when(q > 0, 1)).alias("positive_listings"),
        F.sum(q).alias("total_qty"),
    )


def bundle_listing_availability(tokens: DataFrame, sellable: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Quantity bundle and multi-pack listings could offer from the same sellable stock.

    ``tokens`` is listing_key_tokens of the listings that are not single-unit.
    A listing qualifies when every token has a unit count of at least 1; each
    token part takes the smallest catalogue quantity of its name, else the
    smallest kit quantity, else 0, and the listing offers the smallest
    floor(quantity / unit count) over its tokens.
    """
    t = tokens.dropDuplicates(["listing_id", "listing_key", "token_no"])
    best = sellable.where(F.col("origin").isin("catalogue", "assembly")).groupBy("part").agg(
        F.min(F.struct(origin_rank(F.col("origin")).alias("rank"), "qty")).alias("best")
    ).groupBy(ci("part").alias("_ck")).agg(F.min("best").alias("best"))
    parts = t.select(F.col("part").alias("_p")).distinct()
    part_q = parts.join(best, ci("_p") == best["_ck"]).select(
        F.col("_p").alias("part"), F.col("best.qty").alias("q")
    )
    per_token = t.join(part_q, "part", "left").withColumn("q", F.coalesce("q", F.lit(0.0)))
    u = F.col("unit_count")
    out = per_token.groupBy("listing_id", "listing_key").agg(
        F.count("*").cast("int").alias("tokens"),
        F.min(F.when(u >= 1, F.floor(F.col("q") / u).cast("double"))).alias("qty"),
        F.min(F.coalesce(u, F.lit(0))).alias("_min_unit"),
    )
    return out.where(F.col("_min_unit") >= 1).select("listing_id", "listing_key", "tokens", "qty")
