"""Why the channel is sent the quantities it is sent.

Every sellable row keeps the reason for its quantity: the rule that changed it, else
what it was computed from. A listing then takes the reason of the row it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.operators.rules import Rules

# Of several rows with the same part and quantity, the first of these reasons counts.
REASONS = ("no_match", "destocked", "capped", "blocked", "base", "slot_1", "slot_2", "slot_3", "no_record", "stock")


def quantity_reasons(catalogue: DataFrame, limits: DataFrame, rules: Rules) -> DataFrame:
    """(part, qty, origin, reason, limiting_name): one row per different sellable part, quantity and origin.

    ``catalogue`` has part, qty and has_record, whether any active stock record has the
    part's name; ``limits`` is ``assemblies.limiting_component``. A kit's reason is what
    limits it, with the limiting part as ``limiting_name``.
    """
    none = F.lit(None).cast("string")
    parts = catalogue.select("part", "qty", F.lit("catalogue").alias("origin"), F.when(F.col("has_record"), "stock").otherwise("no_record").alias("reason"), none.alias("name"))
    kits = limits.select("part", F.col("buildable_qty").alias("qty"), F.lit("assembly").alias("origin"), F.col("limiting").alias("reason"), F.col("limiting_name").alias("name"))
    part, cap = F.col("part"), rules.cap_value(F.col("part"))
    ruled = F.when(rules.is_destocked(part), "destocked").when(F.col("qty") > cap, "capped")
    rows = parts.unionByName(kits).select(
        F.trim(part).alias("part"), rules.sellable_qty(part, F.col("qty")).alias("qty"), "origin",
        F.coalesce(ruled, "reason").alias("reason"), F.when(ruled.isNull(), F.col("name")).alias("name"))
    place = F.array_position(F.array(*map(F.lit, REASONS)), F.col("reason"))
    first = F.min(F.struct(place.alias("place"), F.col("name").isNull().alias("unnamed"), "name", "reason")).alias("first")
    return rows.groupBy("part", "qty", "origin").agg(first).select("part", "qty", "origin", "first.reason", F.col("first.name").alias("limiting_name"))


def listing_quantity_reasons(picks: DataFrame, reasons: DataFrame) -> DataFrame:
    """Every listing's part and quantity with the reason for it; ``picks`` also has the origin of the picked row."""
    out = picks.join(reasons, ["part", "qty", "origin"], "left")
    return out.select("listing_id", "part", "qty", F.coalesce("reason", F.lit("no_match")).alias("reason"), "limiting_name")
