"""Kit programme reports: shortages, oversell exposure and component demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.functions import ci
from kitfeed.operators.assemblies import SLOTS


def _with_stock(groups: DataFrame, cat_stock: DataFrame) -> DataFrame:
    """Adds stock(x) to rows keyed by a collated ``_ck``; 0 outside the catalogue."""
    cs = cat_stock.select(F.col("key").alias("_sk"), F.col("qty").alias("_sq"))
    return groups.join(cs, F.col("_ck") == F.col("_sk"), "left").withColumn(
        "stock", F.coalesce(F.col("_sq"), F.lit(0.0))
    ).drop("_sk", "_sq")


def component_shortage_report(limiting: DataFrame, cat_stock: DataFrame) -> DataFrame:
    """Components that limit kits, with the number of kits they cap and their stock."""
    rows = limiting.where(
        F.col("limiting").isin("slot_1", "slot_2", "slot_3") & F.col("limiting_name").isNotNull()
    )
    per = rows.groupBy("limiting_name").agg(
        F.count("*").alias("kits"), F.min("buildable_qty").alias("mb")
    )
    groups = per.groupBy(ci("limiting_name").alias("_ck")).agg(
        F.min("limiting_name").alias("component"), F.sum("kits").alias("kits"),
        F.min("mb").alias("min_buildable"),
    )
    return _with_stock(groups, cat_stock).select("component", "kits", "min_buildable", "stock")


def oversell_exposure(availability: DataFrame, cat_stock: DataFrame) -> DataFrame:
    """Kits offered per base part against its stock; each variant counts the same units."""
    rows = availability.where(F.col("base_part") != "")
    per = rows.groupBy("base_part").agg(F.count("*").alias("n"), F.sum("buildable_qty").alias("s"))
    groups = per.groupBy(ci("base_part").alias("_ck")).agg(
        F.min("base_part").alias("base_part"), F.sum("n").alias("kit_rows"),
        F.sum("s").alias("offered_kits"),
    )
    out = _with_stock(groups, cat_stock).withColumnRenamed("stock", "base_qty")
    excess = F.col("offered_kits") - F.greatest(F.col("base_qty"), F.lit(0.0))
    return out.select(
        "base_part", "base_qty", "kit_rows", "offered_kits",
        F.greatest(excess, F.lit(0.0)).alias("excess"),
    )


def component_demand_for_feed(capacity: DataFrame, cat_stock: DataFrame) -> DataFrame:
    """Component units needed to build every offered kit quantity (primary components only)."""
    demands = capacity.where(F.col("buildable_qty") > 0).select(
        F.explode(F.array(*[
            F.struct(F.col(c).alias("component"),
                     (F.col("buildable_qty") * F.col(n)).alias("demand"),
                     F.col(n).alias("need"))
            for _, c, n, _, _ in SLOTS
        ])).alias("d")
    ).select("d.*").where(
        F.col("component").isNotNull() & (F.col("component") != "") & (F.col("need") > 0)
    )
    per = demands.groupBy("component").agg(F.count("*").alias("k"), F.sum("demand").alias("u"))
    groups = per.groupBy(ci("component").alias("_ck")).agg(
        F.min("component").alias("component"), F.sum("k").alias("kits"),
        F.sum("u").alias("units_needed"),
    )
    out = _with_stock(groups, cat_stock)
    return out.select(
        "component", "kits", "units_needed", "stock",
        F.greatest(F.col("units_needed") - F.col("stock"), F.lit(0.0)).alias("shortfall"),
    )
