"""Comparisons of two sources of the same facts: exports against live stock, BOM revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.operators.assemblies import BOM_COLUMNS
from kitfeed.operators.stock import class_representatives


def reconcile_export_with_live(active: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Per item (ignoring case and accents) and location: rows and units on each side, and a status."""
    live = active.select("item", "location", "qty", F.lit("live").alias("side"))
    exp = export_rows.select(
        F.coalesce("item", F.lit("")).alias("item"),
        F.coalesce("location", F.lit("")).alias("location"),
        F.coalesce(F.col("qty").cast("double"), F.lit(0.0)).alias("qty"),
        F.lit("export").alias("side"),
    )
    per = live.unionByName(exp).groupBy("item", "location", "side").agg(
        F.count("*").alias("n"), F.sum("qty").alias("q")
    )
    reps = class_representatives(per, "item")
    g = per.join(reps, "item").groupBy("_rep", "location").agg(
        F.min("item").alias("item"),
        F.sum(F.when(F.col("side") == "live", F.col("n")).otherwise(0)).alias("live_rows"),
        F.sum(F.when(F.col("side") == "export", F.col("n")).otherwise(0)).alias("export_rows"),
        F.coalesce(F.sum(F.when(F.col("side") == "live", F.col("q"))), F.lit(0.0)).alias("live_qty"),
        F.coalesce(F.sum(F.when(F.col("side") == "export", F.col("q"))), F.lit(0.0)).alias("export_qty"),
    )
    status = (
        F.when(F.col("export_rows") == 0, F.lit("live_only"))
        .when(F.col("live_rows") == 0, F.lit("export_only"))
        .when(F.col("live_qty") == F.col("export_qty"), F.lit("match"))
        .otherwise(F.lit("differ"))
    )
    return g.select(
        "item", "location", "live_rows", "export_rows", "live_qty", "export_qty",
        status.alias("status"),
    )


def bom_revision_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per base part (ignoring case and accents): distinct BOM versions on each side and a status.

    A version is a distinct tuple of the eleven non-key BOM columns; the
    group is 'same' when both sides hold exactly the same versions.
    """
    cols = list(BOM_COLUMNS)
    both = (
        old.select("base_part", *cols, F.lit(1).alias("o"), F.lit(0).alias("n"))
        .unionByName(new.select("base_part", *cols, F.lit(0).alias("o"), F.lit(1).alias("n")))
    )
    reps = class_representatives(both, "base_part")
    keyed = both.join(reps, "base_part", "left")
    versions = keyed.groupBy("_rep", *cols).agg(F.max("o").alias("o"), F.max("n").alias("n"))
    g = versions.groupBy("_rep").agg(
        F.sum("o").alias("old_versions"), F.sum("n").alias("new_versions"),
        F.min(F.col("o") * F.col("n")).alias("_all_both"),
    )
    status = (
        F.when(F.col("old_versions") == 0, F.lit("added"))
        .when(F.col("new_versions") == 0, F.lit("removed"))
        .when(F.col("_all_both") == 1, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return g.select(
        F.col("_rep").alias("base_part"), F.col("old_versions").cast("bigint").alias("old_versions"),
        F.col("new_versions").cast("bigint").alias("new_versions"), status.alias("status"),
    )
