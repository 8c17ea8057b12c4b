"""Cheap monitoring statistics of the stock dump: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_items_per_location(stock_levels: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct item names per location (HyperLogLog++, one pass)."""
    return stock_levels.groupBy("location_id").agg(
        F.count("*").alias("stock_rows"),
        F.approx_count_distinct("name", rsd).cast("double").alias("approx_items"),
    )


def approx_quantity_quantiles(stock_levels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of on-hand quantity of active records per location."""
    rows = stock_levels.where((F.col("is_active") > 0) & F.col("quantity_available").isNotNull())
    q = F.percentile_approx("quantity_available", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("location_id").agg(F.count("*").alias("active_rows"), q.alias("_q")).select(
        "location_id", "active_rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_items(stock_levels: DataFrame, share: float = 0.01) -> DataFrame:
    """Item names holding at least ``share`` of all stock records, with their row count and share.

    Counts per name are exact (a hash aggregate combined map-side, one
    shuffle of partial counts); the total is one scalar.
    """
    total = stock_levels.count()
    counts = stock_levels.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count("*").alias("approx_rows")
    )
    threshold = share * total
    return counts.where(F.col("approx_rows") >= F.lit(threshold)).select(
        "name", "approx_rows",
        (F.col("approx_rows") / F.lit(float(max(total, 1)))).alias("share"),
    )


def sample_per_group(df: DataFrame, group: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A uniform random sample without replacement of min(n, size) rows from every group.

    Each row gets a pseudo-random rank from a seeded hash of its file and row
    position, so the same seed and input give the same sample on any
    partitioning, and repeated rows are distinct positions. The per-group
    top-n runs as a window group limit, which keeps only n rows per group in
    each task before the shuffle, so a large group is never gathered whole.
    """
    meta = F.col("_metadata")
    ranked = df.select(
        "*", F.xxhash64(meta.getField("file_path"), meta.getField("row_index"), F.lit(seed)).alias("_h"),
        meta.getField("file_path").alias("_f"), meta.getField("row_index").alias("_r"),
    )
    w = Window.partitionBy(group).orderBy("_h", "_f", "_r")
    return ranked.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n).drop(
        "_h", "_f", "_r", "_n"
    )
