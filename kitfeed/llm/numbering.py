"""Running totals over tables of any size, with no group of rows in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, value: str, keys: list[str], groups: list[str], name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each one within its group.

    The order is fixed but arbitrary: by hash bucket of ``keys``, then by ``keys``.
    There are as many buckets as the square root of the row count, so a group that
    holds most rows is summed in that many parts, and then the parts' totals are. Read
    ``rows`` from a stored table, since they are read more than once.
    """
    buckets = max(1, math.isqrt(rows.count()))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    totals = dealt.groupBy(*groups, "_bucket").agg(F.sum(value).alias("_total"))
    base = totals.select(*groups, "_bucket", F.coalesce(F.sum("_total").over(across), zero).alias("_base"))
    summed = dealt.withColumn("_inside", F.coalesce(F.sum(value).over(inside), zero))
    return summed.join(base, [*groups, "_bucket"]).withColumn(name, F.col("_base") + F.col("_inside")).drop("_bucket", "_base", "_inside")
