"""Substitute groups: components linked through substitute chains in the BOMs.

Each (component, substitute) pair of a BOM slot is an edge between two
component classes (names equal ignoring case and accents). Groups are the
connected components, so chains of any length connect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitfeed.operators.assemblies import SLOTS
from kitfeed.operators.components import component_labels
from kitfeed.operators.stock import class_representatives
from kitfeed.plans.publish import checkpoint_root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint at the session's shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/kitfeed-lineage")


def substitute_edges(boms: DataFrame) -> DataFrame:
    """(a, b) edges between component classes, both directions, named by class representative."""
    pairs = reduce(DataFrame.unionByName, [
        boms.select(F.col(c).alias("a"), F.col(b).alias("b")) for _, c, _, b, _ in SLOTS if b
    ]).where(F.col("a").isNotNull() & (F.col("a") != "") & F.col("b").isNotNull() & (F.col("b") != ""))
    names = pairs.select(F.col("a").alias("n")).unionByName(pairs.select(F.col("b").alias("n")))
    reps = class_representatives(names, "n")
    ra = reps.select(F.col("n").alias("a"), F.col("_rep").alias("ra"))
    rb = reps.select(F.col("n").alias("b"), F.col("_rep").alias("rb"))
    e = pairs.distinct().join(ra, "a").join(rb, "b").select("ra", "rb").where(F.col("ra") != F.col("rb"))
    return e.select(F.col("ra").alias("src"), F.col("rb").alias("dst")).unionByName(
        e.select(F.col("rb").alias("src"), F.col("ra").alias("dst"))
    ).distinct()


def substitute_groups(spark: SparkSession, boms: DataFrame) -> DataFrame:
    """(part, group_id, group_size): each linked component class with the smallest of its group."""
    labels = component_labels(substitute_edges(boms), "src", "dst", "group_id")
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select(F.col("node").alias("part"), "group_id", "group_size")
