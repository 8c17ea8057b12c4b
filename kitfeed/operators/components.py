"""Connected components of a graph given as a table of links.

Alternating star contraction: in a large-star step every node sends its larger
neighbours to its smallest one, in a small-star step its smaller neighbours and
itself. Links stay as few as they were, and chains halve with each round, so a chain
of a million links needs some twenty rounds, not a million. Each round's links are
stored, so the plan never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.sources.scratch import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("node", "near").unionAll(links.select(F.col("near"), F.col("node")))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    moved = links.join(least, "node").where("near > least").select(F.col("near").alias("node"), F.col("least").alias("near"))
    return moved.unionAll(least.select("node", F.col("least").alias("near"))).distinct()


def _state(links: DataFrame) -> tuple:
    return links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()


def component_labels(links: DataFrame, a: str, b: str, label: str = "component") -> DataFrame:
    """(node, label): the smallest node of the component of every node that has a link.

    ``a`` and ``b`` are the columns with the two ends, of one type that orders. Links
    with a null end and links of a node to itself join nothing and give no row.
    """
    scratch = Scratch(links.sparkSession)
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"), F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    ends = ends.where(ends[2]).select("node", "near").distinct()
    now, step = scratch.store(ends, "0"), 0
    state = _state(now)
    while True:
        after = scratch.store(_small_star(_large_star(now)), str(step + 1))
        scratch.drop(str(step))
        now, step, before = after, step + 1, state
        state = _state(now)
        if state == before:
            break
    roots = now.select(F.col("near").alias("node")).distinct()
    return now.select("node", F.col("near").alias(label)).unionAll(roots.select("node", F.col("node").alias(label)))
