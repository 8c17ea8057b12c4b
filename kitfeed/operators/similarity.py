"""Trigram similarity join between name sets without comparing all pairs.

A name's set holds the 3-character substrings of the lower-cased name. Sets of a Jaccard
similarity of at least ``t`` lack only a few of each other's trigrams. With the trigrams
in one order everywhere, the first ``k`` that both have therefore stand among the first
few of each set. So each name gives a key for every choice of ``k`` of its first trigrams,
and similar names meet at one of their keys. A key of three trigrams, the rarest first,
belongs to few names, however many there are in all. Trigrams that the other table lacks
give no keys.

Names that meet are compared by 64-bit marks of their sets first, and the rest on their
full sets. The result holds every pair at or above the threshold and nothing below it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.sources.scratch import Scratch

KEY_GRAMS = 3  # trigrams in a key; fewer for long names, which would have too many keys
MOST_KEYS = 256
BUCKETS = 1 << 16  # trigrams are counted by hash, so that the counts have one size for any alphabet
SLACK = 1e-9


def trigrams(name: Column) -> Column:
    """Distinct 3-character substrings of the lower-cased name; empty below 3 characters."""
    low = F.lower(name)
    n = F.length(low)
    return F.when(n < 3, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(low, i, 3)))
    )


def least_common(size: int, threshold: float) -> int:
    """How many trigrams a set has in common with any similar set that is not larger."""
    return math.ceil(threshold * size - SLACK)


@lru_cache(None)
def key_grams(size: int, threshold: float) -> int:
    """How many trigrams the keys have at which a set of this size meets smaller ones."""
    common = least_common(size, threshold)
    fits = (k for k in range(min(KEY_GRAMS, common), 1, -1) if math.comb(size - common + k, k) <= MOST_KEYS)
    return next(fits, 1)


@lru_cache(None)
def choices(size: int, threshold: float, larger: bool) -> list[np.ndarray]:
    """The places of the trigrams of each key, for the larger or the smaller set of a pair."""
    if larger:
        common, grams = least_common(size, threshold), {key_grams(size, threshold)}
    else:
        common = math.ceil(2 * threshold / (1 + threshold) * size - SLACK)
        grams = {key_grams(n, threshold) for n in range(size, math.floor(size / threshold + SLACK) + 1)}
    return [np.array(list(combinations(range(min(size, size - common + k)), k)), np.int64).reshape(-1, k) for k in sorted(grams)]


def _keys(profiles: DataFrame, weights: np.ndarray, threshold: float, left: bool) -> DataFrame:
    """(key, id, size, marks): the keys of every profile, with a bit for each of its trigrams."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, grams = batch.column("id").to_numpy(), batch.column("grams")
            values, starts = grams.values.to_numpy().view(np.uint64), grams.offsets.to_numpy()
            sizes = np.diff(starts)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                found = values[starts[rows][:, None] + np.arange(size)]
                weight = weights[found % np.uint64(BUCKETS)]
                order = np.lexsort((found, weight))
                found, weight = np.take_along_axis(found, order, 1), np.take_along_axis(weight, order, 1)
                marks = np.bitwise_or.reduce(np.uint64(1) << (found >> np.uint64(58)), axis=1).view(np.int64)
                for larger in (False, True):
                    for places in choices(size, threshold, larger):
                        key = found[:, places[:, 0]] + np.uint64(larger == left)  # the larger left sets meet the smaller right ones
                        for place in places.T[1:]:
                            key += found[:, place]
                        row, column = np.nonzero(weight[:, places[:, 0]] > 0)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key[row, column].view(np.int64)), pa.array(ids[rows[row]]),
                             pa.array(np.full(len(row), size, np.int32)), pa.array(marks[row])], ["key", "id", "size", "marks"])

    return profiles.select("id", "grams").mapInArrow(keys, "key long, id long, size int, marks long")


def similar_names(left: DataFrame, left_col: str, right: DataFrame, right_col: str,
                  threshold: float = 0.8) -> DataFrame:
    """(left_col, right_col, similarity): all pairs of distinct names with trigram Jaccard >= threshold."""
    scratch = Scratch(left.sparkSession)

    def profiles(names: DataFrame, col: str, side: str) -> DataFrame:
        names = scratch.store(names.select(F.col(col).alias("name")).where(F.length("name") > 2).distinct(), side)
        return names.select("name", F.xxhash64("name").alias("id"), F.transform(trigrams(F.col("name")), lambda g: F.xxhash64(g)).alias("grams"))

    def sizes(names: DataFrame) -> list[int]:
        return [r.size for r in names.select(F.size("grams").alias("size")).distinct().collect()]

    lp, rp = profiles(left, left_col, "left"), profiles(right, right_col, "right")
    pairs = [(a, b) for a, b in product(sizes(lp), sizes(rp)) if min(a, b) >= threshold * max(a, b) - SLACK]
    lp, rp = (p.where(F.size("grams").isin(sorted({pair[i] for pair in pairs}))) for i, p in enumerate((lp, rp)))

    grams = lp.select(F.explode("grams").alias("gram"), F.lit(1).alias("l"), F.lit(0).alias("r")).unionAll(
        rp.select(F.explode("grams"), F.lit(0), F.lit(1)))
    counts = grams.groupBy(F.pmod("gram", F.lit(BUCKETS)).alias("bucket")).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    weights = np.zeros(BUCKETS)
    for bucket, n, m in counts.where("l > 0 and r > 0").collect():
        weights[bucket] = n * m

    a = _keys(lp, weights, threshold, True).toDF("key", "a", "sa", "ma")
    b = _keys(rp, weights, threshold, False).toDF("key", "b", "sb", "mb")
    both = F.col("sa") + F.col("sb")
    differ = both - 2 * F.ceil(both * F.lit(threshold / (1 + threshold)) - F.lit(SLACK))  # most trigrams that only one of two similar sets has
    met = a.join(b.hint("merge"), "key").where(F.bit_count(F.col("ma").bitwiseXOR(F.col("mb"))) <= differ).select("a", "b").distinct()

    met = met.join(lp.select(F.col("id").alias("a"), F.col("name").alias("x")), "a").join(rp.select(F.col("id").alias("b"), F.col("name").alias("y")), "b")
    x, y = trigrams(F.col("x")), trigrams(F.col("y"))
    common = F.size(F.array_intersect(x, y))
    return met.select(
        F.col("x").alias(left_col), F.col("y").alias(right_col), (common / (F.size(x) + F.size(y) - common)).alias("similarity")
    ).where(F.col("similarity") >= threshold - 1e-12)
