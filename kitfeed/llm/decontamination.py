"""Benchmark passages in documents, by a prefix-filtered join, in DataFrame operations only.

A benchmark item is cut into windows of ten consecutive words. A document that holds a
window holds all of its three-word shingles, so it is enough to join on one: the rarest
in the documents, which is the prefix of the window's shingles in order of rarity. The
shingle's place in the window and both lengths must allow the whole window there, and
the words are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.sources.scratch import Scratch

BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHINGLE = 3


def text_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased; none for null."""
    folded = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.filter(F.split(folded, BREAK, -1), lambda w: w != "")


def shingle_hashes(words: Column, n: int) -> Column:
    """Hash of each run of ``n`` words, in order."""
    at = F.sequence(F.lit(0), F.size(words) - n)
    return F.when(F.size(words) >= n, F.transform(at, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n))))).otherwise(F.array().cast("array<bigint>"))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, window, at, n, token): each window's words with each of its shingles and their places."""
    words = items.select("item_id", text_words(F.col("text")).alias("words")).where("size(words) > 0")
    width = F.least(F.lit(size), F.size("words"))
    starts = F.sequence(F.lit(1), F.size("words") - width + 1)
    windows = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("window")).distinct()
    n = F.least(F.lit(SHINGLE), F.size("window"))
    hashes = F.when(n == 1, shingle_hashes(F.col("window"), 1)).when(n == 2, shingle_hashes(F.col("window"), 2)).otherwise(shingle_hashes(F.col("window"), SHINGLE))
    return windows.select("item_id", "window", n.alias("n"), F.posexplode(hashes).alias("at", "token"))


def find_benchmark(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """(doc_id, n_words, hits, item_ids) for every row of ``docs``.

    ``hits`` are the places of the words inside any occurrence of a window, in order, and
    ``item_ids`` the items that the windows are from. An item with fewer than ``size``
    words is one window; one without words matches nothing. An item without an id still
    hits words. Repeated rows each give a row.
    """
    scratch = Scratch(docs.sparkSession)
    windows = scratch.store(item_windows(items, size), "windows")
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())  # at most SHINGLE rows
    texts = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("_print"), text_words(F.col("text")).alias("words"))
    tokens = scratch.store(windows.select("token", "n").distinct(), "tokens")
    met = texts.select("doc_id", "_print").limit(0).withColumns({"n_words": F.lit(0), "place": F.lit(0), "token": F.lit(0).cast("long"), "n": F.lit(0)})
    for n in lengths:
        placed = texts.select("doc_id", "_print", F.size("words").alias("n_words"), F.posexplode(shingle_hashes(F.col("words"), n)).alias("place", "token"))
        met = met.unionByName(placed.join(tokens.where(F.col("n") == n), "token"))
    met = scratch.store(met, "met")

    common = met.groupBy("token", "n").agg(F.count("*").alias("times"))
    rarest = windows.join(common, ["token", "n"]).groupBy("item_id", "window").agg(
        F.min(F.struct("times", "token", "n", "at")).alias("first"), F.count("*").alias("known"))
    all_known = F.col("known") == F.greatest(F.size("window") - SHINGLE + 1, F.lit(1))
    prefix = scratch.store(rarest.where(all_known).select("item_id", "window", "first.token", "first.n", "first.at"), "prefix")
    start = F.col("place") - F.col("at")
    possible = met.join(prefix, ["token", "n"]).where((start >= 0) & (start + F.size("window") <= F.col("n_words")))
    held = possible.groupBy(F.col("doc_id").alias("_id"), F.col("_print").alias("_text")).agg(
        F.collect_set(F.struct(start.alias("start"), "window", "item_id")).alias("possible"))

    both = texts.join(held, texts["doc_id"].eqNullSafe(held["_id"]) & texts["_print"].eqNullSafe(held["_text"]), "left")
    true = F.filter("possible", lambda p: F.slice("words", p["start"] + 1, F.size(p["window"])) == p["window"])
    found = both.select("doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(true, F.filter("possible", lambda p: F.lit(False))).alias("found"))
    covered = F.flatten(F.transform("found", lambda p: F.sequence(p["start"], p["start"] + F.size(p["window"]) - 1)))
    none = F.array()
    ids = F.array_distinct(F.filter(F.transform("found", lambda p: p["item_id"]), lambda i: i.isNotNull()))
    kind = items.schema["item_id"].dataType.simpleString()
    return found.select("doc_id", "n_words", F.coalesce(F.sort_array(F.array_distinct(covered)), none.cast("array<int>")).alias("hits"),
                        F.coalesce(ids, none.cast(f"array<{kind}>")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The documents that hold no window of a benchmark item; columns as they came.

    Rows that share a doc_id stay or go together; rows with a null doc_id stay. The ids to
    drop are stored first: while they are few, Spark sends them to the texts and no text moves.
    """
    gone = find_benchmark(docs, items, size).where("size(hits) > 0").select("doc_id").distinct()
    gone = Scratch(docs.sparkSession).store(gone, "gone")
    return docs.join(gone, "doc_id", "left_anti")
