"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function gives every shingle a value; a document's sketch is its ``k``
smallest values, a uniform sample of its set. Documents with equal sets form a class,
and the classes are linked:

1. Inverted lists of the retained values say how many classes retain a value. Two
   sets that are similar enough share more than half of their sketches, so they share a
   value among the rarer half of each, and only that half stays in the lists. Lines and
   passages that many texts share are common values and hardly ever stay.
2. A short list gives all its pairs. A long list gives each member with the list's
   most central class, the one whose values are the most common: edits of one text are
   closest to that text. So lists of any length give a number of pairs in proportion.
3. The smallest values of two sketches' union estimate the similarity; pairs far below
   the threshold end there, and the others are confirmed on their full sets. Confirmed
   links make components.
4. What is left of a long list are its members outside the list's main component. They
   are compared with the whole list, dealt into blocks of bounded size, on full sets and
   inside the tasks. No pair becomes a row: a task returns only links that join two
   components, fewer than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.llm.words import hash_words, pieces, shingles
from kitfeed.operators.components import component_labels
from kitfeed.sources.scratch import Scratch

SHORT_LIST = 32
BLOCK_SETS, BLOCK_VALUES = 2048, 1 << 20  # most sets, and hashes in them, of a long list that a task compares with as many others
COLUMNS = 4096  # hashes that are compared at a time, 32 MB a side
MARGIN = 0.3  # an estimate from 64 values is off by more in one of a billion pairs


def shingle_sets(docs: DataFrame, n: int, k: int | None = None) -> DataFrame:
    """(doc_id, n_shingles, print, hashes): size and 128-bit print of each text's set of
    ``n``-word shingles, with its ``k`` smallest hashes in order, or all of them."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                found = [np.unique(shingles(words, n).view(np.int64)) for words in hash_words(part.column("text"), lower=True)]
                sizes = np.array([len(s) for s in found], np.int64)
                kept = [s[:k] for s in found]
                ends = np.cumsum([0, *(len(s) for s in kept)])
                prints = [xxhash.xxh3_128_digest(s.tobytes()) for s in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(prints, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*kept, np.zeros(0, np.int64)])))],
                    ["doc_id", "n_shingles", "print", "hashes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        sets, f"doc_id {kind}, n_shingles long, print binary, hashes array<long>")


def _with_hashes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with the hashes of both sides as ``x`` and ``y``."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("x")), "a")
    return both.join(sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("y")), "b")


def similar_pairs(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, k: int, percent: int) -> DataFrame:
    """Of (a, b) rows, those whose full sets have ``percent`` of their union in common.

    Sketches are a small part of the sets, so they decide first which sets are read.
    """
    union = F.slice(F.sort_array(F.array_union("x", "y")), 1, k)
    shared = F.size(F.array_intersect(union, F.array_intersect("x", "y")))
    near = _with_hashes(pairs, sketches).where(shared >= (percent / 100 - MARGIN) * F.size(union)).select("a", "b")
    return confirmed_pairs(near, sets, percent)


def confirmed_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of (a, b) rows, those whose full sets have ``percent`` of their union in common."""
    common = F.size(F.array_intersect("x", "y"))
    return _with_hashes(pairs, sets).where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")


def common_sizes(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each of the sets ``left`` has in common with each of ``right``."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    row, place = row[shared[place]], (np.cumsum(shared) - 1)[place[shared[place]]]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(shared.sum()), COLUMNS):
        some = slice(*np.searchsorted(place, [at, at + COLUMNS]))
        marks = np.zeros((len(sets), COLUMNS), np.float32)
        marks[row[some], place[some] - at] = 1
        common += marks[left] @ marks[right].T
    return common


def joining_links(a: np.ndarray, b: np.ndarray, component: np.ndarray) -> np.ndarray:
    """Which of the links between members ``a[i]`` and ``b[i]`` are enough to join all components that they join."""
    root = {c: c for c in np.unique(component).tolist()}

    def top(c: int) -> int:
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    ends = np.sort(np.stack([component[a], component[b]]), axis=0)
    _, first = np.unique(ends, axis=1, return_index=True)
    kept = []
    for i in first.tolist():
        x, y = top(int(component[a[i]])), top(int(component[b[i]]))
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append(i)
    return np.array(kept, np.int64)


def links_of_the_rest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) links that join the components within each list, as far as its full sets are similar.

    ``members`` has (value, doc_id, size, component) rows, a list for each value. A list's
    main component is the one with the most members; its members are linked already and
    are compared with the others only.
    """
    parts = members.groupBy("value", "component").agg(F.count("*").alias("n"), F.sum("size").alias("hashes"))
    blocks = lambda n, hashes: F.ceil(F.greatest(n / BLOCK_SETS, hashes / BLOCK_VALUES)).cast("int")
    whole = parts.groupBy("value").agg(F.sum("n").alias("n"), F.sum("hashes").alias("hashes"), F.max(F.struct("n", "component", "hashes")).alias("main")).where("n > main.n")
    whole = whole.select("value", F.col("main.component").alias("main"), blocks(F.col("n"), F.col("hashes")).alias("all"),
                         blocks(F.col("n") - F.col("main.n"), F.col("hashes") - F.col("main.hashes")).alias("others"))
    dealt = members.join(whole, "value").withColumn("hash", F.xxhash64("doc_id"))
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    deal = lambda n: F.pmod("hash", F.col(n)).cast("int")
    left = dealt.select("value", "doc_id", "component", deal("all").alias("i"), F.explode(upto("others")).alias("j"), F.lit(False).alias("other"))
    right = dealt.where("component <> main").select("value", "doc_id", "component", F.explode(upto("all")).alias("i"), deal("others").alias("j"), F.lit(True).alias("other"))
    placed = left.unionAll(right).groupBy("value", "i", "j", "doc_id").agg(
        F.first("component").alias("component"), F.max("other").alias("other"), (F.count("*") > F.max("other").cast("int")).alias("dealt"))
    kind = members.schema["doc_id"].dataType.simpleString()

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, sets = group.column("doc_id").combine_chunks(), [h.values.to_numpy() for h in group.column("hashes")]
        component = group.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        left, right = (np.flatnonzero(group.column(c).to_numpy()) for c in ("dealt", "other"))
        sizes = np.array([len(s) for s in sets])
        common = common_sizes(sets, left, right)
        alike = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
        x, y = np.nonzero(alike & (component[left][:, None] != component[right]))
        a, b = left[x], right[y]
        kept = joining_links(a, b, component)
        return pa.table({"a": ids.take(pa.array(a[kept])), "b": ids.take(pa.array(b[kept]))})

    return placed.join(sets.select("doc_id", "hashes"), "doc_id").groupBy("value", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, k: int = 64) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id that links reach from each document.

    Documents are linked when ``100 * common >= percent * union`` holds for their sets of
    ``n``-word shingles; a text with fewer words is one shingle. Texts that are null or have
    no words are linked with nothing. Rows with a null doc_id have a null component and
    link nothing; rows that repeat a doc_id each give a row and are linked as one document.
    """
    scratch = Scratch(docs.sparkSession)
    sketches = scratch.store(shingle_sets(docs, n, k), "sketches")
    classes = sketches.where("doc_id is not null and n_shingles > 0").groupBy("print").agg(
        F.min("doc_id").alias("doc_id"), F.first("hashes").alias("hashes"))
    classes = scratch.store(classes, "classes")

    values = classes.select("doc_id", F.size("hashes").alias("kept"), F.explode("hashes").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    common = scratch.store(common, "common")  # a join with a stored table can split a value that most classes retain
    ranked = values.join(common, "value").groupBy("doc_id").agg(
        F.first("kept").alias("kept"), F.sum("members").alias("central"), F.sort_array(F.collect_list(F.struct("members", "value"))).alias("shared"))
    left = F.ceil(F.col("kept") / 2) - F.col("kept") + F.size("shared")  # values of one class are the rarest
    rare = ranked.where(left > 0).select("doc_id", (F.col("central") / F.col("kept")).alias("central"), F.explode(F.slice("shared", 1, left.cast("int"))).alias("v"))
    rare = scratch.store(rare.select("doc_id", "central", "v.value"), "rare")
    scratch.drop("common")
    sizes = rare.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    lists = scratch.store(rare.join(scratch.store(sizes, "sizes"), "value"), "lists")
    scratch.drop("rare")

    short, long = lists.where(F.col("members") <= SHORT_LIST), lists.where(F.col("members") > SHORT_LIST)
    pairs = short.select("value", F.col("doc_id").alias("a")).join(short.select("value", F.col("doc_id").alias("b")), "value").where("a < b").select("a", "b")
    centre = long.groupBy("value").agg(F.max_by("doc_id", F.struct("central", "doc_id")).alias("a"))
    pairs = pairs.unionAll(long.join(centre, "value").where("a <> doc_id").select(F.least("a", "doc_id"), F.greatest("a", "doc_id")))
    texts = docs.select("doc_id", "text").join(lists.select("doc_id").distinct(), "doc_id")
    sets = scratch.store(shingle_sets(texts, n).dropDuplicates(["doc_id"]), "sets")
    links = scratch.store(similar_pairs(scratch.store(pairs.distinct(), "pairs"), classes, sets, k, percent), "links")
    labels = component_labels(links, "a", "b").withColumnRenamed("node", "doc_id")

    members = long.join(labels, "doc_id", "left").join(sets.select("doc_id", F.col("n_shingles").alias("size")), "doc_id").select(
        "value", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
    more = scratch.store(links_of_the_rest(scratch.store(members, "members"), sets, percent), "more_links")
    if not more.isEmpty():
        labels = component_labels(labels.select(F.col("doc_id").alias("a"), F.col("component").alias("b")).unionAll(more), "a", "b").withColumnRenamed("node", "doc_id")

    whole = classes.select("print", "doc_id").join(labels, "doc_id", "left").select("print", F.coalesce("component", "doc_id").alias("_class"))
    out = sketches.select("doc_id", "n_shingles", "print").join(whole, "print", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("_class"))).otherwise(
        F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of near duplicates, the smallest doc_id; columns as they came.

    Rows with a null doc_id stay, and so do repeated rows of a kept document.
    """
    gone = near_duplicates(docs, n, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
