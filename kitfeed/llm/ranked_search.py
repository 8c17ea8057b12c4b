"""Ranked word search over many texts with bit-sliced signatures.

The index is a table of blocks, each with the texts of one task that are of like size:

- A signature per text is a Bloom filter of its terms. It is stored in slices: a row of
  bits says which of the block's texts have that bit. The slices of a term's bits, and-ed,
  give all texts that may hold the term. They never miss one, but may name some too many.
- A term that occurs two, four or eight times is entered again for each of these levels,
  so the slices also bound how often it occurs.
- The texts' terms and counts lie beside the slices, for exact scores.

For each query, the sums of its terms' highest possible scores bound every text of a
block. Texts that can still be among the best found so far are scored exactly; the others
are provably not among them. Each task keeps the best of its blocks, so what it returns
does not grow with the texts.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitfeed.llm.words import hash_words, mix, pieces
from kitfeed.sources.scratch import Scratch

TERM_BYTE = np.zeros(256, bool)
TERM_BYTE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
PART = 4 << 20  # bytes of text that a task turns into blocks at a time
BLOCK = 1024  # texts
AT_ONCE = 64  # texts whose bits are unpacked in memory
BITS_PER_KEY, PROBES = 12, 4  # one of 150 absent terms passes for present
LEVELS = (2, 4, 8)
QUERIES = 500  # that one pass over the index answers


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of every distinct term of each text, sorted, and the texts' terms with repeats."""
    found = hash_words(texts, lower=True, word_byte=TERM_BYTE)
    sizes = np.diff(found.starts)
    text, term = np.repeat(np.arange(len(sizes)), sizes), found.codes
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1])))[: len(term)]
    return text[first], term[first], np.diff(np.append(first, len(term))), sizes


def slots(terms: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The slices, one row per term, that a term has at a level of its count."""
    keys = mix(terms + np.uint64(level))
    return np.stack([mix(keys + np.uint64(i)) % np.uint64(bits) for i in range(PROBES)], axis=1).astype(np.int64)


def signature_slices(text: np.ndarray, term: np.ndarray, count: np.ndarray, texts: int, bits: int) -> np.ndarray:
    """The bitmaps of a block: one row per bit, one column per eight texts. The rows are sorted by text."""
    slices = np.empty((bits, -(-texts // 8)), np.uint8)
    for at in range(0, texts, AT_ONCE):
        rows = slice(*np.searchsorted(text, [at, at + AT_ONCE]))
        marks = np.zeros((bits, min(AT_ONCE, texts - at)), bool)
        for level in (1, *LEVELS):
            there = count[rows] >= level
            marks[slots(term[rows][there], level, bits), text[rows][there][:, None] - at] = True
        slices[:, at // 8 : (at + AT_ONCE) // 8] = np.packbits(marks, axis=1)
    return slices


def index_blocks(ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """The blocks of some texts, each of texts of like size; see ``build_index``."""
    text, term, count, sizes = text_terms(texts)
    distinct = np.bincount(text, minlength=len(sizes))
    ends = np.cumsum(distinct)
    keys = distinct + sum(np.bincount(text[count >= level], minlength=len(sizes)) for level in LEVELS)
    order = np.argsort(keys, kind="stable")
    order = order[keys[order] > 0]
    like = np.log2(keys[order]).astype(np.int64) // 2
    for group in np.split(order, np.flatnonzero(np.diff(like)) + 1):
        for at in range(0, len(group), BLOCK):
            some = np.sort(group[at : at + BLOCK])
            rows = np.concatenate([np.arange(ends[i] - distinct[i], ends[i]) for i in some])
            bits = int(keys[some].max()) * BITS_PER_KEY
            slices = signature_slices(np.repeat(np.arange(len(some)), distinct[some]), term[rows], count[rows], len(some), bits)
            row = {"texts": len(some), "terms": int(sizes[some].sum()), "bits": bits, "slices": slices.tobytes(),
                   "sizes": sizes[some].tobytes(), "ends": np.cumsum(distinct[some]).tobytes(),
                   "term": term[rows].tobytes(), "count": count[rows].astype("<u4").tobytes()}
            yield pa.RecordBatch.from_arrays([pa.array([ids.take(pa.array(some)).to_pylist()], pa.list_(ids.type)), *(pa.array([v]) for v in row.values())], ["ids", *row])


def build_index(docs: DataFrame) -> DataFrame:
    """One row per block of texts: ids, sizes in terms, slices, and the terms with their counts.

    Terms are runs of digits, ASCII letters and all characters beyond ASCII; A-Z count as
    a-z. Rows without a doc_id, or without a term in their text, are left out; rows that
    repeat a doc_id count as texts of their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", PART):
                yield from index_blocks(part.column("doc_id"), part.column("text"))

    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(blocks, f"ids array<{kind}>, texts long, terms long, bits long, slices binary, sizes binary, ends binary, term binary, count binary")


@dataclass
class Queries:
    """The distinct terms of some queries with their weights, and each query's terms with repeats, as places among them."""

    terms: np.ndarray
    queries: list[np.ndarray]
    weights: np.ndarray
    texts: int = 0
    all_terms: int = 1

    def score(self, term: np.ndarray, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What ``count`` occurrences of a term add to the score of a text of ``size`` terms."""
        length = 25 + 75 * size * self.texts // self.all_terms
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length))


class Block:
    """A block of the index, as read by the search."""

    def __init__(self, row: dict, queries: Queries):
        self.ids, self.queries = row["ids"], queries
        self.sizes, self.ends, self.term, self.count = (np.frombuffer(row[c], t) for c, t in (("sizes", "<i8"), ("ends", "<i8"), ("term", "<u8"), ("count", "<u4")))
        self.slices = np.frombuffer(row["slices"], np.uint8).reshape(row["bits"], -1)

    def bounds(self) -> np.ndarray:
        """The highest score that each text (column) can have for each query (row)."""
        terms, bits = self.queries.terms, len(self.slices)
        there = lambda level: np.bitwise_and.reduce(self.slices[slots(terms, level, bits)], axis=1)
        seen = there(1)
        term, text = np.nonzero(np.unpackbits(seen, axis=1, count=len(self.sizes)))
        most = np.ones(len(term), np.int64)
        for level, beyond in zip(LEVELS, (*LEVELS[1:], None)):
            seen = seen & there(level)
            more = seen[term, text >> 3] >> (7 - (text & 7)) & 1 == 1
            most[more] = beyond - 1 if beyond else self.sizes[text[more]]
        highest = np.zeros((len(terms), len(self.sizes)))  # sums stay whole numbers far below 2 ** 53
        highest[term, text] = self.queries.score(term, most, self.sizes[text])
        return np.stack([highest[q].sum(axis=0) for q in self.queries.queries])

    def exact(self, query: np.ndarray, text: int) -> int:
        """The score of one text for one query."""
        rows = slice(self.ends[text - 1] if text else 0, self.ends[text])
        terms, wanted = self.term[rows], self.queries.terms[query]
        place = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
        found = terms[place] == wanted
        return int(self.queries.score(query[found], self.count[rows][place[found]].astype(np.int64), self.sizes[text]).sum())


def _weigh(index: DataFrame, queries: Queries) -> None:
    """Set the weights by how many of the index's texts hold each term."""
    spark = index.sparkSession
    queries.texts, queries.all_terms = index.agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(1))).first()
    sent = spark.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, holding = sent.value, np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for one in batch.column("term"):
                held = np.frombuffer(one.as_buffer(), "<u8")
                place = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
                holding += np.bincount(place[terms[place] == held], minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(holding)), pa.array(holding[holding > 0])], ["term", "texts"])

    holding = np.zeros(len(queries.terms), np.int64)
    for term, n in index.select("term").mapInArrow(count, "term long, texts long").groupBy("term").agg(F.sum("texts")).collect():
        holding[term] = n
    queries.weights = np.array([math.floor(1000 * math.log((2 * queries.texts + 2) / (2 * int(n) + 1))) for n in holding], np.int64)


def _best(index: DataFrame, queries: Queries, best: int) -> DataFrame:
    """(query, doc_id, score): the ``best`` texts of each task for each query, as places among the queries."""
    sent = index.sparkSession.sparkContext.broadcast(queries)
    ids = index.schema["ids"].dataType.elementType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, id_type = sent.value, None
        found: list[list[tuple]] = [[] for _ in queries.queries]
        least = np.ones(len(found))
        for batch in batches:
            id_type = batch.schema.field("ids").type.value_type
            for i in range(len(batch)):
                block = Block(batch.slice(i, 1).to_pylist()[0], queries)
                bounds = block.bounds()
                for q in np.flatnonzero(bounds.max(axis=1) >= least):
                    texts = np.flatnonzero(bounds[q] >= least[q])
                    for text in texts[np.argsort(-bounds[q, texts], kind="stable")]:
                        if bounds[q, text] < least[q]:
                            break
                        score = block.exact(queries.queries[q], int(text))
                        if score >= least[q]:
                            found[q] = heapq.nsmallest(best, [*found[q], (-score, block.ids[text])])
                            if len(found[q]) == best:
                                least[q] = max(1, -found[q][-1][0])
        if id_type is not None:
            rows = [(q, i, -s) for q, some in enumerate(found) for s, i in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], id_type), pa.array([r[2] for r in rows], pa.int64())], ["query", "doc_id", "score"])

    return index.select("ids", "bits", "slices", "sizes", "ends", "term", "count").mapInArrow(search, f"query int, doc_id {ids}, score long")


def search(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents for the text of each item, highest score first.

    The score adds up, over the item's terms with repeats, the term's rarity times a
    saturating function of its count in the document, less so in long documents. Equal
    scores rank by doc_id. Documents that share no weighty term with an item are not
    ranked, so an item can have fewer rows, and one without terms has none. Equal item
    rows count once; rows that repeat an item_id with another text are ranked apart.
    The items are answered in groups of ``QUERIES``, so any number of them fits.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    index = scratch.store(build_index(docs), "index")
    items = scratch.store(items.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct(), "items")
    groups = max(1, -(-items.count() // QUERIES))
    kind = items.schema["item_id"].dataType
    out = []
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        found = hash_words(pa.array([r.text for r in rows], pa.string()), lower=True, word_byte=TERM_BYTE)
        terms, place = np.unique(found.codes, return_inverse=True)
        queries = Queries(terms, np.split(place, found.starts[1:-1]), np.zeros(len(terms), np.int64))
        if len(terms):
            _weigh(index, queries)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query int, item_id {kind.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = _best(index, queries, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        out.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    while len(out) > 1:
        out = [a.unionAll(b) for a, b in zip(out[::2], out[1::2])] + out[len(out) // 2 * 2 :]
    return out[0]
