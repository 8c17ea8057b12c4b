"""Packing documents into training sequences of a fixed size.

Each document becomes its token ids and an end mark; only one longer than a sequence
is cut. How pieces combine depends on their lengths alone, and there are no more
lengths than tokens in a sequence, so the plan is made from the count of pieces per
length, however many pieces there are:

1. Take the longest piece left. Its gap is closed exactly by one, two or three pieces
   if an index of single lengths and of pair sums finds such lengths (a triple is a
   single plus a pair).
2. Otherwise the longest piece that fits goes in, and the rest of the gap is tried again.
3. The combination is used as often as the counts allow, which uses up a length.

Then every piece takes the place that its number among the pieces of its length has
in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.llm.numbering import running_total
from kitfeed.llm.tokens import encoder, read_vocabulary
from kitfeed.llm.words import pieces as text_pieces
from kitfeed.sources.scratch import Scratch

RANK_BITS = 48  # a plan's key is the length above these bits and the piece's number below


def cut_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and token_ids (little-endian unsigned 32-bit).

    A null text counts as an empty one, which is a piece of the end mark alone. Equal
    rows each give their own pieces. Other columns are left out.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_pieces(batch, "text", 4 << 20):
                ids = encoder(vocabulary).encode(part.column("text"))
                row, start, held = [], [], []
                for i, one in enumerate(ids):
                    one += end
                    for a in range(0, len(one), 4 * size):
                        row.append(i)
                        start.append(a // 4)
                        held.append(one[a : a + 4 * size])
                start = np.array(start, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array((start // size).astype(np.int32)), pa.array(start),
                     pa.array(np.array([len(b) // 4 for b in held], np.int64)), pa.array(held, pa.binary())],
                    ["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, token_ids binary")


class LengthIndex:
    """Counts of pieces per length, with the number of different pairs of lengths for each sum."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.there = counts > 0
        self.size = len(counts) - 1
        self.pair_sums = np.zeros(self.size + 1, np.int64)
        lengths = np.flatnonzero(self.there)
        for x in lengths:
            sums = x + lengths[lengths > x]
            self.pair_sums[sums[sums <= self.size]] += 1

    def use(self, pattern: Counter, times: int) -> None:
        for length, n in pattern.items():
            self.counts[length] -= n * times
            if self.counts[length] == 0:
                self.there[length] = False
                sums = length + np.flatnonzero(self.there)
                self.pair_sums[sums[sums <= self.size]] -= 1

    def longest(self, most: int, taken: Counter) -> int:
        """The longest length up to ``most`` of which more are left than taken; 0 if none."""
        for length in np.flatnonzero(self.there[: most + 1])[::-1]:
            if self.counts[length] > taken[length]:
                return int(length)
        return 0

    def left(self, lengths: list[int], taken: Counter) -> bool:
        return all(self.counts[x] >= taken[x] + n for x, n in Counter(lengths).items())

    def pair(self, gap: int, taken: Counter, with_: tuple[int, ...] = ()) -> list[int]:
        there = self.there[: gap + 1]
        for x in np.flatnonzero(there & there[::-1])[::-1]:
            if 2 * x < gap:
                break
            if self.left(found := [*with_, int(x), int(gap - x)], taken):
                return found
        return []

    def closing(self, gap: int, taken: Counter) -> list[int]:
        """One, two or three lengths that add up to ``gap``, or none."""
        if self.left([gap], taken):
            return [gap]
        if found := self.pair(gap, taken):
            return found
        there = self.there[: gap + 1]
        for x in np.flatnonzero(there & (self.pair_sums[: gap + 1][::-1] > 0))[::-1]:
            if found := self.pair(int(gap - x), taken, (int(x),)):
                return found
        return []


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go, from ``counts[length]``.

    Columns: key (length and number of its first piece), first sequence, offset there.
    The pieces that follow go to the sequences that follow.
    """
    index, placed, plan, sequence = LengthIndex(counts), np.zeros(len(counts), np.int64), [], 0
    while first := index.longest(index.size, Counter()):
        order, taken, gap = [first], Counter([first]), index.size - first
        while gap:
            more = index.closing(gap, taken) or [index.longest(gap, taken)]
            if not more[0]:
                break
            order += more
            taken.update(more)
            gap -= sum(more)
        times = int(min(index.counts[x] // n for x, n in taken.items()))
        offset = 0
        for length in order:
            plan.append(((length << RANK_BITS) + placed[length], sequence, offset))
            placed[length] += times
            offset += length
        index.use(taken, times)
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 3)


def place_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add sequence_id and offset to stored pieces: rows with doc_id, piece and length up to ``size``.

    Other columns pass through. Sequences are filled without gaps from offset 0. An
    empty table gives an empty result.
    """
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # as many rows as lengths, at most ``size``
        counts[length] = n
    plan = plan_sequences(counts)
    numbered = running_total(pieces.withColumn("_one", F.lit(1)), "_one", ["doc_id", "piece"], ["length"], "_number").drop("_one")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # all texts are cut, and the worker lives on: later steps need the memory of the words it remembers
        for batch in batches:
            key = (batch.column("length").to_numpy() << RANK_BITS) + batch.column("_number").to_numpy()
            use = plan[np.searchsorted(plan[:, 0], key, side="right") - 1]
            kept = [c for c in batch.schema.names if c != "_number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(use[:, 1] + key - use[:, 0]), pa.array(use[:, 2])],
                [*kept, "sequence_id", "offset"])

    schema = pieces.limit(0).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.select(*pieces.columns, "_number").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """The packed sequences' pieces with their token ids; see ``cut_documents`` and ``place_pieces``."""
    return place_pieces(Scratch(docs.sparkSession).store(cut_documents(docs, tokenizer_file, size), "pieces"), size)
