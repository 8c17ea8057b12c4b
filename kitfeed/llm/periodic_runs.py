"""Runs of words that repeat with a fixed period, found while reading each text once.

Words that are equal ``lag`` words apart lie on a diagonal of the text's self-comparison.
Each word looks up its earlier occurrences, which open the diagonals of their lags; an
open diagonal grows with every further match, and gives its run as soon as it breaks.
Two rules keep the open diagonals few, whatever the text, and lose no run:

- A run's matches are at least as many as its period. So lags of ``v`` to ``2 * v`` need a
  look only at every ``v``-th word, for each power of two ``v``.
- Inside an open run, a multiple of its period gives the same run again and stays closed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitfeed.llm.words import pieces

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: list[bytes], least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A run is as long as its period goes on in both directions, at least two periods and
    ``least`` words; its period is its smallest one.
    """
    places: dict[bytes, list[int]] = {}
    opened: dict[int, int] = {}  # lag: place of the first word of its matches
    runs = []
    for i, word in enumerate([*words, None]):
        if opened:
            for lag in [g for g in opened if words[i - g] != word]:
                start = opened.pop(lag) - lag
                if i - start >= max(least, 2 * lag):
                    runs.append((start, i - start, lag))
        earlier = places.setdefault(word, [])
        if earlier and word is not None:
            reach = 2 * (i & -i)
            inside = [(g, first - g) for g, first in opened.items() if i - first >= g]  # open runs and their starts
            for j in reversed(earlier):
                lag = i - j
                if lag >= reach:
                    break
                if lag in opened or inside and any(j >= start and lag % g == 0 for g, start in inside):
                    continue
                first = i
                while first > lag and words[first - 1] == words[first - 1 - lag]:
                    first -= 1
                opened[lag] = first
                if i - first >= lag:
                    inside.append((lag, first - lag))
        earlier.append(i)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats; its first period stays."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """(doc_id, runs, text): each row's runs, and its text with every run cut to its first period.

    Words are runs of characters other than space and the ASCII controls tab to carriage
    return. ``runs`` holds (start, length, period) in words; the text's words are joined
    by one space. A null text counts as an empty one, which has no runs and stays empty.
    Every row gives one row, repeated ids and null ids included.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                found, left = [], []
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    words = (text or b"").split()  # splits bytes at exactly these six characters
                    runs = find_runs(words, least)
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    left.append(b" ".join(without_repeats(words, runs) if runs else words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, pa.list_(RUN)), pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, text string")
