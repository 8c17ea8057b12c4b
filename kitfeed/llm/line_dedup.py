"""Removing runs of lines that documents share.

A text is cut into chunks of lines where a rolling hash over the last lines' hashes
says so. The cuts depend on nearby lines only, so a shared passage gives the same
chunks wherever it stands, apart from its ends. For the ends, and for passages shorter
than a chunk, every two neighbouring lines with text are a run of their own, and so is
every line of over 50 words.

A line goes if it is in a chunk or run that occurs before, by doc_id and place, with the
same bytes. So the first copy of every line stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.llm.words import pieces
from kitfeed.sources.scratch import Scratch

LEAST_LINES = 2
SPACING = 2  # a line in so many ends a chunk
LONG_LINE = 50  # words; a longer line is a passage by itself


def line_chunks(text: str) -> list[str]:
    """The text in chunks that join to it again; one ends after a line chosen by its and the last line's hash.

    Chunks have two lines or more, unless the text has only one.
    """
    lines = text.split("\n")
    chunks, start, last = [], 0, 0
    for i, line in enumerate(lines[:-1]):
        code = zlib.crc32(line.encode("utf-8", "surrogatepass"))
        rolled = (last * 0x9E3779B1 + code) * 0x85EBCA6B & 0xFFFFFFFF
        last = code
        if (rolled >> 16) % SPACING == 0 and i + 1 - start >= LEAST_LINES and len(lines) - i - 1 >= LEAST_LINES:
            chunks.append("\n".join(lines[start : i + 1]) + "\n")
            start = i + 1
    return [*chunks, "\n".join(lines[start:])]


def line_runs(text: str) -> list[tuple[int, int]]:
    """(start, end) in lines, in order, of all that can go as one: chunks, neighbouring lines with text, and long lines."""
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line and not line.isspace()]
    runs = {(a, b + 1) for a, b in zip(filled, filled[1:])}
    runs.update((i, i + 1) for i in filled if len(lines[i]) > 2 * LONG_LINE and len(lines[i].split()) > LONG_LINE)
    ends = [0, *accumulate(chunk.count("\n") for chunk in line_chunks(text)[:-1]), len(lines)]
    runs.update((a, b) for a, b in zip(ends, ends[1:]) if b - a >= LEAST_LINES and any(map(str.strip, lines[a:b])))
    return sorted(runs)


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_print, text) to a row for each run that could go."""
    for batch in batches:
        for part in pieces(batch, "text"):
            row, number, code = [], [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                if text:
                    lines = text.split("\n")
                    for k, (a, b) in enumerate(line_runs(text)):
                        row.append(i)
                        number.append(k)
                        code.append(xxhash.xxh3_64_intdigest("\n".join(lines[a:b])) - (1 << 63))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row, pa.int64())), part.column("text_print").take(pa.array(row, pa.int64())),
                 pa.array(number, pa.int32()), pa.array(code, pa.int64())], ["doc_id", "text_print", "run", "code"])


def _suspect_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with their suspects to a row with the text of each suspect."""
    for batch in batches:
        for part in pieces(batch, "text"):
            out = {"doc_id": [], "text_print": [], "run": [], "code": [], "first": [], "bytes": []}
            for row in part.select(["doc_id", "text_print", "text", "suspects"]).to_pylist():
                if row["suspects"]:
                    lines, runs = row["text"].split("\n"), line_runs(row["text"])
                    for s in row["suspects"]:
                        a, b = runs[s["run"]]
                        for name, value in (("doc_id", row["doc_id"]), ("text_print", row["text_print"]), ("run", s["run"]),
                                            ("code", s["code"]), ("first", s["first"]), ("bytes", "\n".join(lines[a:b]))):
                            out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["doc_id"], batch.schema.field("doc_id").type), pa.array(out["text_print"], pa.int64()), pa.array(out["run"], pa.int32()),
                 pa.array(out["code"], pa.int64()), pa.array(out["first"], pa.bool_()), pa.array(out["bytes"], pa.string())], list(out))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with the numbers of the runs to drop to rows with what is left of the text."""
    for batch in batches:
        texts, removed = [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            runs = line_runs(text) if gone else []
            drop = {i for k in gone or () for i in range(*runs[k])}
            texts.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in drop) if drop else text)
            removed.append(len(drop))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["row", "left", "n_removed_lines"])


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["_id"]) & a["text_print"].eqNullSafe(b["_text"])


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Every row with the repeated runs of lines taken out of ``text``, and ``n_removed_lines``.

    Other columns stay as they came. Null texts are left alone.
    Rows that are equal in doc_id and text count as one document: all keep their first
    runs. A column called n_removed_lines is replaced.
    """
    docs = docs.drop("n_removed_lines").withColumn("text", F.col("text").cast("string"))
    scratch = Scratch(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_print"), "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = rows.select("doc_id", "text_print", "text").mapInArrow(_text_runs, f"doc_id {kind}, text_print long, run int, code long")
    runs = scratch.store(runs, "runs")
    repeated = runs.groupBy("code").agg(F.min(F.struct("doc_id", "text_print", "run")).alias("home"), F.count("*").alias("times")).where("times > 1")
    repeated = scratch.store(repeated, "repeated")  # a join with a stored table can split a run that most documents hold
    first = F.struct("doc_id", "text_print", "run") == F.col("home")
    suspects = runs.join(repeated, "code").groupBy(F.col("doc_id").alias("_id"), F.col("text_print").alias("_text")).agg(
        F.collect_set(F.struct("run", "code", first.alias("first"))).alias("suspects"))
    suspects = scratch.store(suspects, "suspects")

    texts = rows.join(suspects, _same(rows, suspects), "left").drop("_id", "_text").mapInArrow(
        _suspect_texts, f"doc_id {kind}, text_print long, run int, code long, first boolean, bytes string")
    texts = scratch.store(texts, "texts")
    homes = scratch.store(texts.where("first").select("code", F.col("bytes").alias("kept")).dropDuplicates(["code"]), "homes")
    gone = texts.where("not first").join(homes, "code").where("bytes = kept").groupBy(F.col("doc_id").alias("_id"), F.col("text_print").alias("_text")).agg(
        F.collect_set("run").alias("gone"))

    left = rows.join(gone, _same(rows, gone), "left").select("row", "text", "gone")
    kept = left.mapInArrow(_without, left.select("row", F.col("text").alias("left"), F.lit(0).cast("long").alias("n_removed_lines")).schema)
    return kept.select(*(F.col("left").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns), "n_removed_lines")
