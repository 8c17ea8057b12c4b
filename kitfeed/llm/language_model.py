"""A language classifier that reads bytes through learned filters.

A text is cut into windows of a fixed number of bytes. Filters of several widths slide
over a window; each filter keeps its highest response, and a softmax over these responses
gives the probability of each language. A text's probabilities are the mean of its
windows', so texts of any length are read whole. Filters and softmax are trained with
numpy by stochastic gradient descent on a bounded sample of labelled texts.

Bytes are looked up, not multiplied: a filter holds one number per byte value and place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitfeed.llm.quality_model import held_out
from kitfeed.llm.words import pieces

SIZE = 256  # bytes in a window
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
AT_ONCE = 64  # windows whose responses are in memory together, 1 MB a width
SPACE = 0x20
UNKNOWN = "und"


def windows(raw: np.ndarray) -> np.ndarray:
    """All bytes of a text in rows of ``SIZE``, overlapping so that no filter misses a place; at least one row."""
    step = SIZE - max(WIDTHS) + 1
    rows = max(1, -(-(len(raw) - max(WIDTHS) + 1) // step))
    filled = np.full((rows - 1) * step + SIZE, SPACE, np.uint8)
    filled[: len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(filled, SIZE)[::step]


@dataclass
class LanguageModel:
    """``filters[i]`` has shape (width, 256, FILTERS); ``out`` and ``bias`` belong to the softmax."""

    languages: list[str]
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def responses(self, rows: np.ndarray) -> list[np.ndarray]:
        """For each width, what its filters respond at every place of every window."""
        found = []
        for filters in self.filters:
            places = SIZE - len(filters) + 1
            sums = filters[0].take(rows[:, :places], axis=0)
            for k in range(1, len(filters)):
                sums += filters[k].take(rows[:, k : k + places], axis=0)
            found.append(sums)
        return found

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The probability of each language for each window."""
        parts = [rows[at : at + AT_ONCE] for at in range(0, len(rows), AT_ONCE)]
        highest = [np.concatenate([r.max(axis=1) for r in self.responses(part)], axis=1) for part in parts]
        return softmax(np.concatenate(highest) @ self.out + self.bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, labels: list[str], steps: int = 1200, batch: int = 64, rate: float = 0.5, seed: int = 5) -> LanguageModel:
    """Fit a model to windows and their languages. Each language has the same say, however many windows it has."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    model = LanguageModel(languages, filters, out, np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return model
    classes = np.searchsorted(languages, labels)
    members = [np.flatnonzero(classes == c) for c in range(len(languages))]
    for step in range(steps):
        chosen = rng.integers(0, len(languages), batch)
        some = rows[[members[c][rng.integers(len(members[c]))] for c in chosen]]
        found = model.responses(some)
        best = np.concatenate([r.max(axis=1) for r in found], axis=1)
        error = softmax(best @ model.out + model.bias)
        error[np.arange(batch), chosen] -= 1
        now = rate * (1 - step / steps) / batch
        back = now * (error @ model.out.T)
        model.out -= now * (best.T @ error)
        model.bias -= now * error.sum(axis=0)
        for i, one in enumerate(model.filters):
            places, change = found[i].argmax(axis=1), 10 * back[:, i * FILTERS : (i + 1) * FILTERS]
            for k in range(len(one)):
                np.subtract.at(one[k], (np.take_along_axis(some, places + k, axis=1), np.arange(FILTERS)), change)
    return model


def fit_languages(docs: DataFrame, texts: int = 4000, per_text: int = 4) -> LanguageModel:
    """Learn ``lang`` from at most ``texts`` labelled texts, none held out, as many of each language.

    Of a language, the texts with the smallest hash of their id are taken, and of a text up
    to ``per_text`` windows spread over its whole length. Null ids, texts and languages are
    left out. Without any label, the model knows no language.
    """
    marked = docs.select(F.col("doc_id").alias("_id"), F.col("lang").alias("_lang")).where("_id is not null and _lang is not null and text is not null")
    marked = marked.where(~held_out("_id")).withColumn("_hash", F.xxhash64("_id"))
    sizes = marked.groupBy("_lang").agg(F.count("*").alias("_rows"))
    share = max(1, texts // max(1, sizes.count()))
    low = marked.join(sizes, "_lang").where(F.pmod("_hash", F.lit(1 << 32)) <= (1 << 32) * (2.0 * share + 20) / F.col("_rows"))  # some twice as many as needed
    order = Window.partitionBy("_lang").orderBy(F.pmod("_hash", F.lit(1 << 32)), "_id")
    picked = low.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= share).select("_id", "_lang").distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, held = [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                found = windows(np.frombuffer(text, np.uint8))
                for place in np.unique(np.linspace(0, len(found) - 1, per_text).astype(np.int64)):
                    row.append(i)
                    held.append(found[place].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("_lang").take(pa.array(row, pa.int64())), pa.array(held, pa.binary())], ["lang", "bytes"])

    texts = docs.select(F.col("doc_id").alias("_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    found = texts.join(F.broadcast(picked), "_id").select("text", "_lang").mapInArrow(cut, "lang string, bytes binary").collect()
    found.sort(key=lambda r: (r.lang, bytes(r.bytes)))
    return train(np.frombuffer(b"".join(r.bytes for r in found), np.uint8).reshape(-1, SIZE), [r.lang for r in found])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language of every row's whole text and its probability.

    A text that is null or has no letter gets ``und`` and the score 0, and so does every
    text if the model knows no language. Repeated rows each give a row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in pieces(batch, "text"):
                texts = part.column("text")
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                name, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                chosen = np.flatnonzero(lettered) if model.languages else []
                if len(chosen):
                    cut = [windows(np.frombuffer(t, np.uint8)) for t in texts.take(pa.array(chosen)).cast(pa.binary()).to_pylist()]
                    sizes = np.array([len(c) for c in cut])
                    odds = np.add.reduceat(model.probabilities(np.concatenate(cut)), np.cumsum(sizes) - sizes) / sizes[:, None]
                    for i, best, p in zip(chosen, odds.argmax(axis=1), odds.max(axis=1)):
                        name[i], score[i] = model.languages[best], min(1.0, float(p))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(name, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
