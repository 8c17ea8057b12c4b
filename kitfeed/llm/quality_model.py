"""A text quality classifier on learned subword embeddings.

A word's features are the word itself and its character n-grams, hashed into a table
of learned vectors. A word that repeats the one before it adds one more word, the
same for all, so that stuttering texts can be told. A text is the mean of its words, a word the mean of its features,
and a softmax over that mean gives the probability of each label. The table is trained
with numpy by stochastic gradient descent on a bounded sample of labelled texts.

After training, a feature matters only through what it adds to the difference of the
two labels' logits, so the table shrinks to one number per feature, which goes to the
executors to score texts of any length.
"""

from __future__ import annotations

import math
import operator
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitfeed.llm.words import pieces

FEATURES = 1 << 15
KEPT_WORDS = 500_000  # words whose value a worker remembers, about 60 MB
SHORT_WORD = 64  # characters; longer ones, as in scripts without spaces, hardly come again and are not remembered
PIECE = 1 << 16  # characters of a word whose features are in memory at a time


AGAIN = " again"  # holds a space, so no text has it as a word


def text_words(text: str) -> list[str]:
    words = text.split()
    return words + [AGAIN] * sum(map(operator.eq, words, words[1:]))


@lru_cache(1 << 17)  # about 20 MB
def gram_feature(gram: str) -> int:
    return zlib.crc32(gram.encode("utf-8", "replace")) % FEATURES


def word_features(word: str) -> Iterator[list[int]]:
    """Hashes of the word and of all its runs of 1, 3 and 4 characters, ends marked, in lists of bounded length."""
    data = f"<{word}>"
    found = [zlib.crc32(f"{word} ".encode("utf-8", "replace")) % FEATURES]
    for at in range(0, len(data), PIECE):
        grams = [data[i : i + n] for n in (1, 3, 4) for i in range(at, min(at + PIECE, len(data) - n + 1))]
        yield [*found, *map(gram_feature, grams)]
        found = []


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a whole text and their weights, which add up to 1 unless it has no words."""
    words = Counter(text_words(text))
    ids, weights, total = [], [], sum(words.values())
    for word, n in words.items():
        found = Counter()
        for features in word_features(word):
            found.update(features)
        share = n / total / found.total()
        ids += found
        weights += [share * times for times in found.values()]
    summed = np.bincount(np.array(ids, np.int64), weights, FEATURES) if ids else np.zeros(FEATURES)
    there = np.flatnonzero(summed)
    return there.astype(np.int32), summed[there].astype(np.float32)


@dataclass
class QualityModel:
    """``values[f]`` is what feature ``f`` adds to the logit of label 1 over label 0."""

    values: list[float]
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def word_value(self, word: str) -> float:
        value = self.known.get(word)
        if value is None:
            total = size = 0
            for features in word_features(word):
                total += sum(map(self.values.__getitem__, features))
                size += len(features)
            value = total / size
            if len(word) <= SHORT_WORD:
                self.known[word] = value
        return value

    def score(self, text: str) -> float:
        """Probability of label 1, from 0 to 1; a text without words gets the bias alone."""
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        words = text_words(text)
        logit = self.bias + (math.fsum(map(self.word_value, words)) / len(words) if words else 0.0)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, logit))))


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], size: int = 16, steps: int = 1500, rate: float = 20.0,
          batch: int = 32, seed: int = 7) -> QualityModel:
    """Fit the feature vectors and the softmax to (features, weights, label 0 or 1) rows.

    With rows of one label, or none, the model gives the share of label 1 (a half for no rows).
    """
    labels = np.array([y for _, _, y in samples], np.int64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.array([0.0, math.log(share / (1 - share))], np.float32)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (FEATURES, size)).astype(np.float32)
    out = rng.normal(0, 0.1, (size, 2)).astype(np.float32)
    if len(set(labels.tolist())) < 2:
        return QualityModel([0.0] * FEATURES, float(bias[1]))
    samples = [s for s in samples if len(s[0])]
    step = 0
    while samples and step < steps:
        order = rng.permutation(len(samples))
        for at in range(0, len(order), batch):
            some = [samples[i] for i in order[at : at + batch]]
            weights = np.zeros((len(some), FEATURES), np.float32)
            for row, (ids, shares, _) in zip(weights, some):
                row[ids] = shares
            means = weights @ table
            logits = means @ out + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(some)), [s[2] for s in some]] -= 1
            now = rate * max(0.0, 1 - step / steps) / len(some)
            back = weights.T @ (error @ out.T)
            out -= 0.02 * now * (means.T @ error)
            bias -= 0.02 * now * error.sum(axis=0)
            table -= now * back
            step += 1
    return QualityModel((table @ (out[:, 1] - out[:, 0])).tolist(), float(bias[1] - bias[0]))


def held_out(doc_id: str) -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> QualityModel:
    """Learn ``labels.quality`` from at most ``rows`` labelled whole texts, none held out.

    The rows with the smallest hash of their id are taken. Null texts, ids and labels are
    left out, and so are labels other than 0 and 1.
    """
    marks = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_label")).where("_id is not null and _label in (0, 1)")
    picked = marks.where(~held_out("_id")).orderBy(F.xxhash64("_id"), "_id", "_label").limit(rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i.tobytes() for i, _ in rows], pa.binary()), pa.array([w.tobytes() for _, w in rows], pa.binary()), batch.column("_label")],
                ["ids", "weights", "label"])

    texts = docs.select(F.col("doc_id").alias("_id"), "text").where("text is not null").join(F.broadcast(picked), "_id")
    found = texts.select("text", "_label").mapInArrow(features, "ids binary, weights binary, label int").collect()
    found.sort(key=lambda r: (bytes(r.ids), bytes(r.weights), r.label))
    return train([(np.frombuffer(r.ids, np.int32), np.frombuffer(r.weights, np.float32), r.label) for r in found])


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add the score of every row's whole text; a null text counts as an empty one.

    A column that has the name already is replaced.
    """
    docs = docs.drop(name)
    sent = docs.sparkSession.sparkContext.broadcast(QualityModel(model.values, model.bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                scores = [sent.value.score(t or "") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, name])
        sent.value.known = {}  # the worker lives on, and later steps need its memory

    return docs.mapInArrow(score, docs.limit(0).withColumn(name, F.lit(0.0)).schema)
