"""The language classifier on texts of made-up languages that it did not learn from."""

from __future__ import annotations

import random
import zlib

import numpy as np

from kitfeed.llm.language_model import SIZE, fit_languages, predict_languages, windows
from kitfeed.llm.quality_model import held_out

SYLLABLES = {"aa": "ba ke lo mi", "bb": "ßu öm ra te", "cc": "да не ко ми"}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(240):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(rng.choice([4, 60, 500]))]
        rows.append((i, " ".join(words), lang))
    rows += [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 -- 3", None), (None, "ba ke lo mi", "aa"), (1003, "да не " * 50_000, None), (1003, "да не " * 50_000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", held_out("doc_id"))
    model = fit_languages(table)
    assert model.languages == sorted(SYLLABLES)
    found = predict_languages(table, model).collect()
    held = [r.lang_pred == rows[r.doc_id][2] for r in found if r.doc_id is not None and r.doc_id < 240 and held_out_row(r.doc_id)]
    assert len(found) == len(rows) and len(held) > 20 and sum(held) / len(held) > 0.95
    rest = sorted((r.doc_id or 0, r.lang_pred) for r in found if r.doc_id is None or r.doc_id >= 240)
    assert rest == [(0, "aa"), (1000, "und"), (1001, "und"), (1002, "und"), (1003, "cc"), (1003, "cc")]
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.lang_pred == "und") for r in found)


def held_out_row(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_without_labels_nothing_is_known(spark):
    table = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = fit_languages(table)
    assert [(r.lang_pred, r.score) for r in predict_languages(table, model).collect()] == [("und", 0.0)]
    assert predict_languages(table.limit(0), model).collect() == []


def test_windows_hold_every_run_of_bytes():
    for n in (0, 1, 3, 4, SIZE - 1, SIZE, SIZE + 1, 3 * SIZE):
        raw = np.arange(n) % 251
        seen = {bytes(w[i : i + 4]) for w in windows(raw.astype(np.uint8)) for i in range(SIZE - 3)}
        assert {bytes(raw[i : i + 4].astype(np.uint8)) for i in range(n - 3)} <= seen
