"""Learned helpers: exact similarity pairs, held-out quality of the models, small made-up cases."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from kitfeed.operators import learning as ML
from kitfeed.operators.reports import active_raw
from kitfeed.operators import similarity as SI
from kitfeed.operators.similarity import similar_names
from kitfeed.plans import jobs as J
from kitfeed.sources.tables import PRODUCT_DETAILS, STOCK_LEVELS, Sources


def _grams(s):
    s = s.lower()
    return {s[i:i + 3] for i in range(len(s) - 2)}


def test_similar_part_names_equals_brute_force(spark, sf0001):
    got = {(r.orphan_name, r.part): r.similarity for r in J.similar_part_names(spark, sf0001).collect()}
    src = Sources(sf0001)
    orphans = [r.name for r in ML.orphan_names(active_raw(src.read(spark, "stock_levels")),
                                               src.read(spark, "product_details")).collect() if r.name]
    parts = {r.part for r in src.read(spark, "product_details").collect() if r.part is not None}
    want = {}
    for o in orphans:
        go = _grams(o)
        for p in parts:
            gp = _grams(p)
            if go and gp:
                j = len(go & gp) / len(go | gp)
                if j >= 0.8:
                    want[(o, p)] = j
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def test_similarity_join_small(spark):
    a = spark.createDataFrame([("MNT-000123",), ("ab",), ("SHOCK-ABSORBER-1",)], "name string")
    b = spark.createDataFrame([("MNT-000123 ",), ("MNT-000124",), ("shock-absorber-1",), ("zz",)], "part string")
    got = {(r.name, r.part) for r in similar_names(a, "name", b, "part", 0.8).collect()}
    assert ("SHOCK-ABSORBER-1", "shock-absorber-1") in got
    assert ("MNT-000123", "MNT-000123 ") in got
    assert all(n != "ab" for n, _ in got)


@pytest.mark.parametrize("threshold", [0.4, 0.6, 0.8, 1.0])
def test_similarity_join_finds_every_pair_of_short_and_long_names(spark, threshold):
    rng = random.Random(5)
    names = sorted({"".join(rng.choices("ab1", k=rng.randint(2, 14))) for _ in range(150)})
    left, right = names[::2], names[1::2] + names[:20]
    got = similar_names(spark.createDataFrame([(n,) for n in left], "l string"), "l",
                        spark.createDataFrame([(n,) for n in right], "r string"), "r", threshold)
    want = {(a, b) for a in left for b in set(right)
            if _grams(a) and _grams(b) and len(_grams(a) & _grams(b)) / len(_grams(a) | _grams(b)) >= threshold}
    assert sorted((r.l, r.r) for r in got.collect()) == sorted(want)


def test_numbered_names_meet_few_others(spark):
    names = spark.range(0, 30000, 7).select(F.format_string("SHK-%09d", "id").alias("name"), F.col("id"))
    names = names.select("id", F.transform(SI.trigrams(F.col("name")), lambda g: F.xxhash64(g)).alias("grams"))
    counts = names.select(F.explode("grams").alias("g")).groupBy(F.pmod("g", F.lit(SI.BUCKETS)).alias("b")).count().collect()
    weights = np.zeros(SI.BUCKETS)
    for bucket, n in counts:
        weights[bucket] = n
    left, right = (SI._keys(names, weights, 0.8, side) for side in (True, False))
    assert left.join(right, "key").count() < 100 * names.count()


def test_impute_cost_beats_median_on_held_out_rows(spark, sf001):
    products = Sources(sf001).read(spark, "product_details")
    train = ML.cost_training_rows(products).withColumn("_u", F.rand(42))
    fit, held = train.where("_u >= 0.2"), train.where("_u < 0.2")
    model = ML.fit_cost_model(fit)
    pred = ML.predict_cost(held, model).select("label", "predicted_cost").collect()
    med = statistics.median(r.label for r in fit.collect())
    err = statistics.median(abs(r.predicted_cost - r.label) / r.label for r in pred)
    base = statistics.median(abs(med - r.label) / r.label for r in pred)
    assert err <= 0.5 and err < base
    out = J.impute_product_cost(spark, sf001).collect()
    assert out and all(r.predicted_cost > 0 for r in out)


def test_kit_classifier_held_out_accuracy(spark, sf001):
    listings = Sources(sf001).read(spark, "listing_sets")
    rows = ML.kit_training_rows(listings).withColumn("_u", F.rand(7))
    fit, held = rows.where("_u >= 0.2"), rows.where("_u < 0.2")
    model = ML.fit_kit_classifier(fit)
    scored = ML.score_kits(model, held.drop("_text")).select("_label", "is_kit").collect()
    acc = sum((r._label == 1.0) == r.is_kit for r in scored) / len(scored)
    assert acc >= 0.95
    out = J.kit_listing_classifier(spark, sf001).collect()
    assert all((r.kit_probability >= 0.5) == r.is_kit and 0 <= r.kit_probability <= 1 for r in out)


def test_anomaly_flags_outlier(spark):
    t = dt.datetime(2026, 12, 1)
    rows = [("MNT-1", "WH1", None, f"S{i}", float(q), 1, t, t)
            for i, q in enumerate([10, 11, 9, 10, 12, 10, 500])]
    df = spark.createDataFrame(rows, STOCK_LEVELS)
    got = {r.quantity_available: r.is_anomaly for r in ML.stock_anomaly_scores(df).collect()}
    assert got[500.0] is True
    assert not any(v for q, v in got.items() if q != 500.0)


def test_match_orphan_by_key_and_trigram(spark):
    # Made-up stock names for the matcher.
    t = dt.datetime(2026, 12, 1)
    products = spark.createDataFrame([
        ("MNT-000123", "1", None, None, t), ("SHOCK-ABSORBER-77", "1", None, None, t),
    ], PRODUCT_DETAILS)
    orphans = spark.createDataFrame([("mnt 000123 ",), ("SHOCK-ABSORBER-77X",), ("QQQ",)], "name string")
    stats = orphans.select("name", F.lit(1).alias("stock_rows"), F.lit(2.0).alias("total_qty"))
    got = {r.orphan_name: (r.part, r.method) for r in
           ML.match_orphan_stock_names(orphans, products, stats).collect()}
    assert got["mnt 000123 "] == ("MNT-000123", "part_key")
    assert got["SHOCK-ABSORBER-77X"] == ("SHOCK-ABSORBER-77", "trigram")
    assert "QQQ" not in got


def test_anomaly_scores_keep_records_without_name_or_location(spark):
    t = dt.datetime(2026, 12, 1)
    rows = [(None, None, None, None, 1.0, 1, t, t), ("A", None, None, None, 2.0, 1, t, t), (None, "W", None, None, 3.0, 1, t, t)]
    assert ML.stock_anomaly_scores(spark.createDataFrame(rows, STOCK_LEVELS)).count() == 3
