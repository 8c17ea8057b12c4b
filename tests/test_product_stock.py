"""Catalogue rows with all their stock records, also where one item has most of the records."""

from __future__ import annotations

from pyspark.sql import functions as F

from kitfeed.operators import stock as S


def test_records_of_one_item_are_joined_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(S, "SHARE", 50, raising=False)
    products = spark.createDataFrame([("A-1", "2"), ("a-1", "3"), ("B-1", "4"), ("C-1", "5")], "part string, cost string")
    active = spark.range(1000).select(F.lit("A-1").alias("item"), F.col("id").cast("double").alias("qty")).unionAll(
        spark.createDataFrame([("B-1", 7.0), ("X-1", 8.0)], "item string, qty double"))
    off = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in off}
    try:
        for k, v in off.items():
            spark.conf.set(k, v)
        rows = S.product_stock(products, active).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = [(p, "A-1", float(q)) for p in ("A-1", "a-1") for q in range(1000)] + [("B-1", "B-1", 7.0), ("C-1", None, 0.0)]
    assert sorted((r.part, r.item or "", r.qty) for r in rows) == sorted((p, i or "", q) for p, i, q in want)
    assert len({r.task for r in rows if r.item == "A-1"}) > 3
