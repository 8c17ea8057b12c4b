"""Snapshot publishing and keyed merges: one copy per rerun, interrupted writes unseen, idempotent upserts."""

from __future__ import annotations

from collections import Counter

from kitfeed.plans.publish import (
    committed_versions, merge_into_snapshot, publish_snapshot, publish_table, read_snapshot, upsert,
)
from kitfeed.sources.tables import FEED
from tests.oracle import rows_of


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


def test_rerun_leaves_one_copy_and_interrupted_write_is_unseen(spark, scratch):
    target = f"{scratch}/publish-a"
    rows = [("L1", "P1", 3.0, 0.0), (None, "", 0.0, 0.0)]
    publish_snapshot(_feed(spark, rows), target, FEED)
    publish_snapshot(_feed(spark, rows), target, FEED)
    assert Counter(rows_of(read_snapshot(spark, target, FEED))) == Counter(rows_of(_feed(spark, rows)))
    # A later version whose write stopped before the commit marker.
    junk = f"{target}/v-99991231T000000000000-deadbeef"
    _feed(spark, [("X", "Y", 9.0, 0.0)]).write.parquet(junk)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark.sparkContext._jsc.hadoopConfiguration()).delete(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(junk + "/_SUCCESS"), False)
    assert junk not in [v.replace("file:", "") for v in committed_versions(spark, target)]
    assert Counter(rows_of(read_snapshot(spark, target, FEED))) == Counter(rows_of(_feed(spark, rows)))


def test_upsert_updates_inserts_and_never_deletes(spark):
    current = _feed(spark, [("L1", "P1", 3.0, 0.0), ("L2", "P2", 1.0, 0.0), (None, "", 0.0, 0.0)])
    incoming = _feed(spark, [("L1", "P1", 5.0, 0.0), ("L3", "P3", 2.0, 0.0), (None, "Q", 1.0, 0.0)])
    got = Counter(rows_of(upsert(current, incoming, ["listing_id"])))
    assert got == Counter(rows_of(_feed(spark, [
        ("L1", "P1", 5.0, 0.0), ("L2", "P2", 1.0, 0.0), ("L3", "P3", 2.0, 0.0), (None, "Q", 1.0, 0.0),
    ])))


def test_repeated_merge_is_a_no_op(spark, scratch):
    target = f"{scratch}/merge-a"
    first = _feed(spark, [("L1", "P1", 3.0, 0.0)])
    second = _feed(spark, [("L1", "P1", 4.0, 0.0), ("L2", "P2", 1.0, 0.0)])
    merge_into_snapshot(spark, first, target, ["listing_id"], FEED)
    merge_into_snapshot(spark, second, target, ["listing_id"], FEED)
    once = Counter(rows_of(read_snapshot(spark, target, FEED)))
    merge_into_snapshot(spark, second, target, ["listing_id"], FEED)
    assert Counter(rows_of(read_snapshot(spark, target, FEED))) == once


def test_catalog_table_is_repointed(spark, scratch):
    publish_table(spark, _feed(spark, [("L1", "P1", 3.0, 0.0)]), "kitfeed_test_feed", f"{scratch}/tbl", FEED)
    publish_table(spark, _feed(spark, [("L2", "P2", 1.0, 0.0)]), "kitfeed_test_feed", f"{scratch}/tbl", FEED)
    assert [tuple(r) for r in spark.table("kitfeed_test_feed").collect()] == [("L2", "P2", 1.0, 0.0)]
