"""Upserts into tables that are partitioned by the hash of their key."""

from __future__ import annotations

import os

from kitfeed.sources.tables import FEED
from kitfeed.streaming.tables import KeyedTable


def files(root: str) -> dict[str, set[str]]:
    return {d: set(os.listdir(f"{root}/{d}")) for d in os.listdir(root) if d.startswith("key_hash=")}


def test_upsert_rewrites_only_partitions_with_changed_keys(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/keyed", ["listing_id"], FEED)
    assert table.read().collect() == []
    rows = [(f"L{i}", "p", float(i), 0.0) for i in range(200)] + [(None, "n", 1.0, 0.0)]
    table.upsert(spark.createDataFrame(rows, FEED))
    before = files(table.root)
    assert len(before) == 16
    changed = [("L7", "q", -1.0, 0.0), (None, "m", 2.0, 0.0), ("new", "r", 3.0, 0.0)]
    for _ in range(2):  # a replayed batch changes nothing more
        table.upsert(spark.createDataFrame(changed, FEED))
        want = {r[0]: r for r in rows} | {r[0]: r for r in changed}
        assert {r.listing_id: tuple(r) for r in table.read().collect()} == want and table.read().count() == len(want)
    after = files(table.root)
    assert 1 <= sum(before[d] != after[d] for d in before) <= 3
    table.upsert(spark.createDataFrame([], FEED))
    assert table.read().count() == len(want)
