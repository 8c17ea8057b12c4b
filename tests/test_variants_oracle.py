"""Feed variants, CSV ingest and stock state agree with independent SQL."""

from __future__ import annotations

import pytest

from kitfeed.plans import feed_sql as FQ
from kitfeed.plans import jobs as J
from kitfeed.plans import variant_sql as Q
from tests.oracle import assert_same_bag

CASES = [
    ("stock_export_ingest", J.stock_export_ingest, Q.STOCK_EXPORT_INGEST),
    ("bom_export_ingest", J.bom_export_ingest, Q.BOM_EXPORT_INGEST),
    ("channel_feed_location_totals", J.channel_feed_location_totals, Q.CHANNEL_FEED_LOCATION_TOTALS),
    ("channel_feed_full_destock", J.channel_feed_full_destock, Q.CHANNEL_FEED_FULL_DESTOCK),
    ("channel_feed_from_stock_export", J.channel_feed_from_stock_export, Q.CHANNEL_FEED_FROM_STOCK_EXPORT),
    ("stock_state", J.stock_state, Q.STOCK_STATE),
    ("channel_feed_latest_records", J.channel_feed_latest_records, Q.CHANNEL_FEED_LATEST_RECORDS),
    ("feed_delta", J.feed_delta, Q.FEED_DELTA),
    ("merge_feed_table", J.merge_feed_table, FQ.CHANNEL_STOCK_FEED),
    ("publish_feed_snapshot", J.publish_feed_snapshot, FQ.CHANNEL_STOCK_FEED),
    ("merge_stock_state", J.merge_stock_state, Q.STOCK_STATE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_bag(job(spark, folder), folder, sql)


MORE = [
    ("reconcile_export_with_live", J.reconcile_export_with_live, Q.RECONCILE_EXPORT_WITH_LIVE),
    ("bom_revision_changes", J.bom_revision_changes, Q.BOM_REVISION_CHANGES),
    ("heavy_hitter_items", J.heavy_hitter_items, Q.HEAVY_HITTER_ITEMS),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_more_match_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_bag(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_storage_faithful(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_bag(J.channel_feed_storage_faithful(spark, folder), folder, Q.CHANNEL_FEED_STORAGE_FAITHFUL)


def test_storage_faithful_floats_and_widths(spark, scratch):
    import datetime as dt

    from kitfeed.operators.rules import Rules
    from kitfeed.plans.feed import FeedInputs
    from kitfeed.plans.storage import storage_faithful_feed
    from kitfeed.sources.tables import KIT_BOMS, LISTING_SETS, PRODUCT_DETAILS, STOCK_LEVELS

    t = dt.datetime(2026, 12, 1)
    long_part = "GEN-" + "X" * 96
    stock = spark.createDataFrame([
        ("BIL46-1", "W", None, None, 10.0, 1, t, t), ("MNT-1", "W", None, None, 1.0, 1, t, t),
        (long_part, "W", None, None, 3.0, 1, t, t),
    ], STOCK_LEVELS)
    products = spark.createDataFrame(
        [("BIL46-1", "5", None, None, t), ("MNT-1", "1", None, None, t), (long_part, "2", None, None, t)],
        PRODUCT_DETAILS)
    boms = spark.createDataFrame(
        [("BIL46-1", 9.0, "MNT-1", 0.1, None, None, None, None, None, None, None, None)], KIT_BOMS)
    listings = spark.createDataFrame([
        ("K1", "BIL46-1_cc1.1", "6112 Assembled", "BIL46-1_cc1", "", "", "", "", "t"),
        ("G1", long_part[:75] + ".1", "Parts", long_part, "", "", "", "", "t"),
    ], LISTING_SETS)
    rules = Rules(destock=(), caps=(), block=(), watch=())
    got = {r.listing_id: (r.part, r.qty) for r in storage_faithful_feed(
        FeedInputs(stock, products, listings, boms, rules)).collect()}
    # floor(1 / float32(0.1)) is 9, and the catalogue part is stored cut to 75 characters.
    assert got["K1"] == ("BIL46-1_cc1", 9.0)
    assert got["G1"] == (long_part[:75], 3.0)
