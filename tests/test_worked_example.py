"""The feed on a small made-up catalogue whose results were worked out by hand."""

from __future__ import annotations

from dataclasses import replace

import pytest

from kitfeed.operators.rules import Rules
from kitfeed.plans.feed import FeedInputs, FeedPlan
from kitfeed.sources.tables import KIT_BOMS, LISTING_SETS, PRODUCT_DETAILS, STOCK_LEVELS

PRODUCTS = [
    ("BIL47-100001", "250.50"), ("BIL46-206084", "300"), ("BIL47-100002", "199"), ("BIL47-100003", "120"),
    ("MNT-A", "10"), ("MNT-B", "12abc"), ("MNT-C", ""), ("BIL47-100001_cc1", "1"), ("BIL-ACCESSORY", "5"),
    ("GEN 985-24", "80"), ("GEN-1", None), ("Café-1", "7"), ("MULTI-1", "3"), ("NEG-1", "4"), (None, "9"),
]
STOCK = [
    ("BIL47-100001", "W1", 10.0, 1), ("BIL46-206084", "W1", 8.0, 1), ("BIL47-100002", "W1", 1500.0, 1),
    ("BIL47-100003", "W1", 6.0, 1), ("MNT-A", "W1", 7.0, 1), ("MNT-B", "W1", 5.0, 1), ("MNT-C", "W1", 20.0, 1),
    ("BIL47-100001_cc1", "W1", 99.0, 1), ("BIL-ACCESSORY", "W1", 6.0, 1), ("GEN 985-24", None, 4.0, 1),
    ("GEN-1", "W1", 50.0, 0), ("CAFE-1", "W1", 11.0, 1), ("MULTI-1", "W1", 2.0, 1), ("MULTI-1", "W2", 9.0, 1),
    ("NEG-1", "W1", -3.0, 1), (None, "W1", None, 1), ("ORPHAN-1", "W1", 5.0, None),
]
BOMS = [
    ("BIL47-100001", 400.0, "MNT-A", 2.0, "MNT-C", 2.0, None, None, "MNT-B", 2.0, None, None),
    ("BIL46-206084", 450.0, "MNT-C", 4.0, "", 0.0, "MNT-A", 1.0, "MNT-C", 4.0, "", 0.0),
]
LISTINGS = [
    ("SKU01", "BIL47-100001_cc1.1", "6112 Assembled", "BIL47-100001_cc1", "", "", "", ""),
    ("SKU02", "BIL47-100001_cc2.1", "ASSEMBLED 6112", "", "BIL47-100001_cc2", None, "", ""),
    ("SKU03", "BIL46-206084_cc1.1", "6112 Assembled", "", "", "BIL46-206084_cc1", "", ""),
    ("SKU04", "BIL46-206084.1", "6112 Kit", "BIL46-206084", "", "", "", ""),
    ("SKU05", "BIL47-100002_cc1.1", "6112 Assembled", "", "", "", "BIL47-100002_cc1", ""),
    ("SKU06", "BIL47-100001_cc1.1 MNT-A.1", "6112 Assembled", "BIL47-100001_cc1", "MNT-A", "", "", ""),
    ("SKU07", "BIL47-100003.1", "6112 Assembled", "", "", "", "", "BIL47-100003"),
    ("SKU08", "MNT-A.2", "Parts", "MNT-A", "", "", "", ""),
    ("SKU09", "GEN-1.1", "Parts", "GEN-1", "", "", "", ""),
    ("SKU10", "cafe-1.1", "Parts", "cafe-1", "", "", "", ""),
    ("SKU11", "MULTI-1.1", "Parts", "MULTI-1", "", "", "", ""),
    ("SKU12", "NEG-1.1", "Parts", "NEG-1", "", "", "", ""),
    ("SKU13", "BIL-ACCESSORY.1", "Parts", "BIL-ACCESSORY", "", "", "", ""),
    ("SKU14", "GEN 985-24.1", "Parts", "GEN 985-24", "", "", "", ""),
    ("SKU15", "BIL47-100001.1", "6112 Kit", "BIL47-100001", "", "", "", ""),
    ("SKU16", None, None, "", "", "", "", ""),
]
FEED = {
    "SKU01": ("BIL47-100001_cc1", 5), "SKU02": ("BIL47-100001_cc2", 5), "SKU03": ("BIL46-206084_cc1", 4),
    "SKU04": ("BIL46-206084", 0), "SKU05": ("BIL47-100002_cc1", 999), "SKU07": ("BIL47-100003", 6),
    "SKU09": ("GEN-1", 0), "SKU10": ("Café-1", 11), "SKU11": ("MULTI-1", 2), "SKU12": ("NEG-1", -3),
    "SKU13": ("", 0), "SKU15": ("BIL47-100001", 10),
}


@pytest.fixture(scope="module")
def inputs(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    return FeedInputs(
        stock=table([(n, w, None, None, q, a, None, None) for n, w, q, a in STOCK], STOCK_LEVELS),
        products=table([(p, c, None, None, None) for p, c in PRODUCTS], PRODUCT_DETAILS),
        listings=table([(*row, None) for row in LISTINGS], LISTING_SETS),
        boms=table(BOMS, KIT_BOMS), rules=Rules())


def quantities(plan):
    return {r.listing_id: (r.part, r.qty) for r in plan.feed.collect()}


def test_stages(inputs):
    plan = FeedPlan(inputs)
    kits = {r.part: r.buildable_qty for r in plan.assembly_availability.collect()}
    assert kits == {"BIL47-100001_cc1": 5, "BIL47-100001_cc2": 5, "BIL46-206084_cc1": 5, "BIL47-100002_cc1": 999, "BIL47-100003": 0}
    assert plan.active.count() == 15
    assert plan.eligible.count() == 12
    assert quantities(plan) == FEED
    assert all(r.escrow_qty == 0 for r in plan.feed.collect())


def test_summed_stock(inputs):
    assert quantities(FeedPlan(inputs, policy="sum")) == FEED | {"SKU11": ("MULTI-1", 11)}


def test_blocked_kits_offer_nothing(inputs):
    blocked = replace(inputs, rules=replace(Rules(), block=((1, "100001"),)))
    assert quantities(FeedPlan(blocked)) == FEED | {"SKU01": ("BIL47-100001_cc1", 0), "SKU02": ("BIL47-100001_cc2", 0)}


def test_whole_families_destocked(inputs):
    got = quantities(FeedPlan(replace(inputs, rules=Rules().with_full_destock())))
    assert got == FEED | {"SKU07": ("BIL47-100003", 0), "SKU15": ("BIL47-100001", 0)}


def test_no_stock_at_all(inputs):
    got = quantities(FeedPlan(replace(inputs, stock=inputs.stock.limit(0))))
    assert {listing: qty for listing, (_, qty) in got.items()} == dict.fromkeys(FEED, 0)
