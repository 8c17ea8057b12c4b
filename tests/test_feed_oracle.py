"""The feed and its stages agree with independent SQL on the sample tables."""

from __future__ import annotations

import pytest

from kitfeed.plans import feed_sql as Q
from kitfeed.plans import jobs as J
from tests.oracle import assert_same_bag

CASES = [
    ("active_inventory", J.active_inventory, Q.ACTIVE_INVENTORY),
    ("product_stock", J.product_stock, Q.PRODUCT_STOCK),
    ("product_cost_values", J.product_cost_values, Q.PRODUCT_COST_VALUES),
    ("assembled_listings", J.assembled_listings, Q.ASSEMBLED_LISTINGS),
    ("distinct_assembly_parts", J.distinct_assembly_parts, Q.DISTINCT_ASSEMBLY_PARTS),
    ("assembly_component_stock", J.assembly_component_stock, Q.ASSEMBLY_COMPONENT_STOCK),
    ("assembly_slot_capacity", J.assembly_slot_capacity, Q.ASSEMBLY_SLOT_CAPACITY),
    ("assembly_availability", J.assembly_availability, Q.ASSEMBLY_AVAILABILITY),
    ("stacked_stock", J.stacked_stock, Q.STACKED_STOCK),
    ("sellable_stock", J.sellable_stock, Q.SELLABLE_STOCK),
    ("single_unit_listings", J.single_unit_listings, Q.SINGLE_UNIT_LISTINGS),
    ("listing_candidates", J.listing_candidates, Q.LISTING_CANDIDATES),
    ("listing_stock", J.listing_stock, Q.LISTING_STOCK),
    ("channel_stock_feed", J.channel_stock_feed, Q.CHANNEL_STOCK_FEED),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_bag(job(spark, folder), folder, sql)


def test_sorted_sellable_order(spark, sf001):
    assert_same_bag(J.sorted_sellable_stock(spark, sf001), sf001, Q.SORTED_SELLABLE_STOCK, ordered=True)


def test_feed_preview(spark, sf001):
    assert_same_bag(J.feed_preview(spark, sf001), sf001, Q.FEED_PREVIEW, ordered=True)
