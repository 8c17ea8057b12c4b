"""Substitute groups equal a union-find over the BOM pairs; allocations never overdraw stock."""

from __future__ import annotations

import datetime as dt
import unicodedata

from kitfeed.operators.rules import Rules
from kitfeed.plans import jobs as J
from kitfeed.plans.feed import FeedInputs, FeedPlan
from kitfeed.operators.components import component_labels
from kitfeed.operators.allocation import allocate_shared_components
from kitfeed.sources.tables import KIT_BOMS, LISTING_SETS, PRODUCT_DETAILS, STOCK_LEVELS, Sources


def _key(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s.lower()) if not unicodedata.combining(c))


def test_substitute_groups_match_union_find(spark, sf001):
    got = {r.part: (r.group_id, r.group_size) for r in J.substitute_groups(spark, sf001).collect()}
    boms = Sources(sf001).read(spark, "kit_boms").collect()
    spell = {}
    pairs = []
    for r in boms:
        for c, b in ((r.component_1, r.backup_1), (r.component_2, r.backup_2)):
            if c and b:
                for x in (c, b):
                    k = _key(x)
                    spell[k] = min(spell.get(k, x), x)
                pairs.append((_key(c), _key(b)))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    members = {}
    for a, b in pairs:
        if a != b:
            for x in (a, b):
                members.setdefault(find(x), set()).add(spell[x])
    want = {}
    for group in members.values():
        key = min(group)
        for m in group:
            want[m] = (key, len(group))
    assert got == want


def test_allocation_scales_shared_stock(spark):
    t = dt.datetime(2026, 12, 1)
    stock = spark.createDataFrame([
        ("BIL46-9", "W", None, None, 10.0, 1, t, t), ("MNT-9", "W", None, None, 5.0, 1, t, t),
    ], STOCK_LEVELS)
    products = spark.createDataFrame([("BIL46-9", "1", None, None, t), ("MNT-9", "1", None, None, t)],
                                     PRODUCT_DETAILS)
    boms = spark.createDataFrame([("BIL46-9", 5.0, "MNT-9", 0.5, None, None, None, None, None, None, None, None)],
                                 KIT_BOMS)
    listings = spark.createDataFrame([
        ("K1", "BIL46-9_cc1.1", "6112 Assembled", "BIL46-9_cc1", "", "", "", "", "t"),
        ("K2", "BIL46-9_cc2.1", "6112 Assembled", "BIL46-9_cc2", "", "", "", "", "t"),
    ], LISTING_SETS)
    plan = FeedPlan(FeedInputs(stock, products, listings, boms, Rules(destock=(), caps=(), block=(), watch=())))
    out = {r.part: r for r in allocate_shared_components(
        plan.assembly_capacity, plan.catalogue, plan.catalogue_stock, plan.rules).collect()}
    # Each kit alone could use all 10 base parts; the base part is offered 30 times
    # (two kits and the loose part) against 10, and the mount 15 units against 5,
    # so every offer is scaled by a third.
    assert out["BIL46-9_cc1"].offered_qty == 10 and out["BIL46-9_cc2"].offered_qty == 10
    assert out["BIL46-9_cc1"].allocated_qty == 3 and out["BIL46-9_cc2"].allocated_qty == 3
    assert out["BIL46-9"].allocated_qty == 3
    assert out["MNT-9"].allocated_qty == 1
    base_used = out["BIL46-9_cc1"].allocated_qty + out["BIL46-9_cc2"].allocated_qty + out["BIL46-9"].allocated_qty
    mount_used = 0.5 * (out["BIL46-9_cc1"].allocated_qty + out["BIL46-9_cc2"].allocated_qty) + out["MNT-9"].allocated_qty
    assert base_used <= 10 and mount_used <= 5


def test_long_chain_is_one_component(spark):
    links = spark.range(1500).selectExpr("id as a", "id + 1 as b")
    got = component_labels(links, "a", "b").collect()
    assert len(got) == 1501 and {r.component for r in got} == {0}


def test_links_without_two_ends_join_nothing(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (2, None), (3, 3), (5, 4)], "a long, b long")
    assert sorted(tuple(r) for r in component_labels(links, "a", "b").collect()) == [(1, 1), (2, 1), (4, 4), (5, 4)]


def test_unused_substitute_and_repeated_catalogue_row_cost_nothing(spark):
    t = dt.datetime(2026, 12, 1)
    stock = spark.createDataFrame([(n, "W", None, None, q, 1, t, t) for n, q in (("BIL46-9", 10.0), ("MNT-9", 100.0), ("MNT-8", 5.0))], STOCK_LEVELS)
    names = ["BIL46-9", "MNT-9", "MNT-8", "MNT-8"]
    products = spark.createDataFrame([(n, "1", None, None, t) for n in names], PRODUCT_DETAILS)
    boms = spark.createDataFrame([("BIL46-9", 5.0, "MNT-9", 1.0, None, None, None, None, "MNT-8", 1.0, None, None)], KIT_BOMS)
    listings = spark.createDataFrame([("K1", "BIL46-9_cc1.1", "6112 Assembled", "BIL46-9_cc1", "", "", "", "", "t")], LISTING_SETS)
    plan = FeedPlan(FeedInputs(stock, products, listings, boms, Rules(destock=(), caps=(), block=(), watch=())))
    out = [r for r in allocate_shared_components(plan.assembly_capacity, plan.catalogue, plan.catalogue_stock, plan.rules).collect()]
    assert {r.allocated_qty for r in out if r.part == "MNT-8"} == {5.0}
    assert [r.allocated_qty for r in out if r.part == "BIL46-9_cc1"] == [5.0]  # half of the base part, which is also sold loose
