"""Approximate statistics stay within their stated error of exact answers."""

from __future__ import annotations

from collections import Counter, defaultdict

from kitfeed.plans import jobs as J
from tests.oracle import duck


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.location_id: r for r in J.approx_distinct_items_per_location(spark, sf001).collect()}
    _, exact = duck(sf001, "select location_id, count(*), count(distinct name) from stock_levels group by 1")
    assert len(got) == len(exact)
    for loc, rows, items in exact:
        assert got[loc].stock_rows == rows
        assert abs(got[loc].approx_items - items) <= 0.05 * items


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.location_id: r for r in J.approx_quantity_quantiles(spark, sf001).collect()}
    _, vals = duck(sf001, "select location_id, quantity_available from stock_levels "
                          "where is_active > 0 and quantity_available is not null")
    groups = defaultdict(list)
    for loc, v in vals:
        groups[loc].append(v)
    assert set(got) == set(groups)
    for loc, xs in groups.items():
        n = len(xs)
        assert got[loc].active_rows == n
        for q, x in ((0.5, got[loc].p50), (0.9, got[loc].p90), (0.99, got[loc].p99)):
            assert x in xs
            below = sum(1 for v in xs if v < x)
            at_or_below = sum(1 for v in xs if v <= x)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_sample_per_line_is_seeded_subset(spark, sf001):
    a = J.sample_listings_per_line(spark, sf001, seed=7)
    rows_a = [tuple(r) for r in a.collect()]
    rows_b = [tuple(r) for r in J.sample_listings_per_line(spark, sf001, seed=7).collect()]
    assert Counter(rows_a) == Counter(rows_b)
    _, all_rows = duck(sf001, "select * from listing_sets")
    pool = Counter(all_rows)
    got = Counter(rows_a)
    assert all(got[r] <= pool[r] for r in got)
    sizes = Counter(r[2] for r in all_rows)
    per = Counter(r[2] for r in rows_a)
    assert per == Counter({k: min(100, v) for k, v in sizes.items()})
    other = Counter(tuple(r) for r in J.sample_listings_per_line(spark, sf001, seed=8).collect())
    assert other != got
