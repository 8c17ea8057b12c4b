"""Properties of the feed that hold for any input, checked on the sample tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from kitfeed.functions import leading_number
from kitfeed.operators import listings as L
from kitfeed.operators import stock as S
from kitfeed.plans.feed import FeedInputs, FeedPlan
from tests.oracle import rows_of


def _plan(spark, folder, **changes):
    inputs = FeedInputs.read(spark, folder)
    for k, v in changes.items():
        setattr(inputs, k, v(getattr(inputs, k)))
    return FeedPlan(inputs)


def test_one_row_per_listing_id(spark, odd):
    feed = _plan(spark, odd).feed
    ids = [r.listing_id for r in feed.select("listing_id").collect()]
    assert len(ids) == len(set(ids))


def test_buildable_never_exceeds_base_stock_unless_blocked(spark, odd):
    cap = _plan(spark, odd).assembly_capacity
    bad = cap.where(~F.col("is_blocked") & (F.col("buildable_qty") > F.col("base_qty"))).count()
    assert bad == 0
    assert cap.where(F.col("is_blocked") & (F.col("buildable_qty") != 0)).count() == 0


def test_more_stock_never_lowers_a_quantity(spark, sf001):
    before = {r.listing_id: r.qty for r in _plan(spark, sf001).feed.collect()}
    more = _plan(spark, sf001, stock=lambda s: s.withColumn(
        "quantity_available", F.col("quantity_available") + 3)).feed.collect()
    after = {r.listing_id: r.qty for r in more}
    assert set(before) == set(after)
    assert all(after[k] >= before[k] for k in before)


def test_row_order_and_partitioning_do_not_matter(spark, odd):
    base = Counter(rows_of(_plan(spark, odd).feed))
    shuffled = _plan(
        spark, odd,
        stock=lambda s: s.repartition(7).orderBy(F.rand(3)),
        listings=lambda s: s.repartition(5).orderBy(F.rand(4)),
        products=lambda s: s.repartition(3),
    ).feed
    assert Counter(rows_of(shuffled)) == base


def test_exact_repeated_rows_change_nothing(spark, sf001):
    base = Counter(rows_of(_plan(spark, sf001).feed))
    doubled = _plan(
        spark, sf001,
        stock=lambda s: s.unionByName(s), listings=lambda s: s.unionByName(s),
        boms=lambda s: s.unionByName(s), products=lambda s: s.unionByName(s),
    ).feed
    assert Counter(rows_of(doubled)) == base


def test_feed_plan_stays_on_the_jvm_without_pairs_or_global_sorts(spark, sf001):
    plan = _plan(spark, sf001).feed._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node
    assert "RangePartitioning" not in plan


def test_smallest_record_policy_equals_the_row_per_record_join(spark, odd):
    """Joining every stock record to its product (one row each) and then picking gives the same feed."""
    plan = _plan(spark, odd)
    rows = S.product_stock(plan.inputs.products, plan.active, plan.rules).select(
        "part", "qty", leading_number("cost").alias("cost"), "part_key", F.lit("catalogue").alias("origin")
    )
    kits = plan.stacked.where(F.col("origin") == "assembly")
    sellable = L.sellable_stock(rows.unionByName(kits), plan.rules)
    picked = L.channel_feed(L.pick_per_listing(plan.eligible, sellable, plan.rules))
    assert Counter(rows_of(picked)) == Counter(rows_of(plan.feed))
