"""Audits and reports agree with independent SQL on the sample tables."""

from __future__ import annotations

import pytest

from kitfeed.plans import jobs as J
from kitfeed.plans import report_sql as Q
from tests.oracle import assert_same_bag

CASES = [
    ("legacy_parts_excluded", J.legacy_parts_excluded, Q.LEGACY_PARTS_EXCLUDED),
    ("listing_parts_unpivoted", J.listing_parts_unpivoted, Q.LISTING_PARTS_UNPIVOTED),
    ("destocked_parts", J.destocked_parts, Q.DESTOCKED_PARTS),
    ("capped_parts", J.capped_parts, Q.CAPPED_PARTS),
    ("blocked_assemblies", J.blocked_assemblies, Q.BLOCKED_ASSEMBLIES),
    ("rejected_listings", J.rejected_listings, Q.REJECTED_LISTINGS),
    ("orphan_stock_items", J.orphan_stock_items, Q.ORPHAN_STOCK_ITEMS),
    ("duplicate_stock_rows", J.duplicate_stock_rows, Q.DUPLICATE_STOCK_ROWS),
    ("bom_missing_components", J.bom_missing_components, Q.BOM_MISSING_COMPONENTS),
    ("negative_stock_report", J.negative_stock_report, Q.NEGATIVE_STOCK_REPORT),
    ("stock_by_location", J.stock_by_location, Q.STOCK_BY_LOCATION),
    ("stock_totals_per_part", J.stock_totals_per_part, Q.STOCK_TOTALS_PER_PART),
    ("feed_summary_by_product_line", J.feed_summary_by_product_line, Q.FEED_SUMMARY_BY_PRODUCT_LINE),
    ("listing_key_tokens", J.listing_key_tokens, Q.LISTING_KEY_TOKENS),
    ("bundle_listing_availability", J.bundle_listing_availability, Q.BUNDLE_LISTING_AVAILABILITY),
    ("limiting_component", J.limiting_component, Q.LIMITING_COMPONENT),
    ("component_shortage_report", J.component_shortage_report, Q.COMPONENT_SHORTAGE_REPORT),
    ("oversell_exposure", J.oversell_exposure, Q.OVERSELL_EXPOSURE),
    ("component_demand_for_feed", J.component_demand_for_feed, Q.COMPONENT_DEMAND_FOR_FEED),
    ("kit_component_usage", J.kit_component_usage, Q.KIT_COMPONENT_USAGE),
    ("catalogue_name_collisions", J.catalogue_name_collisions, Q.CATALOGUE_NAME_COLLISIONS),
    ("part_key_collisions", J.part_key_collisions, Q.PART_KEY_COLLISIONS),
    ("late_stock_rows", J.late_stock_rows, Q.LATE_STOCK_ROWS),
    ("conform_stock_levels", J.conform_stock_levels, Q.CONFORM_STOCK_LEVELS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_bag(job(spark, folder), folder, sql)
