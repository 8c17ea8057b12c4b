"""Each data-quality check flags the rows that break it, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from kitfeed.operators import validation as V
from kitfeed.sources.tables import KIT_BOMS, LISTING_SETS, PRODUCT_DETAILS, STOCK_LEVELS

T0 = dt.datetime(2026, 12, 1, 10)
T1 = dt.datetime(2026, 12, 2, 10)
LATE = dt.datetime(2026, 12, 2, 11)


def products(spark):
    # Made-up catalogue rows for the checks.
    return spark.createDataFrame([
        ("CAFÉ-1", "10.00", None, None, T0), ("cafe-1", "$12", None, None, T0), ("CLP-1", " 0 ", None, None, T0),
        (None, None, None, None, T0), ("  ", "7", None, None, T0), ("BIL47-1_CC1", "1,234.00", None, None, T0),
    ], PRODUCT_DETAILS)


def by(checked, column):
    return {r[column]: set(r.failed) for r in checked.collect()}


def test_stock_checks(spark):
    rows = [
        ("Cafe-1", "W", None, "a", 5.0, 1, T0, T1), (None, "", None, "b", None, None, None, T1), (" ", "W", None, "c", -1.5, 0, T0, LATE),
        ("CLP-1 ", None, None, "d", 1.0, 1, T1, T1), ("x" * 151, "W", None, "e", 0.0, 2, T1, T1),
    ]
    assert by(V.check_stock_levels(spark.createDataFrame(rows, STOCK_LEVELS), products(spark)), "serial") == {
        "a": set(),
        "b": {"null_name", "null_location", "null_quantity", "null_active", "stale_record"},
        "c": {"blank_name", "unknown_item", "negative_quantity", "fractional_quantity", "stale_record"},
        "d": {"padded_name", "unknown_item", "null_location"},
        "e": {"long_name", "unknown_item"},
    }


def test_product_checks(spark):
    assert by(V.check_product_details(products(spark)), "part") == {
        "CAFÉ-1": {"duplicate_part"}, "cafe-1": {"duplicate_part", "bad_cost"}, "CLP-1": {"zero_cost"},
        None: {"null_part", "bad_cost"}, "  ": {"blank_part"}, "BIL47-1_CC1": {"bad_cost", "legacy_part"},
    }


def test_listing_checks(spark):
    rows = [
        ("1", "cafe-1.1", "a", "", "CAFÉ-1", None, None, None, "t"), ("1", "X.1", None, "Y", None, None, None, None, "u"),
        (None, None, "a", None, "", None, None, None, "v"), ("2", "X.1 Y.2", "a", "Z", None, None, None, None, "w"),
    ]
    assert by(V.check_listing_sets(spark.createDataFrame(rows, LISTING_SETS)), "title") == {
        "t": {"shared_id"}, "u": {"shared_id", "key_part_mismatch", "null_line"}, "v": {"null_id", "null_key", "no_parts"}, "w": set(),
    }


def test_bom_checks(spark):
    rows = [
        ("café-1", 1.0, "CLP-1", 1.0, None, None, None, None, "clp-1", 1.0, None, None),
        ("CAFE-1", None, "", 2.0, "NEW-1", None, None, 0.0, None, None, None, None),
        (None, 2.0, None, None, None, None, None, None, None, None, None, None),
        ("ODD", 3.0, "CLP-1", 1.0, None, None, None, None, None, None, None, None),
    ]
    assert by(V.check_kit_boms(spark.createDataFrame(rows, KIT_BOMS), products(spark)), "kit_cost") == {
        1.0: {"duplicate_base", "self_backup"}, None: {"duplicate_base", "orphan_need", "unknown_component", "missing_need", "null_cost"},
        2.0: {"null_base"}, 3.0: {"unknown_base"},
    }


def test_one_row_per_failed_check(spark):
    rows = V.failed_checks(V.check_product_details(products(spark)), "part", "cost")
    assert rows.columns == ["part", "cost", "failed_check"] and rows.count() == 9
