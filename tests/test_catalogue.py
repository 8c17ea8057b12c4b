"""Catalogue, valuation and BOM jobs against independent SQL, and on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kitfeed.operators import catalogue as C
from kitfeed.operators.rules import Rules
from kitfeed.plans import catalogue_jobs as CJ
from kitfeed.plans import catalogue_sql as Q
from kitfeed.plans import jobs as J
from kitfeed.plans.feed import FeedInputs, FeedPlan
from kitfeed.plans.publish import committed_versions, read_snapshot
from kitfeed.sources.collation import collate_table, plain_text
from kitfeed.sources.exports import QUARANTINE
from kitfeed.sources.tables import KIT_BOMS, LISTING_SETS, PRODUCT_DETAILS, STOCK_LEVELS, Sources
from tests.oracle import assert_same_bag, duck, rows_of

CASES = [
    ("collated_product_details", CJ.collated_product_details, Q.COLLATED_PRODUCT_DETAILS),
    ("current_catalogue", CJ.current_catalogue, Q.CURRENT_CATALOGUE),
    ("inventory_valuation", CJ.inventory_valuation, Q.INVENTORY_VALUATION),
    ("kit_cost_rollup", CJ.kit_cost_rollup, Q.KIT_COST_ROLLUP),
    ("listing_quantity_reasons", CJ.listing_quantity_reasons, Q.LISTING_QUANTITY_REASONS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_bag(job(spark, folder), folder, sql)


def export_files(spark, folder: str, table: str, target: str) -> str:
    """The export table's lines as text files, one folder per file name."""
    lines = Sources(folder).read(spark, table).dropDuplicates(["file_name", "line_no"]).repartition("file_name")
    lines.sortWithinPartitions("file_name", "line_no").select("line", "file_name").write.partitionBy("file_name").option("lineSep", "\r\n").text(target)
    return target


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bom_revision(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    files, target = export_files(spark, folder, "bom_export_lines", f"{scratch}/bom-{which}"), f"{scratch}/revision-{which}"
    assert_same_bag(CJ.bom_revision_impact(spark, folder, files, target), folder, Q.BOM_REVISION_IMPACT)
    first = read_snapshot(spark, f"{target}/kit_boms", KIT_BOMS).count()
    CJ.load_bom_revision(spark, files, target)
    assert read_snapshot(spark, f"{target}/kit_boms", KIT_BOMS).count() == first and len(committed_versions(spark, f"{target}/kit_boms")) == 2
    lines = J.bom_export_quarantine(spark, folder).select("line", "reason")
    assert sorted(map(str, rows_of(read_snapshot(spark, f"{target}/quarantine", QUARANTINE).select("line", "reason").distinct()))) == sorted(map(str, rows_of(lines.distinct())))


def test_collated_columns_compare_by_themselves(spark, scratch):
    rows = [("CAFÉ-1", "a"), ("cafe-1", "b"), ("X", "c"), ("X ", "d"), (None, "e")]
    collate_table(spark.createDataFrame(rows, "part string, mark string"), ["part"]).write.parquet(f"{scratch}/collated")
    table = spark.read.parquet(f"{scratch}/collated")
    assert [r.mark for r in table.where("part = 'Cafe-1'").orderBy("mark").collect()] == ["a", "b"]
    assert table.select("part").distinct().count() == 4 and table.where("mark = 'A'").isEmpty()
    plain = plain_text(table)
    assert plain.where("part = 'cafe-1'").count() == 1 and sorted(map(str, plain.collect())) == sorted(map(str, table.collect()))


def products(spark, *rows):
    """Made-up catalogue rows of (part, cost, category, day of the last edit)."""
    return spark.createDataFrame([(p, c, g, None, dt.datetime(2026, 10, day)) for p, c, g, day in rows], PRODUCT_DETAILS)


def test_latest_edit_wins(spark):
    table = products(spark, ("A", "1", "x", 2), ("a", "5", "y", 3), ("A", "9", "x", 3), ("B", None, "x", 1), ("b", "0", "x", 1), (None, "7", "x", 1), ("", "3", None, 1))
    got = {(r.part, r.cost_value, r.category) for r in C.current_catalogue(table.unionAll(table)).collect()}
    assert got == {("A", 9.0, "x"), ("b", 0.0, "x"), ("", 3.0, None)}


def test_value_of_stock_and_kits(spark):
    catalogue = C.current_catalogue(products(spark, ("Base", "100", "Kits", 1), ("Mount", "5", "Parts", 1), ("Free", "0", "Parts", 1)))
    record = lambda name, place, qty, active=1: (name, place, None, None, qty, active, None, None)
    stock = spark.createDataFrame([record("MOUNT", "W1", 4.0), record("free", "W1", 3.0), record("other", "W1", 2.0), record(None, None, None), record("Base", "W1", -1.0), record("Base", "W1", 9.0, 0)], STOCK_LEVELS)
    got = {tuple(r) for r in C.inventory_valuation(stock, catalogue).collect()}
    assert got == {("W1", "Parts", 2, 7.0, 20.0, 3.0), ("W1", None, 1, 2.0, 0.0, 2.0), (None, None, 1, 0.0, 0.0, 0.0), ("W1", "Kits", 1, -1.0, -100.0, 0.0)}
    kit = lambda base, cost, *slots: (base, cost, *slots, *[None] * (10 - len(slots)))
    boms = spark.createDataFrame([kit("base", 220.0, "mount", 2.0), kit("base", 220.0, "mount", 2.0), kit("Base", 50.0, "Free", 1.0, "", 3.0, "mount", 0.0), kit(None, 1.0)], KIT_BOMS)
    assert {tuple(r) for r in C.kit_cost_rollup(boms, catalogue).collect()} == {("base", 220.0, 110.0, 0, 2.0), ("Base", 50.0, 100.0, 1, None)}


def test_each_reason(spark):
    """Made-up parts, one for each reason."""
    stock = [("BIL46-1", 9.0), ("BIL46-2", 50.0), ("MNT-1", 6.0), ("GEN-1", 3.0), ("BIL46-3", 7.0), ("BIL46-4", 7.0)]
    parts = [p for p, _ in stock] + ["GEN-2"]
    keys = [f"BIL46-{i}_cc1" for i in (1, 2, 3, 4)] + ["GEN-1", "GEN-2", "GEN-3", "BIL46-4"]
    rules = Rules(destock=((1, "46-4"),), caps=((2, "46-3_cc", 4.0),), block=((3, "46-4_cc"),), watch=())
    inputs = FeedInputs(
        stock=spark.createDataFrame([(p, "W", None, None, q, 1, None, None) for p, q in stock], STOCK_LEVELS),
        products=spark.createDataFrame([(p, "1", None, None, None) for p in parts], PRODUCT_DETAILS),
        listings=spark.createDataFrame([(k, f"{k}.1", "6112 assembled" if "_" in k else "Parts", k, "", "", "", "", None) for k in keys], LISTING_SETS),
        boms=spark.createDataFrame([("BIL46-2", 1.0, "MNT-1", 2.0, *[None] * 8)], KIT_BOMS), rules=rules)
    plan = FeedPlan(inputs)
    got = {r.listing_id: (r.qty, r.reason, r.limiting_name) for r in CJ.explain(plan.picks, plan.quantity_reasons).collect()}
    assert got == {
        "BIL46-1_cc1": (9, "base", "BIL46-1"), "BIL46-2_cc1": (3, "slot_1", "MNT-1"), "BIL46-3_cc1": (4, "capped", None), "BIL46-4_cc1": (0, "blocked", None),
        "GEN-1": (3, "stock", None), "GEN-2": (0, "no_record", None), "GEN-3": (0, "no_match", None), "BIL46-4": (0, "destocked", None)}


def test_ingest_keeps_its_quarantine(spark, sf001, scratch):
    rows = J.stock_export_ingest(spark, sf001, f"{scratch}/ingest")
    held = read_snapshot(spark, f"{scratch}/ingest/quarantine", QUARANTINE)
    _, (lines,) = duck(sf001, "select count(*) from stock_export_lines where line_no <> 1")
    assert rows.count() + held.count() == lines[0] and held.where(F.col("reason").isNull()).isEmpty() and not held.isEmpty()
