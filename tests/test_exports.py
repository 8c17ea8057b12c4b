"""CSV export parsing: the dialect on made-up lines, and files read in batch equal the line tables."""

from __future__ import annotations

import os
import random
from collections import Counter

from kitfeed.sources.exports import stock_export_ingest
from kitfeed.sources import exports as EX
from kitfeed.sources.tables import Sources
from kitfeed.streaming.exports import ExportIngestJob
from tests.oracle import rows_of


def test_dialect_on_made_up_lines(spark):
    # Made-up export lines covering quotes, nulls, empties and bad field counts.
    rows = [("f.csv", 1, "Item,Location,Sublocation,Serial,Quantity"),
            ("f.csv", 2, 'A,"W,1",,\\N,12.0'), ("f.csv", 3, '"B ""x""",W2,"",,n/a'),
            ("f.csv", 4, ""), ("f.csv", 5, "a,b,c"), ("f.csv", 6, '"\\N",W,s,1,-3.7'),
            ("f.csv", 7, 'a,"b,c,d,e'), ("f.csv", 8, 'a,b,c,d,"7"')]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    p = EX.stock_export_ingest(df)
    got = {r.line_no: tuple(r)[2:] for r in p.rows.collect()}
    assert got == {
        2: ("A", "W,1", "", None, 12), 3: ('B "x"', "W2", "", "", 0),
        6: ("\\N", "W", "s", "1", -3), 8: ("a", "b", "c", "d", 7),
    }
    q = {r.line_no: r.reason for r in p.quarantine.collect()}
    assert q == {4: "blank_line", 5: "field_count_3", 7: "bad_quoting"}


def test_files_read_in_batch_equal_the_line_table(spark, sf0001, scratch):
    lines = Sources(sf0001).read(spark, "stock_export_lines")
    folder = f"{scratch}/export-files"
    ordered = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    ordered.select("line", "file_name").write.partitionBy("file_name").option("lineSep", "\r\n").text(folder)
    parsed = EX.read_stock_export_files(spark, folder)
    expected = EX.stock_export_ingest(lines)
    assert Counter(rows_of(parsed.rows.drop("file_name"))) == Counter(rows_of(expected.rows.drop("file_name")))
    assert Counter(rows_of(parsed.quarantine.drop("file_name"))) == Counter(rows_of(expected.quarantine.drop("file_name")))


def test_lines_of_files_that_several_tasks_read(spark, scratch):
    rng, want, folder = random.Random(1), {}, f"{scratch}/split-files"
    os.makedirs(f"{folder}/b")
    for name, count in (("a.csv", 700), ("b/a.csv", 90), ("empty.csv", 0), ("one.csv", 1)):
        lines = ["".join(rng.choices("x\n,é", k=rng.choice([0, 1, 40, 300]))) for _ in range(count)]
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as f:
            f.writelines(f"{line}\r\n" for line in lines)
        want |= {(count, i): line for i, line in enumerate(lines, 1)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        table = spark.read.option("recursiveFileLookup", "true").text(folder, lineSep=EX.LINE_END).selectExpr(*EX.PLACED_LINE)
        assert table.rdd.getNumPartitions() > 30
        found = [(r.line_no, r.line) for r in EX.number_lines(table).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter(found) == Counter((i, line) for (_, i), line in want.items())


def test_empty_first_field_and_very_long_quoted_fields(spark):
    # Made-up lines: an empty item, a field of 100,000 characters, and one of doubled quotes.
    long, quotes = "x" * 100_000, '""' * 50_000
    lines = [",WH01,C-1,S9,7", f'"{long}",WH01,C-1,S9,7', f'"{quotes}",WH01,C-1,S9,7', ",,,,", ",a,b"]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines, 2)], "file_name string, line_no int, line string")
    parsed = stock_export_ingest(df)
    assert {r.line_no: r.item for r in parsed.rows.collect()} == {2: "", 3: long, 4: '"' * 50_000, 5: ""}
    assert [r.reason for r in parsed.quarantine.collect()] == ["field_count_3"]


def test_many_small_files_are_ingested_in_one_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(5):
        (landing / f"{i}.csv").write_bytes(b"Item,Location,Sublocation,Serial,Quantity\r\nA-1,WH01,,,%d\r\n" % i)
    job = ExportIngestJob(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    job.run()
    rows = job.rows.read().collect()
    assert sorted(r.qty for r in rows) == [0, 1, 2, 3, 4]
    assert len({r.batch_id for r in rows}) == 1
