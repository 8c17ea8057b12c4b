"""Parsing CSV export lines into typed rows, with a quarantine for malformed lines.

The exports use commas between fields; a field may be enclosed in double
quotes, inside which commas are literal and '""' is one quote. An unquoted
``\\N`` is null; quoting never changes a value otherwise. Line 1 of each file
is the header. Each line is checked against the exact field grammar with one
regular expression and split with capture groups, so parsing stays inside
Spark's generated code and needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitfeed.functions import leading_number
from kitfeed.sources.scratch import Scratch

# One field: a quoted field, an unquoted field that does not start with a
# quote and holds no comma, or nothing.
# Possessive repeats keep no way back, so fields of any length parse.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf'({QUOTED}|[^,"][^,]*+|)'
NULL_MARK = r"\N"

STOCK_EXPORT_COLUMNS = (
    ("item", "text"), ("location", "text"), ("sublocation", "text"), ("serial", "text"),
    ("qty", "int"),
)
BOM_EXPORT_COLUMNS = (
    ("base_part", "text"), ("kit_cost", "number"),
    ("component_1", "text"), ("need_1", "number"), ("component_2", "text"), ("need_2", "number"),
    ("component_3", "text"), ("need_3", "number"),
    ("backup_1", "text"), ("backup_need_1", "number"), ("backup_2", "text"),
    ("backup_need_2", "number"),
)
QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])


@dataclass
class Parsed:
    rows: DataFrame
    quarantine: DataFrame


def row_schema(columns) -> T.StructType:
    """The declared schema of parsed rows: file_name, line_no and the export's columns."""
    kinds = {"text": T.StringType(), "int": T.IntegerType(), "number": T.DoubleType()}
    return T.StructType([*QUARANTINE.fields[:2], *(T.StructField(n, kinds[k]) for n, k in columns)])


def _line_pattern(n: int) -> str:
    return "^" + ",".join([FIELD] * n) + "$"


# One field with the comma before it, so that an empty field is a match too.
TOKEN = rf',({QUOTED}|[^,]*+)'


def split_fields(line: Column) -> Column:
    """The raw fields of a line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(TOKEN), F.lit(1))


def field_count(line: Column) -> Column:
    """Number of fields under the dialect, counting a quoted field as one."""
    return F.size(split_fields(line))


def _value(raw: Column, kind: str) -> Column:
    quoted = raw.startswith('"')
    unq = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    value = F.when(quoted, unq).otherwise(raw)
    is_null = ~quoted & (raw == NULL_MARK)
    if kind == "text":
        return F.when(is_null, F.lit(None).cast("string")).otherwise(value)
    num = F.when(value == "", F.lit(0.0)).otherwise(leading_number(value))
    if kind == "int":
        out = F.when(is_null, F.lit(None).cast("int")).otherwise(num.try_cast("long").try_cast("int"))
        return out
    return F.when(is_null, F.lit(None).cast("double")).otherwise(num)


def parse_export_lines(lines: DataFrame, columns) -> Parsed:
    """Typed rows and quarantined lines of raw export lines (file_name, line_no, line).

    A line becomes a row when it splits into exactly len(columns) fields;
    blank lines, lines with another field count and lines whose quotes do not
    close are quarantined with a reason. Line 1 of each file is the header.
    """
    n = len(columns)
    pattern = _line_pattern(n)
    body = lines.where(F.col("line_no") != 1)
    line = F.col("line")
    ok = line.rlike(pattern)
    reason = (
        F.when(F.trim(line) == "", F.lit("blank_line"))
        .when(ok, F.lit(None))
        .when(field_count(line) != n, F.concat(F.lit("field_count_"), field_count(line).cast("string")))
        .otherwise(F.lit("bad_quoting"))
    )
    tagged = body.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).withColumn("_f", split_fields(line))
    rows = good.select(
        "file_name", "line_no",
        *[_value(F.col("_f")[i], kind).alias(name) for i, (name, kind) in enumerate(columns)],
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return Parsed(rows, quarantine)


def stock_export_ingest(lines: DataFrame) -> Parsed:
    """Stock exports into (file_name, line_no, item, location, sublocation, serial, qty)."""
    return parse_export_lines(lines, STOCK_EXPORT_COLUMNS)


def bom_export_ingest(lines: DataFrame) -> Parsed:
    """Kit cost and BOM exports into the twelve kit_boms columns plus file_name and line_no."""
    return parse_export_lines(lines, BOM_EXPORT_COLUMNS)


def export_as_active(rows: DataFrame) -> DataFrame:
    """Parsed stock export rows as active stock records (item, location, qty); all count as active."""
    return rows.select(
        F.coalesce("item", F.lit("")).alias("item"),
        F.coalesce("location", F.lit("")).alias("location"),
        F.coalesce(F.col("qty").cast("double"), F.lit(0.0)).alias("qty"),
    )


LINE_END = "\r\n"

# Where a line stands: its file, the start of the part of the file that a task read, and its place there.
PLACED_LINE = "_metadata.file_path as path", "_metadata.file_name as file_name", "_metadata.file_block_start as block", "value as line"


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line): lines of text files with their numbers, from 1.

    ``lines`` has the columns ``PLACED_LINE`` of Spark's text source, read with CRLF as the
    line separator. Large files are read in parts by several tasks, each of which knows only the order of its own
    lines. The lines are stored with that order; the number of lines in the parts before
    gives each part its first number. So a file of any size is read in parallel, and no
    task holds a whole file.
    """
    placed = Scratch(lines.sparkSession).store(lines.withColumn("at", F.monotonically_increasing_id()), "lines")
    parts = placed.groupBy("path", "block").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return placed.join(parts.select("path", "block", "first", "start"), ["path", "block"]).select(
        "file_name", (F.col("start") + F.col("at") - F.col("first") + 1).cast("int").alias("line_no"), "line")


def read_export_files(spark, path: str, columns) -> Parsed:
    """Parse CSV export files under ``path`` (one header line each, CRLF line ends) in batch."""
    return parse_export_lines(number_lines(spark.read.text(path, lineSep=LINE_END).selectExpr(*PLACED_LINE)), columns)


def read_stock_export_files(spark, path: str) -> Parsed:
    """Stock CSV export files into typed rows and a quarantine."""
    return read_export_files(spark, path, STOCK_EXPORT_COLUMNS)


def read_bom_export_files(spark, path: str) -> Parsed:
    """Kit cost and BOM CSV export files into typed BOM rows and a quarantine."""
    return read_export_files(spark, path, BOM_EXPORT_COLUMNS)
