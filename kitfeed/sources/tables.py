"""Declared schemas of the source tables and a reader that never infers.

Each table is a Parquet dataset named ``<name>.parquet`` under one source
folder, or any location given explicitly per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


STOCK_LEVELS = _schema(
    ("name", S), ("location_id", S), ("sublocation", S), ("serial", S),
    ("quantity_available", D), ("is_active", I), ("last_modified", TS), ("fetched_at", TS),
)
PRODUCT_DETAILS = _schema(
    ("part", S), ("cost", S), ("category", S), ("description", S), ("last_modified", TS),
)
LISTING_SETS = _schema(
    ("listing_id", S), ("listing_key", S), ("product_line", S),
    ("part_1", S), ("part_2", S), ("part_3", S), ("part_4", S), ("part_5", S), ("title", S),
)
KIT_BOMS = _schema(
    ("base_part", S), ("kit_cost", D),
    ("component_1", S), ("need_1", D), ("component_2", S), ("need_2", D),
    ("component_3", S), ("need_3", D),
    ("backup_1", S), ("backup_need_1", D), ("backup_2", S), ("backup_need_2", D),
)
EXPORT_LINES = _schema(("file_name", S), ("line_no", I), ("line", S))
FEED_RULES = _schema(("rule_id", L), ("kind", S), ("marker", S), ("cap", D))
PART = _schema(
    ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I),
    ("p_retailprice", D),
)
LINEITEM = _schema(
    ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
    ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
    ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "stock_levels": STOCK_LEVELS,
    "product_details": PRODUCT_DETAILS,
    "listing_sets": LISTING_SETS,
    "kit_boms": KIT_BOMS,
    "stock_export_lines": EXPORT_LINES,
    "bom_export_lines": EXPORT_LINES,
    "feed_rules": FEED_RULES,
    "part": PART,
    "lineitem": LINEITEM,
}

# Columns of the channel feed and of the listing stock table it is shaped from.
FEED = _schema(("listing_id", S), ("part", S), ("qty", D), ("escrow_qty", D))
LISTING_STOCK = _schema(("listing_id", S), ("listing_key", S), ("part", S), ("qty", D))


@dataclass(frozen=True)
class Sources:
    """Where each input table lives.

    ``root`` holds ``<name>.parquet`` datasets; ``paths`` overrides single tables,
    for example to read stock from a state table instead of the raw dump.
    """

    root: str
    paths: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root.rstrip('/')}/{name}.parquet")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.path(name), name)

    def with_path(self, name: str, path: str) -> "Sources":
        return Sources(self.root, {**self.paths, name: path})


def as_sources(src: "Sources | str") -> Sources:
    return src if isinstance(src, Sources) else Sources(src)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table against its declared schema, projected to exactly those columns."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
