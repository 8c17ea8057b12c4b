"""Tables that streaming jobs write from foreachBatch.

Streaming aggregations run in update mode: each micro-batch emits the new
running value of every key it touched. Upserting those rows by key is
idempotent, so replaying a micro-batch after a failure rewrites the same
values and the table stays exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitfeed.plans.publish import committed_versions, folder_exists, upsert
from kitfeed.sources.scratch import Scratch


class KeyedTable:
    """A table under ``root``, upserted by ``keys`` (nulls equal).

    Rows lie in partitions by the hash of their key. An upsert reads and replaces only the
    partitions that hold a changed key, with Spark's dynamic partition overwrite. Choose
    more ``partitions`` for large tables: each is rewritten by one task. The partitions
    are replaced one after another, so a reader at that moment can see some of them new
    and others old; a stopped upsert is completed by the replayed micro-batch.
    """

    def __init__(self, spark: SparkSession, root: str, keys, schema: T.StructType, partitions: int = 16):
        self.spark, self.root, self.keys, self.schema, self.partitions = spark, root.rstrip("/"), list(keys), schema, partitions

    def _stored(self) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField("key_hash", T.IntegerType())])
        if not folder_exists(self.spark, self.root):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.root)

    def upsert(self, rows: DataFrame) -> None:
        """Replace rows with the same key and add new ones; ``rows`` has one row per key."""
        scratch = Scratch(self.spark)
        key_hash = F.pmod(F.xxhash64(*self.keys), F.lit(self.partitions)).cast("int")
        rows = scratch.store(rows.select(*self.schema.fieldNames(), key_hash.alias("key_hash")), "rows")
        touched = [r.key_hash for r in rows.select("key_hash").distinct().collect()]  # at most ``partitions`` numbers
        merged = upsert(self._stored().where(F.col("key_hash").isin(touched)), rows, self.keys)
        merged = scratch.store(merged.repartition(max(1, len(touched)), "key_hash"), "merged")  # never overwrites what it reads
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("key_hash").parquet(self.root)
        scratch.drop("rows")
        scratch.drop("merged")

    def read(self) -> DataFrame:
        return self._stored().drop("key_hash")


class BatchLog:
    """Rows appended per micro-batch under ``root/batch_id=<n>``; a replayed batch overwrites its own folder."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.root}/batch_id={batch_id}"
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self.root)
        except Exception:
            return self.spark.createDataFrame([], full)


class BatchVersions:
    """A table written once per micro-batch as ``root/b-<batch id>``.

    The version of a batch is derived from the version before it, so a
    replayed batch recomputes and overwrites its own version from the same
    input, and readers take the newest complete one.
    """

    PREFIX = "b-"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{self.PREFIX}{batch_id:012d}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        versions = committed_versions(self.spark, self.root, self.PREFIX)
        if before is not None:
            versions = [v for v in versions if v.rsplit("/", 1)[-1] < f"{self.PREFIX}{before:012d}"]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(versions[-1])
