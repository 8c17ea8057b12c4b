"""Intermediate tables in the storage that all machines of the session share.

A stored table cuts the lineage of what is built on it: when an executor is lost,
Spark reads the table again instead of repeating the work behind it. Tables go to a
new folder under ``spark.checkpoint.dir``. That folder is deleted when the session's
process ends; ``drop`` deletes a table earlier.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a temporary folder where one machine runs everything."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="kitfeed-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


class Scratch:
    """Named intermediate tables of one job."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/kitfeed-{uuid.uuid4().hex}"
        self.fs, path = self._file_system(self.folder)
        self.fs.deleteOnExit(path)

    def _file_system(self, folder: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the table read back. Small row groups keep the writers' memory low."""
        df.write.option("parquet.block.size", 32 << 20).parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table stored here that nothing reads any more."""
        self.fs.delete(self._file_system(f"{self.folder}/{name}")[1], True)

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of queries that nothing refers to any more; it does so after a garbage collection."""
        self.spark.sparkContext._jvm.System.gc()
