"""Publishing tables as atomic snapshots, and keyed merges into them.

A target folder holds one sub-folder per published version, named
``v-<time>-<random>``. Spark's file commit protocol moves the data files into
place and writes ``_SUCCESS`` last, so a version is complete exactly when
that marker exists. Readers take the newest complete version: they see the
previous snapshot or the new one, never a mix or an empty folder, and a run
that stops mid-write leaves an incomplete version that nobody reads. Every
write goes to a fresh version, so a job never overwrites what it reads.

For catalog tables, ``publish_table`` writes a version the same way and then
points the table at it with ``ALTER TABLE ... SET LOCATION``, a metadata-only
change.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "kitfeed.output.dir"
VERSION_PREFIX = "v-"


def output_root(spark: SparkSession) -> str:
    """Folder for published outputs: the ``kitfeed.output.dir`` setting, else under the warehouse."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/kitfeed"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, under the output root."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set;
    otherwise a folder under the output root, which lives in the shared
    warehouse storage rather than on one machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = output_root(spark) + "/_checkpoints"
    return d.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _new_version() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{VERSION_PREFIX}{now}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, target: str, prefix: str = VERSION_PREFIX) -> list[str]:
    """Paths of the complete versions under target, oldest first."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def current_version(spark: SparkSession, target: str) -> str | None:
    v = committed_versions(spark, target)
    return v[-1] if v else None


def publish_snapshot(df: DataFrame, target: str, schema: T.StructType | None = None) -> str:
    """Write df as the new snapshot of target and return the version path.

    The rows are cast to ``schema`` when given, so the stored schema is
    declared rather than taken from the plan.
    """
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    path = f"{target.rstrip('/')}/{_new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The current snapshot of target; an empty DataFrame when nothing was published yet."""
    path = current_version(spark, target)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def publish_table(spark: SparkSession, df: DataFrame, table: str, location_root: str,
                  schema: T.StructType) -> str:
    """Publish df as a new version and point the catalog table at it."""
    path = publish_snapshot(df, location_root, schema)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet LOCATION '{path}'")
    return path


def _null_safe_join_cond(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(current: DataFrame, incoming: DataFrame, keys) -> DataFrame:
    """Keyed merge: incoming rows replace rows with the same key, new keys are added, none deleted.

    Keys compare null-safely, so a null key is one key. ``incoming`` must hold
    one row per key. Expressed as a full outer join, so it shuffles both sides
    once on the key.
    """
    keys = list(keys)
    cols = current.columns
    cur = current.alias("cur")
    inc = incoming.select(*cols).withColumn("_in", F.lit(True)).alias("inc")
    joined = cur.join(inc, _null_safe_join_cond(cur, inc, keys), "full_outer")
    return joined.select(*[
        F.when(F.col("inc._in"), F.col(f"inc.{c}")).otherwise(F.col(f"cur.{c}")).alias(c)
        for c in cols
    ])


def merge_into_snapshot(spark: SparkSession, incoming: DataFrame, target: str, keys,
                        schema: T.StructType) -> str:
    """Upsert incoming into the current snapshot of target and publish the result as a new version."""
    merged = upsert(read_snapshot(spark, target, schema), incoming, keys)
    return publish_snapshot(merged, target, schema)
