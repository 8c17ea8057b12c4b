"""Streaming jobs over live stock dumps landing as Parquet files.

Each job is a stateful Structured Streaming aggregation in update mode whose
foreachBatch sink upserts the touched keys into a snapshot table. State and
progress live in the checkpoint, so a stopped job restarts where it left off,
and no watermark is set: a record that arrives months late still updates its
key, as the feed requires. The feed job additionally recomputes the feed from
the running stock figures after every micro-batch, publishes it and logs the
listings whose quantity changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitfeed.operators.state import RECORD_KEY, STATE_COLUMNS, VERSION_ORDER, version_struct
from kitfeed.operators.stock import active_inventory, combined_totals, location_totals
from kitfeed.plans.feed import FeedInputs, FeedPlan
from kitfeed.plans.jobs import feed_delta_between
from kitfeed.sources.tables import FEED, STOCK_LEVELS, Sources, as_sources
from kitfeed.streaming.tables import BatchLog, BatchVersions, KeyedTable

S, D, L, TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()

LOCATION_TOTALS = T.StructType([
    T.StructField("item", S), T.StructField("location", S), T.StructField("n", L),
    T.StructField("mn", D), T.StructField("mx", D), T.StructField("sm", D),
])
HOURLY_PARTS = T.StructType([
    T.StructField("location_id", S), T.StructField("hour_start", TS), T.StructField("name", S),
    T.StructField("records", L), T.StructField("qty_sum", D),
])
NAME_FIGURES = T.StructType([T.StructField("item", S), T.StructField("qty", D)])
FEED_CHANGES = T.StructType([
    T.StructField("listing_id", S), T.StructField("old_part", S), T.StructField("old_qty", D),
    T.StructField("new_part", S), T.StructField("new_qty", D),
])


def stock_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stock records of the Parquet dumps landing in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(STOCK_LEVELS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _run(agg: DataFrame, checkpoint: str, handler, name: str) -> None:
    q = (
        agg.writeStream.queryName(name).outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stock_state_updates(stream: DataFrame) -> DataFrame:
    """Running newest version per record key."""
    latest = stream.groupBy(*RECORD_KEY).agg(F.max(version_struct()).alias("_v"))
    return latest.select(*[
        F.col(f"_v.{c}").alias(c) if c in VERSION_ORDER else F.col(c) for c in STATE_COLUMNS
    ])


def utc_hour(ts: str):
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def hourly_updates(stream: DataFrame) -> DataFrame:
    """Running records and quantity per location, modification hour and name."""
    rows = stream.where(F.col("last_modified").isNotNull())
    return rows.groupBy("location_id", utc_hour("last_modified").alias("hour_start"), "name").agg(
        F.count("*").alias("records"),
        F.sum(F.coalesce("quantity_available", F.lit(0.0))).alias("qty_sum"),
    )


def hourly_activity(parts: DataFrame) -> DataFrame:
    """Hourly activity per location from the per-name running parts."""
    return parts.groupBy("location_id", "hour_start").agg(
        F.sum("records").alias("records"), F.count("name").alias("items"),
        F.sum("qty_sum").alias("qty_sum"),
    )


def name_figure_updates(stream: DataFrame, policy: str = "min") -> DataFrame:
    """Running stock figure of every exact item name over active records."""
    agg = F.min if policy == "min" else F.sum
    active = stream.where(F.col("is_active") > 0).select(
        F.coalesce("name", F.lit("")).alias("item"),
        F.coalesce("quantity_available", F.lit(0.0)).alias("qty"),
    )
    return active.groupBy("item").agg(agg("qty").alias("qty"))


@dataclass
class StockStreamJob:
    """One streaming job over the stock landing folder, writing under ``target``."""

    spark: SparkSession
    landing: str
    target: str
    checkpoint: str
    max_files_per_trigger: int = 1

    def _stream(self) -> DataFrame:
        return stock_stream(self.spark, self.landing, self.max_files_per_trigger)

    def run_stock_state(self) -> DataFrame:
        table = KeyedTable(self.spark, f"{self.target}/stock_state", RECORD_KEY, STOCK_LEVELS)
        _run(stock_state_updates(self._stream()), f"{self.checkpoint}/stock_state",
             lambda df, _: table.upsert(df), "stock_state")
        return table.read()

    def run_stock_totals(self) -> DataFrame:
        """Totals of active records per item, kept per exact name and location and combined on read."""
        table = KeyedTable(self.spark, f"{self.target}/location_totals", ["item", "location"], LOCATION_TOTALS)
        _run(location_totals(active_inventory(self._stream())), f"{self.checkpoint}/stock_totals",
             lambda df, _: table.upsert(df), "stock_totals")
        return combined_totals(table.read())

    def run_hourly_activity(self) -> DataFrame:
        table = KeyedTable(self.spark, f"{self.target}/hourly_parts",
                           ["location_id", "hour_start", "name"], HOURLY_PARTS)
        _run(hourly_updates(self._stream()), f"{self.checkpoint}/hourly",
             lambda df, _: table.upsert(df), "hourly_activity")
        return hourly_activity(table.read())

    def run_feed(self, sources: Sources | str, policy: str = "min") -> "FeedStreamResult":
        """Keep the feed current as stock streams in.

        Per micro-batch: upsert the running name figures, compute the feed from
        them and the static tables as this batch's version, log the listings
        whose part or quantity changed against the previous batch's version,
        and upsert exactly those listings into the published feed table by
        listing id. Every step is idempotent for a replayed batch.
        """
        src = as_sources(sources)
        inputs = FeedInputs.read(self.spark, src)
        figures = KeyedTable(self.spark, f"{self.target}/name_figures", ["item"], NAME_FIGURES)
        computed = BatchVersions(self.spark, f"{self.target}/feed_versions", FEED)
        feed = KeyedTable(self.spark, f"{self.target}/feed", ["listing_id"], FEED)
        changes = BatchLog(self.spark, f"{self.target}/feed_changes", FEED_CHANGES)

        def handle(batch: DataFrame, batch_id: int) -> None:
            figures.upsert(batch)
            active = figures.read().select("item", F.lit("").alias("location"), "qty")
            computed.write(FeedPlan(inputs, policy=policy, active=active).feed, batch_id)
            delta = feed_delta_between(computed.read(before=batch_id), computed.read())
            changes.write(delta, batch_id)
            feed.upsert(changes.read_batch(batch_id).where(F.col("new_part").isNotNull()).select(
                "listing_id", F.col("new_part").alias("part"), F.col("new_qty").alias("qty"),
                F.lit(0.0).alias("escrow_qty"),
            ))

        _run(name_figure_updates(self._stream(), policy), f"{self.checkpoint}/feed", handle, "feed")
        return FeedStreamResult(feed=feed.read(), changes=changes.read())


@dataclass
class FeedStreamResult:
    feed: DataFrame
    changes: DataFrame
