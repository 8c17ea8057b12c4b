"""Streaming ingest of CSV export files landing in a folder.

The files of a micro-batch are read line by line, large ones in parts by several tasks,
numbered and parsed with the same dialect and quarantine as the batch ingest. The file
source's checkpoint records which files were processed, so each file is ingested once
across restarts; rows and quarantined lines are written per micro-batch, and a replayed
batch overwrites its own output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kitfeed.sources.exports import LINE_END, PLACED_LINE, QUARANTINE, STOCK_EXPORT_COLUMNS, number_lines, parse_export_lines, row_schema
from kitfeed.streaming.tables import BatchLog


@dataclass
class ExportIngestJob:
    """Ingest export files from ``landing`` into ``target``/rows and ``target``/quarantine."""

    spark: SparkSession
    landing: str
    target: str
    checkpoint: str
    columns: tuple = STOCK_EXPORT_COLUMNS
    max_bytes_per_trigger: int = 1 << 30  # by size, since many small files take one micro-batch as well as one large file

    @property
    def rows(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.target}/rows", row_schema(self.columns))

    @property
    def quarantine(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.target}/quarantine", QUARANTINE)

    def run(self) -> None:
        rows, quarantine, columns = self.rows, self.quarantine, self.columns

        def handle(batch: DataFrame, batch_id: int) -> None:
            parsed = parse_export_lines(number_lines(batch), columns)
            rows.write(parsed.rows, batch_id)
            quarantine.write(parsed.quarantine, batch_id)

        stream = self.spark.readStream.option("lineSep", LINE_END).option("maxBytesPerTrigger", self.max_bytes_per_trigger).text(self.landing)
        stream = stream.selectExpr(*PLACED_LINE)
        q = (
            stream.writeStream.queryName("export_ingest")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(handle).trigger(availableNow=True).start()
        )
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
