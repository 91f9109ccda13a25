"""Continuous reading ingest: clean rows and quarantined rows, each exactly once.

Two streaming queries read the same feed; each writes through Spark's file
sink, whose commit log makes every micro-batch land exactly once even when a
query is stopped and restarted from its checkpoint. Clean rows are appended
partitioned by read_date, so a late reading joins its date's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbid import schemas
from loadbid.sources.ingest import clean_readings, quarantined_readings


def start_meter_ingest(
    feed: DataFrame, clean_path: str, quarantine_path: str, checkpoint_root: str, available_now: bool = True,
    processing_time: str = "1 minute",
):
    """Start the clean and quarantine queries; returns both StreamingQuery handles."""

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)

    clean = trigger(
        clean_readings(feed).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint_root}/clean")
        .partitionBy("read_date")
    ).start(clean_path)
    quarantine = trigger(
        quarantined_readings(feed).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
    ).start(quarantine_path)
    return clean, quarantine


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Committed clean rows (the file sink's log hides files of unfinished batches)."""
    return spark.read.schema(schemas.CLEAN_READINGS).parquet(clean_path).select(*schemas.CLEAN_READING_COLUMNS)
