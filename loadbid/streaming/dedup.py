"""Streaming removal of exact and re-sent reading copies.

A reading's identity is (client_id, read_date, read_time, kwh, kvarh), nulls
equal. Each micro-batch keeps the earliest arrival of each of its identities and
writes it to the batch's folder; readers take the earliest over all batches. A
copy may therefore arrive after any delay and in any order, and the stream holds
no state that grows with its age. Corrections (same key, other values) are other
identities and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbid import schemas
from loadbid.streaming.keyed_table import BATCH, ROWS_PER_FILE, read_batches

IDENTITY = ["client_id", "read_date", "read_time", "kwh", "kvarh"]


def first_arrivals(readings: DataFrame, *also_by: str) -> DataFrame:
    """One row for each identity, with its earliest loaded_at."""
    return readings.groupBy(*IDENTITY, *also_by).agg(F.min("loaded_at").alias("loaded_at"))


def first_arrivals_by_file(batch: DataFrame, files: int) -> DataFrame:
    """First arrivals with each day's rows gathered in at most `files` tasks.

    Copies share their date, point and time, so the one shuffle that gathers the rows of a file also brings
    the copies of a reading together.
    """
    file = F.pmod(F.xxhash64("client_id", "read_time"), F.lit(files))
    return first_arrivals(batch.withColumn("_file", file).repartition("read_date", "_file"), "_file").drop("_file")


def read_dedup_table(spark: SparkSession, path: str) -> DataFrame:
    return first_arrivals(read_batches(spark, path, schemas.READINGS))


def start_reading_dedup(
    spark: SparkSession, feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
):
    def sink(batch: DataFrame, batch_id: int) -> None:
        first = first_arrivals_by_file(batch, batch.count() // ROWS_PER_FILE + 1)
        first.write.mode("overwrite").partitionBy("read_date").parquet(f"{table_path}/{BATCH}={batch_id}")

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
