"""Hourly arrival monitor of the reading feed.

Rows are bucketed into clock hours of loaded_at. A first streaming aggregate
counts per (hour window, client_id) and a second one rolls those up per
window, which gives an exact count of distinct clients without a distinct
aggregate. With a watermark on loaded_at both run in append mode, so each
window is written once, when complete. At the end of a bounded feed the
windows still open are computed from the feed's rows by `close_open_windows`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbid.functions.times import event_time, midnight, valid_time, wall_clock
from loadbid.plans.store import path_exists

OUTPUT = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_clients", T.LongType()),
    T.StructField("n_invalid", T.LongType()),
    T.StructField("n_null_kwh", T.LongType()),
    T.StructField("n_late", T.LongType()),
])


def _flags(readings: DataFrame, late_after_days: int) -> list[Column]:
    invalid = F.col("read_date").isNull() | ~valid_time(F.col("read_time"))
    late = F.col("read_date").isNotNull() & (F.col("loaded_at") >= midnight(F.date_add(F.col("read_date"), late_after_days)))
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(invalid, 1)).alias("n_invalid"),
        F.count(F.when(F.col("kwh").isNull(), 1)).alias("n_null_kwh"),
        F.count(F.when(late, 1)).alias("n_late"),
    ]


def _rollup(per_client: DataFrame) -> DataFrame:
    return per_client.groupBy("window").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_clients"),
        F.sum("n_invalid").cast("long").alias("n_invalid"),
        F.sum("n_null_kwh").cast("long").alias("n_null_kwh"),
        F.sum("n_late").cast("long").alias("n_late"),
    ).select(
        wall_clock(F.col("window.start")).alias("window_start"),
        wall_clock(F.col("window.end")).alias("window_end"),
        "n_rows", "n_clients", "n_invalid", "n_null_kwh", "n_late",
    )


def _arrived(readings: DataFrame) -> DataFrame:
    # Event time must be a zoned timestamp; windows are mapped back to wall-clock time.
    return readings.withColumn("arrived", event_time(F.col("loaded_at")))


def arrival_windows(readings: DataFrame, late_after_days: int = 2) -> DataFrame:
    """The monitor computed from a bounded table."""
    per_client = _arrived(readings).groupBy(F.window("arrived", "1 hour"), "client_id").agg(
        *_flags(readings, late_after_days)
    )
    return _rollup(per_client)


def start_arrival_monitor(
    feed: DataFrame, out_path: str, checkpoint: str, watermark_delay: str = "1 day",
    late_after_days: int = 2, available_now: bool = True,
):
    per_client = (
        _arrived(feed).withWatermark("arrived", watermark_delay)
        .groupBy(F.window("arrived", "1 hour"), "client_id")
        .agg(*_flags(feed, late_after_days))
    )
    writer = (
        _rollup(per_client).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)


def read_monitor(spark: SparkSession, out_path: str) -> DataFrame:
    cols = [f.name for f in OUTPUT.fields]
    parts = []
    for path in (out_path, f"{out_path}_at_end_of_feed"):
        if path_exists(spark, path):
            parts.append(spark.read.schema(OUTPUT).parquet(path).select(*cols))
    if not parts:
        return spark.createDataFrame([], OUTPUT)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def close_open_windows(spark: SparkSession, readings: DataFrame, out_path: str, late_after_days: int = 2) -> None:
    """At the end of a bounded feed, write the windows the watermark has not closed."""
    emitted = (
        spark.read.schema(OUTPUT).parquet(out_path).select("window_start")
        if path_exists(spark, out_path) else spark.createDataFrame([], OUTPUT).select("window_start")
    )
    last_end = emitted.agg(F.max("window_start")).first()[0]
    tail = readings if last_end is None else readings.where(F.col("loaded_at") > F.lit(last_end))
    remaining = arrival_windows(tail, late_after_days).join(emitted, "window_start", "left_anti")
    remaining.write.mode("overwrite").parquet(f"{out_path}_at_end_of_feed")
