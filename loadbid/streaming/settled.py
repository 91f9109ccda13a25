"""Daily zone energy from the reading stream, closed three days after each date.

A bid load row counts only when it arrived before its read_date + 3 days at
midnight, a rule of the row itself. Each counted row opens a session window
on the hour of its arrival whose gap reaches exactly that closing instant, so
all rows of one (zone, read_date) end at the same instant and merge into one
session. In append mode a session is emitted once, when the arrival
watermark passes its end, and its state is dropped; rows arriving after
closure are filtered out first, so a result is never revised. Rows of one
hour share their window and are summed before the shuffle, so a hot zone-day
travels as one row for each hour of arrival and task. Dates close at midnight,
so counting arrivals by the hour closes none of them later.

When a bounded feed ends, dates not yet closed by the watermark are closed by
`settle_open_days`, which computes them with the same rule from the feed's
rows and writes them beside the streamed output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbid.operators.joins import join_dimension
from loadbid.operators.load import bid_registry, valid_readings
from loadbid.plans.store import path_exists
from loadbid.settings import BidSettings
from loadbid.streaming.element_load import bid_load_stream

HOUR_MICROS = 3_600_000_000
OUTPUT = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("read_date", T.DateType()),
    T.StructField("mwh", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
])


def closing_instant(read_date, close_after_days: int):
    return F.date_add(read_date, close_after_days).cast("timestamp_ntz")


def counted_rows(rows: DataFrame, close_after_days: int) -> DataFrame:
    """Rows that arrived before their date closed, with the hour of arrival and the hours from it to the close."""
    hour = F.unix_date(F.col("loaded_at").cast("date")).cast("long") * 24 + F.hour("loaded_at")
    close_hour = F.unix_date(F.date_add("read_date", close_after_days)).cast("long") * 24
    return rows.where(F.col("loaded_at") < closing_instant(F.col("read_date"), close_after_days)).select(
        "zone", "read_date", "kwh",
        F.timestamp_micros(hour * HOUR_MICROS).alias("arrived"),
        (close_hour - hour).cast("int").alias("hours_open"),
    )


def start_zone_daily_settled(
    spark: SparkSession, feed: DataFrame, registry: DataFrame, settings: BidSettings,
    out_path: str, checkpoint: str, close_after_days: int = 3, watermark_delay: str = "1 hour",
    available_now: bool = True,
):
    counted = counted_rows(bid_load_stream(feed, registry, settings), close_after_days)
    gap = F.make_interval(hours=F.col("hours_open"))
    settled = (
        counted.withWatermark("arrived", watermark_delay)
        .groupBy("zone", "read_date", F.session_window("arrived", gap))
        .agg((F.sum("kwh") / 1000.0).alias("mwh"), F.count(F.lit(1)).alias("n_rows"))
        .select("zone", "read_date", "mwh", "n_rows")
    )
    writer = (
        settled.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("read_date")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)


def settled_days(readings: DataFrame, registry: DataFrame, settings: BidSettings, close_after_days: int = 3) -> DataFrame:
    """The same result computed from a bounded table of readings."""
    arrived = readings.where(F.col("loaded_at") < closing_instant(F.col("read_date"), close_after_days))
    # kWh is linear in the loss factor, so each point's day is summed before the registry is joined.
    daily = valid_readings(arrived).groupBy("client_id", "read_date").agg(
        F.sum(F.coalesce(F.col("kwh"), F.lit(0.0))).alias("kwh"), F.count(F.lit(1)).alias("n_rows")
    )
    reg = bid_registry(registry, settings).select("client_id", "zone", "loss_factor")
    return join_dimension(daily, reg, "client_id", "inner", settings.broadcast_row_limit).groupBy("zone", "read_date").agg(
        (F.sum(F.col("kwh") * F.col("loss_factor")) / 1000.0).alias("mwh"), F.sum("n_rows").cast("long").alias("n_rows")
    )


def read_settled(spark: SparkSession, out_path: str) -> DataFrame:
    cols = [f.name for f in OUTPUT.fields]
    streamed = spark.read.schema(OUTPUT).parquet(out_path).select(*cols) if path_exists(spark, out_path) \
        else spark.createDataFrame([], OUTPUT)
    final_path = f"{out_path}_at_end_of_feed"
    if path_exists(spark, final_path):
        streamed = streamed.unionByName(spark.read.schema(OUTPUT).parquet(final_path).select(*cols))
    return streamed


def settle_open_days(
    spark: SparkSession, readings: DataFrame, registry: DataFrame, settings: BidSettings, out_path: str,
    close_after_days: int = 3,
) -> None:
    """At the end of a bounded feed, close every zone-date the stream left open."""
    emitted = spark.read.schema(OUTPUT).parquet(out_path).select("zone", "read_date") \
        if path_exists(spark, out_path) else spark.createDataFrame([], OUTPUT).select("zone", "read_date")
    remaining = settled_days(readings, registry, settings, close_after_days).join(
        emitted, ["zone", "read_date"], "left_anti"
    )
    remaining.write.mode("overwrite").partitionBy("read_date").parquet(f"{out_path}_at_end_of_feed")
