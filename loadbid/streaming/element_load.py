"""Hourly element load kept current while readings stream in.

Readings are parsed, joined to the registry (a static table) under the bid
rules, and summed per (zone, element, read_date, hour) by a streaming
aggregate whose state holds the running sums. In update mode each
micro-batch emits only the hours it changed, with their new totals, into a
table read by key: a late reading replaces its hour and never duplicates it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbid.operators.joins import fits_broadcast
from loadbid.operators.load import bid_registry, valid_readings
from loadbid.settings import BidSettings
from loadbid.streaming.keyed_table import read_keyed_table, write_batch

KEY = ["zone", "element", "read_date", "hour"]
OUTPUT = T.StructType([
    T.StructField("zone", T.StringType()), T.StructField("element", T.StringType()),
    T.StructField("read_date", T.DateType()), T.StructField("hour", T.IntegerType()),
    T.StructField("mwh", T.DoubleType()),
])


def bid_load_stream(feed: DataFrame, registry: DataFrame, settings: BidSettings) -> DataFrame:
    """Bid load rows of a reading stream (stream-static join with the registry)."""
    reg = bid_registry(registry, settings).select("client_id", "zone", "element", "client", "meter", "loss_factor")
    if fits_broadcast(reg, settings.broadcast_row_limit):
        reg = F.broadcast(reg)
    rows = valid_readings(feed).join(reg, "client_id")
    return rows.select(
        "zone", "element", "client", "meter", "client_id", "read_date", "hour", "loaded_at",
        (F.coalesce(F.col("kwh"), F.lit(0.0)) * F.col("loss_factor")).alias("kwh"),
    )


def start_element_hourly_load(
    spark: SparkSession, feed: DataFrame, registry: DataFrame, settings: BidSettings,
    table_path: str, checkpoint: str, available_now: bool = True,
):
    sums = bid_load_stream(feed, registry, settings).groupBy(*KEY).agg((F.sum("kwh") / 1000.0).alias("mwh"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id, "read_date")

    writer = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_element_load(spark: SparkSession, table_path: str) -> DataFrame:
    return read_keyed_table(spark, table_path, OUTPUT, KEY)
