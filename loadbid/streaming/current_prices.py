"""The current price of every zone, hour and market, kept while the price feed arrives.

State holds the latest and the first publication of each price and its distinct values, all of which come out the
same in whatever order publications arrive, and however often. Each micro-batch writes the prices it
changed; readers take the newest row of each. A late publication therefore changes first_price or
n_prices, but never replaces a newer price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbid.operators.prices import MARKETS
from loadbid.schemas import PRICE_FEED
from loadbid.streaming.keyed_table import DELETE, read_keyed_table, write_batch

KEY = ["zone", "price_date", "hour_ending", "market"]
OUTPUT = T.StructType([
    *PRICE_FEED.fields, T.StructField("first_price", T.DoubleType()), T.StructField("n_prices", T.LongType())])


def current_prices(feed: DataFrame) -> DataFrame:
    """Latest price with its time, first price and number of distinct prices; for batches and streams alike.

    Of prices published at one time the largest is the latest, and the smallest the first.
    """
    usable = feed.where(F.col("market").isin(MARKETS) & F.col("hour_ending").between(1, 24)).where(
        "price is not null and not isnan(price)")
    publication = F.struct("published_at", "price")
    kept = usable.groupBy(*KEY).agg(
        F.max(publication).alias("last"), F.min(publication).alias("first"), F.collect_set("price").alias("prices"))
    return kept.select(
        *KEY, F.col("last.price").alias("price"), F.col("last.published_at").alias("published_at"),
        F.col("first.price").alias("first_price"), F.size("prices").cast("long").alias("n_prices"))


def start_current_prices(feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn(DELETE, F.lit(False)), table_path, batch_id, "price_date")

    writer = current_prices(feed).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_prices(spark: SparkSession, table_path: str) -> DataFrame:
    return read_keyed_table(spark, table_path, OUTPUT, KEY).select(
        *KEY, "price", "published_at", "first_price", "n_prices")
