"""Real-time spread alerts on the price feed.

Per (zone, price_date, hour_ending) a streaming aggregate keeps the running
mean day-ahead and real-time prices. Each micro-batch emits the keys it
changed; the sink recomputes their spread and replaces their alert rows,
removing alerts whose key no longer diverges. Keys missing a market, and
zero-over-zero spreads, raise no alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbid.operators.prices import DAY_AHEAD, REAL_TIME, valid_prices
from loadbid.settings import BidSettings
from loadbid.streaming.keyed_table import DELETE, read_keyed_table, write_batch

KEY = ["zone", "price_date", "hour_ending"]
OUTPUT = T.StructType([
    T.StructField("zone", T.StringType()), T.StructField("price_date", T.DateType()),
    T.StructField("hour_ending", T.IntegerType()), T.StructField("da_price", T.DoubleType()),
    T.StructField("rt_price", T.DoubleType()), T.StructField("spread", T.DoubleType()),
    T.StructField("direction", T.StringType()),
])


def alert_rows(means: DataFrame, settings: BidSettings) -> DataFrame:
    da, rt = F.col("da_price"), F.col("rt_price")
    inf = float("inf")
    spread = F.when(rt == 0, F.when(da > 0, F.lit(inf)).when(da < 0, F.lit(-inf))).otherwise(da / rt - 1.0)
    t = settings.spread_threshold
    alerted = means.withColumn("spread", spread).withColumn(
        "direction", F.when(F.col("spread") >= t, "da_high").when(F.col("spread") <= -t, "rt_high")
    )
    return alerted.withColumn(DELETE, F.col("direction").isNull() | da.isNull() | rt.isNull()).select(
        *KEY, "da_price", "rt_price", "spread", "direction", DELETE
    )


def start_spread_alerts(
    spark: SparkSession, feed: DataFrame, settings: BidSettings, table_path: str, checkpoint: str,
    available_now: bool = True,
):
    usable = valid_prices(feed).where(F.col("price").isNotNull())
    means = usable.groupBy(*KEY).agg(
        F.avg(F.when(F.col("market") == DAY_AHEAD, F.col("price"))).alias("da_price"),
        F.avg(F.when(F.col("market") == REAL_TIME, F.col("price"))).alias("rt_price"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(alert_rows(batch, settings), table_path, batch_id, "price_date")

    writer = means.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    return read_keyed_table(spark, table_path, OUTPUT, KEY)
