"""A learned forecast of the gap between day-ahead and real-time prices.

The gap is noisy, so the mean of two earlier days is a poor guide. The model takes medians over the whole
training range, per zone and hour and per hour over all zones, and leans on a zone's own
median the more, the more days stand behind it. The fitted medians are kept as a table with their training range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbid.operators.learned import save_model

OWN_WEIGHT_DAYS = 30  # with so many days a zone's own median counts as much as that of all zones


def fit_gap_model(market_prices: DataFrame, train_start: dt.date, train_end: dt.date) -> DataFrame:
    """`(zone, hour, gap, n_days, train_start, train_end)`; zone null holds the medians over all zones.

    `market_prices` has price_date, zone, hour, da_price and rt_price. A group holds one value for each day, or day and zone.
    """
    gaps = market_prices.where(F.col("price_date").between(F.lit(train_start), F.lit(train_end))).withColumn(
        "gap", F.col("da_price") - F.col("rt_price")).where("gap is not null")
    measures = F.median("gap").alias("gap"), F.count(F.lit(1)).alias("n_days")
    everywhere = gaps.groupBy("hour").agg(*measures).withColumn("zone", F.lit(None).cast("string"))
    return gaps.where("zone is not null").groupBy("zone", "hour").agg(*measures).unionByName(everywhere).withColumns(
        {"train_start": F.lit(train_start), "train_end": F.lit(train_end)})


def predict_gap(model: DataFrame, frame: DataFrame) -> DataFrame:
    """`frame` (zone, hour, ...) with predicted_gap, 0 for an hour that was never seen."""
    own = model.where("zone is not null").select("zone", "hour", F.col("gap").alias("_own"), F.col("n_days").alias("_n"))
    common = model.where("zone is null").select("hour", F.col("gap").alias("_common"))
    share = F.col("_n") / (F.col("_n") + OWN_WEIGHT_DAYS)
    predicted = F.coalesce(share * F.col("_own") + (1 - share) * F.col("_common"), "_common", F.lit(0.0))
    return frame.join(own, ["zone", "hour"], "left").join(common, "hour", "left").withColumn(
        "predicted_gap", predicted).drop("_own", "_n", "_common")


def learned_price_gap_forecast(
    spark: SparkSession, market_prices: DataFrame, train_start: dt.date, train_end: dt.date,
    test_start: dt.date, test_end: dt.date, model_path: str,
) -> DataFrame:
    """Fit on the training range, keep the model, and forecast every hour of the test range that has both prices."""
    save_model(fit_gap_model(market_prices, train_start, train_end), model_path)
    wanted = market_prices.where(F.col("price_date").between(F.lit(test_start), F.lit(test_end))).where(
        "da_price is not null and rt_price is not null")
    return predict_gap(spark.read.parquet(model_path), wanted).select(
        "zone", "price_date", (F.col("hour") + 1).cast("int").alias("hour_ending"), "da_price", "rt_price", "predicted_gap")
