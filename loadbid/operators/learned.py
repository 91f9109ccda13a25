"""A learned hourly load forecast: robust seasonal profiles fitted on history.

The model is fitted on element-hour loads of a training date range only. Its
parameters are, per (zone, element, weekday, hour), the median load of the
training days with that weekday, and per (zone, element, hour) the median
over all training days as a fallback for weekdays never seen. Medians ignore
the occasional unit-error spike that pulls a same-weekday mean far off, which
is why this model beats the two-week mean the bids use. Fitting is a grouped
aggregate whose groups hold one value per training day. The fitted model is
kept as a table carrying its training range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbid.functions.calendar import weekday_number

PROFILE_KEY = ["zone", "element", "weekday", "hour"]
FALLBACK_KEY = ["zone", "element", "hour"]


def fit_seasonal_median(element_load: DataFrame, train_start: dt.date, train_end: dt.date) -> DataFrame:
    """Model rows: zone, element, weekday (-1 for the all-days fallback), hour, level, n_days, range."""
    train = element_load.where(F.col("read_date").between(F.lit(train_start), F.lit(train_end))).withColumn(
        "weekday", weekday_number(F.col("read_date"))
    )
    by_weekday = train.groupBy(*PROFILE_KEY).agg(
        F.percentile("mwh", 0.5).alias("level"), F.count(F.lit(1)).alias("n_days")
    )
    all_days = train.groupBy(*FALLBACK_KEY).agg(
        F.percentile("mwh", 0.5).alias("level"), F.count(F.lit(1)).alias("n_days")
    ).withColumn("weekday", F.lit(-1))
    return by_weekday.unionByName(all_days).select(
        *PROFILE_KEY, "level", "n_days",
        F.lit(train_start).alias("train_start"), F.lit(train_end).alias("train_end"),
    )


def save_model(model: DataFrame, path: str) -> None:
    model.write.mode("overwrite").parquet(path)


def predict(model: DataFrame, frame: DataFrame) -> DataFrame:
    """Adds predicted_mwh (never null, never negative) to rows keyed by zone, element, read_date, hour."""
    keyed = frame.withColumn("weekday", weekday_number(F.col("read_date")))
    seasonal = model.where(F.col("weekday") >= 0).select(*PROFILE_KEY, F.col("level").alias("seasonal"))
    fallback = model.where(F.col("weekday") < 0).select(*FALLBACK_KEY, F.col("level").alias("fallback"))
    joined = keyed.join(seasonal, PROFILE_KEY, "left").join(fallback, FALLBACK_KEY, "left")
    level = F.coalesce(F.col("seasonal"), F.col("fallback"), F.lit(0.0))
    return joined.withColumn("predicted_mwh", F.greatest(level, F.lit(0.0))).drop("seasonal", "fallback", "weekday")


def learned_load_forecast(
    spark: SparkSession, element_load: DataFrame, train_start: dt.date, train_end: dt.date,
    test_start: dt.date, test_end: dt.date, model_path: str,
) -> DataFrame:
    """Fit on [train_start, train_end], keep the model, forecast every element hour in the test range."""
    save_model(fit_seasonal_median(element_load, train_start, train_end), model_path)
    model = spark.read.parquet(model_path)
    test = element_load.where(F.col("read_date").between(F.lit(test_start), F.lit(test_end))).select(
        "zone", "element", "read_date", "hour", F.col("mwh").alias("actual_mwh")
    )
    return predict(model, test).select("zone", "element", "read_date", "hour", "predicted_mwh", "actual_mwh")


def same_weekday_baseline(element_load: DataFrame, frame: DataFrame) -> DataFrame:
    """Mean of the element hour's load on read_date - 7 and - 14 among those present, else 0."""
    sent = (
        element_load.withColumn("lag", F.explode(F.array(F.lit(7), F.lit(14))))
        .withColumn("target", F.date_add(F.col("read_date"), F.col("lag")))
        .groupBy("zone", "element", F.col("target").alias("read_date"), "hour")
        .agg(F.avg("mwh").alias("baseline_mwh"))
    )
    return frame.join(sent, ["zone", "element", "read_date", "hour"], "left").withColumn(
        "baseline_mwh", F.coalesce(F.col("baseline_mwh"), F.lit(0.0))
    )
