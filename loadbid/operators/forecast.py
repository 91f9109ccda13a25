"""Same-weekday baseline forecasts.

The baseline of delivery day D for an element hour is the mean of that hour's
element load over the lookback dates with the profile weekday (D-7 and D-14
with the defaults) that have a row. Missing days are not zeros.

Many delivery days are forecast in one pass: each element-hour load of date d
is sent to every delivery day d + k for the profile offsets k, and the
baselines are one grouped mean per (bid_date, zone, element, hour). There is
no per-day loop and no self-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbid.functions.calendar import weekday_number
from loadbid.operators.load import element_hourly_load
from loadbid.settings import BidSettings


def lookback_readings(readings: DataFrame, first_day: dt.date, last_day: dt.date, settings: BidSettings) -> DataFrame:
    """Readings whose date can feed a forecast for days first_day..last_day.

    The date predicate reaches the Parquet scan; for a single day it lists the
    exact profile dates.
    """
    if first_day == last_day:
        return readings.where(F.col("read_date").isin(settings.profile_dates(first_day)))
    lags = settings.profile_lags()
    lo = first_day - dt.timedelta(days=max(lags))
    hi = last_day - dt.timedelta(days=min(lags))
    return readings.where(F.col("read_date").between(F.lit(lo), F.lit(hi)))


def forecast_from_element_load(
    element_load: DataFrame, first_day: dt.date, last_day: dt.date, settings: BidSettings
) -> DataFrame:
    """Baselines for every delivery day in [first_day, last_day].

    Columns: bid_date, zone, element, weekday, hour, baseline_mwh, n_days.
    """
    lags = settings.profile_lags()
    src = element_load
    if settings.profile_weekday is not None:
        src = src.where(weekday_number(F.col("read_date")) == settings.profile_weekday)
    sent = (
        src.withColumn("lag", F.explode(F.array(*[F.lit(k) for k in lags])))
        .withColumn("bid_date", F.date_add(F.col("read_date"), F.col("lag")))
        .where(F.col("bid_date").between(F.lit(first_day), F.lit(last_day)))
    )
    weekday = (
        weekday_number(F.col("bid_date")) if settings.profile_weekday is None
        else F.lit(settings.profile_weekday)
    )
    return (
        sent.groupBy("bid_date", "zone", "element", "hour")
        .agg(F.avg("mwh").alias("baseline_mwh"), F.count(F.lit(1)).alias("n_days"))
        .withColumn("weekday", weekday.cast("int"))
    )


def forecast_days(
    readings: DataFrame, registry: DataFrame, first_day: dt.date, last_day: dt.date, settings: BidSettings
) -> DataFrame:
    load = element_hourly_load(lookback_readings(readings, first_day, last_day, settings), registry, settings)
    return forecast_from_element_load(load, first_day, last_day, settings)


def load_forecast(readings: DataFrame, registry: DataFrame, bid_date: dt.date, settings: BidSettings) -> DataFrame:
    """Hourly baseline per zone and element for delivery day D.

    Columns: zone, element, weekday, hour, baseline_mwh, bid_date.
    """
    return forecast_days(readings, registry, bid_date, bid_date, settings).select(
        "zone", "element", "weekday", "hour", "baseline_mwh", "bid_date"
    )


def weekday_hour_profile(element_load: DataFrame, bid_date: dt.date, settings: BidSettings) -> DataFrame:
    """Mean element load per weekday and hour over the lookback of D, all weekdays."""
    lo = bid_date - dt.timedelta(days=settings.lookback_days)
    hi = bid_date - dt.timedelta(days=1)
    return (
        element_load.where(F.col("read_date").between(F.lit(lo), F.lit(hi)))
        .groupBy("zone", "element", weekday_number(F.col("read_date")).alias("weekday"), "hour")
        .agg(F.avg("mwh").alias("baseline_mwh"), F.count(F.lit(1)).alias("n_days"))
    )


def forecast_and_actual(
    element_load: DataFrame, first_day: dt.date, last_day: dt.date, lags: list[int], weekday: int | None = None,
) -> DataFrame:
    """Mean load `lags` days earlier (forecast_mwh, from n_days days) beside the day's own (actual_mwh); a missing side is null.

    Each load row is sent to its own date as well as to those it forecasts, so one aggregate gives both. With a
    `weekday` only loads of that weekday forecast.
    """
    sent = (
        element_load.withColumn("lag", F.explode(F.array(*map(F.lit, [0, *lags]))))
        .withColumn("bid_date", F.date_add(F.col("read_date"), F.col("lag")))
        .where(F.col("bid_date").between(F.lit(first_day), F.lit(last_day)))
    )
    counts = F.lit(True) if weekday is None else weekday_number(F.col("read_date")) == weekday
    earlier = F.when((F.col("lag") > 0) & counts, F.col("mwh"))
    return sent.groupBy("bid_date", "zone", "element", "hour").agg(
        F.avg(earlier).alias("forecast_mwh"), F.count(earlier).alias("n_days"),
        F.sum(F.when(F.col("lag") == 0, F.col("mwh"))).alias("actual_mwh"),
    ).where("n_days > 0 or actual_mwh is not null")


def rolling_weekday_forecast(
    element_load: DataFrame, first_day: dt.date, last_day: dt.date, weeks: int = 4
) -> DataFrame:
    """Per date and element hour, the mean of up to `weeks` earlier same-weekday loads, with the measured load if any."""
    both = forecast_and_actual(element_load, first_day, last_day, [7 * w for w in range(1, weeks + 1)])
    return both.where("n_days > 0").select(
        "zone", "element", F.col("bid_date").alias("read_date"), "hour", "forecast_mwh", F.col("n_days").alias("n_weeks"),
        "actual_mwh")


def forecast_backtest(
    readings: DataFrame, registry: DataFrame, first_day: dt.date, last_day: dt.date, settings: BidSettings
) -> DataFrame:
    """Error of the baseline against measured load for every delivery day in a range."""
    lags = settings.profile_lags()
    lo = first_day - dt.timedelta(days=max(lags))
    window = readings.where(F.col("read_date").between(F.lit(lo), F.lit(last_day)))
    load = element_hourly_load(window, registry, settings)
    both = forecast_and_actual(load, first_day, last_day, lags, settings.profile_weekday).na.fill(0.0, ["forecast_mwh", "actual_mwh"])
    return both.groupBy("bid_date", "zone", "element").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("forecast_mwh").alias("forecast_mwh"),
        F.sum("actual_mwh").alias("actual_mwh"),
        F.sum(F.abs(F.col("actual_mwh") - F.col("forecast_mwh"))).alias("abs_error_mwh"),
    )


def load_forecast_as_of(
    readings: DataFrame, registry: DataFrame, bid_date: dt.date, cutoff: dt.datetime, settings: BidSettings
) -> DataFrame:
    """The baseline of D from only the readings that had arrived by the cutoff."""
    arrived = readings.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    return forecast_days(arrived, registry, bid_date, bid_date, settings).select(
        "zone", "element", "weekday", "hour", "baseline_mwh", "bid_date", "n_days"
    )
