"""What the next day's bids could cost, judged by replaying past days on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbid.operators.bids import day_ahead_bids
from loadbid.operators.forecast import forecast_and_actual
from loadbid.operators.load import element_hourly_load
from loadbid.operators.prices import market_prices
from loadbid.settings import BidSettings


def bid_cost_at_risk(
    readings: DataFrame, registry: DataFrame, prices: DataFrame, bid_date: dt.date, first_day: dt.date, last_day: dt.date,
    settings: BidSettings, percent: int = 95,
) -> DataFrame:
    """Mean, high (`percent` % of days cost no more) and worst cost per zone, and with zone null for all zones.

    Each day from first_day to last_day is a scenario: its prices, and its forecast error on top of the new
    baseline. A price that a day lacks is the mean of the other days'; bids that no day has both prices for are left out.
    """
    lags = settings.profile_lags()
    window = readings.where(F.col("read_date").between(F.lit(first_day - dt.timedelta(days=max(lags))), F.lit(last_day)))
    errors = forecast_and_actual(
        element_hourly_load(window, registry, settings), first_day, last_day, lags, settings.profile_weekday,
    ).select(
        F.col("bid_date").alias("day"), "zone", "element", "hour",
        (F.coalesce("actual_mwh", F.lit(0.0)) - F.coalesce("forecast_mwh", F.lit(0.0))).alias("error"))
    paid = market_prices(prices, first_day, last_day).withColumnRenamed("price_date", "day")
    usual = paid.groupBy("zone", "hour").agg(F.avg("da_price").alias("usual_da"), F.avg("rt_price").alias("usual_rt"))

    bids = day_ahead_bids(readings, registry, prices, bid_date, settings).select("zone", "element", "hour", "baseline_mwh", "bid_mwh")
    replayed = (
        bids.join(usual.where("usual_da is not null and usual_rt is not null"), ["zone", "hour"])
        .withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
        .join(paid, ["day", "zone", "hour"], "left").join(errors, ["day", "zone", "element", "hour"], "left")
    )
    load = F.greatest(F.col("baseline_mwh") + F.coalesce("error", F.lit(0.0)), F.lit(0.0))
    cost = F.col("bid_mwh") * F.coalesce("da_price", "usual_da") + (load - F.col("bid_mwh")) * F.coalesce("rt_price", "usual_rt")
    scenarios = replayed.rollup("day", "zone").agg(F.sum(cost).alias("cost")).where("day is not null")
    rank = F.ceil(F.count(F.lit(1)) * percent / 100).cast("int")
    return scenarios.groupBy("zone").agg(
        F.avg("cost").alias("mean_cost"), F.element_at(F.sort_array(F.collect_list("cost")), rank).alias("p95_cost"),
        F.max("cost").alias("worst_cost"), F.max_by("day", F.struct("cost", -F.unix_date("day"))).alias("worst_date"))
