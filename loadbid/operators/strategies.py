"""Bid strategies replayed on past delivery days.

What a bid costs is linear in its factor: factor * baseline * (day-ahead price - real-time price),
plus the load at the real-time price. The factor depends on the spread alone. So each zone needs only
a few sums for each band of spreads between two thresholds, and every combination of
threshold and factors follows from these sums, whatever the amount of history.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbid.functions.spread import price_spread
from loadbid.operators.forecast import forecast_and_actual
from loadbid.operators.joins import join_dimension
from loadbid.operators.load import element_hourly_load
from loadbid.operators.prices import market_prices, price_profile_days
from loadbid.settings import BidSettings

THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5)
CHEAP_FACTORS = (1.0, 1.1, 1.2, 1.3)
DEAR_FACTORS = (0.6, 0.7, 0.8, 0.9, 1.0)
NEUTRAL_FACTORS = (0.8, 0.9, 1.0)


def spread_band_sums(
    readings: DataFrame, registry: DataFrame, prices: DataFrame, first_day: dt.date, last_day: dt.date,
    settings: BidSettings, thresholds: tuple[float, ...],
) -> DataFrame:
    """Sums over all bids of the days, per zone and band of spreads.

    Band k > 0: the spread reaches the k-th smallest threshold, and no greater one. Band -k: the same below zero.
    Bids without both prices of their own day are left out. Columns: zone, band, n_hours, baseline_mwh, baseline_gap
    (baseline times the gap between both prices), actual_mwh and actual_cost (at the real-time price).
    """
    first_reading = first_day - dt.timedelta(days=max(settings.profile_lags()))
    window = readings.where(F.col("read_date").between(F.lit(first_reading), F.lit(last_day)))
    loads = forecast_and_actual(
        element_hourly_load(window, registry, settings), first_day, last_day, settings.profile_lags(), settings.profile_weekday)
    signal = price_profile_days(prices, registry, first_day, last_day, settings).select(
        "bid_date", "zone", "hour", price_spread(F.col("da_price"), F.col("rt_price")).alias("spread"))
    paid = market_prices(prices, first_day, last_day).withColumnRenamed("price_date", "bid_date")
    key = ["bid_date", "zone", "hour"]
    facts = paid.where("da_price is not null and rt_price is not null").join(signal, key, "left")
    bids = join_dimension(loads.where("forecast_mwh is not null"), facts, key, "inner", settings.broadcast_row_limit)
    reached = [F.when(F.col("spread") >= t, 1).when(F.col("spread") <= -t, -1).otherwise(0) for t in thresholds]
    actual = F.coalesce("actual_mwh", F.lit(0.0))
    return bids.groupBy("zone", sum(reached[1:], reached[0]).alias("band")).agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("forecast_mwh").alias("baseline_mwh"),
        F.sum(F.col("forecast_mwh") * (F.col("da_price") - F.col("rt_price"))).alias("baseline_gap"),
        F.sum(actual).alias("actual_mwh"), F.sum(actual * F.col("rt_price")).alias("actual_cost"))


def bid_strategy_backtest(
    readings: DataFrame, registry: DataFrame, prices: DataFrame, first_day: dt.date, last_day: dt.date,
    settings: BidSettings, thresholds: tuple[float, ...] = THRESHOLDS, cheap: tuple[float, ...] = CHEAP_FACTORS,
    dear: tuple[float, ...] = DEAR_FACTORS, neutral: tuple[float, ...] = NEUTRAL_FACTORS,
) -> DataFrame:
    """Bought and used energy and its cost per zone, for every combination of threshold and factors.

    `thresholds` are in ascending order.
    """
    sums = spread_band_sums(readings, registry, prices, first_day, last_day, settings, thresholds)
    names = ["level", "threshold", "cheap_factor", "dear_factor", "neutral_factor"]
    combinations = [
        dict(zip(names, (level + 1, t, *factors), strict=True))
        for level, t in enumerate(thresholds) for factors in itertools.product(cheap, dear, neutral)]
    schema = "array<struct<level:int,threshold:double,cheap_factor:double,dear_factor:double,neutral_factor:double>>"
    factor = F.when(F.col("band") <= -F.col("level"), F.col("cheap_factor")).when(
        F.col("band") >= F.col("level"), F.col("dear_factor")).otherwise(F.col("neutral_factor"))
    return sums.select("*", F.inline(F.from_json(F.lit(json.dumps(combinations)), schema))).groupBy("zone", *names[1:]).agg(
        F.sum("n_hours").alias("n_hours"), F.sum(F.col("baseline_mwh") * factor).alias("bid_mwh"),
        F.sum("actual_mwh").alias("actual_mwh"),
        F.sum(F.col("baseline_gap") * factor + F.col("actual_cost")).alias("cost"))
