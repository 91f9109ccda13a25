"""Zonal price operators.

Valid price rows have market exactly 'mda' (day-ahead) or 'mtr' (real-time)
and hour_ending 1..24; the clock hour is hour_ending - 1 and a NaN price is
treated as missing. Zone text is used as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbid.functions.calendar import weekday_number
from loadbid.functions.spread import bid_factor, price_spread, spread_breach
from loadbid.operators.joins import join_dimension
from loadbid.settings import BidSettings

DAY_AHEAD = "mda"
REAL_TIME = "mtr"
MARKETS = [DAY_AHEAD, REAL_TIME]


def usable_price(price):
    return F.when(~F.isnan(price), price)


def valid_prices(prices: DataFrame) -> DataFrame:
    """Valid rows with hour = hour_ending - 1 and NaN turned into null."""
    return (
        prices.where(F.col("market").isin(MARKETS) & F.col("hour_ending").between(1, 24))
        .withColumn("hour", (F.col("hour_ending") - 1).cast("int"))
        .withColumn("price", usable_price(F.col("price")))
    )


def served_zone_names(registry: DataFrame) -> DataFrame:
    return registry.where(F.col("zone").isNotNull()).select("zone").distinct()


def market_means(df: DataFrame, keys: list[str]) -> DataFrame:
    da = F.when(F.col("market") == DAY_AHEAD, F.col("price"))
    rt = F.when(F.col("market") == REAL_TIME, F.col("price"))
    return df.groupBy(*keys).agg(
        F.avg(da).alias("da_price"),
        F.avg(rt).alias("rt_price"),
        F.count(da).alias("n_da"),
        F.count(rt).alias("n_rt"),
    )


def market_prices(prices: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Mean day-ahead and real-time price per price_date, zone and hour (`da_price`, `rt_price`)."""
    days = prices.where(F.col("price_date").between(F.lit(first_day), F.lit(last_day)))
    return market_means(valid_prices(days), ["price_date", "zone", "hour"]).drop("n_da", "n_rt")


def price_profile_days(
    prices: DataFrame, registry: DataFrame, first_day: dt.date, last_day: dt.date, settings: BidSettings
) -> DataFrame:
    """Mean day-ahead and real-time price per delivery day, served zone and hour.

    Each price row of date p is sent to delivery days p + lag; both markets
    come out of one scan and one conditional aggregate.
    """
    lags = list(settings.price_lags)
    if first_day == last_day:
        src = prices.where(F.col("price_date").isin(settings.price_dates(first_day)))
    else:
        lo = first_day - dt.timedelta(days=max(lags))
        hi = last_day - dt.timedelta(days=min(lags))
        src = prices.where(F.col("price_date").between(F.lit(lo), F.lit(hi)))
    sent = (
        valid_prices(src)
        .withColumn("lag", F.explode(F.array(*[F.lit(k) for k in lags])))
        .withColumn("bid_date", F.date_add(F.col("price_date"), F.col("lag")))
        .where(F.col("bid_date").between(F.lit(first_day), F.lit(last_day)))
    )
    served = join_dimension(sent, served_zone_names(registry), "zone", "left_semi", settings.broadcast_row_limit)
    return market_means(served, ["bid_date", "zone", "hour"])


def zone_price_profile(prices: DataFrame, registry: DataFrame, bid_date: dt.date, settings: BidSettings) -> DataFrame:
    """Columns: zone, hour, da_price, rt_price, n_da, n_rt."""
    return price_profile_days(prices, registry, bid_date, bid_date, settings).drop("bid_date")


def price_spread_signal(profile: DataFrame, settings: BidSettings) -> DataFrame:
    spread = price_spread(F.col("da_price"), F.col("rt_price"))
    return profile.select(
        "zone", "hour", "da_price", "rt_price",
    ).withColumn("spread", spread).withColumn(
        "factor", bid_factor(F.col("spread"), settings)
    ).withColumn("changed", spread_breach(F.col("spread"), settings))


def served_zones(registry: DataFrame, prices: DataFrame) -> DataFrame:
    """Registry zones with point and element counts and whether any price row names them."""
    zones = registry.where(F.col("zone").isNotNull()).groupBy("zone").agg(
        F.countDistinct("client_id").alias("n_points"),
        F.countDistinct("element").alias("n_elements"),
    )
    priced = prices.select("zone").distinct().withColumn("priced", F.lit(True))
    return zones.join(priced, "zone", "left").select(
        "zone", "n_points", "n_elements", F.coalesce(F.col("priced"), F.lit(False)).alias("priced")
    )


def daily_market_prices(prices: DataFrame) -> DataFrame:
    """Per zone, price_date and hour: mean day-ahead and real-time price of the day."""
    return market_means(valid_prices(prices), ["zone", "price_date", "hour"])


def zone_weekday_price_profile(prices: DataFrame) -> DataFrame:
    daily = daily_market_prices(prices)
    both = F.col("da_price").isNotNull() & F.col("rt_price").isNotNull()
    spread = F.when(both & (F.col("rt_price") != 0), F.col("da_price") / F.col("rt_price") - 1.0)
    return daily.groupBy("zone", weekday_number(F.col("price_date")).alias("weekday"), "hour").agg(
        F.avg("da_price").alias("da_price"),
        F.avg("rt_price").alias("rt_price"),
        F.count(F.when(both, F.lit(1))).alias("n_days"),
        F.avg(spread).alias("mean_spread"),
    )


def spread_tier_frequency(prices: DataFrame, settings: BidSettings) -> DataFrame:
    daily = daily_market_prices(prices)
    spread = price_spread(F.col("da_price"), F.col("rt_price"))
    t = settings.spread_threshold
    return (
        daily.withColumn("spread", spread)
        .groupBy("zone", "price_date")
        .agg(
            F.count(F.when(F.col("spread") <= -t, 1)).alias("n_cheap"),
            F.count(F.when(F.col("spread") >= t, 1)).alias("n_dear"),
            F.count(F.lit(1)).alias("n_hours"),
        )
        .withColumn("n_neutral", F.col("n_hours") - F.col("n_cheap") - F.col("n_dear"))
        .select("zone", "price_date", "n_cheap", "n_dear", "n_neutral", "n_hours")
    )


def daily_price_stats(prices: DataFrame) -> DataFrame:
    return valid_prices(prices).groupBy("zone", "price_date", "market").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.count("price").alias("n_prices"),
        F.countDistinct("hour").alias("n_hours"),
    )


def price_coverage_gaps(prices: DataFrame, registry: DataFrame, settings: BidSettings) -> DataFrame:
    """Served zone, date, market hour and market with no usable price in the span.

    The expected grid is zones x dates x 24 x 2, built from the date span of
    the valid rows; the priced cells are removed with an anti join.
    """
    valid = valid_prices(prices)
    lo, hi = valid.agg(F.min("price_date"), F.max("price_date")).first()
    if lo is None:
        return valid.select("zone", "price_date", "hour_ending", "market").limit(0)
    grid = served_zone_names(registry).select(
        "zone",
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("price_date"),
    ).select(
        "zone", "price_date",
        F.explode(F.sequence(F.lit(1), F.lit(24))).alias("hour_ending"),
    ).select(
        "zone", "price_date", "hour_ending",
        F.explode(F.array(*[F.lit(m) for m in MARKETS])).alias("market"),
    )
    have = valid.where(F.col("price").isNotNull()).select("zone", "price_date", "hour_ending", "market").distinct()
    return grid.join(have, ["zone", "price_date", "hour_ending", "market"], "left_anti").select(
        "zone", "price_date", "hour_ending", "market"
    )


def price_quality_report(prices: DataFrame) -> DataFrame:
    bad_market = ~F.coalesce(F.col("market").isin(MARKETS), F.lit(False))
    bad_hour = ~F.coalesce(F.col("hour_ending").between(1, 24), F.lit(False))
    per_row = prices.groupBy("zone", "price_date", "hour_ending", "market", "price").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    counts = per_row.groupBy("price_date").agg(
        F.sum("cnt").alias("n_rows"),
        F.sum(F.when(bad_market, F.col("cnt")).otherwise(0)).alias("bad_market"),
        F.sum(F.when(bad_hour, F.col("cnt")).otherwise(0)).alias("bad_hour"),
        F.sum(F.when(F.col("price").isNull(), F.col("cnt")).otherwise(0)).alias("null_price"),
        F.sum(F.when(F.isnan("price"), F.col("cnt")).otherwise(0)).alias("nan_price"),
        (F.sum("cnt") - F.count(F.lit(1))).alias("repeats"),
    )
    conflicts = (
        prices.where(F.col("price").isNotNull() & ~F.isnan("price"))
        .groupBy("price_date", "zone", "hour_ending", "market")
        .agg(F.countDistinct("price").alias("n_prices"))
        .where(F.col("n_prices") >= 2)
        .groupBy("price_date")
        .agg(F.count(F.lit(1)).alias("conflicts"))
    )
    return counts.join(conflicts, "price_date", "left").select(
        "price_date",
        *[F.col(c).cast("long").alias(c) for c in ["n_rows", "bad_market", "bad_hour", "null_price", "nan_price", "repeats"]],
        F.coalesce(F.col("conflicts"), F.lit(0)).cast("long").alias("conflicts"),
    )


def rolling_price_spread(prices: DataFrame) -> DataFrame:
    """Daily spread per zone and its mean over the trailing seven calendar days.

    The window is partitioned by zone and ordered by day number, so each
    partition holds one row per price date of one zone.
    """
    valid = valid_prices(prices)
    daily = valid.groupBy("zone", "price_date").agg(
        F.avg(F.when(F.col("market") == DAY_AHEAD, F.col("price"))).alias("da"),
        F.avg(F.when(F.col("market") == REAL_TIME, F.col("price"))).alias("rt"),
    )
    daily = daily.withColumn("daily_spread", F.when(F.col("rt") != 0, F.col("da") / F.col("rt") - 1.0))
    w = Window.partitionBy("zone").orderBy(F.unix_date("price_date")).rangeBetween(-6, 0)
    return daily.select("zone", "price_date", "daily_spread", F.avg("daily_spread").over(w).alias("spread_7d"))
