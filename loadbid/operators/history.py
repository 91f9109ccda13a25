"""Operators over the archived bid history.

The history is appended to with no duplicate check, so most reports start
from the archived bid per key: exact copies collapse, and rerun versions of
one (bid_date, zone, element, hour) are averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbid.functions.calendar import calendar_columns
from loadbid.functions.rounding import round_report
from loadbid.operators.prices import DAY_AHEAD, REAL_TIME, market_means, valid_prices
from loadbid.settings import BidSettings

KEY = ["bid_date", "zone", "element", "hour"]


def dedupe_bid_history(history: DataFrame) -> DataFrame:
    """One row per key: mean of the distinct versions, with a conflict flag."""
    return (
        history.distinct()
        .groupBy(*KEY)
        .agg(
            F.min("weekday").alias("weekday"),
            F.avg(F.col("baseline_mwh").cast("double")).alias("baseline_mwh"),
            F.avg(F.col("bid_mwh").cast("double")).alias("bid_mwh"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .withColumn("conflicting", F.col("n_versions") > 1)
        .select(*KEY, "weekday", "baseline_mwh", "bid_mwh", "n_versions", "conflicting")
    )


def archived_bids(history: DataFrame) -> DataFrame:
    """Archived baseline and bid per key (distinct rows averaged), as double."""
    return dedupe_bid_history(history).select(*KEY, "baseline_mwh", "bid_mwh")


def bid_history_daily_totals(history: DataFrame) -> DataFrame:
    keys = dedupe_bid_history(history).groupBy("bid_date", "zone").agg(
        F.sum("baseline_mwh").alias("baseline_mwh"),
        F.sum("bid_mwh").alias("bid_mwh"),
        F.countDistinct("element").alias("n_elements"),
        F.count(F.lit(1)).alias("n_keys"),
    )
    raw = history.groupBy("bid_date", "zone").agg(F.count(F.lit(1)).alias("n_raw"))
    return keys.join(raw, ["bid_date", "zone"])


def history_zone_report(history: DataFrame) -> DataFrame:
    """The daily zone report recomputed for every archived delivery date."""
    zones = archived_bids(history).groupBy("bid_date", "zone").agg(
        round_report(F.sum("baseline_mwh"), 3).alias("baseline_mwh"),
        round_report(F.sum("bid_mwh"), 3).alias("bid_mwh"),
    )
    totals = zones.groupBy("bid_date").agg(round_report(F.sum("bid_mwh"), 2).alias("total_mwh"))
    return zones.join(totals, "bid_date").select("bid_date", "zone", "baseline_mwh", "bid_mwh", "total_mwh")


def bid_day_over_day_change(history: DataFrame) -> DataFrame:
    """Change of each element-hour's bid since its previous archived date.

    The window partitions by element hour; a partition holds one row per
    archived date.
    """
    clean = dedupe_bid_history(history)
    w = Window.partitionBy("zone", "element", "hour").orderBy("bid_date")
    return clean.select(
        *KEY, "bid_mwh",
        F.lag("bid_date").over(w).alias("prev_date"),
        F.lag("bid_mwh").over(w).alias("prev_bid_mwh"),
    ).withColumn("change_mwh", F.col("bid_mwh") - F.col("prev_bid_mwh")).select(
        "bid_date", "zone", "element", "hour", "bid_mwh", "prev_date", "prev_bid_mwh", "change_mwh"
    )


def bid_vs_actual(history: DataFrame, element_load: DataFrame) -> DataFrame:
    bids = archived_bids(history)
    actual = element_load.select(
        F.col("read_date").alias("bid_date"), "zone", "element", "hour", F.col("mwh").alias("actual")
    )
    joined = bids.join(actual, KEY, "left").withColumn("actual", F.coalesce(F.col("actual"), F.lit(0.0)))
    return joined.groupBy("bid_date", "zone", "element").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("bid_mwh").alias("bid_mwh"),
        F.sum("actual").alias("actual_mwh"),
        F.sum(F.abs(F.col("actual") - F.col("bid_mwh"))).alias("abs_error_mwh"),
    ).withColumn("bias_mwh", F.col("actual_mwh") - F.col("bid_mwh"))


def _market_price(prices: DataFrame, market: str) -> DataFrame:
    """Mean usable price of one market per zone, date and clock hour."""
    return (
        valid_prices(prices.where(F.col("market") == market))
        .groupBy("zone", F.col("price_date").alias("bid_date"), "hour")
        .agg(F.avg("price").alias("price"))
    )


def bid_cost_estimate(history: DataFrame, prices: DataFrame) -> DataFrame:
    bids = archived_bids(history)
    priced = bids.join(_market_price(prices, DAY_AHEAD), ["bid_date", "zone", "hour"], "left")
    return priced.groupBy("bid_date", "zone", "element").agg(
        F.sum("bid_mwh").alias("bid_mwh"),
        F.sum(F.col("bid_mwh") * F.col("price")).alias("cost"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("n_unpriced"),
    )


def imbalance_settlement(history: DataFrame, element_load: DataFrame, prices: DataFrame) -> DataFrame:
    bids = archived_bids(history)
    actual = element_load.select(
        F.col("read_date").alias("bid_date"), "zone", "element", "hour", F.col("mwh").alias("actual_mwh")
    )
    rt = _market_price(prices, REAL_TIME).withColumnRenamed("price", "rt_price")
    joined = (
        bids.join(actual, KEY, "left")
        .join(rt, ["bid_date", "zone", "hour"], "left")
        .withColumn("actual_mwh", F.coalesce(F.col("actual_mwh"), F.lit(0.0)))
        .withColumn("deviation_mwh", F.col("actual_mwh") - F.col("bid_mwh"))
    )
    return joined.select(
        *KEY, "bid_mwh", "actual_mwh", "deviation_mwh", "rt_price",
        (F.col("deviation_mwh") * F.col("rt_price")).alias("imbalance_value"),
    )


def bid_factor_audit(history: DataFrame, settings: BidSettings, tolerance: float = 1e-6) -> DataFrame:
    """Distinct history rows whose bid is not the baseline times an allowed factor."""
    base = F.col("baseline_mwh").cast("double")
    bid = F.col("bid_mwh").cast("double")
    ratio = F.when(base != 0, bid / base)
    factors = [settings.cheap_factor, settings.dear_factor, settings.neutral_factor]
    near = [F.abs(F.col("ratio") - f) <= tolerance * f for f in factors]
    passes = ((base == 0) & (bid == 0)) | near[0] | near[1] | near[2]
    return (
        history.distinct()
        .withColumn("ratio", ratio)
        .where(~F.coalesce(passes, F.lit(False)))
    )


def bid_calendar(history: DataFrame, settings: BidSettings) -> DataFrame:
    dates = history.select("bid_date").distinct()
    return dates.select("bid_date", *calendar_columns(F.col("bid_date"), settings))


def client_cost_statement(history: DataFrame, client_load: DataFrame, prices: DataFrame) -> DataFrame:
    """What each client owes per delivery date for the energy bought for it.

    The cost of an archived bid, bid * da + (load - bid) * rt, is split over the clients of its element and
    hour in proportion to their load (`client_load`: zone, element, client, read_date, hour, mwh). Without any load it goes to
    client null. Bids without both prices are left out. The loads of one bid are added up in a
    window, which holds one row for each client of an element.
    """
    means = market_means(valid_prices(prices), ["price_date", "zone", "hour"]).where("da_price is not null and rt_price is not null")
    priced = archived_bids(history).join(
        means.select(F.col("price_date").alias("bid_date"), "zone", "hour", "da_price", "rt_price"), ["bid_date", "zone", "hour"])
    loads = client_load.withColumnRenamed("read_date", "bid_date").withColumn(
        "actual", F.sum("mwh").over(Window.partitionBy(*KEY)))
    shared = priced.join(loads.where("actual != 0"), KEY, "left")
    actual = F.coalesce("actual", F.lit(0.0))
    cost = F.col("bid_mwh") * F.col("da_price") + (actual - F.col("bid_mwh")) * F.col("rt_price")
    return shared.groupBy("bid_date", "client").agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum(F.coalesce("mwh", F.lit(0.0))).alias("mwh"),
        F.sum(cost * F.coalesce(F.col("mwh") / F.col("actual"), F.lit(1.0))).alias("cost"))
