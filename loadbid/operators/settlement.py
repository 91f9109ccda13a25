"""Settlements of delivery days, repeated as late readings and new prices arrive.

A reading or price counts in every settlement that comes after its arrival. All settlements come
from one scan: each sum is taken once for each settlement, over the rows known by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbid.operators.history import KEY, archived_bids
from loadbid.operators.joins import join_dimension
from loadbid.operators.load import bid_registry, valid_readings
from loadbid.operators.prices import DAY_AHEAD, REAL_TIME, valid_prices
from loadbid.settings import BidSettings


def _known(arrival: str, day: str, days_after: int) -> Column:
    return F.col(arrival) < F.date_add(day, days_after).cast("timestamp_ntz")


def known_element_load(readings: DataFrame, registry: DataFrame, settings: BidSettings, days_after: tuple[int, ...]) -> DataFrame:
    """MWh per element hour as known `k` days after its date, in a column `load_k` for each k; null if nothing was."""
    points = valid_readings(readings).groupBy("client_id", "read_date", "hour").agg(*[
        F.sum(F.when(_known("loaded_at", "read_date", k), F.coalesce("kwh", F.lit(0.0)))).alias(f"load_{k}") for k in days_after])
    owners = bid_registry(registry, settings).select("client_id", "zone", "element", "loss_factor")
    owned = join_dimension(points, owners, "client_id", "inner", settings.broadcast_row_limit)
    return owned.groupBy(F.col("read_date").alias("bid_date"), "zone", "element", "hour").agg(*[
        (F.sum(F.col(f"load_{k}") * F.col("loss_factor")) / 1000.0).alias(f"load_{k}") for k in days_after])


def known_prices(feed: DataFrame, days_after: tuple[int, ...]) -> DataFrame:
    """Latest price of both markets per zone and hour as known `k` days after its date: `da_k` and `rt_k`."""
    latest = F.struct("published_at", "price")
    return valid_prices(feed).where("price is not null").groupBy(F.col("price_date").alias("bid_date"), "zone", "hour").agg(*[
        F.max(F.when((F.col("market") == market) & _known("published_at", "price_date", k), latest))["price"].alias(f"{name}_{k}")
        for name, market in (("da", DAY_AHEAD), ("rt", REAL_TIME)) for k in days_after])


def settlement_restatements(
    history: DataFrame, readings: DataFrame, registry: DataFrame, feed: DataFrame, settings: BidSettings,
    days_after: tuple[int, ...] = (3, 7, 21),
) -> DataFrame:
    """Cost of each archived delivery date and zone at each settlement, beside the one before.

    A bid is paid at the day-ahead price, and what the load exceeds it by at the real-time price. Bids without
    both prices are left out until those are known. `days_after` is in ascending order.
    """
    first_day, last_day = history.agg(F.min("bid_date"), F.max("bid_date")).first()
    needed = readings.where(F.col("read_date").between(F.lit(first_day), F.lit(last_day)))
    facts = archived_bids(history).join(known_element_load(needed, registry, settings, days_after), KEY, "left").join(
        known_prices(feed, days_after), ["bid_date", "zone", "hour"], "left")
    sums = []
    for k in days_after:
        actual = F.coalesce(f"load_{k}", F.lit(0.0))
        cost = F.col("bid_mwh") * F.col(f"da_{k}") + (actual - F.col("bid_mwh")) * F.col(f"rt_{k}")
        sums += [
            F.count(cost).alias(f"hours_{k}"), F.coalesce(F.sum(cost), F.lit(0.0)).alias(f"cost_{k}"),
            F.coalesce(F.sum(F.when(cost.isNotNull(), actual)), F.lit(0.0)).alias(f"actual_{k}")]
    settled = [
        F.struct(
            F.lit(k).alias("days_after"), F.col(f"hours_{k}").alias("n_hours"), F.col(f"actual_{k}").alias("actual_mwh"),
            F.col(f"cost_{k}").alias("cost"), (F.col(f"cost_{before}") if before else F.lit(None).cast("double")).alias("prev_cost"))
        for before, k in zip((None, *days_after), days_after)]
    return facts.groupBy("bid_date", "zone").agg(*sums).select("bid_date", "zone", F.inline(F.array(*settled)))
