"""Hourly load roll-ups under the bid rules.

Bid load rows are readings with a date and a valid time, joined to every
registry row with their client_id (repeated registry rows multiply, unknown ids
vanish), minus rows with a null or excluded client or a null zone, element or
meter; the loss factor of a client scales its kWh and a null kWh counts 0.

Scale: readings are first summed per (client_id, read_date, hour) with a
map-side partial aggregate, and only then joined to the registry. Because the
bid load is linear in kWh this gives the same sums while the join and every
later shuffle see at most one row per service point and hour, however many
rows a hot (aggregating) meter sends. The registry join is a checked
broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbid.functions.times import reading_hour, valid_time
from loadbid.operators.joins import join_dimension
from loadbid.settings import BidSettings


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with a date and a parsable time, plus their clock hour."""
    return (
        readings.where(F.col("read_date").isNotNull() & valid_time(F.col("read_time")))
        .withColumn("hour", reading_hour(F.col("read_time")))
    )


def point_hour_energy(readings: DataFrame) -> DataFrame:
    """kWh per (client_id, read_date, hour) over valid readings; null kWh counts 0."""
    return (
        valid_readings(readings)
        .groupBy("client_id", "read_date", "hour")
        .agg(
            F.sum(F.coalesce(F.col("kwh"), F.lit(0.0))).alias("kwh"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def bid_registry(registry: DataFrame, settings: BidSettings) -> DataFrame:
    """Registry rows eligible for bids, with the loss factor of their client."""
    rows = registry.where(
        F.col("client").isNotNull()
        & F.col("zone").isNotNull()
        & F.col("element").isNotNull()
        & F.col("meter").isNotNull()
    )
    if settings.excluded_clients:
        rows = rows.where(~F.col("client").isin(list(settings.excluded_clients)))
    return rows.withColumn("loss_factor", loss_factor(F.col("client"), settings))


def loss_factor(client: Column, settings: BidSettings) -> Column:
    factor = F.lit(1.0)
    for name, value in reversed(settings.loss_factors):
        factor = F.when(client == F.lit(name), F.lit(float(value))).otherwise(factor)
    return factor


def bid_load_rows(readings: DataFrame, registry: DataFrame, settings: BidSettings) -> DataFrame:
    """Bid load per registry row and hour.

    Columns: zone, element, client, meter, client_id, read_date, hour, kwh
    (after the loss factor), n_rows (bid load rows behind the sum).
    """
    energy = point_hour_energy(readings)
    reg = bid_registry(registry, settings).select("client_id", "zone", "element", "client", "meter", "loss_factor")
    joined = join_dimension(energy, reg, "client_id", "inner", settings.broadcast_row_limit)
    return joined.select(
        "zone", "element", "client", "meter", "client_id", "read_date", "hour",
        (F.col("kwh") * F.col("loss_factor")).alias("kwh"),
        "n_rows",
    )


def meter_hourly_load(readings: DataFrame, registry: DataFrame, settings: BidSettings) -> DataFrame:
    """kWh per zone, element, client, meter, read_date and hour."""
    return (
        bid_load_rows(readings, registry, settings)
        .groupBy("zone", "element", "client", "meter", "read_date", "hour")
        .agg(F.sum("kwh").alias("kwh"))
    )


def client_hourly_load(meter_load: DataFrame) -> DataFrame:
    """MWh per zone, element, client, read_date and hour, from meter hours."""
    return (
        meter_load.groupBy("zone", "element", "client", "read_date", "hour")
        .agg((F.sum("kwh") / 1000.0).alias("mwh"))
    )


def element_hourly_load_from_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("zone", "element", "read_date", "hour").agg((F.sum("kwh") / 1000.0).alias("mwh"))


def element_hourly_load(readings: DataFrame, registry: DataFrame, settings: BidSettings) -> DataFrame:
    """MWh per zone, element, read_date and hour, summed in one step from bid load rows.

    The meter and client levels are not materialized on the way: the sums are
    fused, which equals summing level by level.
    """
    return element_hourly_load_from_rows(bid_load_rows(readings, registry, settings))


def zone_hourly_load(element_load: DataFrame) -> DataFrame:
    """MWh per zone, read_date and hour with the number of elements reporting."""
    return (
        element_load.groupBy("zone", "read_date", "hour")
        .agg(F.sum("mwh").alias("mwh"), F.countDistinct("element").alias("n_elements"))
    )


def load_rollup_hierarchy(readings: DataFrame, registry: DataFrame, settings: BidSettings) -> DataFrame:
    """Daily MWh at client, element, zone and overall level in one table (a rollup)."""
    rows = bid_load_rows(readings, registry, settings)
    rolled = (
        rows.rollup("read_date", "zone", "element", "client")
        .agg((F.sum("kwh") / 1000.0).alias("mwh"), F.grouping_id().alias("gid"))
        .where(F.col("read_date").isNotNull() & (F.col("gid") < 8))
    )
    level = (
        F.when(F.col("gid") == 0, "client")
        .when(F.col("gid") == 1, "element")
        .when(F.col("gid") == 3, "zone")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), "zone", "element", "client", "read_date", "mwh")


def client_daily_energy(readings: DataFrame, registry: DataFrame, settings: BidSettings) -> DataFrame:
    """Daily kWh per client (exact name) with the number of its points reporting.

    No exclusion or loss factor applies and reading times are not checked.
    """
    daily = (
        readings.where(F.col("read_date").isNotNull())
        .groupBy("client_id", "read_date")
        .agg(F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh"))
    )
    reg = registry.where(F.col("client").isNotNull()).select("client_id", "client")
    joined = join_dimension(daily, reg, "client_id", "inner", settings.broadcast_row_limit)
    return joined.groupBy("client", "read_date").agg(
        F.sum("kwh").alias("kwh"), F.countDistinct("client_id").alias("n_points")
    )


def element_daily_peak(element_load: DataFrame) -> DataFrame:
    """Peak hour (ties to the earliest), its MWh, the day's MWh and hours reported."""
    return element_load.groupBy("zone", "element", "read_date").agg(
        F.max_by("hour", F.struct(F.col("mwh"), -F.col("hour"))).cast("int").alias("peak_hour"),
        F.max("mwh").alias("peak_mwh"),
        F.sum("mwh").alias("daily_mwh"),
        F.count(F.lit(1)).alias("n_hours"),
    )


def top_elements_by_energy(element_load: DataFrame, n: int = 20) -> DataFrame:
    """The n elements with the most energy, ranked (ties by zone, then element)."""
    totals = element_load.groupBy("zone", "element").agg(F.sum("mwh").alias("total_mwh"))
    order = [F.col("total_mwh").desc(), F.col("zone").asc(), F.col("element").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "zone", "element", "total_mwh",
    )


def meter_load_share(readings: DataFrame, registry: DataFrame, settings: BidSettings) -> DataFrame:
    """Each service point's share of its element's kWh over the whole history."""
    points = (
        bid_load_rows(readings, registry, settings)
        .groupBy("zone", "element", "client_id")
        .agg(F.sum("kwh").alias("kwh"))
    )
    totals = points.groupBy("zone", "element").agg(F.sum("kwh").alias("element_kwh"))
    return points.join(totals, ["zone", "element"]).select(
        "zone", "element", "client_id", "kwh",
        F.when(F.col("element_kwh") != 0, F.col("kwh") / F.col("element_kwh")).alias("share"),
    )


def consumption_extract(readings: DataFrame, registry: DataFrame, bid_date: dt.date, settings: BidSettings) -> DataFrame:
    """Lookback readings joined to the registry, excluded client removed, sorted.

    Rows come ordered by zone, read_date and read_time (nulls first); this is
    an extract for export, so the global sort is the point of the job.
    """
    lo = bid_date - dt.timedelta(days=settings.lookback_days)
    hi = bid_date - dt.timedelta(days=1)
    window = readings.where(F.col("read_date").between(F.lit(lo), F.lit(hi))).select(
        "client_id", "read_date", "read_time", "kwh"
    )
    reg = registry.where(F.col("client").isNotNull())
    if settings.excluded_clients:
        reg = reg.where(~F.col("client").isin(list(settings.excluded_clients)))
    joined = join_dimension(window, reg, "client_id", "inner", settings.broadcast_row_limit)
    return joined.select("zone", "element", "client", "meter", "read_date", "read_time", "kwh").orderBy(
        F.col("zone").asc_nulls_first(), F.col("read_date").asc_nulls_first(), F.col("read_time").asc_nulls_first()
    )
