"""Hourly load with the silent hours of meters estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbid.functions.calendar import weekday_number

POINT = ["zone", "element", "client_id"]


def gap_filled_element_load(bid_load: DataFrame) -> DataFrame:
    """Measured and estimated MWh per zone, element, read_date and hour, from `bid_load_rows`.

    A point is expected at every hour from its first to its last date. A missing hour is the mean of the point's
    loads at that hour on the same weekday; without any it stays missing. The loads of one weekday and
    hour, at most one a week, sit together in one row, which then names the missing dates itself: no
    grid of all points and hours is joined.
    """
    hourly = bid_load.groupBy(*POINT, "read_date", "hour").agg(F.sum("kwh").alias("kwh"))
    span = hourly.groupBy(*POINT).agg(F.min("read_date").alias("first"), F.max("read_date").alias("last"))
    weekly = hourly.groupBy(*POINT, "hour", weekday_number(F.col("read_date")).alias("weekday")).agg(
        F.map_from_entries(F.collect_list(F.struct("read_date", "kwh"))).alias("measured"), F.avg("kwh").alias("mean_kwh"))
    start = F.date_add("first", F.pmod(F.col("weekday") - weekday_number(F.col("first")), F.lit(7)))
    expected = weekly.join(span, POINT).withColumn("read_date", F.explode(F.sequence(start, "last", F.expr("interval 7 days"))))
    own = F.col("measured")[F.col("read_date")]
    return expected.groupBy("zone", "element", "read_date", "hour").agg(
        (F.sum(F.coalesce(own, "mean_kwh")) / 1000.0).alias("mwh"),
        (F.sum(F.coalesce(own, F.lit(0.0))) / 1000.0).alias("measured_mwh"),
        F.count(F.lit(1)).alias("n_points"), F.count_if(own.isNull()).alias("n_estimated"))
