"""Approximate statistics for dashboards and capacity planning.

These use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), which aggregate map-side and merge in the
shuffle, so their cost does not depend on how skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbid.operators.load import bid_load_rows
from loadbid.settings import BidSettings


def approx_hot_meters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Service points sending at least `min_share` of all reading rows.

    Per-point counts are a partial aggregate with one small row per point and
    task, so they are computed exactly; the share bound is applied to them.
    """
    total = readings.count()
    counts = readings.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_rows_est"))
    return counts.where(F.col("n_rows_est") >= F.lit(min_share * total)).select(
        "client_id", "n_rows_est", (F.col("n_rows_est") / F.lit(float(max(total, 1)))).alias("share")
    )


def approx_load_quantiles(element_load: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of hourly element load per element and clock hour."""
    return element_load.groupBy("zone", "element", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("mwh").alias("min_mwh"),
        F.percentile_approx("mwh", [0.5, 0.95], accuracy).alias("q"),
        F.max("mwh").alias("max_mwh"),
    ).select(
        "zone", "element", "hour", "n", "min_mwh",
        F.col("q")[0].alias("p50_mwh"), F.col("q")[1].alias("p95_mwh"), "max_mwh",
    )


def approx_reporting_points(
    readings: DataFrame, registry: DataFrame, settings: BidSettings, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct reporting points per zone and day, with the exact row count."""
    rows = bid_load_rows(readings, registry, settings)
    return rows.groupBy("zone", "read_date").agg(
        F.approx_count_distinct("client_id", rsd).alias("n_points"),
        F.sum("n_rows").cast("long").alias("n_rows"),
    )
