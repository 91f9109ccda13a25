"""Anomaly scores of meter-hours against each meter's own history.

Each service point's hourly energy (bid load rules) is compared with the
same clock hour on the point's other days: score = (kwh - median) /
(1.4826 * MAD), a robust z-score that a few faulty readings cannot inflate.
Hours with |score| above the threshold, or on a flat history where the
value departs from it, are flagged. Groups hold one value per day of
history, so the exact medians stay bounded for hot meters too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbid.operators.load import bid_load_rows
from loadbid.settings import BidSettings


def reading_anomaly_scores(
    readings: DataFrame, registry: DataFrame, settings: BidSettings, threshold: float = 5.0
) -> DataFrame:
    hours = (
        bid_load_rows(readings, registry, settings)
        .groupBy("zone", "element", "meter", "client_id", "read_date", "hour")
        .agg(F.sum("kwh").alias("kwh"))
    )
    key = ["zone", "element", "meter", "client_id", "hour"]
    med = hours.groupBy(*key).agg(F.percentile("kwh", 0.5).alias("median_kwh"), F.count(F.lit(1)).alias("n_days"))
    dev = hours.join(med, key).withColumn("abs_dev", F.abs(F.col("kwh") - F.col("median_kwh")))
    mad = dev.groupBy(*key).agg(F.percentile("abs_dev", 0.5).alias("mad_kwh"))
    scored = dev.join(mad, key).withColumn(
        "score",
        F.when(F.col("mad_kwh") > 0, (F.col("kwh") - F.col("median_kwh")) / (F.lit(1.4826) * F.col("mad_kwh")))
        .when(F.col("abs_dev") > 0, F.signum(F.col("kwh") - F.col("median_kwh")) * F.lit(float("inf")))
        .otherwise(F.lit(0.0)),
    )
    return scored.select(
        "zone", "element", "meter", "client_id", "read_date", "hour", "kwh", "median_kwh", "mad_kwh", "n_days",
        "score", ((F.abs(F.col("score")) > threshold) & (F.col("n_days") >= 3)).alias("is_anomaly"),
    )
