"""Data-quality reports over raw readings.

Each report is a grouped aggregate. Where a report needs exact duplicates or
distinct values, rows are first grouped on the full value (a partial
aggregate that collapses repeats map-side) and the report is an aggregate of
those groups, so a hot service point never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbid.functions.times import hours_between, midnight, time_parts, valid_time
from loadbid.operators.joins import join_dimension
from loadbid.operators.load import valid_readings
from loadbid.operators.ranks import value_at_rank
from loadbid.settings import BidSettings

READING_COLUMNS = ["client_id", "read_date", "read_time", "kwh", "kvarh", "loaded_at"]


def _registered_ids(registry: DataFrame) -> DataFrame:
    return registry.select("client_id").distinct().withColumn("registered", F.lit(True))


def reading_validation_report(readings: DataFrame, registry: DataFrame, settings: BidSettings) -> DataFrame:
    distinct_rows = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("cnt"))
    flagged = join_dimension(
        distinct_rows, _registered_ids(registry), "client_id", "left", settings.broadcast_row_limit
    )

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("cnt")).otherwise(F.lit(0))).cast("long")

    return flagged.groupBy("read_date").agg(
        F.sum("cnt").cast("long").alias("n_rows"),
        rows_where(~valid_time(F.col("read_time"))).alias("bad_time"),
        rows_where(F.col("kwh").isNull()).alias("null_kwh"),
        rows_where(F.col("kwh") == 0).alias("zero_kwh"),
        rows_where(F.col("kwh") < 0).alias("negative_kwh"),
        rows_where(F.col("registered").isNull()).alias("orphan"),
        (F.sum("cnt") - F.count(F.lit(1))).cast("long").alias("repeats"),
    )


def orphan_readings(readings: DataFrame, registry: DataFrame, settings: BidSettings) -> DataFrame:
    """Ids that send readings but have no registry row; aggregated before the anti join."""
    per_id = readings.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("read_date").alias("first_date"),
        F.max("read_date").alias("last_date"),
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh"),
    )
    return join_dimension(
        per_id, registry.select("client_id").distinct(), "client_id", "left_anti", settings.broadcast_row_limit
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    key = ["client_id", "read_date", "read_time"]
    per_value = readings.groupBy(*key, "kwh", "kvarh").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return (
        per_value.groupBy(*key)
        .agg(
            F.sum("cnt").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_values"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
        .where(F.col("n_rows") >= 2)
        .withColumn("corrected", F.col("n_values") > 1)
    )


def late_readings(readings: DataFrame, late_after_days: int = 2) -> DataFrame:
    dated = readings.where(F.col("read_date").isNotNull())
    start = midnight(F.col("read_date"))
    due = midnight(F.date_add(F.col("read_date"), late_after_days))
    delay = hours_between(start, F.col("loaded_at"))
    return dated.groupBy("read_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("loaded_at") >= due, 1)).alias("n_late"),
        F.max(delay).alias("max_delay_hours"),
        F.count(F.when(F.col("loaded_at") < start, 1)).alias("n_before"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_rows")).select(
        "read_date", "n_rows", "n_late", "late_share", "max_delay_hours", "n_before"
    )


def reading_arrival_lag(readings: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of arrival lag per reading date.

    Ranks are found by refinement over day, minute and exact-value buckets.
    """
    lags = readings.where(F.col("read_date").isNotNull() & F.col("loaded_at").isNotNull()).select(
        "read_date", hours_between(midnight(F.col("read_date")), F.col("loaded_at")).alias("lag_hours")
    )
    stats = lags.groupBy("read_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("lag_hours").alias("max_hours")
    )
    targets = stats.select(
        "read_date",
        F.explode(F.array(
            F.struct(F.lit("p50").alias("label"), F.ceil(F.col("n_rows") * 0.5).alias("rank")),
            F.struct(F.lit("p95").alias("label"), F.ceil(F.col("n_rows") * 0.95).alias("rank")),
        )).alias("t"),
    ).select("read_date", "t.label", "t.rank")
    picked = value_at_rank(lags, ["read_date"], "lag_hours", targets, widths=(24.0, 1.0 / 60.0))
    wide = picked.groupBy("read_date").pivot("label", ["p50", "p95"]).agg(F.first("lag_hours"))
    return stats.join(wide, "read_date", "left").select(
        "read_date", "n_rows",
        F.col("p50").alias("p50_hours"), F.col("p95").alias("p95_hours"), "max_hours",
    )


def reading_value_outliers(readings: DataFrame, high_multiple: float = 100.0) -> DataFrame:
    """Negative readings and readings above `high_multiple` times the point's lower median."""
    valued = readings.where(F.col("kwh").isNotNull())
    counts = valued.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    targets = counts.select("client_id", F.lit("median").alias("label"), F.ceil(F.col("n") / 2.0).alias("rank"))
    med = value_at_rank(valued.select("client_id", "kwh"), ["client_id"], "kwh", targets).select(
        "client_id", F.col("kwh").alias("median_kwh")
    )
    flagged = valued.join(med, "client_id").withColumn(
        "reason",
        F.when(F.col("kwh") < 0, "negative").when(
            (F.col("median_kwh") > 0) & (F.col("kwh") > F.col("median_kwh") * high_multiple), "high"
        ),
    )
    return flagged.where(F.col("reason").isNotNull()).select(
        "client_id", "read_date", "read_time", "kwh", "loaded_at", "median_kwh", "reason"
    )


def reactive_power_factor(readings: DataFrame, threshold: float = 0.9) -> DataFrame:
    rows = readings.where(
        F.col("read_date").isNotNull() & F.col("kwh").isNotNull() & F.col("kvarh").isNotNull()
    )
    daily = rows.groupBy("client_id", "read_date").agg(
        F.sum("kwh").alias("kwh"), F.sum("kvarh").alias("kvarh"), F.count(F.lit(1)).alias("n_rows")
    )
    pf = F.when(
        ~((F.col("kwh") == 0) & (F.col("kvarh") == 0)),
        F.col("kwh") / F.sqrt(F.col("kwh") * F.col("kwh") + F.col("kvarh") * F.col("kvarh")),
    )
    return daily.withColumn("power_factor", pf).withColumn(
        "low_pf", F.coalesce(F.col("power_factor") < threshold, F.lit(False))
    )


def times_by_mark(readings: DataFrame) -> DataFrame:
    """Valid readings per service point, day and second of the hour, with the hours read there as bits.

    Bit h of `hours` stands for hour h (24 included), so a day of hourly readings is one row of fixed size.
    """
    hour, minute, second = time_parts(F.col("read_time"))
    return (
        valid_readings(readings)
        .withColumn("mark", minute * 60 + second)
        .groupBy("client_id", "read_date", "mark")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("hours"), F.count(F.lit(1)).alias("cnt"))
    )


def meter_interval_completeness(readings: DataFrame) -> DataFrame:
    # 24:00:00 is a time of its own but falls in clock hour 0.
    clock_hours = F.col("hours").bitwiseAND((1 << 24) - 1).bitwiseOR(F.shiftright("hours", 24))
    return times_by_mark(readings).groupBy("client_id", "read_date").agg(
        F.sum(F.bit_count("hours")).cast("long").alias("n_times"),
        F.bit_count(F.bit_or(clock_hours)).cast("long").alias("n_hours"),
        F.sum("cnt").cast("long").alias("n_rows"),
    ).withColumn("complete", F.col("n_hours") == 24).select(
        "client_id", "read_date", "n_times", "n_hours", "complete", "n_rows"
    )
