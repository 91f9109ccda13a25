"""Ingest jobs: validate raw inputs, quarantine bad rows with a reason, publish clean tables.

Each job reads with an explicit schema and writes its outputs in overwrite
mode, so rerunning it on the same input replaces what it wrote before. Valid
and quarantined rows together are exactly the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbid import schemas
from loadbid.functions.times import normalized_time, reading_hour, reading_timestamp, valid_time
from loadbid.operators.prices import MARKETS, valid_prices
from loadbid.operators.registry import flag_registry


def reading_rejection(read_date, read_time):
    """Why a reading is invalid, or null when it is valid."""
    return (
        F.when(read_date.isNull(), F.lit("missing read_date"))
        .when(read_time.isNull(), F.lit("missing read_time"))
        .when(~valid_time(read_time), F.lit("invalid read_time"))
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Valid readings with normalized time, timestamp and clock hour."""
    ok = F.col("read_date").isNotNull() & valid_time(F.col("read_time"))
    return readings.where(ok).select(
        "client_id", "read_date",
        normalized_time(F.col("read_time")).alias("read_time"),
        reading_timestamp(F.col("read_date"), F.col("read_time")).alias("read_ts"),
        reading_hour(F.col("read_time")).alias("hour"),
        "kwh", "kvarh", "loaded_at",
    )


def quarantined_readings(readings: DataFrame) -> DataFrame:
    reason = reading_rejection(F.col("read_date"), F.col("read_time"))
    return readings.withColumn("reason", reason).where(F.col("reason").isNotNull())


def ingest_meter_readings(
    spark: SparkSession, readings_path: str, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    readings = spark.read.schema(schemas.READINGS).parquet(readings_path)
    # Each date is gathered into files of a useful size; a large date is split over several.
    clean_readings(readings).hint("rebalance", "read_date").write.mode("overwrite").partitionBy("read_date").parquet(clean_path)
    quarantined_readings(readings).write.mode("overwrite").parquet(quarantine_path)
    clean = spark.read.schema(schemas.CLEAN_READINGS).parquet(clean_path).select(*schemas.CLEAN_READING_COLUMNS)
    return clean, spark.read.parquet(quarantine_path)


def price_rejection(market, hour_ending):
    return (
        F.when(~F.coalesce(market.isin(MARKETS), F.lit(False)), F.lit("invalid market"))
        .when(~F.coalesce(hour_ending.between(1, 24), F.lit(False)), F.lit("invalid hour_ending"))
    )


def ingest_zonal_prices(
    spark: SparkSession, prices_path: str, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    prices = spark.read.schema(schemas.PRICES).parquet(prices_path)
    clean = valid_prices(prices).select("zone", "price_date", "hour_ending", "hour", "market", "price")
    clean.hint("rebalance", "price_date").write.mode("overwrite").partitionBy("price_date").parquet(clean_path)
    (
        prices.withColumn("reason", price_rejection(F.col("market"), F.col("hour_ending")))
        .where(F.col("reason").isNotNull())
        .write.mode("overwrite").parquet(quarantine_path)
    )
    out = spark.read.schema(
        "zone string, hour_ending int, hour int, market string, price double, price_date date"
    ).parquet(clean_path).select("zone", "price_date", "hour_ending", "hour", "market", "price")
    return out, spark.read.parquet(quarantine_path)


def load_meter_registry(
    spark: SparkSession, registry_path: str, out_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    registry = spark.read.schema(schemas.REGISTRY).parquet(registry_path)
    flagged = flag_registry(registry)
    flagged.write.mode("overwrite").parquet(out_path)
    published = spark.read.parquet(out_path)
    (
        published.where(~F.col("usable"))
        .withColumn("reason", F.lit("missing attribute"))
        .write.mode("overwrite").parquet(quarantine_path)
    )
    return published, spark.read.parquet(quarantine_path)
