"""Readers for the inputs of the bid jobs, each with an explicit schema.

The readers take a path (file or directory of Parquet). They never infer a
schema, so a drifting source fails loudly instead of changing types. Filters
and projections applied by callers are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbid import schemas


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Interval energy readings: client_id, read_date, read_time, kwh, kvarh, loaded_at."""
    return spark.read.schema(schemas.READINGS).parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Service-point registry: client_id, zone, element, client, meter."""
    return spark.read.schema(schemas.REGISTRY).parquet(path)


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Hourly zonal prices in long form: zone, price_date, hour_ending, market, price."""
    return spark.read.schema(schemas.PRICES).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Archived bids with the history's seven typed columns."""
    return spark.read.schema(schemas.HISTORY).parquet(path)


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """Every write to the bid archive, with its run, time and user."""
    return spark.read.schema(schemas.JOURNAL).parquet(path)


def read_registry_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Copies of the service-point registry, each valid from its date."""
    return spark.read.schema(schemas.SNAPSHOTS).parquet(path)


def read_price_feed(spark: SparkSession, path: str) -> DataFrame:
    """Prices as published, with the time of publication."""
    return spark.read.schema(schemas.PRICE_FEED).parquet(path)
