"""Streaming readers for the reading and price feeds (folders of Parquet files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbid import schemas


def reading_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def price_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PRICES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def price_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Prices with the time of their publication."""
    reader = spark.readStream.schema(schemas.PRICE_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run(query, timeout_seconds: float | None = None) -> None:
    """Wait for a query started with an available-now trigger to drain its input."""
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    error = query.exception()
    if error is not None:
        raise error
