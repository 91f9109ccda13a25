"""Readers for the same inputs kept in a relational database, read over JDBC.

Readings are read with one predicate per requested reading date, so each
date becomes its own partition of the read (parallel range reads that the
database can serve from a date index). Column types are cast to the fixed
schemas on arrival; a TIME column that the driver returns as a timestamp is
formatted back to HH:mm:ss text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbid import schemas


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.name == "read_time" and isinstance(df.schema[field.name].dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "HH:mm:ss")
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_readings_jdbc(
    spark: SparkSession, url: str, table: str, dates: list[dt.date], properties: dict[str, str]
) -> DataFrame:
    predicates = [f"read_date = DATE '{d.isoformat()}'" for d in dates]
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return _typed(df, schemas.READINGS)


def read_registry_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return _typed(spark.read.jdbc(url, table, properties=properties), schemas.REGISTRY)


def read_prices_jdbc(
    spark: SparkSession, url: str, table: str, dates: list[dt.date], properties: dict[str, str]
) -> DataFrame:
    predicates = [f"price_date = DATE '{d.isoformat()}'" for d in dates]
    return _typed(spark.read.jdbc(url, table, predicates=predicates, properties=properties), schemas.PRICES)


def append_history_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append history rows, creating the table with VARCHAR(40) text columns if needed."""
    (
        rows.select(*schemas.HISTORY_COLUMNS).write.mode("append")
        .option("createTableColumnTypes", "zone VARCHAR(40), element VARCHAR(40)")
        .jdbc(url, table, properties=properties)
    )
