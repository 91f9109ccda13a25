"""Parquet tables that a stream keeps current by key.

Each micro-batch writes the keys it changed, with their new values, to a folder
of its own (`batch=N/`), and readers take the newest row of each key. Nothing
written earlier is touched, so a failed write loses no rows: the batch is
replayed from the checkpoint and replaces its own folder. A table belongs to
one checkpoint, because batches are numbered by it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbid.plans.store import path_exists

BATCH = "batch"
DELETE = "_delete"
ROWS_PER_FILE = 1_000_000


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_col: str) -> None:
    """Write a micro-batch's rows to its folder, in files of about ROWS_PER_FILE rows at most."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        writers = rows.count() // ROWS_PER_FILE + 1
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(writers))
        rows.repartition(partition_col, salt).write.mode("overwrite").partitionBy(partition_col).parquet(
            f"{path}/{BATCH}={batch_id}")
    finally:
        rows.unpersist()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row written so far, with its batch; none when the table does not exist yet."""
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(path).select(*stored.names)


def read_keyed_table(spark: SparkSession, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The newest row of each key, without the keys whose newest row is flagged for deletion."""
    stored = T.StructType([*schema.fields, T.StructField(DELETE, T.BooleanType())])
    values = [name for name in stored.names if name not in key]
    newest = read_batches(spark, path, stored).groupBy(*key).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
    return newest.select(*key, "_row.*").where(~F.coalesce(DELETE, F.lit(False))).select(*schema.names)
