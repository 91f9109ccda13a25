"""Layout of the published tables and the helpers that write them.

All tables live under one root on shared storage:

    bid_snapshot/bid_date=D/                 bids of delivery day D
    submission_outbox/bid_date=D/            one request per element
    zone_report/bid_date=D/                  zone totals
    bid_history/bid_date=D/version=V/archive_run=R/   archived bids, one folder per run
    bid_history_versions/                    days whose history was merged, with the version to read
    run_ledger/...                           finished steps, for restarts

A day's partition is replaced by writing its folder in overwrite mode, so a
rerun replaces it and an empty result empties it. History rows are appended
by writing a folder of their own per archive run: rerunning the same run
replaces its folder, a new run adds a copy. A merge writes the whole day as a
new version and then names it in bid_history_versions, so a write that fails
leaves the day as it was; older versions stay until someone clears them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadbid import schemas

RUN_COLUMN = "archive_run"
VERSION = "version"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.exists(hpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one left by an earlier attempt)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.create(hpath, True).close()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's spark.checkpoint.dir; set `fallback` only where it is unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(configured or fallback)
    return spark.sparkContext.getCheckpointDir()


def day_folder(table: str, bid_date: dt.date, column: str = "bid_date") -> str:
    return f"{table}/{column}={bid_date.isoformat()}"


@dataclass(frozen=True)
class BidStore:
    root: str

    @property
    def snapshot(self) -> str:
        return f"{self.root}/bid_snapshot"

    @property
    def first_snapshot(self) -> str:
        """Bids of recomputed days as they were at first."""
        return f"{self.root}/first_bid_snapshot"

    @property
    def outbox(self) -> str:
        return f"{self.root}/submission_outbox"

    @property
    def report(self) -> str:
        return f"{self.root}/zone_report"

    @property
    def history(self) -> str:
        return f"{self.root}/bid_history"

    @property
    def history_versions(self) -> str:
        return f"{self.root}/bid_history_versions"

    @property
    def ledger(self) -> str:
        return f"{self.root}/run_ledger"


def write_day(df: DataFrame, table: str, bid_date: dt.date) -> None:
    """Replace the bid_date = D partition of a table with df's rows (none empties it)."""
    df.drop("bid_date").write.mode("overwrite").parquet(day_folder(table, bid_date))


def read_day(spark: SparkSession, table: str, schema: T.StructType, bid_date: dt.date) -> DataFrame:
    columns = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(table).where(F.col("bid_date") == F.lit(bid_date)).select(*columns)


def write_bid_snapshot(bids: DataFrame, store: BidStore, bid_date: dt.date) -> None:
    """Replace D's snapshot; rows are sorted by zone, element and hour inside each file."""
    ordered = bids.select(*schemas.BID_COLUMNS).sortWithinPartitions("zone", "element", "hour")
    write_day(ordered, store.snapshot, bid_date)


def read_bid_snapshot(spark: SparkSession, store: BidStore, bid_date: dt.date) -> DataFrame:
    return read_day(spark, store.snapshot, schemas.BIDS, bid_date)


def read_bid_snapshots(spark: SparkSession, store: BidStore) -> DataFrame:
    return spark.read.schema(schemas.BIDS).parquet(store.snapshot).select(*schemas.BID_COLUMNS)


_HISTORY_STORED = T.StructType(
    schemas.HISTORY.fields + [T.StructField(VERSION, T.IntegerType()), T.StructField(RUN_COLUMN, T.StringType())])


def _merged_days(spark: SparkSession, store: BidStore) -> DataFrame:
    """`(bid_date, current)`: the version to read of each merged day. Other days have version 0 only."""
    if not path_exists(spark, store.history_versions):
        return spark.range(0).select(F.lit(None).cast("date").alias("bid_date"), F.lit(None).cast("int").alias("current"))
    marks = spark.read.schema("bid_date date, version int").parquet(store.history_versions)
    return marks.groupBy("bid_date").agg(F.max(VERSION).alias("current"))


def _history_version(spark: SparkSession, store: BidStore, bid_date: dt.date) -> int:
    if not path_exists(spark, store.history_versions):
        return 0
    row = _merged_days(spark, store).where(F.col("bid_date") == F.lit(bid_date)).first()
    return row["current"] if row else 0


def read_history_table(spark: SparkSession, store: BidStore, with_run: bool = False) -> DataFrame:
    rows = spark.read.schema(_HISTORY_STORED).parquet(store.history)
    # One small row for each merged day.
    current = rows.join(F.broadcast(_merged_days(spark, store)), "bid_date", "left").where(
        F.col(VERSION) == F.coalesce("current", F.lit(0)))
    return current.select(*schemas.HISTORY_COLUMNS, *([RUN_COLUMN] if with_run else []))


def history_seeded(spark: SparkSession, store: BidStore) -> bool:
    """Whether seed_history has finished; a seed that failed half-way does not count."""
    return path_exists(spark, f"{store.history}/_SUCCESS")


def seed_history(history: DataFrame, store: BidStore, run: str = "initial") -> None:
    """Create the history table of a new store from existing archived rows."""
    (
        history.select(*schemas.HISTORY_COLUMNS)
        .withColumns({VERSION: F.lit(0), RUN_COLUMN: F.lit(run)})
        .write.mode("overwrite")
        .partitionBy("bid_date", VERSION, RUN_COLUMN)
        .parquet(store.history)
    )


def _version_folder(store: BidStore, bid_date: dt.date, version: int) -> str:
    return f"{day_folder(store.history, bid_date)}/{VERSION}={version}"


def append_bid_history(rows: DataFrame, store: BidStore, bid_date: dt.date, run_id: str) -> None:
    """Append a day's rows as archive run `run_id`; no duplicate check across runs."""
    version = _history_version(rows.sparkSession, store, bid_date)
    folder = f"{_version_folder(store, bid_date, version)}/{RUN_COLUMN}={run_id}"
    rows.select(*schemas.HISTORY_COLUMNS).drop("bid_date").write.mode("overwrite").parquet(folder)


def upsert_bid_history(spark: SparkSession, rows: DataFrame, store: BidStore, bid_date: dt.date, run_id: str) -> None:
    """Merge a day's rows into the history by (bid_date, zone, element, hour).

    Rows of the day whose key matches a new row are dropped (copies included)
    and the new rows are added. The merged day becomes its next version, which
    readers see only once it is complete.
    """
    key = ["bid_date", "zone", "element", "hour"]
    new = rows.select(*schemas.HISTORY_COLUMNS).withColumn(RUN_COLUMN, F.lit(run_id))
    existing = read_history_table(spark, store, with_run=True).where(F.col("bid_date") == F.lit(bid_date))
    _publish_history_day(spark, existing.join(new.select(*key).distinct(), key, "left_anti").unionByName(new), store, bid_date)


def replace_history_day(spark: SparkSession, rows: DataFrame, store: BidStore, bid_date: dt.date, run_id: str) -> None:
    """Make `rows` all that the history holds for a day, whichever runs wrote what was there."""
    _publish_history_day(spark, rows.select(*schemas.HISTORY_COLUMNS).withColumn(RUN_COLUMN, F.lit(run_id)), store, bid_date)


def _publish_history_day(spark: SparkSession, rows: DataFrame, store: BidStore, bid_date: dt.date) -> None:
    """Write a day's rows as its next version, then mark that as the one to read."""
    version = _history_version(spark, store, bid_date) + 1
    rows.drop("bid_date").write.mode("overwrite").partitionBy(RUN_COLUMN).parquet(
        _version_folder(store, bid_date, version))
    mark = spark.range(1).coalesce(1).select(F.lit(bid_date).alias("bid_date"), F.lit(version).alias(VERSION))
    mark.write.mode("append").parquet(store.history_versions)


class RunLedger:
    """Finished steps of named runs, kept as empty marker files on shared storage.

    A marker is written only after its step's output has been committed, so a
    step without a marker is redone; every step replaces only its own output,
    which makes redoing it safe.
    """

    def __init__(self, spark: SparkSession, store: BidStore):
        self.spark = spark
        self.root = store.ledger

    def _marker(self, run: str, step: str) -> str:
        return f"{self.root}/run={run}/{step}.done"

    def done(self, run: str, step: str) -> bool:
        return path_exists(self.spark, self._marker(run, step))

    def mark(self, run: str, step: str) -> None:
        touch(self.spark, self._marker(run, step))
