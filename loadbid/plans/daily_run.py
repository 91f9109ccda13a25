"""The daily bid run, its backfill and the single-step jobs it is made of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbid import schemas
from loadbid.operators.bids import (
    as_history_rows, bid_submissions, bids_for_days, day_ahead_bids, zone_report,
)
from loadbid.plans.store import (
    BidStore, RunLedger, append_bid_history, day_folder, path_exists, read_bid_snapshot, read_day,
    replace_history_day, write_bid_snapshot, write_day,
)
from loadbid.settings import BidSettings


def publish_day_ahead_bids(
    spark: SparkSession, store: BidStore, readings: DataFrame, registry: DataFrame, prices: DataFrame,
    bid_date: dt.date, settings: BidSettings,
) -> DataFrame:
    """Compute the bids of D, replace D's snapshot partition and return the snapshot."""
    write_bid_snapshot(day_ahead_bids(readings, registry, prices, bid_date, settings), store, bid_date)
    return read_bid_snapshot(spark, store, bid_date)


def publish_submissions(spark: SparkSession, store: BidStore, bid_date: dt.date, settings: BidSettings) -> DataFrame:
    """Build the outbox of D from D's snapshot and replace D's outbox partition."""
    snapshot = read_bid_snapshot(spark, store, bid_date)
    write_day(bid_submissions(snapshot, settings), store.outbox, bid_date)
    return read_day(spark, store.outbox, schemas.OUTBOX, bid_date)


def publish_report(spark: SparkSession, store: BidStore, bid_date: dt.date) -> DataFrame:
    snapshot = read_bid_snapshot(spark, store, bid_date)
    write_day(zone_report(snapshot), store.report, bid_date)
    return read_day(spark, store.report, schemas.REPORT, bid_date)


def archive_day(spark: SparkSession, store: BidStore, bid_date: dt.date, run_id: str) -> None:
    """Append D's snapshot to the history as archive run `run_id`."""
    append_bid_history(as_history_rows(read_bid_snapshot(spark, store, bid_date)), store, bid_date, run_id)


def daily_bid_run(
    spark: SparkSession, store: BidStore, readings: DataFrame, registry: DataFrame, prices: DataFrame,
    run_date: dt.date, settings: BidSettings, run_id: str | None = None,
) -> DataFrame:
    """Bid for D = run date + lead days and deliver snapshot, outbox, report and history.

    Each step replaces only its own output (D's partition, or this run's
    history folder), so it is safe to repeat; the ledger records finished
    steps so a restart skips them. Returns D's bids.
    """
    bid_date = settings.delivery_day(run_date)
    run = run_id or f"daily-{run_date.isoformat()}"
    ledger = RunLedger(spark, store)
    steps = [
        ("snapshot", lambda: write_bid_snapshot(
            day_ahead_bids(readings, registry, prices, bid_date, settings), store, bid_date)),
        ("outbox", lambda: publish_submissions(spark, store, bid_date, settings)),
        ("report", lambda: publish_report(spark, store, bid_date)),
        ("history", lambda: archive_day(spark, store, bid_date, run)),
    ]
    for name, action in steps:
        if not ledger.done(run, name):
            action()
            ledger.mark(run, name)
    return read_bid_snapshot(spark, store, bid_date)


def recompute_finished_day(
    spark: SparkSession, store: BidStore, readings: DataFrame, registry: DataFrame, prices: DataFrame,
    bid_date: dt.date, settings: BidSettings,
) -> DataFrame:
    """Bid again for a day that was already bid, and show what changed.

    Snapshot, outbox and report of the day are replaced, and so are all of its rows in the history, whichever run wrote
    them. The first bids are kept, so a repeated or restarted recompute still compares with them. Returns
    bid_date, zone, element, hour, baseline_mwh, bid_mwh and first_bid_mwh.
    """
    if not path_exists(spark, f"{day_folder(store.first_snapshot, bid_date)}/_SUCCESS"):
        write_day(read_bid_snapshot(spark, store, bid_date), store.first_snapshot, bid_date)
    bids = publish_day_ahead_bids(spark, store, readings, registry, prices, bid_date, settings)
    publish_submissions(spark, store, bid_date, settings)
    publish_report(spark, store, bid_date)
    replace_history_day(spark, as_history_rows(bids), store, bid_date, f"recompute-{bid_date.isoformat()}")
    first = read_day(spark, store.first_snapshot, schemas.BIDS, bid_date).select(
        "zone", "element", "hour", F.col("bid_mwh").alias("first_bid_mwh"))
    return bids.join(first, ["zone", "element", "hour"], "left").select(
        "bid_date", "zone", "element", "hour", "baseline_mwh", "bid_mwh", "first_bid_mwh")


def _write_snapshots(bids: DataFrame, store: BidStore, days: list[dt.date]) -> None:
    """Replace the snapshots of `days`, also of those that have no bids."""
    bids = bids.where(F.col("bid_date").isin(days)).select(*schemas.BID_COLUMNS).persist()
    try:
        # Dynamic overwrite replaces only days with rows; an old snapshot of another day would stay.
        filled = {r[0] for r in bids.select("bid_date").distinct().collect()}
        bids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bid_date").parquet(store.snapshot)
        for day in days:
            if day not in filled:
                write_day(bids.limit(0), store.snapshot, day)
    finally:
        bids.unpersist()


def backfill_bid_snapshots(
    spark: SparkSession, store: BidStore, readings: DataFrame, registry: DataFrame, prices: DataFrame,
    first_day: dt.date, last_day: dt.date, settings: BidSettings, group_days: int = 31,
) -> DataFrame:
    """Bids for every delivery day in a range, one snapshot partition per day.

    Days already recorded as finished are skipped. The others are computed
    `group_days` at a time, each group in one plan (each load row is sent to the
    days it forecasts); a day without bids is emptied. A group's days are
    recorded once written, so a restart repeats at most one group.
    """
    done_table = f"{store.ledger}/backfill_days"
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    finished: set[dt.date] = set()
    if path_exists(spark, done_table):
        finished = {r[0] for r in spark.read.schema("bid_date date").parquet(done_table).distinct().collect()}
    todo = [d for d in days if d not in finished]
    for start in range(0, len(todo), group_days):
        group = todo[start: start + group_days]
        _write_snapshots(bids_for_days(readings, registry, prices, group[0], group[-1], settings), store, group)
        marks = spark.range(1).select(F.explode(F.array(*map(F.lit, group))).alias("bid_date"), F.lit(True).alias("finished"))
        marks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bid_date").parquet(done_table)
    if not path_exists(spark, store.snapshot):
        return spark.createDataFrame([], schemas.BIDS)
    return (
        spark.read.schema(schemas.BIDS).parquet(store.snapshot)
        .where(F.col("bid_date").between(F.lit(first_day), F.lit(last_day)))
        .select(*schemas.BID_COLUMNS)
    )
