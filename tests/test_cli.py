"""The command line: a daily run repeated for the same date, and a backfill resumed."""

import os
import uuid

from loadbid.__main__ import main
from loadbid.plans.store import BidStore, read_bid_snapshots, read_history_table
from tests.conftest import data_root


def test_daily_run_twice_and_backfill(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    store = f"{scratch_dir}/cli-{uuid.uuid4().hex[:8]}"
    history_rows = spark.read.parquet(f"{data_dir}/bid_history.parquet").count()
    main(["daily-run", "--data-dir", data_dir, "--store", store, "--run-date", "2026-11-27"])
    main(["daily-run", "--data-dir", data_dir, "--store", store, "--run-date", "2026-11-27"])
    snapshot = read_bid_snapshots(spark, BidStore(store))
    n_bids = snapshot.count()
    assert n_bids > 0
    assert read_history_table(spark, BidStore(store)).count() == history_rows + n_bids
    main(["backfill", "--data-dir", data_dir, "--store", store, "--first-day", "2026-11-28", "--last-day", "2026-11-30"])
    main(["backfill", "--data-dir", data_dir, "--store", store, "--first-day", "2026-11-28", "--last-day", "2026-11-30"])
    days = read_bid_snapshots(spark, BidStore(store))
    assert days.groupBy("bid_date", "zone", "element", "hour").count().where("count > 1").count() == 0
    assert days.where("bid_date = DATE'2026-11-30'").count() == n_bids


def test_bid_rules_and_recomputing_from_the_command_line(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    store = f"{scratch_dir}/cli-{uuid.uuid4().hex[:8]}"
    common = ["daily-run", "--data-dir", data_dir, "--store", store, "--run-date", "2026-11-27"]
    main(common)
    rows = read_history_table(spark, BidStore(store)).count()
    main([*common, "--participant", "P0042", "--recompute"])
    requests = [r.request_xml for r in spark.read.parquet(BidStore(store).outbox).collect()]
    assert requests and all("P0042" in r for r in requests)
    assert read_history_table(spark, BidStore(store)).count() == rows
