"""Laws of the daily run, the backfill and the forecasts, on the sf0.01 tables."""

import datetime as dt
import json
import os
import uuid
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from loadbid import jobs
from loadbid.operators import bids as B
from loadbid.operators import forecast as FC
from loadbid.operators import load as L
from loadbid.plans import daily_run
from loadbid.plans.store import (
    BidStore, RunLedger, append_bid_history, read_bid_snapshot, read_bid_snapshots, read_day, read_history_table, seed_history,
    upsert_bid_history, write_bid_snapshot,
)
from loadbid import schemas
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    d = os.path.join(data_root(), "sf0.01")
    return jobs.readings_of(spark, d), jobs.registry_of(spark, d), jobs.prices_of(spark, d), jobs.history_of(spark, d)


def _store(scratch_dir):
    return BidStore(f"{scratch_dir}/laws-{uuid.uuid4().hex[:8]}")


def test_daily_run_is_restartable(spark, tables, scratch_dir):
    readings, registry, prices, history = tables
    store = _store(scratch_dir)
    seed_history(history, store)
    n_seed = history.count()
    ledger = RunLedger(spark, store)
    run = "daily-" + jobs.RUN_DAY.isoformat()
    # A run that stopped after the snapshot: only that step is recorded.
    daily_run.publish_day_ahead_bids(spark, store, readings, registry, prices, jobs.DELIVERY_DAY, jobs.SITE)
    ledger.mark(run, "snapshot")
    first = daily_run.daily_bid_run(spark, store, readings, registry, prices, jobs.RUN_DAY, jobs.SITE)
    n_bids = first.count()
    again = daily_run.daily_bid_run(spark, store, readings, registry, prices, jobs.RUN_DAY, jobs.SITE)
    assert again.count() == n_bids > 0
    assert read_history_table(spark, store).count() == n_seed + n_bids
    assert read_day(spark, store.outbox, schemas.OUTBOX, jobs.DELIVERY_DAY).count() == \
        B.bid_submissions(first, jobs.SITE).count()
    assert read_day(spark, store.report, schemas.REPORT, jobs.DELIVERY_DAY).count() == \
        first.select("zone").distinct().count()


def test_backfill_resumes_and_equals_single_day_runs(spark, tables, scratch_dir):
    readings, registry, prices, _ = tables
    store = _store(scratch_dir)
    first_day, last_day = dt.date(2026, 11, 24), dt.date(2026, 11, 30)
    daily_run.backfill_bid_snapshots(spark, store, readings, registry, prices, first_day, dt.date(2026, 11, 26), jobs.SITE)
    out = daily_run.backfill_bid_snapshots(spark, store, readings, registry, prices, first_day, last_day, jobs.SITE)
    assert out.groupBy("bid_date", "zone", "element", "hour").count().where("count > 1").count() == 0
    for day in (first_day, dt.date(2026, 11, 27), last_day):
        single = B.day_ahead_bids(readings, registry, prices, day, jobs.SITE)
        part = out.where(F.col("bid_date") == day)
        got = {(r.zone, r.element, r.hour): r.bid_mwh for r in part.collect()}
        want = {(r.zone, r.element, r.hour): r.bid_mwh for r in single.collect()}
        assert set(got) == set(want)
        assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_backfill_empties_days_without_bids_and_keeps_finished_groups(spark, tables, scratch_dir):
    readings, registry, prices, _ = tables
    store = _store(scratch_dir)
    day = dt.date(2026, 11, 30)
    far = dt.date(2031, 1, 1)
    old = B.day_ahead_bids(readings, registry, prices, day, jobs.SITE)
    write_bid_snapshot(old, store, far)
    assert read_bid_snapshots(spark, store).where(F.col("bid_date") == far).count() > 0
    daily_run.backfill_bid_snapshots(spark, store, readings, registry, prices, far, far, jobs.SITE)
    assert read_bid_snapshots(spark, store).where(F.col("bid_date") == far).count() == 0

    def stop_at_second_group(*args):
        if args[3] == day:
            raise RuntimeError("stopped")
        return bids_for_days(*args)

    bids_for_days = daily_run.bids_for_days
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(daily_run, "bids_for_days", stop_at_second_group)
        with pytest.raises(RuntimeError):
            daily_run.backfill_bid_snapshots(
                spark, store, readings, registry, prices, day - dt.timedelta(days=1), day, jobs.SITE, group_days=1)
    marks = spark.read.schema("bid_date date").parquet(f"{store.ledger}/backfill_days")
    assert {r[0] for r in marks.collect()} == {far, day - dt.timedelta(days=1)}


def test_a_merge_whose_write_fails_loses_no_history(spark, scratch_dir):
    store = _store(scratch_dir)
    day, other = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    # Made-up archived rows: a repeated key, a key that stays, another day.
    old = [(day, "Z", "E", 4, 1, 1.0, 1.0)] * 2 + [(day, "Z", "E", 4, 2, 2.0, 2.0), (other, "Z", "E", 5, 1, 3.0, 3.0)]
    seed_history(spark.createDataFrame(old, schemas.HISTORY), store)
    new = spark.createDataFrame([(day, "Z", "E", 4, 1, 9.0, 9.0)], schemas.HISTORY)

    def rows():
        return sorted((r.bid_date, r.hour, r.bid_mwh) for r in read_history_table(spark, store).collect())

    before = rows()
    spark.conf.set("spark.sql.parquet.compression.codec", "lzo")  # not available, so every write fails
    try:
        with pytest.raises(Exception):
            upsert_bid_history(spark, new, store, day, "r1")
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    assert rows() == before
    for _ in range(2):
        upsert_bid_history(spark, new, store, day, "r1")
        assert rows() == [(day, 1, 9.0), (day, 2, 2.0), (other, 1, 3.0)]
    append_bid_history(new, store, day, "r2")
    assert rows() == [(day, 1, 9.0), (day, 1, 9.0), (day, 2, 2.0), (other, 1, 3.0)]


def test_recomputing_a_day_replaces_its_history_once(spark, tables, scratch_dir):
    readings, registry, prices, history = tables
    store = _store(scratch_dir)
    day = jobs.DELIVERY_DAY
    seed_history(history, store)
    daily_run.daily_bid_run(
        spark, store, readings.where(readings.loaded_at <= jobs.AS_OF_CUTOFF), registry, prices, jobs.RUN_DAY, jobs.SITE)
    append_bid_history(B.as_history_rows(read_bid_snapshot(spark, store, day)), store, day, "by-hand")
    first = {(r.zone, r.element, r.hour): r.bid_mwh for r in read_bid_snapshot(spark, store, day).collect()}
    others = sorted(map(str, read_history_table(spark, store).where(F.col("bid_date") != day).collect()))
    results = []
    for _ in range(2):
        changed = daily_run.recompute_finished_day(spark, store, readings, registry, prices, day, jobs.SITE).collect()
        assert all(r.first_bid_mwh == first.get((r.zone, r.element, r.hour)) for r in changed)
        archived = read_history_table(spark, store)
        assert archived.where(F.col("bid_date") == day).count() == len(changed)
        assert sorted(map(str, archived.where(F.col("bid_date") != day).collect())) == others
        results.append(sorted(map(str, changed)))
    assert results[0] == results[1]
    assert any(r.first_bid_mwh != r.bid_mwh for r in changed)


def test_as_of_forecast_with_late_cutoff_equals_forecast(tables):
    readings, registry, _, _ = tables
    late = dt.datetime(2100, 1, 1)
    as_of = {(r.zone, r.element, r.hour): r.baseline_mwh
             for r in FC.load_forecast_as_of(readings, registry, jobs.DELIVERY_DAY, late, jobs.SITE).collect()}
    plain = {(r.zone, r.element, r.hour): r.baseline_mwh
             for r in FC.load_forecast(readings, registry, jobs.DELIVERY_DAY, jobs.SITE).collect()}
    assert as_of.keys() == plain.keys()
    assert all(as_of[k] == pytest.approx(v) for k, v in plain.items())


def test_profile_rows_of_the_delivery_weekday_equal_the_forecast(tables):
    readings, registry, _, _ = tables
    profile = FC.weekday_hour_profile(L.element_hourly_load(readings, registry, jobs.SITE), jobs.DELIVERY_DAY, jobs.SITE)
    same_day = {(r.zone, r.element, r.hour): r.baseline_mwh
                for r in profile.where(F.col("weekday") == jobs.DELIVERY_DAY.weekday()).collect()}
    plain = {(r.zone, r.element, r.hour): r.baseline_mwh
             for r in FC.load_forecast(readings, registry, jobs.DELIVERY_DAY, jobs.SITE).collect()}
    assert same_day.keys() == plain.keys()
    assert all(same_day[k] == pytest.approx(v) for k, v in plain.items())


def test_submissions_and_withheld_split_the_curves(tables):
    readings, registry, prices, _ = tables
    bids = B.day_ahead_bids(readings, registry, prices, jobs.DELIVERY_DAY, jobs.SITE).cache()
    curves = {(r.zone, r.element) for r in B.bid_curves(bids).collect()}
    subs = B.bid_submissions(bids, jobs.SITE).collect()
    held = {(r.zone, r.element) for r in B.withheld_elements(bids).collect()}
    sent = {(r.zone, r.element) for r in subs}
    assert sent | held == curves and not (sent & held)
    by_key = {(r.zone, r.element, r.hour): r.bid_mwh for r in bids.collect()}
    for r in subs:
        steps = json.loads(r.bid_json)["ofertaEconomica"]
        assert len(steps) == r.n_steps
        assert [s["hora"] for s in steps] == sorted(s["hora"] for s in steps)
        for s in steps:
            assert s["demandaFijaMw"] == pytest.approx(by_key[(r.zone, r.element, s["hora"] - 1)])
        root = ET.fromstring(r.request_xml)
        assert root.findtext("clvParticipante") == "P0000"
        assert json.loads(root.findtext("jsonOE")) == {"ofertaEconomica": steps}
