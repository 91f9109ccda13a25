"""Streaming jobs on small invented feeds, stopped and restarted between files."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from loadbid import schemas
from loadbid.operators import load as L
from loadbid.settings import BidSettings
from loadbid.streaming import alerts, current_prices, dedup, element_load, ingest, monitor, sessions, settled
from loadbid.streaming.feeds import price_feed_stream, price_stream, reading_stream, run

SETTINGS = BidSettings(excluded_clients=("GONE",), loss_factors=(("LOSSY", 0.5),))
T0 = dt.datetime(2024, 3, 2, 1, 0, 0)


def _reading(cid, day, time, kwh, kvarh, hours_after):
    return (cid, dt.date(2024, 3, day), time, kwh, kvarh, T0 + dt.timedelta(hours=hours_after))


# Invented arrival files, in arrival order: repeats, a correction, a late row, bad rows.
FILES = [
    [_reading(1, 1, "00:15:00", 10.0, 1.0, 0), _reading(1, 1, "00:15:00", 10.0, 1.0, 1),
     _reading(2, 1, "24:00:00", 4.0, None, 2), _reading(3, 1, "01:00:00", 7.0, 0.5, 3)],
    [_reading(1, 1, "00:15:00", 12.0, 1.0, 30), _reading(1, 2, "0 days 05:00:00", None, None, 31),
     _reading(9, 2, "bad", 3.0, 1.0, 32), _reading(4, 2, "06:00:00", 8.0, 2.0, 33)],
    [_reading(2, 1, "23:00:00", 5.0, 1.0, 80), _reading(1, 2, "05:00:00", 6.0, 1.0, 81),
     _reading(1, 1, "00:15:00", 10.0, 1.0, 82)],
]
REGISTRY = [
    (1, "Z1", "E1", "ALPHA", "M1"), (2, "Z1", "E1", "LOSSY", "M2"), (3, "Z2", "E2", "GONE", "M3"),
    (4, "Z2", "E2", "DELTA", "M4"), (4, "Z2", "E2", "DELTA", "M4"),
]


def _land_and_run(spark, scratch_dir, start):
    root = f"{scratch_dir}/stream-{uuid.uuid4().hex[:8]}"
    landing = f"{root}/landing"
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, schemas.READINGS).coalesce(1).write.mode("append").parquet(landing)
        if i in (1, 2):
            for q in start(landing, root):
                run(q)
    return root


def _all_readings(spark):
    return spark.createDataFrame([r for f in FILES for r in f], schemas.READINGS)


def test_ingest_is_exactly_once_across_restarts(spark, scratch_dir):
    root = _land_and_run(
        spark, scratch_dir,
        lambda landing, root: ingest.start_meter_ingest(
            reading_stream(spark, landing, 1), f"{root}/clean", f"{root}/quar", f"{root}/chk"
        ),
    )
    clean = ingest.read_clean(spark, f"{root}/clean")
    quarantine = spark.read.parquet(f"{root}/quar")
    assert clean.count() + quarantine.count() == sum(len(f) for f in FILES)
    assert quarantine.select("reason").collect()[0].reason == "invalid read_time"
    assert {r.read_time for r in clean.collect()} >= {"24:00:00", "05:00:00"}


def test_dedup_keeps_first_arrival_per_identity(spark, scratch_dir):
    root = _land_and_run(
        spark, scratch_dir,
        lambda landing, root: [dedup.start_reading_dedup(spark, reading_stream(spark, landing, 1), f"{root}/out", f"{root}/chk")],
    )
    got = dedup.read_dedup_table(spark, f"{root}/out")
    expected = _all_readings(spark).groupBy(*dedup.IDENTITY).agg(F.min("loaded_at").alias("loaded_at"))
    assert got.count() == expected.count() == 9
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_element_load_updates_late_hours_in_place(spark, scratch_dir):
    registry = spark.createDataFrame(REGISTRY, schemas.REGISTRY)
    root = _land_and_run(
        spark, scratch_dir,
        lambda landing, root: [element_load.start_element_hourly_load(
            spark, reading_stream(spark, landing, 1), registry, SETTINGS, f"{root}/out", f"{root}/chk"
        )],
    )
    got = {(r.zone, r.element, r.read_date, r.hour): r.mwh for r in element_load.read_element_load(spark, f"{root}/out").collect()}
    batch = L.element_hourly_load(_all_readings(spark), registry, SETTINGS).collect()
    assert set(got) == {(r.zone, r.element, r.read_date, r.hour) for r in batch}
    for r in batch:
        assert got[(r.zone, r.element, r.read_date, r.hour)] == pytest.approx(r.mwh)


def test_settled_days_leave_out_late_rows(spark, scratch_dir):
    registry = spark.createDataFrame(REGISTRY, schemas.REGISTRY)
    root = _land_and_run(
        spark, scratch_dir,
        lambda landing, root: [settled.start_zone_daily_settled(
            spark, reading_stream(spark, landing, 1), registry, SETTINGS, f"{root}/out", f"{root}/chk",
            close_after_days=2, watermark_delay="0 seconds",
        )],
    )
    readings = _all_readings(spark)
    settled.settle_open_days(spark, readings, registry, SETTINGS, f"{root}/out", close_after_days=2)
    got = {(r.zone, r.read_date): (r.mwh, r.n_rows) for r in settled.read_settled(spark, f"{root}/out").collect()}
    want = {(r.zone, r.read_date): (r.mwh, r.n_rows) for r in settled.settled_days(readings, registry, SETTINGS, 2).collect()}
    assert set(got) == set(want)
    for k, (mwh, n) in want.items():
        assert got[k][0] == pytest.approx(mwh) and got[k][1] == n
    # Of the 1 March rows of zone Z1 only the three that arrived on 2 March count.
    assert got[("Z1", dt.date(2024, 3, 1))][1] == 3


def test_monitor_windows_match_the_bounded_computation(spark, scratch_dir):
    root = _land_and_run(
        spark, scratch_dir,
        lambda landing, root: [monitor.start_arrival_monitor(reading_stream(spark, landing, 1), f"{root}/out", f"{root}/chk")],
    )
    readings = _all_readings(spark)
    monitor.close_open_windows(spark, readings, f"{root}/out")
    got = monitor.read_monitor(spark, f"{root}/out")
    want = monitor.arrival_windows(readings)
    assert got.count() == want.count() == len({r[5].replace(minute=0) for f in FILES for r in f})
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.agg(F.sum("n_rows")).first()[0] == sum(len(f) for f in FILES)


def test_alert_is_replaced_then_withdrawn(spark, scratch_dir):
    root = f"{scratch_dir}/alerts-{uuid.uuid4().hex[:8]}"
    landing = f"{root}/landing"
    day = dt.date(2024, 3, 1)
    feeds = [
        [("Z", day, 1, "mda", 150.0), ("Z", day, 1, "mtr", 100.0), ("Z", day, 2, "mda", 10.0)],
        [("Z", day, 2, "mtr", 100.0), ("Z", day, 3, "mda", 5.0), ("Z", day, 3, "mtr", 0.0)],
        [("Z", day, 1, "mtr", 200.0), ("Z", day, 1, "MDA", 999.0)],
    ]
    for rows in feeds:
        spark.createDataFrame(rows, schemas.PRICES).coalesce(1).write.mode("append").parquet(landing)
        run(alerts.start_spread_alerts(spark, price_stream(spark, landing, 1), BidSettings(), f"{root}/out", f"{root}/chk"))
    got = {r.hour_ending: r for r in alerts.read_alerts(spark, f"{root}/out").collect()}
    assert set(got) == {2, 3}
    assert got[2].direction == "rt_high" and got[2].spread == pytest.approx(-0.9)
    assert got[3].direction == "da_high" and got[3].spread == float("inf")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0, 1)])
def test_current_prices_do_not_depend_on_the_order_of_arrival(spark, scratch_dir, order):
    root = f"{scratch_dir}/prices-{uuid.uuid4().hex[:8]}"
    day, nan = dt.date(2024, 3, 1), float("nan")
    # Made-up publications: a correction, a tie in time, a price that comes back, rows that don't count.
    files = [
        [("Z", day, 1, "mda", 10.0, T0), ("Z", day, 2, "mtr", 5.0, T0), ("Z", day, 3, "mda", None, T0)],
        [("Z", day, 1, "mda", 12.0, T0 + dt.timedelta(hours=1)), ("Z", day, 2, "mtr", 6.0, T0), ("Z", day, 25, "mda", 1.0, T0)],
        [("Z", day, 1, "mda", 10.0, T0 + dt.timedelta(hours=2)), ("Z", day, 1, "mda", nan, T0 + dt.timedelta(hours=3)),
         ("Z", day, 1, "MDA", 99.0, T0 + dt.timedelta(hours=4))],
    ]
    for i in order:
        spark.createDataFrame(files[i], schemas.PRICE_FEED).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        run(current_prices.start_current_prices(price_feed_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/chk"))
    got = {tuple(r) for r in current_prices.read_current_prices(spark, f"{root}/out").collect()}
    assert got == {
        ("Z", day, 1, "mda", 10.0, T0 + dt.timedelta(hours=2), 10.0, 2), ("Z", day, 2, "mtr", 6.0, T0, 5.0, 2)}


def test_dedup_moves_an_identity_when_an_earlier_copy_arrives_late(spark, scratch_dir):
    root = f"{scratch_dir}/dedup-late-{uuid.uuid4().hex[:8]}"
    landing = f"{root}/landing"
    # Invented feed: the copy loaded first reaches the stream last.
    feeds = [
        [_reading(1, 1, "00:15:00", 10.0, 1.0, 50), _reading(2, 1, "00:15:00", 3.0, None, 51)],
        [_reading(1, 1, "00:15:00", 10.0, 1.0, 60), _reading(3, 2, "bad", None, None, 61)],
        [_reading(1, 1, "00:15:00", 10.0, 1.0, 5), _reading(2, 1, "00:15:00", 3.0, None, 70)],
    ]
    for rows in feeds:
        spark.createDataFrame(rows, schemas.READINGS).coalesce(1).write.mode("append").parquet(landing)
        run(dedup.start_reading_dedup(spark, reading_stream(spark, landing, 1), f"{root}/out", f"{root}/chk"))
    got = {(r.client_id, r.read_time): r.loaded_at for r in dedup.read_dedup_table(spark, f"{root}/out").collect()}
    assert got == {
        (1, "00:15:00"): T0 + dt.timedelta(hours=5),
        (2, "00:15:00"): T0 + dt.timedelta(hours=51),
        (3, "bad"): T0 + dt.timedelta(hours=61),
    }


def test_a_failed_batch_write_loses_no_reading(spark, scratch_dir):
    root = f"{scratch_dir}/dedup-fail-{uuid.uuid4().hex[:8]}"

    def land_and_start(rows):
        spark.createDataFrame(rows, schemas.READINGS).coalesce(1).write.option("compression", "snappy").mode(
            "append").parquet(f"{root}/landing")
        return dedup.start_reading_dedup(spark, reading_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/chk")

    run(land_and_start(FILES[0]))
    spark.conf.set("spark.sql.parquet.compression.codec", "lzo")  # not available, so every write fails
    try:
        with pytest.raises(Exception):
            run(land_and_start(FILES[1]))
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    run(land_and_start(FILES[2]))
    want = dedup.first_arrivals(_all_readings(spark))
    got = dedup.read_dedup_table(spark, f"{root}/out")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_monitor_counts_files_that_arrive_out_of_order(spark, scratch_dir):
    root = f"{scratch_dir}/monitor-{uuid.uuid4().hex[:8]}"
    # Made-up feed: the second file's reading was loaded hours before the first file's.
    for hours in (10, 2, 30, 90, 91):
        row = _reading(1, 1, "00:15:00", 1.0, None, hours)
        spark.createDataFrame([row], schemas.READINGS).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        run(monitor.start_arrival_monitor(reading_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/chk"))
    written = monitor.read_monitor(spark, f"{root}/out").collect()
    assert {(r.window_start, r.n_rows) for r in written} == {(T0 + dt.timedelta(hours=h), 1) for h in (2, 10, 30)}


def test_rows_of_one_arrival_hour_share_their_settlement_window(spark):
    day = dt.date(2024, 3, 1)
    rows = spark.createDataFrame(
        [("Z1", day, 1.0, dt.datetime(2024, 3, 3, 22, m, 7, m)) for m in range(60)]
        + [("Z1", day, 1.0, dt.datetime(2024, 3, 3, 23, 59, 59, 999999)), ("Z1", day, 1.0, dt.datetime(2024, 3, 4))],
        "zone string, read_date date, kwh double, loaded_at timestamp_ntz")
    windows = settled.counted_rows(rows, 3).groupBy("arrived", "hours_open").count().orderBy("arrived").collect()
    assert [(r.hours_open, r["count"]) for r in windows] == [(2, 60), (1, 1)]


def test_dedup_shuffles_a_batch_once(spark):
    first = dedup.first_arrivals_by_file(_all_readings(spark), 3)
    assert first._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert first.exceptAll(dedup.first_arrivals(_all_readings(spark))).count() == 0
    assert first.count() == dedup.first_arrivals(_all_readings(spark)).count()


def _stamps(spark, stamps):
    rows = [(cid, ts.isoformat(" ")) for cid, ts in stamps]
    return spark.createDataFrame(rows, "client_id long, t string").select("client_id", F.expr("cast(t as timestamp_ntz)").alias("read_ts"))


def test_sessions_are_found_from_one_row_per_block_of_hours(spark):
    feed = _stamps(spark, [(1, T0 + dt.timedelta(minutes=m)) for m in range(2 * 24 * 60)])
    assert sessions.reading_blocks(feed, 3.0).count() <= 2 * 24 / 3 + 1
    assert [tuple(r) for r in sessions.meter_outage_sessions(feed).collect()] == [
        (1, T0, T0 + dt.timedelta(minutes=2 * 24 * 60 - 1), 2 * 24 * 60, None)]


@pytest.mark.parametrize("gap_hours", [0.5, 1.0, 2.5, 3.0])
def test_sessions_split_only_at_longer_silences(spark, gap_hours):
    silence, second = dt.timedelta(hours=gap_hours), dt.timedelta(seconds=1)
    steps = [silence, second, silence + second, silence - second, silence, silence + second, dt.timedelta(0), silence]
    stamps, expected = [], []
    for cid, start in ((1, T0), (2, dt.datetime(1969, 12, 31, 22, 59, 59))):
        at = start
        stamps.append((cid, at))
        expected.append([cid, at, at, 1, None])
        for step in steps * 3:
            if step > silence:
                expected.append([cid, at + step, at + step, 0, pytest.approx(step.total_seconds() / 3600)])
            at += step
            stamps.append((cid, at))
            expected[-1][2:4] = [at, expected[-1][3] + 1]
    found = sessions.meter_outage_sessions(_stamps(spark, stamps), gap_hours).orderBy("client_id", "session_start")
    assert [list(r) for r in found.collect()] == expected
