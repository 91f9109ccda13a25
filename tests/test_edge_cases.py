"""Edge cases of the bid rules, each on a few invented rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loadbid import schemas
from loadbid.functions.rounding import round_report
from loadbid.functions.spread import bid_factor, price_spread
from loadbid.functions.times import normalized_time, reading_hour, valid_time
from loadbid.operators import bids as B
from loadbid.operators import forecast as FC
from loadbid.operators import quality as Q
from loadbid.plans import store as S
from loadbid.settings import BidSettings
from tests import golden as G


@pytest.mark.parametrize(
    "text, ok, hour, norm",
    [
        ("07:15:00", True, 7, "07:15:00"),
        ("0 days 07:15:00", True, 7, "07:15:00"),
        ("24:00:00", True, 0, "24:00:00"),
        ("7:5:0", True, 7, "07:05:00"),
        ("", False, None, None),
        ("--:--:--", False, None, None),
        ("25:61:00", False, None, None),
        ("24:60:00", False, None, None),
        ("7:15", False, None, None),
        ("ERR", False, None, None),
        (None, False, None, None),
        ("07:15:00 ", False, None, None),
        ("07:15:00\n", False, None, None),
    ],
)
def test_reading_time_rule(spark, text, ok, hour, norm):
    row = spark.createDataFrame([(text,)], "t string").select(
        valid_time(F.col("t")).alias("ok"), reading_hour(F.col("t")).alias("h"), normalized_time(F.col("t")).alias("n")
    ).first()
    assert row.ok is ok
    if ok:
        assert row.h == hour and row.n == norm


@pytest.mark.parametrize(
    "da, rt, factor",
    [(-5.0, 0.0, 1.2), (0.0, 0.0, 0.9), (100.0, None, 0.9), (None, 100.0, 0.9), (50.0, 0.0, 0.6), (70.0, 100.0, 1.2)],
)
def test_spread_and_factor(spark, da, rt, factor):
    row = spark.createDataFrame([(da, rt)], "da double, rt double").select(
        bid_factor(price_spread(F.col("da"), F.col("rt")), BidSettings()).alias("f")
    ).first()
    assert row.f == factor


def test_exact_thresholds_pick_the_outer_tiers(spark):
    rows = spark.createDataFrame([(-0.3,), (0.3,), (0.29,)], "s double").select(
        bid_factor(F.col("s"), BidSettings()).alias("f")
    ).collect()
    assert [r.f for r in rows] == [1.2, 0.6, 0.9]


def test_zero_over_zero_has_no_spread(spark):
    row = spark.createDataFrame([(0.0, 0.0), (5.0, 0.0)], "da double, rt double").select(
        price_spread(F.col("da"), F.col("rt")).alias("s")
    ).collect()
    assert row[0].s is None and math.isinf(row[1].s) and row[1].s > 0


def test_report_rounding_is_half_even_on_the_binary_value(spark):
    row = spark.createDataFrame([(0.0625, 1.015)], "a double, b double").select(
        round_report(F.col("a"), 3).alias("a"), round_report(F.col("b"), 2).alias("b")
    ).first()
    assert row.a == 0.062 and row.b == 1.01


def _readings(spark, rows):
    return spark.createDataFrame(
        [(c, d, t, k, None, dt.datetime(2024, 2, 1)) for c, d, t, k in rows], schemas.READINGS
    )


def test_lookback_bounds_and_duplicates(spark):
    registry = spark.createDataFrame([(1, "Z", "E", "C", "M")], schemas.REGISTRY)
    d = G.D
    rows = [
        (1, d - dt.timedelta(days=7), "10:00:00", 100.0),
        (1, d - dt.timedelta(days=7), "10:00:00", 100.0),
        (1, d - dt.timedelta(days=14), "10:00:00", 400.0),
        (1, d - dt.timedelta(days=21), "10:00:00", 9000.0),
        (1, d, "10:00:00", 9000.0),
    ]
    out = FC.load_forecast(_readings(spark, rows), registry, d, BidSettings()).collect()
    assert len(out) == 1
    assert out[0].baseline_mwh == pytest.approx((0.2 + 0.4) / 2)


def test_exclusion_is_exact_and_drops_null_clients(spark):
    registry = spark.createDataFrame(
        [(1, "Z", "E", "excluded", "M"), (2, "Z", "E", None, "M"), (3, "Z", "E", "EXCLUDED", "M")], schemas.REGISTRY
    )
    d = G.D
    rows = [(c, d - dt.timedelta(days=7), "01:00:00", 1000.0) for c in (1, 2, 3)]
    out = FC.load_forecast(_readings(spark, rows), registry, d, G.SETTINGS).collect()
    assert [r.baseline_mwh for r in out] == [pytest.approx(1.0)]


def test_fixed_profile_weekday_uses_that_weekday(spark):
    registry = spark.createDataFrame([(1, "Z", "E", "C", "M")], schemas.REGISTRY)
    d = G.D
    sunday = d - dt.timedelta(days=1)
    rows = [(1, sunday, "05:00:00", 500.0), (1, d - dt.timedelta(days=7), "05:00:00", 9000.0)]
    out = FC.load_forecast(_readings(spark, rows), registry, d, BidSettings(profile_weekday=6)).collect()
    assert [(r.weekday, r.baseline_mwh) for r in out] == [(6, pytest.approx(0.5))]


def test_empty_inputs_give_typed_empty_bids(spark):
    readings = spark.createDataFrame([], schemas.READINGS)
    registry = spark.createDataFrame([], schemas.REGISTRY)
    prices = spark.createDataFrame([], schemas.PRICES)
    out = B.day_ahead_bids(readings, registry, prices, G.D, BidSettings())
    assert out.count() == 0
    assert out.columns == schemas.BID_COLUMNS


def test_xml_escapes_element_names(spark):
    bids = spark.createDataFrame(
        [("Z", "A&B<", 0, 23, 1.0, G.D, 1.0)], schemas.BIDS
    )
    import xml.etree.ElementTree as ET

    row = B.bid_submissions(bids, BidSettings()).first()
    assert ET.fromstring(row.request_xml).findtext("clvCarga") == "A&B<"


def test_snapshot_rewrite_replaces_and_empty_rerun_empties(spark, scratch_dir):
    readings, registry, prices = G.frames(spark)
    store = S.BidStore(f"{scratch_dir}/snapshot-test")
    bids = B.day_ahead_bids(readings, registry, prices, G.D, G.SETTINGS)
    S.write_bid_snapshot(bids, store, G.D)
    S.write_bid_snapshot(bids, store, G.D)
    assert S.read_bid_snapshot(spark, store, G.D).count() == 8
    S.write_bid_snapshot(bids.limit(0), store, G.D)
    assert S.read_bid_snapshot(spark, store, G.D).count() == 0


def test_history_append_twice_gives_two_copies_and_upsert_is_idempotent(spark, scratch_dir):
    readings, registry, prices = G.frames(spark)
    store = S.BidStore(f"{scratch_dir}/history-test")
    rows = B.as_history_rows(B.day_ahead_bids(readings, registry, prices, G.D, G.SETTINGS))
    S.seed_history(rows.limit(0), store)
    S.append_bid_history(rows, store, G.D, "run-a")
    S.append_bid_history(rows, store, G.D, "run-b")
    assert S.read_history_table(spark, store).count() == 16
    S.append_bid_history(rows, store, G.D, "run-b")
    assert S.read_history_table(spark, store).count() == 16
    S.upsert_bid_history(spark, rows, store, G.D, "merge")
    assert S.read_history_table(spark, store).count() == 8
    S.upsert_bid_history(spark, rows, store, G.D, "merge")
    assert S.read_history_table(spark, store).count() == 8


def test_hour_arithmetic_ignores_the_session_time_zone(spark):
    from loadbid.functions.times import event_time, hours_between, midnight, wall_clock

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2026-03-08 does not exist in New York; zone-free arithmetic must not care.
        df = spark.createDataFrame([("2026-03-08 02:30:00.5",)], "s string").select(
            F.col("s").cast("timestamp_ntz").alias("t")
        )
        row = df.select(
            hours_between(midnight(F.col("t").cast("date")), F.col("t")).alias("h"),
            wall_clock(event_time(F.col("t"))).cast("string").alias("back"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.h == pytest.approx(2.5 + 0.5 / 3600)
    assert row.back == "2026-03-08 02:30:00.5"


def test_extract_is_ordered_by_zone_date_and_time(spark):
    from loadbid.operators.load import consumption_extract

    day = dt.date(2026, 11, 30)
    loaded = dt.datetime(2026, 11, 29)
    readings = spark.createDataFrame([
        (point, day - dt.timedelta(days=back), time, 1.0, None, loaded)
        for point in (1, 2, 3) for back in (1, 3, 2) for time in ("12:00:00", None, "01:00:00")], schemas.READINGS)
    registry = spark.createDataFrame(
        [(1, "Z2", "E", "C", "M1"), (2, "Z1", "E", "C", "M2"), (3, None, "E", "C", "M3")], schemas.REGISTRY)
    rows = [(r["zone"] or "", r["read_date"], r["read_time"] or "")
            for r in consumption_extract(readings, registry, day, BidSettings()).collect()]
    assert len(rows) == 27 and rows == sorted(rows)


def test_a_day_of_hourly_readings_is_grouped_into_one_row(spark):
    day, loaded = dt.date(2026, 11, 2), dt.datetime(2026, 11, 3, 1)
    times = [f"{h:02d}:00:00" for h in range(1, 25)] + ["0:0:0", "00:00:00", "07:15:00"]
    readings = spark.createDataFrame([(1, day, t, 1.0, 0.0, loaded) for t in times], schemas.READINGS)
    grouped = {r.mark: (r.hours, r.cnt) for r in Q.times_by_mark(readings).collect()}
    assert grouped == {0: ((1 << 25) - 1, 26), 900: (1 << 7, 1)}
    row = Q.meter_interval_completeness(readings).first()
    assert (row.n_times, row.n_hours, row.complete, row.n_rows) == (26, 24, True, 27)
