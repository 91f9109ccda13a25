"""Laws of the jobs: brute-force checks, bounds of the approximate statistics, invariances."""

import os
from collections import defaultdict
from datetime import timedelta
from statistics import mean

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbid import jobs, schemas
from loadbid.operators import load as L
from loadbid.operators.learned import same_weekday_baseline
from loadbid.operators.prices import market_prices
from loadbid.operators.registry import element_link_groups
from loadbid.settings import BidSettings
from tests.conftest import data_root


def _dir(name):
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_link_groups_match_union_find(spark, data):
    registry = jobs.registry_of(spark, _dir(data))
    rows = registry.where(F.col("element").isNotNull()).select("client_id", "element").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_point = defaultdict(set)
    for r in rows:
        by_point[r.client_id].add(r.element)
        find(r.element)
    for elements in by_point.values():
        first, *rest = sorted(elements)
        for e in rest:
            a, b = find(first), find(e)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for e in parent:
        groups[find(e)].add(e)
    got = {r.element: r for r in element_link_groups(registry).collect()}
    assert set(got) == set(parent)
    for root, members in groups.items():
        shared = {p for p, els in by_point.items() if len(els) >= 2 and els <= members}
        for e in members:
            assert got[e].group_id == min(members)
            assert got[e].group_size == len(members)
            assert got[e].n_shared_points == len(shared)


def test_hot_meter_bounds(spark):
    readings = jobs.readings_of(spark, _dir("sf0.01"))
    n = readings.count()
    exact = {r.client_id: r["count"] for r in readings.groupBy("client_id").count().collect()}
    got = {r.client_id: r.n_rows_est for r in jobs.approx_hot_meters(spark, _dir("sf0.01")).collect()}
    for cid, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert cid in got
        if cnt < 0.005 * n:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - exact[cid]) <= 0.001 * n


def test_load_quantiles_are_members_within_rank_error(spark):
    data = _dir("sf0.01")
    load = jobs.element_hourly_load(spark, data).toPandas()
    got = jobs.approx_load_quantiles(spark, data).toPandas()
    for r in got.itertuples():
        vals = sorted(load[(load.zone == r.zone) & (load.element == r.element) & (load.hour == r.hour)].mwh)
        n = len(vals)
        assert r.n == n and r.min_mwh == vals[0] and r.max_mwh == vals[-1]
        for q, v in ((0.5, r.p50_mwh), (0.95, r.p95_mwh)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_reporting_points_within_error(spark):
    data = _dir("sf0.01")
    rows = L.bid_load_rows(jobs.readings_of(spark, data), jobs.registry_of(spark, data), jobs.SITE)
    exact = {
        (r.zone, r.read_date): r.n for r in rows.groupBy("zone", "read_date").agg(F.countDistinct("client_id").alias("n")).collect()
    }
    for r in jobs.approx_reporting_points(spark, data).collect():
        e = exact[(r.zone, r.read_date)]
        assert abs(r.n_points - e) <= (1 if e < 20 else 0.05 * e)


def test_learned_forecast_beats_same_weekday_baseline(spark):
    data = _dir("sf0.01")
    pred = jobs.learned_load_forecast(spark, data)
    scored = same_weekday_baseline(jobs.element_hourly_load(spark, data), pred)
    row = scored.agg(
        F.avg(F.abs(F.col("actual_mwh") - F.col("predicted_mwh"))).alias("model"),
        F.avg(F.abs(F.col("actual_mwh") - F.col("baseline_mwh"))).alias("base"),
        F.min("predicted_mwh").alias("low"),
        F.count(F.when(F.col("predicted_mwh").isNull(), 1)).alias("nulls"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    expected_rows = jobs.element_hourly_load(spark, data).where(
        F.col("read_date").between(jobs.TEST_FIRST_DAY, jobs.TEST_LAST_DAY)
    ).count()
    assert row.n == expected_rows and row.nulls == 0 and row.low >= 0
    assert row.model <= row.base


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1", "odd"])
def test_learned_price_gaps_beat_the_two_day_mean(spark, data):
    predicted = jobs.learned_price_gap_forecast(spark, _dir(data)).toPandas()
    days = market_prices(jobs.prices_of(spark, _dir(data)), jobs.TRAIN_FIRST_DAY, jobs.PRICE_TEST_LAST_DAY).toPandas()
    by_key = days.set_index(["zone", "price_date", "hour"])[["da_price", "rt_price"]]
    mae = base = 0.0
    for r in predicted.itertuples():
        earlier = [by_key.loc[k] for k in ((r.zone, r.price_date - timedelta(days=d), r.hour_ending - 1) for d in (7, 14))
                   if k in by_key.index]
        da, rt = (mean(e[c] for e in earlier if e[c] == e[c]) if any(e[c] == e[c] for e in earlier) else None
                  for c in ("da_price", "rt_price"))
        mae += abs(r.da_price - r.rt_price - r.predicted_gap)
        base += abs(r.da_price - r.rt_price - (0.0 if da is None or rt is None else da - rt))
    assert len(predicted) > 0 and predicted.predicted_gap.notna().all()
    assert predicted.price_date.min() > jobs.PRICE_TRAIN_LAST_DAY
    assert mae <= base


readings_strategy = st.lists(
    st.tuples(
        st.integers(1, 4), st.integers(0, 3), st.sampled_from(["00:15:00", "24:00:00", "0 days 07:00:00", "bad", None]),
        st.one_of(st.none(), st.floats(-10, 1000, allow_nan=False)),
    ),
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings_strategy, parts=st.integers(1, 5))
def test_rollups_conserve_energy_and_ignore_partitioning(spark, rows, parts):
    import datetime as dt

    registry = spark.createDataFrame(
        [(1, "Z1", "E1", "A", "M1"), (2, "Z1", "E1", "B", "M2"), (2, "Z1", "E1", "B", "M2"), (3, "Z2", "E2", "C", "M3")],
        schemas.REGISTRY,
    )
    base = dt.date(2024, 1, 1)
    data = [(c, base + dt.timedelta(days=d), t, k, None, dt.datetime(2024, 2, 1)) for c, d, t, k in rows]
    readings = spark.createDataFrame(data, schemas.READINGS).repartition(parts)
    s = BidSettings(loss_factors=(("B", 0.98),))
    meter = L.meter_hourly_load(readings, registry, s)
    element = L.element_hourly_load(readings, registry, s)
    total_meter = meter.agg(F.sum("kwh")).first()[0] or 0.0
    total_element = element.agg(F.sum("mwh")).first()[0] or 0.0
    assert total_element == pytest.approx(total_meter / 1000.0, abs=1e-9)
    key = ["zone", "element", "read_date", "hour"]
    one_part = L.element_hourly_load(readings.coalesce(1), registry, s).orderBy(*key).collect()
    many = element.orderBy(*key).collect()
    assert [tuple(r)[:4] for r in one_part] == [tuple(r)[:4] for r in many]
    assert [r.mwh for r in one_part] == pytest.approx([r.mwh for r in many], abs=1e-9)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.tuples(st.integers(0, 2), st.floats(-50, 50, allow_nan=False, width=32)), min_size=1, max_size=60),
    q=st.sampled_from([0.05, 0.5, 0.95, 1.0]),
)
def test_value_at_rank_equals_sorting(spark, values, q):
    import math

    from loadbid.operators.ranks import value_at_rank

    rows = spark.createDataFrame([(k, float(v)) for k, v in values], "k int, v double")
    counts = defaultdict(list)
    for k, v in values:
        counts[k].append(float(v))
    targets = spark.createDataFrame(
        [(k, "q", max(1, math.ceil(q * len(vs)))) for k, vs in counts.items()], "k int, label string, rank long"
    )
    got = {r.k: r.v for r in value_at_rank(rows, ["k"], "v", targets, widths=(10.0, 0.5)).collect()}
    want = {k: sorted(vs)[max(1, math.ceil(q * len(vs))) - 1] for k, vs in counts.items()}
    assert got == want


def _python_factor(da, rt):
    if rt is None:
        spread = None
    elif rt == 0:
        spread = float("inf") if (da or 0) > 0 else (float("-inf") if (da or 0) < 0 else None)
        if da is None:
            spread = None
    elif da is None:
        spread = 0.0
    else:
        spread = da / rt - 1
    if spread is not None and spread <= -0.3:
        return 1.2
    if spread is not None and spread >= 0.3:
        return 0.6
    return 0.9


price = st.one_of(st.none(), st.just(0.0), st.floats(-500, 500, allow_nan=False).map(lambda x: round(x, 2)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(price, price), min_size=1, max_size=50))
def test_bid_factor_equals_plain_rule(spark, pairs):
    from loadbid.functions.spread import bid_factor, price_spread

    df = spark.createDataFrame(pairs, "da double, rt double")
    got = [r.f for r in df.select(bid_factor(price_spread(F.col("da"), F.col("rt")), BidSettings()).alias("f")).collect()]
    assert got == [_python_factor(da, rt) for da, rt in pairs]
