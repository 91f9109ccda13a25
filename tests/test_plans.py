"""Physical plans: filters reach the scan, no Python evaluation, no global sort."""

import os

from loadbid import jobs
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_ahead_bids_plan(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    from loadbid.operators.bids import day_ahead_bids

    df = day_ahead_bids(
        jobs.readings_of(spark, data_dir), jobs.registry_of(spark, data_dir), jobs.prices_of(spark, data_dir),
        jobs.DELIVERY_DAY, jobs.SITE,
    )
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(read_date), In(read_date" in plan or "In(read_date" in plan
    assert "In(price_date" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Sort [" not in plan.replace("SortAggregate", "")
    assert plan.count("FileScan parquet") >= 3


def test_readings_scan_reads_only_needed_columns(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    plan = _plan(jobs.element_hourly_load(spark, data_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "read_time" in line][0]
    assert "kvarh" not in scan and "loaded_at" not in scan


def test_element_load_aggregates_before_the_registry_join(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    plan = jobs.element_hourly_load(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    agg_after = plan.find("Aggregate [client_id", join_at)
    assert join_at >= 0 and agg_after > join_at
