"""The reference SQL comparisons again, on the small data set full of nulls, repeats and repeated keys."""

import os

import pytest

from loadbid import jobs
from tests.conftest import data_root
from tests.frames import assert_same_rows, duckdb_result

ODD_JOBS = [
    "meter_hourly_load", "element_hourly_load", "load_forecast", "day_ahead_bids", "daily_bid_report",
    "zone_price_profile", "price_spread_signal", "served_zones", "reading_validation_report",
    "duplicate_readings", "duplicate_registry_ids", "client_name_variants", "element_zone_conflicts",
    "price_quality_report", "dedupe_bid_history", "bid_factor_audit", "reading_value_outliers",
    "reading_arrival_lag", "meter_interval_completeness", "load_rollup_hierarchy", "archive_bids",
    "upsert_bid_history", "ingest_meter_readings", "load_meter_registry", "price_coverage_gaps",
    "bid_curves", "element_link_groups", "backfill_bid_snapshots", "recompute_finished_day",
    "gap_filled_element_load", "element_load_restatement", "bid_strategy_backtest", "client_cost_statement", "bid_revision_trail", "element_reassignment_history",
    "rolling_weekday_forecast", "forecast_backtest",
    "bid_revision_value", "rebuild_bid_history", "settlement_restatements", "bid_cost_at_risk",
]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    data_dir = os.path.join(data_root(), "odd")
    fn = jobs.upsert_bid_history_job if name == "upsert_bid_history" else getattr(jobs, name)
    actual = fn(spark, data_dir).toPandas()
    expected = duckdb_result(data_dir, jobs.reference_sql(name))
    expected = expected[list(actual.columns)]
    assert_same_rows(actual, expected)
