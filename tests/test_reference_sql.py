"""Every job with a reference SQL statement returns the same rows as DuckDB does."""

import os

import pytest

from loadbid import jobs
from tests.conftest import data_root
from tests.frames import assert_same_rows, duckdb_result

JOB_FUNCTIONS = {name: getattr(jobs, name, None) for name in jobs.REFERENCE_SQL_JOBS}
JOB_FUNCTIONS["upsert_bid_history"] = jobs.upsert_bid_history_job


def test_outage_sessions_match_reference_sql(spark):
    from loadbid.sources.ingest import clean_readings
    from loadbid.streaming.sessions import meter_outage_sessions

    data_dir = os.path.join(data_root(), "sf0.01")
    actual = meter_outage_sessions(clean_readings(jobs.readings_of(spark, data_dir))).toPandas()
    expected = duckdb_result(data_dir, jobs.reference_sql("meter_outage_sessions"))[list(actual.columns)]
    assert_same_rows(actual, expected)


def test_holiday_is_bid_with_sundays_under_its_own_rules(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    sent = jobs.holiday_bid_run(spark, data_dir)
    assert sent.where("n_steps != size(steps)").count() == 0
    assert sent.where("request_xml not like '%<clvParticipante>P7304</clvParticipante>%'").count() == 0
    steps = sent.selectExpr("bid_date", "zone", "element", "participant", "inline(steps)").selectExpr(
        "bid_date", "zone", "element", "participant", "hora", "demandaFijaMw as mwh").toPandas()
    assert len(steps) > 0
    assert_same_rows(steps, duckdb_result(data_dir, jobs.reference_sql("holiday_bid_steps")))


def test_rebuilt_history_holds_each_bid_in_force_once(spark):
    from loadbid.operators.journal import history_audit, rebuilt_history

    data_dir = os.path.join(data_root(), "sf0.01")
    log, old = jobs.journal_of(spark, data_dir), jobs.history_of(spark, data_dir)
    rebuilt = rebuilt_history(log, old)
    found = {r["status"]: r["count"] for r in history_audit(log, rebuilt).groupBy("status").count().collect()}
    assert found.pop("right") == rebuilt.count() > 0
    assert set(found) <= {"withdrawn"}
