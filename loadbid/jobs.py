"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds the inputs as Parquet: meter_readings, meter_registry,
zonal_prices and bid_history, and for a few jobs bid_journal, registry_snapshots
or price_feed. The site's bid rules are in SITE; the delivery
day that reports default to is DELIVERY_DAY. Jobs that publish tables write
them under the output root (the `spark.loadbid.output.dir` setting, or the
`loadbid` folder of the SQL warehouse) in a folder of their own per call, and
return what they read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbid.operators import (
    anomaly, approx, bids, forecast, gaps, history, journal, learned, learned_prices, load, prices, quality,
    registrations, registry, risk, settlement, strategies,
)
from loadbid.operators.sql import reference_sql as render
from loadbid.plans import daily_run
from loadbid.plans.store import (
    BidStore, append_bid_history, ensure_checkpoint_dir, read_history_table, seed_history, upsert_bid_history,
)
from loadbid.settings import BidSettings
from loadbid.sources import ingest
from loadbid.sources.tables import (
    read_history, read_journal, read_price_feed, read_prices, read_readings, read_registry, read_registry_snapshots,
)

# Bid rules of the site: one client is left out of bids and one has a 0.98 loss factor.
SITE = BidSettings(
    excluded_clients=("FRIGORIFICOS NEVALTO",),
    loss_factors=(("PANIFICADORA SOLVEGA", 0.98),),
)
# Rules for holidays: Sunday's load profile, for another participant with its own clients.
HOLIDAY = BidSettings(
    profile_weekday=6, participant="P7304", excluded_clients=("CONSORCIO PARQUE TALVERIZ",),
    loss_factors=(("PANIFICADORA SOLVEGA", 0.95), ("FRIGORIFICOS NEVALTO", 0.97)),
)
HOLIDAY_DAY = dt.date(2026, 11, 16)
DELIVERY_DAY = dt.date(2026, 11, 30)
RUN_DAY = SITE.run_day(DELIVERY_DAY)
AS_OF_CUTOFF = dt.datetime(2026, 11, 27, 0, 0, 0)
HISTORY_FIRST_DAY = dt.date(2026, 11, 3)
READING_FIRST_DAY = dt.date(2026, 10, 19)
BACKTEST_LAST_DAY = dt.date(2026, 11, 29)
RISK_LAST_DAY = dt.date(2026, 11, 27)  # the last day with prices of both markets


def readings_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, f"{data_dir}/meter_readings.parquet")


def registry_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registry(spark, f"{data_dir}/meter_registry.parquet")


def prices_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prices(spark, f"{data_dir}/zonal_prices.parquet")


def history_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, f"{data_dir}/bid_history.parquet")


def journal_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_journal(spark, f"{data_dir}/bid_journal.parquet")


def snapshots_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registry_snapshots(spark, f"{data_dir}/registry_snapshots.parquet")


def price_feed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_price_feed(spark, f"{data_dir}/price_feed.parquet")


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.loadbid.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/loadbid"


def fresh_store(spark: SparkSession, data_dir: str, job: str) -> BidStore:
    """A new folder for one call of a publishing job, named after the data set."""
    root = output_root(spark)
    ensure_checkpoint_dir(spark, f"{root}/_checkpoints")
    tag = os.path.basename(os.path.normpath(data_dir)) + "-" + hashlib.sha1(data_dir.encode()).hexdigest()[:8]
    return BidStore(f"{root}/{tag}/{job}-{uuid.uuid4().hex[:12]}")


def _element_load(spark, data_dir):
    return load.element_hourly_load(readings_of(spark, data_dir), registry_of(spark, data_dir), SITE)


def _bids(spark, data_dir, bid_date=DELIVERY_DAY):
    return bids.day_ahead_bids(
        readings_of(spark, data_dir), registry_of(spark, data_dir), prices_of(spark, data_dir), bid_date, SITE
    )


# Ingest and publish inputs

def ingest_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "ingest_meter_readings")
    clean, _ = ingest.ingest_meter_readings(
        spark, f"{data_dir}/meter_readings.parquet", f"{store.root}/readings", f"{store.root}/readings_quarantine"
    )
    return clean


def load_meter_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "load_meter_registry")
    published, _ = ingest.load_meter_registry(
        spark, f"{data_dir}/meter_registry.parquet", f"{store.root}/registry", f"{store.root}/registry_quarantine"
    )
    return published


def ingest_zonal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "ingest_zonal_prices")
    clean, _ = ingest.ingest_zonal_prices(
        spark, f"{data_dir}/zonal_prices.parquet", f"{store.root}/prices", f"{store.root}/prices_quarantine"
    )
    return clean


# The bid pipeline

def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.load_forecast(readings_of(spark, data_dir), registry_of(spark, data_dir), DELIVERY_DAY, SITE)


def day_ahead_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "day_ahead_bids")
    return daily_run.publish_day_ahead_bids(
        spark, store, readings_of(spark, data_dir), registry_of(spark, data_dir), prices_of(spark, data_dir),
        DELIVERY_DAY, SITE,
    )


def bid_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "bid_submissions")
    daily_run.publish_day_ahead_bids(
        spark, store, readings_of(spark, data_dir), registry_of(spark, data_dir), prices_of(spark, data_dir),
        DELIVERY_DAY, SITE,
    )
    return daily_run.publish_submissions(spark, store, DELIVERY_DAY, SITE)


def daily_bid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "daily_bid_report")
    daily_run.publish_day_ahead_bids(
        spark, store, readings_of(spark, data_dir), registry_of(spark, data_dir), prices_of(spark, data_dir),
        DELIVERY_DAY, SITE,
    )
    return daily_run.publish_report(spark, store, DELIVERY_DAY)


def archive_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "archive_bids")
    seed_history(history_of(spark, data_dir), store)
    append_bid_history(bids.as_history_rows(_bids(spark, data_dir)), store, DELIVERY_DAY, "archive")
    return read_history_table(spark, store)


def upsert_bid_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "upsert_bid_history")
    seed_history(history_of(spark, data_dir), store)
    upsert_bid_history(spark, bids.as_history_rows(_bids(spark, data_dir)), store, DELIVERY_DAY, "upsert")
    return read_history_table(spark, store)


def daily_bid_run(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "daily_bid_run")
    seed_history(history_of(spark, data_dir), store)
    return daily_run.daily_bid_run(
        spark, store, readings_of(spark, data_dir), registry_of(spark, data_dir), prices_of(spark, data_dir),
        RUN_DAY, SITE,
    )


def recompute_finished_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid from the readings that had arrived by the run, archive, and bid again from all of them."""
    store = fresh_store(spark, data_dir, "recompute_finished_day")
    seed_history(history_of(spark, data_dir), store)
    readings, points, market = readings_of(spark, data_dir), registry_of(spark, data_dir), prices_of(spark, data_dir)
    known = readings.where(readings.loaded_at <= AS_OF_CUTOFF)
    daily_run.daily_bid_run(spark, store, known, points, market, RUN_DAY, SITE)
    return daily_run.recompute_finished_day(spark, store, readings, points, market, DELIVERY_DAY, SITE)


def holiday_bid_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions of a holiday, with its snapshot and report, under the holiday's own rules."""
    store = fresh_store(spark, data_dir, "holiday_bid_run")
    daily_run.publish_day_ahead_bids(
        spark, store, readings_of(spark, data_dir), registry_of(spark, data_dir), prices_of(spark, data_dir),
        HOLIDAY_DAY, HOLIDAY,
    )
    daily_run.publish_report(spark, store, HOLIDAY_DAY)
    sent = daily_run.publish_submissions(spark, store, HOLIDAY_DAY, HOLIDAY)
    return sent.select(
        "bid_date", "zone", "element", F.lit(HOLIDAY.participant).alias("participant"), "n_steps", "steps", "request_xml")


def backfill_bid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "backfill_bid_snapshots")
    return daily_run.backfill_bid_snapshots(
        spark, store, readings_of(spark, data_dir), registry_of(spark, data_dir), prices_of(spark, data_dir),
        HISTORY_FIRST_DAY, DELIVERY_DAY, SITE,
    )


def bid_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return bids.bid_curves(_bids(spark, data_dir))


def withheld_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return bids.withheld_elements(_bids(spark, data_dir))


def archive_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return bids.archive_preview(_bids(spark, data_dir))


def consumption_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.consumption_extract(readings_of(spark, data_dir), registry_of(spark, data_dir), DELIVERY_DAY, SITE)


# Load roll-ups

def meter_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.meter_hourly_load(readings_of(spark, data_dir), registry_of(spark, data_dir), SITE)


def client_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.client_hourly_load(meter_hourly_load(spark, data_dir))


def element_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _element_load(spark, data_dir)


def zone_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.zone_hourly_load(_element_load(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = readings_of(spark, data_dir)
    window = readings.where(
        readings.read_date.between(DELIVERY_DAY - dt.timedelta(days=SITE.lookback_days), DELIVERY_DAY - dt.timedelta(days=1))
    )
    element_load = load.element_hourly_load(window, registry_of(spark, data_dir), SITE)
    return forecast.weekday_hour_profile(element_load, DELIVERY_DAY, SITE)


def client_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.client_daily_energy(readings_of(spark, data_dir), registry_of(spark, data_dir), SITE)


def load_rollup_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_rollup_hierarchy(readings_of(spark, data_dir), registry_of(spark, data_dir), SITE)


def element_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.element_daily_peak(_element_load(spark, data_dir))


def top_elements_by_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.top_elements_by_energy(_element_load(spark, data_dir))


def meter_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.meter_load_share(readings_of(spark, data_dir), registry_of(spark, data_dir), SITE)


def gap_filled_element_load(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = readings_of(spark, data_dir)
    span = readings.where(readings.read_date.between(READING_FIRST_DAY, BACKTEST_LAST_DAY))
    return gaps.gap_filled_element_load(load.bid_load_rows(span, registry_of(spark, data_dir), SITE))


def element_load_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations.element_load_restatement(
        readings_of(spark, data_dir), registry_of(spark, data_dir), snapshots_of(spark, data_dir), SITE)


# Forecasts

def load_forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.load_forecast_as_of(
        readings_of(spark, data_dir), registry_of(spark, data_dir), DELIVERY_DAY, AS_OF_CUTOFF, SITE
    )


def rolling_weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.rolling_weekday_forecast(_element_load(spark, data_dir), READING_FIRST_DAY, DELIVERY_DAY)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_backtest(
        readings_of(spark, data_dir), registry_of(spark, data_dir), HISTORY_FIRST_DAY, BACKTEST_LAST_DAY, SITE
    )


def bid_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategies.bid_strategy_backtest(
        readings_of(spark, data_dir), registry_of(spark, data_dir), prices_of(spark, data_dir),
        HISTORY_FIRST_DAY, BACKTEST_LAST_DAY, SITE)


# Prices

def served_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.served_zones(registry_of(spark, data_dir), prices_of(spark, data_dir))


def zone_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.zone_price_profile(prices_of(spark, data_dir), registry_of(spark, data_dir), DELIVERY_DAY, SITE)


def price_spread_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_spread_signal(zone_price_profile(spark, data_dir), SITE)


def zone_weekday_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.zone_weekday_price_profile(prices_of(spark, data_dir))


def spread_tier_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.spread_tier_frequency(prices_of(spark, data_dir), SITE)


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.daily_price_stats(prices_of(spark, data_dir))


def price_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_coverage_gaps(prices_of(spark, data_dir), registry_of(spark, data_dir), SITE)


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_quality_report(prices_of(spark, data_dir))


def rolling_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.rolling_price_spread(prices_of(spark, data_dir))


# Bid history

def dedupe_bid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "dedupe_bid_history")
    path = f"{store.root}/bid_history_clean"
    history.dedupe_bid_history(history_of(spark, data_dir)).write.mode("overwrite").partitionBy("bid_date").parquet(path)
    return spark.read.parquet(path).select(
        "bid_date", "zone", "element", "hour", "weekday", "baseline_mwh", "bid_mwh", "n_versions", "conflicting"
    )


def bid_history_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.bid_history_daily_totals(history_of(spark, data_dir))


def history_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_zone_report(history_of(spark, data_dir))


def bid_day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.bid_day_over_day_change(history_of(spark, data_dir))


def bid_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.bid_vs_actual(history_of(spark, data_dir), _element_load(spark, data_dir))


def bid_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.bid_cost_estimate(history_of(spark, data_dir), prices_of(spark, data_dir))


def imbalance_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.imbalance_settlement(
        history_of(spark, data_dir), _element_load(spark, data_dir), prices_of(spark, data_dir)
    )


def client_cost_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.client_cost_statement(
        history_of(spark, data_dir), client_hourly_load(spark, data_dir), prices_of(spark, data_dir))


def bid_revision_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal.bid_revision_trail(journal_of(spark, data_dir))


def bid_revision_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal.bid_revision_value(journal_of(spark, data_dir), prices_of(spark, data_dir))


def rebuild_bid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history that holds each bid in force once, and report what the given one got wrong."""
    store = fresh_store(spark, data_dir, "rebuild_bid_history")
    seed_history(journal.rebuilt_history(journal_of(spark, data_dir), history_of(spark, data_dir)), store, "rebuilt")
    return journal.history_audit(journal_of(spark, data_dir), history_of(spark, data_dir))


def settlement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement.settlement_restatements(
        history_of(spark, data_dir), readings_of(spark, data_dir), registry_of(spark, data_dir),
        price_feed_of(spark, data_dir), SITE)


def bid_cost_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.bid_cost_at_risk(
        readings_of(spark, data_dir), registry_of(spark, data_dir), prices_of(spark, data_dir),
        DELIVERY_DAY, HISTORY_FIRST_DAY, RISK_LAST_DAY, SITE)


def bid_factor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.bid_factor_audit(history_of(spark, data_dir), SITE)


def bid_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.bid_calendar(history_of(spark, data_dir), SITE)


# Data quality

def reading_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_validation_report(readings_of(spark, data_dir), registry_of(spark, data_dir), SITE)


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_readings(readings_of(spark, data_dir), registry_of(spark, data_dir), SITE)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_readings(readings_of(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_readings(readings_of(spark, data_dir))


def reading_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_arrival_lag(readings_of(spark, data_dir))


def reading_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_value_outliers(readings_of(spark, data_dir))


def reactive_power_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reactive_power_factor(readings_of(spark, data_dir))


def meter_interval_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.meter_interval_completeness(readings_of(spark, data_dir))


# Registry

def duplicate_registry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.duplicate_registry_ids(registry_of(spark, data_dir))


def client_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.client_name_variants(registry_of(spark, data_dir))


def element_zone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.element_zone_conflicts(registry_of(spark, data_dir))


def element_reassignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations.element_reassignment_history(snapshots_of(spark, data_dir))


def element_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark, f"{output_root(spark)}/_checkpoints")
    return registry.element_link_groups(registry_of(spark, data_dir))


# Approximate statistics

def approx_hot_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_hot_meters(readings_of(spark, data_dir))


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_load_quantiles(_element_load(spark, data_dir))


def approx_reporting_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_reporting_points(readings_of(spark, data_dir), registry_of(spark, data_dir), SITE)


# Reference SQL of the jobs, with the site's parameters filled in.

_SQL_RANGES = {
    "forecast_backtest": (HISTORY_FIRST_DAY, BACKTEST_LAST_DAY),
    "rolling_weekday_forecast": (READING_FIRST_DAY, DELIVERY_DAY),
    "gap_filled_element_load": (READING_FIRST_DAY, BACKTEST_LAST_DAY),
    "bid_strategy_backtest": (HISTORY_FIRST_DAY, BACKTEST_LAST_DAY),
    "bid_cost_at_risk": (HISTORY_FIRST_DAY, RISK_LAST_DAY),
}

REFERENCE_SQL_JOBS = [
    "ingest_meter_readings", "load_meter_registry", "ingest_zonal_prices",
    "load_forecast", "day_ahead_bids", "archive_bids", "daily_bid_report", "daily_bid_run",
    "upsert_bid_history", "consumption_extract", "meter_hourly_load",
    "client_hourly_load", "element_hourly_load", "zone_hourly_load", "weekday_hour_profile",
    "client_daily_energy", "load_rollup_hierarchy", "element_daily_peak", "top_elements_by_energy",
    "meter_load_share", "served_zones", "bid_calendar", "archive_preview", "element_zone_conflicts",
    "zone_weekday_price_profile", "zone_price_profile", "price_spread_signal", "spread_tier_frequency",
    "daily_price_stats", "price_coverage_gaps", "price_quality_report", "rolling_price_spread",
    "bid_cost_estimate", "imbalance_settlement", "history_zone_report", "bid_factor_audit",
    "withheld_elements", "dedupe_bid_history", "bid_history_daily_totals", "bid_day_over_day_change",
    "bid_vs_actual", "forecast_backtest", "load_forecast_as_of", "rolling_weekday_forecast",
    "reading_validation_report", "orphan_readings", "duplicate_registry_ids", "client_name_variants",
    "meter_interval_completeness", "duplicate_readings", "late_readings", "reading_arrival_lag",
    "reading_value_outliers", "reactive_power_factor", "backfill_bid_snapshots", "bid_curves",
    "element_link_groups", "recompute_finished_day", "gap_filled_element_load", "element_load_restatement",
    "bid_strategy_backtest", "client_cost_statement", "bid_revision_trail", "element_reassignment_history",
    "bid_revision_value", "rebuild_bid_history", "settlement_restatements", "bid_cost_at_risk",
]

# Streaming jobs whose final table has a reference statement of its own.
REFERENCE_SQL_STREAMS = [
    "stream_meter_ingest", "stream_reading_dedup", "stream_element_hourly_load", "zone_daily_energy_settled",
    "stream_arrival_monitor", "meter_outage_sessions", "realtime_spread_alerts", "stream_current_prices",
]


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job `name` returns, over views named after the inputs."""
    (lossy, factor), = SITE.loss_factors
    first_day, last_day = _SQL_RANGES.get(name, (HISTORY_FIRST_DAY, DELIVERY_DAY))
    file_name = {"daily_bid_run": "day_ahead_bids"}.get(name, name)
    return render(
        file_name, bid_date=DELIVERY_DAY, excluded=SITE.excluded_clients[0], lossy=lossy, loss_factor=factor,
        cutoff=AS_OF_CUTOFF, first_day=first_day, last_day=last_day,
    )


# Learned forecast and anomaly scores

TRAIN_FIRST_DAY = READING_FIRST_DAY
TRAIN_LAST_DAY = dt.date(2026, 11, 22)
TEST_FIRST_DAY = dt.date(2026, 11, 23)
TEST_LAST_DAY = dt.date(2026, 11, 29)


def learned_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "learned_load_forecast")
    return learned.learned_load_forecast(
        spark, _element_load(spark, data_dir), TRAIN_FIRST_DAY, TRAIN_LAST_DAY, TEST_FIRST_DAY, TEST_LAST_DAY,
        f"{store.root}/model",
    )


PRICE_TRAIN_LAST_DAY = dt.date(2026, 11, 20)
PRICE_TEST_LAST_DAY = dt.date(2026, 11, 27)


def learned_price_gap_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    store = fresh_store(spark, data_dir, "learned_price_gap_forecast")
    test_first_day = PRICE_TRAIN_LAST_DAY + dt.timedelta(days=1)
    return learned_prices.learned_price_gap_forecast(
        spark, prices.market_prices(prices_of(spark, data_dir), TRAIN_FIRST_DAY, PRICE_TEST_LAST_DAY),
        TRAIN_FIRST_DAY, PRICE_TRAIN_LAST_DAY, test_first_day, PRICE_TEST_LAST_DAY, f"{store.root}/model")


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.reading_anomaly_scores(readings_of(spark, data_dir), registry_of(spark, data_dir), SITE)
