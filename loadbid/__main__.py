"""Command line: run the daily bid job or a backfill against a data folder.

    python -m loadbid daily-run --data-dir DIR --store DIR --run-date 2026-11-27
    python -m loadbid backfill --data-dir DIR --store DIR --first-day 2026-11-03 --last-day 2026-11-30

The store is the root of the published tables (snapshot, outbox, report,
history, ledger). Rerunning a day resumes where it stopped; --recompute
repeats a finished day, for example after late readings. The history is seeded
from the data folder's bid_history only when the store has none yet. Options
such as --participant replace the site's bid rules (jobs.SITE).
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt

from pyspark.sql import SparkSession

from loadbid import jobs
from loadbid.plans import daily_run
from loadbid.plans.store import BidStore, ensure_checkpoint_dir, history_seeded, seed_history
from loadbid.settings import BidSettings


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _loss_factor(text: str) -> tuple[str, float]:
    client, _, factor = text.rpartition("=")
    return client, float(factor)


def _settings(args: argparse.Namespace) -> BidSettings:
    given = {
        "participant": args.participant,
        "excluded_clients": args.exclude_client and tuple(args.exclude_client),
        "loss_factors": args.loss_factor and tuple(args.loss_factor),
        "profile_weekday": args.profile_weekday,
    }
    return dataclasses.replace(jobs.SITE, **{name: value for name, value in given.items() if value is not None})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loadbid")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run", help="bid for run date + lead days and publish every output")
    run.add_argument("--run-date", type=_date, required=True)
    run.add_argument("--recompute", action="store_true", help="bid again for a finished day and replace its outputs")
    fill = sub.add_parser("backfill", help="recompute snapshots for a range of delivery days")
    fill.add_argument("--first-day", type=_date, required=True)
    fill.add_argument("--last-day", type=_date, required=True)
    for p in (run, fill):
        p.add_argument("--data-dir", required=True, help="folder with the four input tables")
        p.add_argument("--store", required=True, help="root folder of the published tables")
        p.add_argument("--participant", help="participant id written into submissions")
        p.add_argument("--exclude-client", action="append", metavar="NAME", help="client left out of bids; repeatable")
        p.add_argument("--loss-factor", action="append", type=_loss_factor, metavar="NAME=FACTOR",
                       help="multiplier of a client's energy; repeatable")
        p.add_argument("--profile-weekday", type=int, choices=range(7), help="weekday to bid with, Monday is 0")
    args = parser.parse_args(argv)
    settings = _settings(args)

    spark = SparkSession.builder.appName(f"loadbid-{args.command}").getOrCreate()
    store = BidStore(args.store.rstrip("/"))
    ensure_checkpoint_dir(spark, f"{store.root}/_checkpoints")
    readings = jobs.readings_of(spark, args.data_dir)
    registry = jobs.registry_of(spark, args.data_dir)
    prices = jobs.prices_of(spark, args.data_dir)
    if args.command == "daily-run":
        if not history_seeded(spark, store):
            seed_history(jobs.history_of(spark, args.data_dir), store)
        bids = daily_run.daily_bid_run(spark, store, readings, registry, prices, args.run_date, settings)
        if args.recompute:
            bids = daily_run.recompute_finished_day(
                spark, store, readings, registry, prices, settings.delivery_day(args.run_date), settings)
        print(f"{bids.count()} bids for {settings.delivery_day(args.run_date)} in {store.snapshot}")
    else:
        bids = daily_run.backfill_bid_snapshots(
            spark, store, readings, registry, prices, args.first_day, args.last_day, settings
        )
        print(f"{bids.count()} bids from {args.first_day} to {args.last_day} in {store.snapshot}")


if __name__ == "__main__":
    main()
