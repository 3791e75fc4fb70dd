"""Command-line interface for scheduled and manual runs.

Each job prints its result as one line of JSON. The exit code is 0 on success, ``EXIT_NOT_READY`` if the input
data is not ready and the job should be retried later, and 1 on failure.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date, timedelta
from pathlib import Path

from clickledger.jobs.backfill import backfill_b2c_daily, backfill_publisher_daily
from clickledger.jobs.incremental import DailySpend, EarningsArchive, CurrentLabelTable
from clickledger.jobs.intake import load_sales_extract, validate_sales
from clickledger.jobs.quarterly import REPORTS, QuarterReports
from clickledger.jobs.ranking import RankingRefresh, RankingStatus, store_sales_feed
from clickledger.jobs.repair import repair_publisher_daily
from clickledger.jobs.reporting import ReportPack
from clickledger.jobs.weekly import WeeklyRefresh, WeeklyStatus
from clickledger.plans.gates import reporting_periods
from clickledger.queries.catalog import QUERIES
from clickledger.rules import CORRECTED, LEGACY, Period, Rules
from clickledger.session import build_session
from clickledger.sources.database import Database
from clickledger.sources.tables import find_superseded_folders
from clickledger.sources.warehouse import CatalogWarehouse, DatabaseWarehouse, Warehouse
from clickledger.streaming.feeds import Feeds
from clickledger.streaming.jobs import LIVE_TABLES

EXIT_NOT_READY = 3
_EXIT_CODES = {
    WeeklyStatus.NOT_READY: EXIT_NOT_READY,
    RankingStatus.NOT_DUE: EXIT_NOT_READY,
    RankingStatus.CALENDAR_GAP: 1,
}

# Query parameters derived from the run date, either by a fixed offset or from the data and the calendar.
_RUN_DATE_OFFSET_DAYS = {"as_of": 0, "new_run": 0, "old_run": 7}
_CALENDAR_PARAM_GETTERS = {
    "quarter": lambda periods: periods.quarter,
    "weeks": lambda periods: periods.weeks,
    "frozen_on": lambda periods: periods.quarter.last + timedelta(7),
    "trained_through": lambda periods: periods.latest,
    "shown": lambda periods: Period(periods.quarter.first, periods.latest),
}


def weekly(args: argparse.Namespace, warehouse: Warehouse, rules: Rules) -> dict:
    """Restate the daily tables and, if the sources are fresh, publish the market extracts."""
    job = WeeklyRefresh(warehouse, args.output, rules, args.publish_in)
    return asdict(job.run(args.as_of)) | {"extracts": job.extracts.folders()}


def ranking(args: argparse.Namespace, warehouse: Warehouse, rules: Rules) -> dict:
    """If a refresh is due, rebuild last quarter's ranking where needed and publish the top publishers."""
    feed = (
        store_sales_feed(warehouse, f"{args.output}/sales_feed", rules)
        if args.from_sales
        else None
    )
    job = RankingRefresh(warehouse, args.output, rules, args.publish_in, feed)
    return asdict(job.run(args.as_of)) | {"extracts": job.extracts.folders()}


def report_pack(args: argparse.Namespace, warehouse: Warehouse, rules: Rules) -> dict:
    """Write each market's report from the output tables of the weekly and ranking jobs."""
    pack = ReportPack(warehouse, args.output, rules)
    return {"status": pack.publish(args.as_of), "reports": pack.files.folders()}


def quarter_reports(
    args: argparse.Namespace, warehouse: Warehouse, rules: Rules
) -> dict:
    """Write last quarter's market rankings and audits, and its top publishers' metrics for each full week since."""
    job = QuarterReports(warehouse, args.output, rules)
    if (periods := job.run(args.as_of, args.markets)) is None:
        return {"status": WeeklyStatus.NOT_READY}
    return periods._asdict() | {
        name: job.report(args.as_of, name).folders() for name in REPORTS
    }


def repair(args: argparse.Namespace, warehouse: Warehouse, rules: Rules) -> dict:
    """Reconcile the daily publisher table against the fact tables and rebuild mismatched dates."""
    table = WeeklyRefresh(
        warehouse, args.output, rules, args.publish_in
    ).publisher_daily
    return {
        "rebuilt_dates": repair_publisher_daily(
            warehouse.as_of(args.as_of), table, rules
        )
    }


def backfill(args: argparse.Namespace, warehouse: Warehouse, rules: Rules) -> dict:
    """Start or resume a full backfill of the two daily tables."""
    job = WeeklyRefresh(warehouse, args.output, rules, args.publish_in)
    backfill_b2c_daily(warehouse, job.b2c_daily, rules)
    backfill_publisher_daily(warehouse, job.publisher_daily, rules)
    return {"loaded_through": job.publisher_daily.version().progress}


def absorb(args: argparse.Namespace, warehouse: Warehouse, rules: Rules) -> dict:
    """Incrementally load the earnings archive, daily spend and current label tables up to the run date."""
    spark = warehouse.spark
    EarningsArchive(spark, f"{args.output}/earnings_archive").append_new_loads(
        warehouse.earnings, args.as_of
    )
    DailySpend(spark, f"{args.output}/daily_spend").merge_new_loads(
        warehouse.earnings, args.as_of
    )
    labels = warehouse.labels
    CurrentLabelTable(spark, f"{args.output}/label_register", rules).apply(
        labels.filter(labels.load_dt <= args.as_of)
    )
    return {"cutoff": args.as_of}


def intake(args: argparse.Namespace, warehouse: Warehouse, rules: Rules) -> dict:
    """Validate sales from the warehouse or a text extract and split them into clean and quarantine tables."""
    if args.extract:
        output = load_sales_extract(
            warehouse.spark, args.extract, f"{args.output}/loaded_sales"
        )
    else:
        output = validate_sales(warehouse, f"{args.output}/validated_sales", rules)
    return {
        "clean_rows": output.clean().count(),
        "quarantined_rows": output.quarantine().count(),
    }


def stream(args: argparse.Namespace, warehouse: Warehouse, rules: Rules) -> dict:
    """Stream files from a landing zone into a live table."""
    feeds = Feeds(warehouse.spark, args.landing, args.batch_bytes)
    job = LIVE_TABLES[args.table](
        feeds, warehouse, f"{args.output}/live_{args.table}", rules
    )
    job.start(args.every).awaitTermination()
    return {"last_batch": job.table.version().progress}


def query(args: argparse.Namespace, warehouse: Warehouse, rules: Rules) -> dict:
    """Run one query and write its result to a new Parquet folder."""
    parameters = inspect.signature(QUERIES[args.name]).parameters
    as_of = args.as_of or date.today()
    date_kwargs = {
        name: as_of - timedelta(days)
        for name, days in _RUN_DATE_OFFSET_DAYS.items()
        if name in parameters
    }
    if calendar_params := parameters.keys() & _CALENDAR_PARAM_GETTERS.keys():
        snapshot = warehouse.as_of(as_of)
        if (
            periods := reporting_periods(
                snapshot.performance, snapshot.calendar, as_of, rules
            )
        ) is None:
            return {"status": WeeklyStatus.NOT_READY}
        date_kwargs |= {
            name: _CALENDAR_PARAM_GETTERS[name](periods) for name in calendar_params
        }
    QUERIES[args.name](
        warehouse.spark, warehouse.location, **date_kwargs
    ).write.parquet(args.output)
    return {"result": args.output}


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    if not args.jdbc_url:
        return (CatalogWarehouse if args.catalog else Warehouse)(
            build_session(), args.input
        )
    options = (
        json.loads(args.jdbc_options.read_text(encoding="utf-8"))
        if args.jdbc_options
        else {}
    )
    return DatabaseWarehouse(
        build_session(),
        args.input,
        database=Database(args.jdbc_url, options),
        slices=args.slices,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickledger", description="Affiliate publisher reporting on Apache Spark."
    )
    parser.set_defaults(catalog=False, jdbc_url=None, corrected=False, markets=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Show the available queries.")
    superseded = subparsers.add_parser(
        "superseded", help="Show the folders that no stored table needs any more."
    )
    superseded.add_argument(
        "--output", required=True, help="the folder that holds the stored tables"
    )

    commands = {}
    for job in (
        weekly,
        ranking,
        report_pack,
        quarter_reports,
        repair,
        backfill,
        absorb,
        intake,
        stream,
        query,
    ):
        command = commands[job] = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--input",
            required=True,
            help="the folder that holds the warehouse's tables",
        )
        command.add_argument(
            "--output", required=True, help="the folder for what is stored"
        )
        if job is not query:
            source = command.add_mutually_exclusive_group()
            source.add_argument(
                "--catalog",
                action="store_true",
                help="take --input as a catalog database",
            )
            source.add_argument(
                "--jdbc-url", help="take --input as a schema of this SQL database"
            )
            command.add_argument(
                "--jdbc-options",
                type=Path,
                help="a JSON file with the user, password and so on",
            )
            command.add_argument(
                "--slices", type=int, default=8, help="database connections per table"
            )
    for job in (weekly, ranking, report_pack, quarter_reports, repair, absorb):
        commands[job].add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    for job in (weekly, ranking, repair, backfill, report_pack):
        commands[job].add_argument(
            "--corrected", action="store_true", help="count without the legacy faults"
        )
    for job in (weekly, ranking, repair, backfill):
        commands[job].add_argument(
            "--publish-in",
            help="a catalog database in which to keep views of the tables",
        )
    for job in (weekly, ranking, quarter_reports):
        commands[job].add_argument(
            "--markets",
            nargs="+",
            metavar="MARKET",
            help="who gets the extracts or reports",
        )
    commands[ranking].add_argument(
        "--from-sales",
        action="store_true",
        help="rank raw sales, not the performance feed",
    )
    commands[intake].add_argument("--extract", help="a folder of delimited sales")
    commands[stream].add_argument("table", choices=LIVE_TABLES)
    commands[stream].add_argument(
        "--landing", required=True, help="the folder with one subfolder per feed"
    )
    commands[stream].add_argument(
        "--every", help="keep polling, as in '5 minutes'; default: stop when caught up"
    )
    commands[stream].add_argument(
        "--batch-bytes", type=int, help="the most to take from a feed in one batch"
    )
    commands[query].add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those that 'list' shows"
    )
    commands[query].add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="default: today, if the query has a date",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "query" and args.as_of:
        if (
            inspect.signature(QUERIES[args.name])
            .parameters.keys()
            .isdisjoint(_RUN_DATE_OFFSET_DAYS | _CALENDAR_PARAM_GETTERS)
        ):
            parser.error(f"{args.name} takes no --as-of")
    if args.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name}: {query_fn.__doc__}")
        return 0
    if args.command == "superseded":
        print(
            json.dumps(
                {"superseded": find_superseded_folders(build_session(), args.output)}
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    rules = CORRECTED if args.corrected else LEGACY
    if args.markets:
        rules = replace(
            rules,
            weekly_markets=tuple(args.markets),
            ranking_markets=tuple(args.markets),
        )
    result = args.job(args, _build_warehouse(args), rules)
    print(json.dumps(result, default=str))
    return _EXIT_CODES.get(result.get("status"), 0)
