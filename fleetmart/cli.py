"""The command line: `python -m fleetmart --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from fleetmart.catalog import discover_queries, discover_tables
from fleetmart.plans.change_feed import apply_changes, export_changes
from fleetmart.plans.nightly import (
    STEPS,
    enable_file_ledgers,
    run_warehouse,
    summarize_tables,
)
from fleetmart.plans.publishing import publish_tables
from fleetmart.plans.repair import repair_warehouse
from fleetmart.session import build_session
from fleetmart.sources.database import Database, DatabaseTables
from fleetmart.sources.drops import (
    PaymentArchive,
    PaymentFolder,
    WaybillArchive,
    WaybillFolder,
)
from fleetmart.sources.inputs import Sources
from fleetmart.sources.tables import MOVEMENT, ORDERS, ParquetTables
from fleetmart.storage.warehouse import Warehouse
from fleetmart.streaming import cars, feeds, ingestion, orders

CORE_TABLES = {step.table.name: step.table for step in STEPS}

# Each streaming job, and the inputs that it takes before the warehouse.
STREAM_JOBS = {
    "payments": (ingestion.ingest_payments, ["bank_files"]),
    "payment-totals": (ingestion.total_payments, ["bank_files"]),
    "waybills": (ingestion.ingest_waybills, ["waybill_files"]),
    "clients": (orders.track_clients, ["orders"]),
    "rides": (orders.assemble_rides, ["events", "sources"]),
    "speed-alerts": (orders.alert_speeding, ["events", "sources"]),
    "pickup-waits": (orders.match_pickups, ["orders", "events"]),
    "distinct-events": (cars.drop_resent_events, ["events"]),
    "car-status": (cars.track_car_status, ["events"]),
    "car-sessions": (cars.track_car_sessions, ["events"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetmart").setLevel(logging.INFO)
    args.command(
        SparkSession.getActiveSession() or build_session(dict(args.conf)), args
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the warehouse up to date, or resume a run that stopped."""
    sources = _build_sources(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    if args.file_ledger:
        enable_file_ledgers(warehouse)
    run_warehouse(
        sources, warehouse, args.as_of, [CORE_TABLES[name] for name in args.only]
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in what nightly runs lost, remove what they doubled, and correct the reports."""
    repair_warehouse(
        _build_sources(spark, args), Warehouse(spark, args.warehouse), args.as_of
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the rows that changed since the last export to a change feed."""
    export_changes(Warehouse(spark, args.warehouse), Warehouse(spark, args.feed))


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a copy of a warehouse up to date from its change feed."""
    apply_changes(Warehouse(spark, args.feed), Warehouse(spark, args.warehouse))


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each core table's size and latest date, and the folders that no table uses any more."""
    warehouse = Warehouse(spark, args.warehouse)
    summarize_tables(warehouse).orderBy("step_no").show(truncate=False)
    for spec in discover_tables().values():
        for folder in warehouse.table(spec).unused_folders():
            print(f"unused: {folder}")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table's small files as large ones. Its writer must be stopped meanwhile."""
    Warehouse(spark, args.warehouse).table(discover_tables()[args.table]).compact()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the core tables into a reporting database."""
    specs = [CORE_TABLES[name] for name in args.only or CORE_TABLES]
    publish_tables(
        Warehouse(spark, args.warehouse),
        _build_database(spark, args.url, args, "FLEETMART_TARGET"),
        specs,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, audit, correction or model."""
    query = discover_queries()[args.name]
    options = {
        "warehouse_dir": args.warehouse,
        "as_of": args.as_of,
        "earlier_run": args.earlier_run,
    }
    options |= {
        "first_day": args.first_day,
        "training_end": args.training_end,
        "model_dir": args.model_dir,
    }
    options |= {"cut_off": args.cut_off, "by_place": args.by_place or None}
    given = {name: value for name, value in options.items() if value is not None}
    if unknown := given.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} doesn't take {', '.join(sorted(unknown))}")
    result = query(spark, _build_sources(spark, args), **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table up to date from files as they land."""
    inputs = {
        "bank_files": lambda: feeds.read_payment_stream(
            spark, _require_option(args, "payments")
        ),
        "waybill_files": lambda: feeds.read_waybill_stream(
            spark, _require_option(args, "waybills")
        ),
        "orders": lambda: feeds.read_table_stream(
            spark, _require_option(args, "data"), ORDERS
        ),
        "events": lambda: feeds.read_table_stream(
            spark, _require_option(args, "data"), MOVEMENT
        ),
        "sources": lambda: Sources.from_archive(spark, _require_option(args, "data")),
    }
    job, needs = STREAM_JOBS[args.job]
    writer = job(*(inputs[name]() for name in needs), Warehouse(spark, args.warehouse))
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        feeds.run_available_now(writer)


def _build_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    if args.source_url:
        tables = DatabaseTables(
            _build_database(spark, args.source_url, args, "FLEETMART_SOURCE")
        )
    else:
        tables = ParquetTables(spark, _require_option(args, "data"))
    waybills = (
        WaybillFolder(spark, args.waybills)
        if args.waybills
        else WaybillArchive(spark, _require_option(args, "data"))
    )
    payments = (
        PaymentFolder(spark, args.payments)
        if args.payments
        else PaymentArchive(spark, _require_option(args, "data"))
    )
    return Sources(tables, waybills, payments, args.landed_by)


def _require_option(args: argparse.Namespace, option: str) -> str:
    value = getattr(args, option)
    if value is None:
        raise SystemExit(f"this command needs --{option}")
    return value


def _build_database(
    spark: SparkSession, url: str, args: argparse.Namespace, prefix: str
) -> Database:
    variables = {"user": f"{prefix}_USER", "password": f"{prefix}_PASSWORD"}
    login = {
        name: os.environ[variable]
        for name, variable in variables.items()
        if variable in os.environ
    }
    return Database(spark, url, args.schema, login, args.connections)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetmart", description="A taxi fleet's data warehouse on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda text: text.split("=", 1),
        help="a Spark setting, KEY=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--warehouse", required=command is not _query, help="the warehouse's folder"
        )
        return sub

    load, repair, query, stream = map(add, (_load, _repair, _query, _stream))
    publish, export, follow, compact, _ = map(
        add, (_publish, _export, _follow, _compact, _status)
    )
    for sub in (load, repair, query):
        sub.add_argument(
            "--as-of",
            required=sub is not query,
            type=date.fromisoformat,
            help="today, as YYYY-MM-DD",
        )
        sub.add_argument(
            "--source-url",
            help="read the four tables from this JDBC URL instead of --data",
        )
        sub.add_argument(
            "--landed-by",
            type=datetime.fromisoformat,
            help="ignore what landed after this time",
        )
    for sub in (export, follow):
        sub.add_argument("--feed", required=True, help="the change feed's folder")
    for sub in (load, repair, query, stream):
        sub.add_argument("--data", help="the folder of Parquet sources")
        sub.add_argument("--waybills", help="the folder in which XML waybills land")
        sub.add_argument("--payments", help="the folder in which bank files land")
    for sub in (load, publish):
        sub.add_argument(
            "--only",
            nargs="+",
            default=[],
            choices=CORE_TABLES,
            metavar="TABLE",
            help="%(choices)s",
        )
    for sub in (load, repair, query, publish):
        sub.add_argument("--schema", help="the database schema")
        sub.add_argument(
            "--connections", type=int, default=8, help="database connections per table"
        )

    load.add_argument(
        "--file-ledger",
        action="store_true",
        help="from now on, record which files are loaded",
    )
    publish.add_argument(
        "--url", required=True, help="the reporting database's JDBC URL"
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--output", help="write Parquet to this new folder instead of showing some rows"
    )
    query.add_argument(
        "--earlier-run", type=datetime.fromisoformat, help="when the earlier load ran"
    )
    query.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="the first day of the reporting period",
    )
    query.add_argument(
        "--training-end",
        type=date.fromisoformat,
        help="models learn from orders before this day",
    )
    query.add_argument(
        "--model-dir", help="the new folder in which to store the fitted model"
    )
    query.add_argument(
        "--cut-off",
        type=datetime.fromisoformat,
        help="erase clients without an order since then",
    )
    query.add_argument(
        "--by-place",
        action="store_true",
        help="unite the spellings of an address first",
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    compact.add_argument(
        "table", choices=discover_tables(), metavar="TABLE", help="%(choices)s"
    )
    return parser
