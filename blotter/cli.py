"""Load crime report extracts into eight relational tables, then validate and analyse them."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs import all_jobs, summary, writes_tables
from blotter.operators.constraints import ConstraintViolation
from blotter.plans.database import load_into_database, sync_database
from blotter.plans.deliveries import apply_deliveries, read_delivery_log
from blotter.plans.denormalize import export_csv
from blotter.plans.housekeeping import deduplicate_locations, purge
from blotter.plans.load import build_load_audit, load_csv_folder, load_download
from blotter.plans.maintenance import apply_key_requests
from blotter.plans.retraction import RetractionConflictError, retract
from blotter.plans.warehouse import LINK_BY_PAIR, LINK_UNLINKED_REPORTS, Warehouse
from blotter.schema import FEED, KEY_REQUESTS, TABLES
from blotter.session import build_session
from blotter.sources.csv_files import read_by_header
from blotter.sources.csv_layout import HeaderError
from blotter.sources.csv_lines import BAD_LINES, read_download
from blotter.sources.folders import create_unique_folder
from blotter.sources.jdbc import Database
from blotter.sources.parquet import write_table, write_tables
from blotter.sources.scratch import materialize
from blotter.sources.store import list_versions
from blotter.streaming.load import start_load

_LINK_RULES = {"unlinked-reports": LINK_UNLINKED_REPORTS, "all-missing": LINK_BY_PAIR}
_ADD_LINKS_HELP = "link only the reports that have no crime yet (the default), or add every missing link"
_ROWS_SHOWN = 50


def _open_database(spark: SparkSession) -> Database:
    database = Database.configured(spark)
    if database is None:
        raise SystemExit("set BLOTTER_JDBC_URL or spark.blotter.jdbc.url")
    return database


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    if not list_versions(spark, args.warehouse):
        raise SystemExit(
            f"{args.warehouse} is not a warehouse; `blotter load` creates one"
        )
    return Warehouse(spark, args.warehouse)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV files into a Parquet warehouse, creating it if needed."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = _LINK_RULES[args.add_links]
    if not args.strict:
        return load_csv_folder(
            warehouse, args.csv_folder, rules, args.skip_unusable_files
        )
    records = materialize(read_by_header(spark, args.csv_folder, multi_line=True))
    return build_load_audit(
        warehouse,
        load_download(warehouse, records, f"load {args.csv_folder}", rules=rules),
    )


def _load_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV files into the database at BLOTTER_JDBC_URL."""
    database = _open_database(spark)
    records, malformed_lines = read_download(spark, args.csv_folder)
    quarantine_dir = create_unique_folder(spark, args.quarantine, "load")
    write_table(malformed_lines, quarantine_dir, BAD_LINES)
    return load_into_database(
        database, records, quarantine_dir, rules=_LINK_RULES[args.add_links]
    )


def _sync_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync a warehouse to the database at BLOTTER_JDBC_URL, writing only the differences."""
    sync_database(_open_database(spark), _open_existing_warehouse(spark, args).tables())


def _deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply pending deliveries from a Parquet change feed to a warehouse, oldest first."""
    warehouse = Warehouse(spark, args.warehouse)
    apply_deliveries(warehouse, spark.read.schema(FEED.ddl).parquet(args.feed))
    return read_delivery_log(warehouse).sort("load_no", ascending=False)


def _retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Revert one delivery, preserving later deliveries."""
    retract(_open_existing_warehouse(spark, args), args.load_no)


def _apply_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply delete, merge and rekey requests from a Parquet table, cascading to dependent rows."""
    apply_key_requests(
        _open_existing_warehouse(spark, args),
        spark.read.schema(KEY_REQUESTS.ddl).parquet(args.requests),
    )


def _fold_locations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Deduplicate locations, keeping one id per name."""
    return deduplicate_locations(_open_existing_warehouse(spark, args))


def _purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Archive reports that are no longer present in a full extract."""
    return purge(
        _open_existing_warehouse(spark, args), read_download(spark, args.csv_folder)[0]
    )


def _leftovers(spark: SparkSession, args: argparse.Namespace) -> None:
    """List orphaned folders from interrupted runs. They are safe to delete when the warehouse has no active writers."""
    for path in _open_existing_warehouse(spark, args).leftovers():
        print(path)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream Parquet change files from an inbox folder into a warehouse."""
    changes = spark.readStream.schema(FEED.ddl).parquet(args.inbox)
    start_load(changes, Warehouse(spark, args.warehouse), args.every).awaitTermination()


def _truncate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate a warehouse's eight tables."""
    _open_existing_warehouse(spark, args).truncate()


def _truncate_database(spark: SparkSession, _: argparse.Namespace) -> None:
    """Truncate the eight tables in the database at BLOTTER_JDBC_URL."""
    _open_database(spark).truncate(TABLES)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each table that loads append to into a single folder."""
    _open_existing_warehouse(spark, args).compact()


def _log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a warehouse's versions, newest first."""
    versions = (
        _open_existing_warehouse(spark, args).log().sort("number", ascending=False)
    )
    return versions.select(
        "number", "label", *(f"rows_after.{table.name}" for table in TABLES)
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a snapshot of a warehouse's tables to a data folder for jobs and other tools to read."""
    warehouse = _open_existing_warehouse(spark, args)
    version = (
        warehouse.latest if args.version is None else warehouse.version(args.version)
    )
    write_tables(spark, warehouse.tables(version), args.data_dir)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a warehouse as denormalized CSV files in the publisher's layout."""
    export_csv(_open_existing_warehouse(spark, args).tables(), args.csv_folder)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one job on a data folder."""
    job = all_jobs()[args.job]
    if args.target and not writes_tables(job):
        raise SystemExit(f"{args.job} writes no tables, so it takes no --target")
    result = (
        job(spark, args.data_dir, args.target)
        if args.target
        else job(spark, args.data_dir)
    )
    if args.output:
        result.write.parquet(args.output)
        return None
    return result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    load_parser = add_command("load", _load, "csv_folder", "warehouse")
    read_mode = load_parser.add_mutually_exclusive_group()
    read_mode.add_argument(
        "--skip-unusable-files",
        action="store_true",
        help="record a file with a bad header and go on",
    )
    read_mode.add_argument(
        "--strict",
        action="store_true",
        help="allow line breaks inside quotes; fail on a bad record",
    )
    for command_parser in (
        load_parser,
        add_command("load-database", _load_database, "csv_folder", "quarantine"),
    ):
        command_parser.add_argument(
            "--add-links",
            choices=_LINK_RULES,
            default="unlinked-reports",
            help=_ADD_LINKS_HELP,
        )
    add_command("sync-database", _sync_database, "warehouse")
    add_command("deliver", _deliver, "feed", "warehouse")
    add_command("retract", _retract, "warehouse").add_argument("load_no", type=int)
    add_command("apply-requests", _apply_requests, "requests", "warehouse")
    add_command("fold-locations", _fold_locations, "warehouse")
    add_command("purge", _purge, "csv_folder", "warehouse")
    add_command("leftovers", _leftovers, "warehouse")
    follow_parser = add_command("follow", _follow, "inbox", "warehouse")
    follow_parser.add_argument(
        "--every",
        help='an interval such as "5 minutes"; without one, catch up and stop',
    )
    add_command("truncate", _truncate, "warehouse")
    add_command("truncate-database", _truncate_database)
    add_command("compact", _compact, "warehouse")
    add_command("log", _log, "warehouse")
    snapshot_parser = add_command("snapshot", _snapshot, "warehouse", "data_dir")
    snapshot_parser.add_argument(
        "--version", type=int, help="a number from the log; by default the latest"
    )
    add_command("export", _export, "warehouse", "csv_folder")
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job",
        choices=all_jobs(),
        metavar="job",
        help="one of those that `blotter jobs` lists",
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--target", help="a new folder in which to keep the tables that the job writes"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet, instead of showing its start",
    )
    subparsers.add_parser("jobs", help="List the jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        print(
            "\n".join(f"{name:30} {summary(job)}" for name, job in all_jobs().items())
        )
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    try:
        result = args.action(SparkSession.getActiveSession() or build_session(), args)
    except (ConstraintViolation, HeaderError, RetractionConflictError) as error:
        raise SystemExit(f"refused: {error}") from error
    if result is not None:
        result.show(_ROWS_SHOWN, truncate=False)
