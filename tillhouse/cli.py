"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit status is 0 on success, and 1 if the quality gate rejects a load or a quality rule fails.
"""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.plans.calendar import FIRST_DAY, LAST_DAY, populate_calendar
from tillhouse.plans.features import export_rfm, refresh_rfm
from tillhouse.plans.housekeeping import (
    erase_inactive_customers,
    purge_staging,
    roll_back_load_days,
)
from tillhouse.plans.ingest import STAGING_LAYOUT, ingest, run_intake
from tillhouse.plans.selection import MODES
from tillhouse.plans.warehouse import Warehouse, load_star, restate_invoices
from tillhouse.quality.gate import LoadRefused
from tillhouse.quality.quarantine import (
    MALFORMED_RECORDS_LAYOUT,
    find_malformed_records,
)
from tillhouse.quality.rules import Rule, SuiteValidationError, validate
from tillhouse.quality.suites import standard_suite, suite_from_json
from tillhouse.queries.index import all_queries
from tillhouse.schemas import STAGED_LINE
from tillhouse.session import build_session, local_session
from tillhouse.sources.catalog import CatalogTable
from tillhouse.sources.csv import ISO_TIMES, CsvFormat, read_lines
from tillhouse.sources.jdbc import DATABASE_SETTING, JdbcTable
from tillhouse.sources.parquet import ParquetTable
from tillhouse.sources.table import Table
from tillhouse.streaming.arrivals import (
    REJECTED_FILES_LAYOUT,
    LandingFolder,
    ingest_arrivals,
)
from tillhouse.streaming.runner import run_available_now
from tillhouse.streaming.warehouse import stream_to_warehouse

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], int | None]

_OPTIONS = {
    "folder": {"help": "folder of raw CSV files, at any depth"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of Parquet extracts"},
    "--staging": {
        "required": True,
        "help": "the staging table: a folder, or a name in --store",
    },
    "--store": {
        "choices": ["parquet", "catalog", "jdbc"],
        "default": "parquet",
        "help": "where staging is kept",
    },
    "--jdbc-url": {
        "help": f"address of the staging database (default: {DATABASE_SETTING})"
    },
    "--jdbc-user": {"help": "login of the staging database"},
    "--jdbc-password-file": {
        "type": Path,
        "help": "file that holds the login's password",
    },
    "--jdbc-class": {
        "help": "the JDBC implementation, if the address does not imply it"
    },
    "--jdbc-column": {
        "action": "append",
        "default": [],
        "metavar": "OURS=THEIRS",
        "help": "a column's name in the database, such as invoice_no=InvoiceNo; may be repeated",
    },
    "--database": {
        "help": "catalog database that lists the star schema; give it to every job"
    },
    "--defaults": {
        "action": "store_true",
        "help": "store empty text, 0 and the epoch for nulls",
    },
    "days": {"nargs": "+", "type": date.fromisoformat, "help": "load days in ISO form"},
    "--archive": {"required": True, "help": "folder of the table that takes old loads"},
    "--before": {"required": True, "help": "cut-off time in ISO form"},
    "--warehouse": {"required": True, "help": "folder of the star schema"},
    "--output": {"required": True, "help": "folder of the table to write"},
    "--save": {
        "help": "new folder for the result as Parquet; without it, some rows are shown"
    },
    "--refusals": {"required": True, "help": "folder of the table of refused files"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder from which the stream resumes",
    },
    "--once": {"action": "store_true", "help": "stop after catching up"},
    "--at": {"help": "load time in ISO form (default: now)"},
    "--no-gate": {
        "action": "store_true",
        "help": "also stage negative quantities and prices",
    },
    "--time-format": {
        "action": "append",
        "default": [],
        "help": "a time format to accept beside ISO, such as 'M/d/yyyy H:mm'; may be repeated",
    },
    "--decimal-customers": {
        "action": "store_true",
        "help": "accept customers written as 17850.0",
    },
    "--suite": {
        "type": Path,
        "help": "JSON file of rules (default: the standard suite)",
    },
    "--mode": {
        "choices": MODES,
        "default": "incremental",
        "help": "by load or by business time",
    },
    "--start": {
        "help": "first time to load, in ISO form; leave out both bounds to load all"
    },
    "--end": {
        "help": "last time to load: excluded if incremental, included in a backfill"
    },
    "--first": {
        "type": date.fromisoformat,
        "default": FIRST_DAY,
        "help": "default: %(default)s",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": LAST_DAY,
        "help": "default: %(default)s",
    },
    "--max-pieces": {
        "type": int,
        "default": 16,
        "help": "writes per month to tolerate",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "day to measure recency on (default: today)",
    },
}
_STAGING_OPTIONS = (
    "--staging",
    "--store",
    *(name for name in _OPTIONS if name.startswith("--jdbc")),
)
_WAREHOUSE_OPTIONS = ("--warehouse", "--database")
_CSV_OPTIONS = ("folder", "--time-format", "--decimal-customers")
_STREAM_OPTIONS = ("--checkpoint", "--once")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = handler, options
        return handler

    return register


def _open_staging_table(spark: SparkSession, args: Args) -> Table:
    if args.store == "jdbc":
        return _open_jdbc_table(spark, args)
    if args.store == "catalog":
        return CatalogTable(spark, args.staging, STAGING_LAYOUT)
    return ParquetTable(spark, args.staging, STAGING_LAYOUT)


def _open_jdbc_table(spark: SparkSession, args: Args) -> JdbcTable:
    password = args.jdbc_password_file and args.jdbc_password_file.read_text().rstrip(
        "\r\n"
    )
    connection_options = {
        "user": args.jdbc_user,
        "password": password,
        "driver": args.jdbc_class,
    }
    return JdbcTable(
        spark,
        args.jdbc_url or spark.conf.get(DATABASE_SETTING),
        args.staging,
        STAGED_LINE,
        scan_by="invoice_date",
        columns=dict(pair.split("=", 1) for pair in args.jdbc_column),
        **{name: value for name, value in connection_options.items() if value},
    )


def _show_all(report: DataFrame) -> None:
    report.show(report.count())


def _require_table_exists(table: Table, name: str) -> Table:
    """Raise if the table does not exist, so a mistyped path is not read as an empty table."""
    if not table.exists():
        raise FileNotFoundError(f"nothing has been loaded into {name}")
    return table


def _open_warehouse(spark: SparkSession, args: Args) -> Warehouse:
    return Warehouse.at(spark, args.warehouse, args.database)


def _open_loaded_warehouse(spark: SparkSession, args: Args) -> Warehouse:
    warehouse = _open_warehouse(spark, args)
    _require_table_exists(warehouse.fact, args.warehouse)
    return warehouse


def _build_csv_format(args: Args) -> CsvFormat:
    return CsvFormat((*ISO_TIMES, *args.time_format), args.decimal_customers)


def _load_rules(args: Args) -> list[Rule]:
    return suite_from_json(args.suite.read_text()) if args.suite else standard_suite()


def _run_stream(writer: DataStreamWriter, args: Args) -> None:
    if args.once:
        run_available_now(writer)
    else:
        writer.trigger(processingTime="1 minute").start().awaitTermination()


@_command("ingest", *_CSV_OPTIONS, *_STAGING_OPTIONS, "--at", "--no-gate")
def _ingest(spark: SparkSession, args: Args) -> None:
    """Ingest new invoices from a folder of CSV files into staging."""
    staging = _open_staging_table(spark, args)
    result = ingest(
        args.folder, staging, args.at, not args.no_gate, _build_csv_format(args)
    )
    print(f"staged {result.appended} lines; {result.violations}")


@_command("validate", *_STAGING_OPTIONS, "--suite")
def _validate(spark: SparkSession, args: Args) -> None:
    """Validate the entire staging table against a suite of data quality rules."""
    _show_all(validate(_open_staging_table(spark, args).read(), _load_rules(args)))


@_command("intake", *_CSV_OPTIONS, *_STAGING_OPTIONS, "--at", "--suite")
def _intake(spark: SparkSession, args: Args) -> int:
    """Ingest any available files, then validate the entire staging table."""
    staging = _open_staging_table(spark, args)
    result = run_intake(
        args.folder, staging, _load_rules(args), args.at, _build_csv_format(args)
    )
    print(f"staged {result.load.appended} lines; {result.load.violations}")
    _show_all(result.report)
    return 0 if result.passed else 1


@_command("quarantine", *_CSV_OPTIONS, "--output")
def _quarantine(spark: SparkSession, args: Args) -> None:
    """Quarantine malformed CSV records that ingestion would drop or parse as nulls."""
    malformed = find_malformed_records(
        read_lines(spark, args.folder), _build_csv_format(args)
    )
    print(
        f"set aside {ParquetTable(spark, args.output, MALFORMED_RECORDS_LAYOUT).replace(malformed)} lines"
    )


@_command(
    "load",
    *_STAGING_OPTIONS,
    *_WAREHOUSE_OPTIONS,
    "--mode",
    "--start",
    "--end",
    "--defaults",
)
def _load(spark: SparkSession, args: Args) -> None:
    """Run an incremental, backfill or full load of the star schema from staging."""
    staging = _require_table_exists(_open_staging_table(spark, args), args.staging)
    warehouse = _open_warehouse(spark, args)
    rows_added = load_star(
        staging, warehouse, args.mode, args.start, args.end, args.defaults
    )
    print(f"added {rows_added} fact rows")


@_command("calendar", *_WAREHOUSE_OPTIONS, "--first", "--last")
def _calendar(spark: SparkSession, args: Args) -> None:
    """Add missing dates to the calendar dimension."""
    calendar = _open_warehouse(spark, args).calendar
    print(f"added {populate_calendar(calendar, args.first, args.last)} days")


@_command("restate", *_STAGING_OPTIONS, *_WAREHOUSE_OPTIONS, "--defaults")
def _restate(spark: SparkSession, args: Args) -> None:
    """Rebuild the fact rows for every invoice still in staging."""
    lines = _require_table_exists(_open_staging_table(spark, args), args.staging).read()
    invoices = restate_invoices(
        lines, _open_loaded_warehouse(spark, args), args.defaults
    )
    print(
        f"{invoices.filter('lines_before <> lines_after').count()} invoices changed in length"
    )


@_command("compact", *_WAREHOUSE_OPTIONS, "--max-pieces")
def _compact(spark: SparkSession, args: Args) -> None:
    """Compact monthly fact table partitions fragmented by repeated loads."""
    print(
        f"rewrote {len(_open_loaded_warehouse(spark, args).compact(args.max_pieces))} months"
    )


@_command("superseded", *_WAREHOUSE_OPTIONS)
def _list_superseded(spark: SparkSession, args: Args) -> None:
    """Print the folders that the warehouse no longer uses, for a retention job to expire."""
    for table in vars(_open_loaded_warehouse(spark, args)).values():
        for path in table.superseded_paths():
            print(path)


@_command("withdraw", "days", *_STAGING_OPTIONS, *_WAREHOUSE_OPTIONS, "--defaults")
def _withdraw(spark: SparkSession, args: Args) -> None:
    """Roll back the data loaded on the given days from the star schema."""
    staging = _require_table_exists(_open_staging_table(spark, args), args.staging)
    roll_back_load_days(
        staging, _open_loaded_warehouse(spark, args), args.days, args.defaults
    )


@_command(
    "purge", "--staging", *_WAREHOUSE_OPTIONS, "--archive", "--before", "--defaults"
)
def _purge(spark: SparkSession, args: Args) -> None:
    """Archive old loads from a staging folder once all their sales are in the fact table."""
    staging = _require_table_exists(
        ParquetTable(spark, args.staging, STAGING_LAYOUT), args.staging
    )
    sales = _open_loaded_warehouse(spark, args).fact.read()
    archive = ParquetTable(spark, args.archive, STAGING_LAYOUT)
    loads = purge_staging(staging, sales, archive, args.before, args.defaults)
    for outcome, count in sorted(loads.groupBy("outcome").count().collect()):
        print(f"{outcome} {count} loads")


@_command("erase", "--staging", *_WAREHOUSE_OPTIONS, "--output", "--before", "--as-of")
def _erase(spark: SparkSession, args: Args) -> None:
    """Erase customers last active before the cutoff and re-export the RFM features."""
    staging = _require_table_exists(
        ParquetTable(spark, args.staging, STAGING_LAYOUT), args.staging
    )
    warehouse = _open_loaded_warehouse(spark, args)
    tables = staging, warehouse.fact, warehouse.customers
    erased_count = erase_inactive_customers(
        *tables, args.output, args.before, args.as_of
    )
    print(
        f"erased {erased_count} customers; earlier files are in the _*.superseded folders"
    )


@_command("export-rfm", *_WAREHOUSE_OPTIONS, "--output", "--as-of")
def _export_rfm(spark: SparkSession, args: Args) -> None:
    """Export customer RFM features and print the Parquet output path."""
    export = export_rfm(
        _open_loaded_warehouse(spark, args).fact.read(), args.output, args.as_of
    )
    print(export.folder.path)


@_command("refresh-rfm", *_WAREHOUSE_OPTIONS, "--output", "--as-of")
def _refresh_rfm(spark: SparkSession, args: Args) -> None:
    """Update customer RFM features from new sales and print the Parquet output path."""
    print(
        refresh_rfm(
            _open_loaded_warehouse(spark, args).fact, args.output, args.as_of
        ).folder.path
    )


@_command("watch", *_CSV_OPTIONS, *_STAGING_OPTIONS, "--refusals", *_STREAM_OPTIONS)
def _watch(spark: SparkSession, args: Args) -> None:
    """Stream incoming CSV files into staging, applying the quality gate per file."""
    landing = LandingFolder(spark, args.folder, _build_csv_format(args))
    rejected_files = ParquetTable(spark, args.refusals, REJECTED_FILES_LAYOUT)
    _run_stream(
        ingest_arrivals(
            landing, _open_staging_table(spark, args), rejected_files, args.checkpoint
        ),
        args,
    )


@_command("follow", "--staging", *_WAREHOUSE_OPTIONS, *_STREAM_OPTIONS, "--defaults")
def _follow(spark: SparkSession, args: Args) -> None:
    """Load the star schema continuously from a staging folder."""
    lines = ParquetTable(spark, args.staging, STAGING_LAYOUT).stream()
    warehouse = _open_warehouse(spark, args)
    _run_stream(
        stream_to_warehouse(lines, warehouse, args.checkpoint, args.defaults), args
    )


@_command("query", "name", "data_dir", "--save")
def _query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query over a folder of extracts."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _commands.items():
        subcommand = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subcommand.set_defaults(run=handler)
        for option in options:
            subcommand.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, reusing ``spark`` if provided, and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = spark or (local_session(args.local) if args.local else build_session())
    try:
        return args.run(spark, args) or 0
    except (LoadRefused, SuiteValidationError) as error:
        if isinstance(error, SuiteValidationError):
            _show_all(error.report)
        print(error, file=sys.stderr)
        return 1
