"""Run a report, a batch job or a streaming job from the command line."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablelens.jobs import (
    dependencies,
    execution,
    orders,
    recording,
    sales,
    script_catalog,
)
from tablelens.operators.files import get_latest_listing
from tablelens.operators.outliers import INFLATION_FACTOR
from tablelens.operators.relational import Exclusions
from tablelens.plans.staging import write_table
from tablelens.queries.defaults import COUNTRY, PERIOD_ORIGIN, SHIPPER
from tablelens.queries.index import REPORTS
from tablelens.session import build_session
from tablelens.sources.catalog import ScriptTables, scan_table
from tablelens.sources.csv_files import csv_stream
from tablelens.sources.csv_lines import check_readable
from tablelens.sources.file_streams import parquet_stream
from tablelens.sources.listing import (
    list_folder,
    stream_folder_listings,
    note_new_entries,
)
from tablelens.sources.tables import SCHEMAS, validate_schema
from tablelens.streaming.base import StreamJob
from tablelens.streaming.files import FileArrivals, ReadinessOnArrival
from tablelens.streaming.orders import OrderIngest, OutlierAlerts, ShopOrderValue
from tablelens.streaming.runs import RunRecorder, ScriptRelease

Command = Callable[[SparkSession, Namespace], DataFrame]

_ID_LIST_OPTION = {"type": int, "nargs": "*", "default": [], "metavar": "ID"}
_OPTIONS = {
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {
        "required": True,
        "help": "folder that holds <table>.parquet for each table",
    },
    "--input": {"required": True, "help": "folder of incoming files"},
    "--watch": {
        "action": "store_true",
        "help": "--input holds the files, not listings of them",
    },
    "--orders": {"required": True, "help": "Parquet table of loaded orders"},
    "--reports": {"required": True, "help": "Parquet table of raw run reports"},
    "--scripts": {
        "required": True,
        "help": "folder that the scripts' paths start from",
    },
    "--listings": {"required": True, "help": "Parquet table of folder listings"},
    "--live": {
        "action": "store_true",
        "help": "--listings is the folder itself; list it now",
    },
    "--output": {"required": True, "help": "folder for the job's results"},
    "--state": {"required": True, "help": "folder that the job keeps between runs"},
    "--save": {"help": "new folder to write the result to"},
    "--metadata-table": {"default": ScriptTables.metadata},
    "--history-table": {"default": ScriptTables.history},
    "--exclude-users": _ID_LIST_OPTION,
    "--exclude-shops": _ID_LIST_OPTION,
    "--suspect-shops": _ID_LIST_OPTION,
    "--factor": {"type": float, "default": INFLATION_FACTOR},
    "--shipper": {"default": SHIPPER},
    "--country": {"default": COUNTRY},
    "--origin": {
        "type": date.fromisoformat,
        "default": PERIOD_ORIGIN,
        "help": "start of a period",
    },
    "--at-once": {
        "type": int,
        "default": 8,
        "help": "how many scripts may run side by side",
    },
    "--read-only": {
        "action": "store_true",
        "help": "no script writes, so run equal ones once",
    },
    "--every": {"help": "keep running at this interval, such as '30 seconds'"},
}
_SCRIPT_TABLE_OPTIONS = ("--metadata-table", "--history-table")
_LISTING_OPTIONS = ("--listings", "--live")
_EXCLUSION_OPTIONS = ("--exclude-users", "--exclude-shops")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = ArgumentParser(prog="tablelens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.command(spark or build_session(), args).show(truncate=40)


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


def _read(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return validate_schema(spark.read.parquet(path), table_name)


def _get_script_tables(args: Namespace) -> ScriptTables:
    return ScriptTables(args.metadata_table, args.history_table)


def _get_exclusions(args: Namespace) -> Exclusions:
    return {"user_id": args.exclude_users, "shop_id": args.exclude_shops}


def _read_listings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.live:
        return list_folder(spark, args.listings)
    return _read(spark, args.listings, "folder_listings")


def _run_parquet_stream(job: StreamJob, args: Namespace, table_name: str) -> DataFrame:
    if table_name == "folder_listings" and args.watch:
        watch_args = job.spark, args.input, f"{args.state}/listings"
        return _run_stream(
            job,
            stream_folder_listings(*watch_args),
            args,
            partial(note_new_entries, *watch_args),
        )
    return _run_stream(
        job, parquet_stream(job.spark, args.input, SCHEMAS[table_name]), args
    )


def _run_csv_stream(job: StreamJob, args: Namespace) -> DataFrame:
    stream = csv_stream(job.spark, args.input, SCHEMAS["shop_orders"])
    return _run_stream(
        job, stream, args, partial(check_readable, job.spark, args.input)
    )


def _run_stream(
    job: StreamJob,
    stream: DataFrame,
    args: Namespace,
    on_poll: Callable[[], None] = lambda: None,
) -> DataFrame:
    job.follow(stream, args.every, on_poll)
    return job.read()


@_register_command("report", "name", "--data", "--save")
def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined report."""
    result = REPORTS[args.name](spark, args.data)
    return write_table(result, args.save) if args.save else result


@_register_command("load-orders", "--input", "--output")
def _load_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load order CSV files into a typed table, quarantining malformed lines."""
    return orders.load_orders(spark, args.input, args.output)


@_register_command(
    "analyse-orders", "--input", "--output", *_EXCLUSION_OPTIONS, "--suspect-shops"
)
def _analyse_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile order CSV files and report order value before and after cleaning."""
    return orders.analyse_order_value(
        spark, args.input, args.output, _get_exclusions(args), args.suspect_shops
    )


@_register_command("clean-orders", "--orders", "--output", *_EXCLUSION_OPTIONS)
def _clean_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the orders, excluding the given buyers and shops."""
    orders_df = _read(spark, args.orders, "shop_orders")
    return orders.clean_orders(orders_df, args.output, _get_exclusions(args))


@_register_command("auto-clean-orders", "--orders", "--output", "--factor")
def _auto_clean_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect shops and buyers that inflate order value, and write the orders without them."""
    orders_df = _read(spark, args.orders, "shop_orders")
    return orders.auto_clean_orders(orders_df, args.output, args.factor)


@_register_command("sales-questions", "--data", "--output", "--shipper", "--country")
def _answer_sales_questions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer the three sales questions and write the full rankings."""
    return sales.answer_sales_questions(
        spark, args.data, args.output, args.shipper, args.country
    )


@_register_command("validate-catalog", "--output", "--metadata-table")
def _validate_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split script definitions into valid and invalid records."""
    return script_catalog.validate_catalog(
        scan_table(spark, args.metadata_table), args.output
    )


@_register_command("repair-catalog", *_SCRIPT_TABLE_OPTIONS)
def _repair_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile script statuses with the run history."""
    return script_catalog.repair_catalog(spark, _get_script_tables(args)).filter(
        "repaired"
    )


@_register_command(
    "check-dependencies", *_LISTING_OPTIONS, "--state", *_SCRIPT_TABLE_OPTIONS
)
def _check_dependencies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect new files and publish the scripts that are ready to run."""
    return dependencies.check_dependencies(
        _read_listings(spark, args), args.state, _get_script_tables(args)
    )


@_register_command(
    "release-waves", *_LISTING_OPTIONS, "--output", *_SCRIPT_TABLE_OPTIONS
)
def _release_waves(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the pending scripts in waves that respect their dependencies."""
    return dependencies.release_waves(
        _read_listings(spark, args), args.output, _get_script_tables(args)
    )


@_register_command(
    "execute-scripts",
    *_LISTING_OPTIONS,
    "--scripts",
    "--at-once",
    "--read-only",
    *_SCRIPT_TABLE_OPTIONS,
)
def _execute_scripts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the ready scripts and any dependents they unblock, recording every outcome."""
    script_texts = execution.read_script_texts(spark, args.scripts)
    listings = _read_listings(spark, args)
    return execution.execute_scripts(
        listings, script_texts, _get_script_tables(args), args.at_once, args.read_only
    )


@_register_command("record-results", "--reports", "--state", *_SCRIPT_TABLE_OPTIONS)
def _record_results(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record run reports in the history and the script catalog, and count scripts by status."""
    reports = _read(spark, args.reports, "run_reports")
    recording.record_run_results(
        reports, _get_script_tables(args), f"{args.state}/unusable_reports"
    )
    return scan_table(spark, args.metadata_table).groupBy("execution_status").count()


@_register_command(
    "refresh-cycle", "--reports", *_LISTING_OPTIONS, "--output", *_SCRIPT_TABLE_OPTIONS
)
def _run_refresh_cycle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record run reports, rebuild the dependency graph and publish the scripts to run next."""
    reports = _read(spark, args.reports, "run_reports")
    return dependencies.refresh_cycle(
        reports, _read_listings(spark, args), args.output, _get_script_tables(args)
    )


@_register_command("stream-orders", "--input", "--state", "--every")
def _stream_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest order CSV files as they arrive, deduplicating rows."""
    return _run_csv_stream(OrderIngest(spark, args.state), args)


@_register_command("stream-alerts", "--input", "--orders", "--state", "--every")
def _stream_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flag orders in incoming CSV files that are outliers for their shop."""
    job = OutlierAlerts(_read(spark, args.orders, "shop_orders"), args.state)
    return _run_csv_stream(job, args)


@_register_command(
    "stream-order-value",
    "--input",
    "--state",
    *_EXCLUSION_OPTIONS,
    "--origin",
    "--every",
)
def _stream_order_value(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update each shop's order value per 30-day period."""
    job = ShopOrderValue(spark, args.state, _get_exclusions(args), args.origin)
    return _run_parquet_stream(job, args, "shop_orders")


@_register_command("stream-arrivals", "--input", "--watch", "--state", "--every")
def _stream_arrivals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each file in a stream of listings once."""
    job = FileArrivals(spark, args.state)
    return _run_parquet_stream(job, args, "folder_listings")


@_register_command(
    "stream-readiness",
    "--input",
    "--watch",
    "--state",
    *_SCRIPT_TABLE_OPTIONS,
    "--every",
)
def _stream_readiness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the readiness of pending scripts as files arrive."""
    job = ReadinessOnArrival(*_get_script_tables(args).read(spark), args.state)
    return _run_parquet_stream(job, args, "folder_listings")


@_register_command(
    "stream-results", "--input", "--state", "--metadata-table", "--every"
)
def _stream_results(spark: SparkSession, args: Namespace) -> DataFrame:
    """Log run reports as they arrive and track each script's latest status."""
    job = RunRecorder(scan_table(spark, args.metadata_table), args.state)
    return _run_parquet_stream(job, args, "run_reports")


@_register_command(
    "stream-releases",
    "--input",
    *_LISTING_OPTIONS,
    "--state",
    *_SCRIPT_TABLE_OPTIONS,
    "--every",
)
def _stream_releases(spark: SparkSession, args: Namespace) -> DataFrame:
    """Release each waiting script once all its parents have reported success."""
    files = get_latest_listing(_read_listings(spark, args))
    job = ScriptRelease(*_get_script_tables(args).read(spark), files, args.state)
    return _run_parquet_stream(job, args, "run_reports")
