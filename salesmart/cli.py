"""Run the market, sales, warehouse and streaming jobs, or any single query."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.market import export, formats
from salesmart.market.history import PriceHistory
from salesmart.plans import market_job, sales_job, warehouse_job
from salesmart.queries import QUERIES, STREAMING_QUERIES
from salesmart.sales.models import ColumnTests
from salesmart.session import build_session
from salesmart.sinks.catalog import Database, register_sources, find_superseded_versions
from salesmart.sinks.folders import HadoopFolder
from salesmart.sources.tables import read_table
from salesmart.warehouse import consistency
from salesmart.warehouse.layouts import LAYOUTS
from salesmart.warehouse.model import Warehouse
from salesmart.warehouse.records import DELIVERED_EXTRACTS


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"salesmart {args.command}", args.master
    )
    return args.run(spark, args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("salesmart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of each result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler, resumable: bool = False, **positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument, help_text in positional.items():
            subparser.add_argument(argument, help=help_text)
        if resumable:
            subparser.add_argument(
                "--afresh",
                dest="resume",
                action="store_false",
                help="ignore an unfinished run",
            )
        return subparser

    query = add_command("query", _run_query, data="the folder of source tables")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="the query; see the list command"
    )
    query.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    stream = add_command(
        "stream", _stream, data="the folder of source tables, to which files are added"
    )
    stream.add_argument(
        "name",
        choices=STREAMING_QUERIES,
        metavar="name",
        help="one of the stream_ queries",
    )
    stream.add_argument("folder", help="where to keep the result and the progress")
    stream.add_argument(
        "--every", help="keep looking for input at this interval, such as '1 minute'"
    )

    add_command(
        "market",
        _run_market,
        True,
        raw="the folder of delivered files",
        processed="where to store the results",
    )
    add_command(
        "merge",
        _merge,
        data="the folder of source tables",
        history="where the price history is kept",
    )
    add_command(
        "export",
        _run_export,
        data="the folder of source tables",
        root="where to write the files",
    )

    sales = add_command("sales", _run_sales, True, root="where to store the tables")
    backfill = add_command("backfill", _run_backfill, root="where to store the tables")
    backfill.add_argument(
        "start_date",
        type=datetime.date.fromisoformat,
        help="the first month's first day",
    )
    backfill.add_argument(
        "end_date",
        type=datetime.date.fromisoformat,
        help="the day after the last month",
    )
    for job in (sales, backfill):
        source = job.add_mutually_exclusive_group(required=True)
        source.add_argument("--data", help="read the source tables in this folder")
        source.add_argument(
            "--warehouse", help="read the warehouse installed in this folder"
        )

    path_args = {
        "extracts": "the folder of extract files",
        "root": "where to store the tables",
    }
    add_command("load", _run_load, True, **path_args)
    install = add_command("install", _run_install, True, **path_args)
    install.add_argument(
        "--fill-defaults",
        nargs="+",
        default=(),
        choices=LAYOUTS,
        metavar="EXTRACT",
        help="fill these extracts' gaps",
    )
    install.add_argument(
        "--load-time",
        type=datetime.datetime.fromisoformat,
        help="what counts as the present",
    )
    add_command("reconcile", _run_reconcile, **path_args)
    add_command(
        "leftovers",
        _list_stale_versions,
        root="where the sales models or a warehouse are stored",
    )
    add_command(
        "sql",
        _run_sql,
        root="where the warehouse is installed",
        statement="a query over its tables and views",
    )
    return parser


def _show_result(title: str, df: DataFrame, args: argparse.Namespace) -> None:
    print(title)
    df.show(args.rows, truncate=60)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query and show its result or write it to Parquet."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_result(args.name, result_df, args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a streaming job's output with the data added since its last run."""
    _show_result(
        args.name,
        STREAMING_QUERIES[args.name](spark, args.data, args.folder, args.every),
        args,
    )


def _run_market(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load price, metadata and definition files and write the eight market reports."""
    market_data = market_job.run_market_job(
        spark, args.raw, args.processed, args.resume
    )
    for name in market_job.REPORTS:
        _show_result(name, market_data.report(name), args)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the landed price files into the price history, seeding it from the price table on the first run."""
    history = PriceHistory(spark, args.history)
    history.seed(read_table(spark, args.data, "daily_prices"))
    merged_df = history.merge(
        formats.parse_landed_prices(read_table(spark, args.data, "landing_lines"))
    )
    _show_result("bars", merged_df.groupBy("merge_action").count(), args)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export metadata and one price file per valid symbol in the market command's input format."""
    prices_df, directory_df = (
        read_table(spark, args.data, table)
        for table in ("daily_prices", "symbol_directory")
    )
    export.write_delivery(prices_df, directory_df, args.root)


def _register_sales_sources(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.warehouse:
        return warehouse_job.attach(spark, args.warehouse)
    return Warehouse(register_sources(spark, args.data, sales_job.SOURCE_TABLES).table)


def _run_sales(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the five sales tables and run their column tests; exit with status 1 if a test fails."""
    database = Database(spark, sales_job.SCHEMA, args.root)
    _show_result(
        "tables",
        sales_job.build_models(
            _register_sales_sources(spark, args), database, args.resume
        ),
        args,
    )
    tests = ColumnTests(lambda model: database.table(model.name))
    _show_result("column tests", tests.results, args)
    return 0 if tests.passed else 1


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill staging with the orders modified in the given months, overwriting only those months."""
    sales_job.backfill(
        _register_sales_sources(spark, args), args.root, args.start_date, args.end_date
    )
    _show_result(
        "months",
        sales_job.summarize_backfill_by_month(spark, args.root).orderBy(
            "month_start", ascending=False
        ),
        args,
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the nine recurring extracts and reconcile their line counts."""
    lines = warehouse_job.read_extracts(spark, args.extracts, DELIVERED_EXTRACTS)
    _show_result(
        "lines", warehouse_job.load_extracts(lines, args.root, resume=args.resume), args
    )


def _run_install(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all 68 warehouse tables, check their key constraints and publish the views."""
    lines = warehouse_job.read_extracts(spark, args.extracts)
    report_df = warehouse_job.install(
        lines, args.root, args.load_time, args.fill_defaults, args.resume
    )
    _show_result("tables", report_df.orderBy("lines_read", ascending=False), args)


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a copy of the warehouse that satisfies all key constraints, quarantining violating records."""
    lines = warehouse_job.read_extracts(spark, args.extracts)
    database = Database(spark, "consistent", args.root)
    _show_result(
        "tables",
        consistency.publish_consistent_copy(lines, database, datetime.datetime.now()),
        args,
    )


def _list_stale_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the paths of superseded table versions that can be deleted."""
    for version in find_superseded_versions(HadoopFolder(spark, args.root)):
        print(version.path)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against an installed warehouse's tables, aliases and views."""
    warehouse_job.attach(spark, args.root)
    warehouse_job.publish_views(spark, args.root)
    _show_result("result", spark.sql(args.statement), args)
