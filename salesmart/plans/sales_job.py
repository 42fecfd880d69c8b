"""The sales job: fully refresh the five sales tables, or backfill the order staging tables by date interval."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.functions.money import zero_if_null, total
from salesmart.operators.quality import prepend_literal_columns, union_by_name
from salesmart.plans.runs import JobRun, compute_source_checksum
from salesmart.sales.models import (
    ORDER_HEADER_STAGING,
    ORDER_DETAIL_STAGING,
    STAGING,
    SUMMARIES,
    StagingModel,
)
from salesmart.session import map_concurrently
from salesmart.sinks.catalog import Database
from salesmart.sinks.monthly import MONTH_PARTITION_COLUMN, overwrite_month_partitions
from salesmart.sources.tables import SCHEMAS
from salesmart.warehouse.model import Warehouse

SCHEMA = "sales_models"
SOURCE_TABLES = ("sales_order_header", "sales_order_detail", "products", "code_lists")


def build_models(
    warehouse: Warehouse, database: Database, resume: bool = True
) -> DataFrame:
    """Rebuild the staging tables and then their summaries; return each table's row count and total amount.

    Duplicate keys in a staging table are written to ``<table>_repeated_keys``. A table whose build
    fails keeps its old rows and its summaries are skipped; the next call builds only the unfinished
    tables and those whose sources have changed since.
    """
    descriptions = {model.name: model.description for model in (*STAGING, *SUMMARIES)}

    def register_table(table: str) -> None:
        database.attach(table, descriptions.get(table, ""))

    with JobRun(database.spark, database.root.path, resume) as run:
        sources = {model.name: model.source(warehouse) for model in STAGING}
        staging_steps = {
            model.name: partial(model.build, warehouse, database) for model in STAGING
        }
        run.do(
            staging_steps,
            lambda name: compute_source_checksum(sources[name]),
            register_table,
        )

        staged = [model for model in STAGING if run.finished(model.name)]
        ready = [model for model in SUMMARIES if model.staging in staged]
        steps = {
            model.name: partial(model.build, warehouse, database) for model in ready
        }
        steps |= {
            model.repeats_table: partial(model.check_key, database) for model in staged
        }
        upstream = {model.name: model.staging for model in ready} | {
            model.repeats_table: model for model in staged
        }
        lookup_checksum = compute_source_checksum(_get_summary_lookups(warehouse))
        run.do(
            steps,
            lambda name: (run.results_of(upstream[name].name), lookup_checksum),
            register_table,
        )
    return union_by_name(
        prepend_literal_columns(
            database.table(model.name).agg(
                F.count("*").alias("row_count"),
                total(F.expr(model.amount)).alias("total_amount"),
            ),
            model=model.name,
        )
        for model in (*STAGING, *SUMMARIES)
    )


def _get_summary_lookups(warehouse: Warehouse) -> DataFrame:
    """Return row hashes of the lookup tables that the summaries depend on."""
    tables = (warehouse.products(), warehouse.subcategories(), warehouse.territories())
    return union_by_name(
        table.selectExpr("xxhash64(*) AS row_hash") for table in tables
    )


def backfill(
    warehouse: Warehouse,
    folder: str,
    start_date: datetime.date,
    end_date: datetime.date,
) -> None:
    """Overwrite the staging tables' month partitions under ``folder`` with the rows modified in an interval.

    Both dates must be the first of a month, and ``end_date`` is exclusive. Backfills are idempotent
    and may run in any order; to resume an interrupted one, run it again.
    """

    def backfill_model(model: StagingModel) -> None:
        df = model.described(model.source(warehouse))
        overwrite_month_partitions(
            df, "modifieddate", start_date, end_date, f"{folder}/{model.name}"
        )

    map_concurrently(warehouse.order_lines().sparkSession, backfill_model, STAGING)


def list_order_months(warehouse: Warehouse) -> list[datetime.date]:
    """Return the sorted start dates of the months in which any order header or line was modified."""
    modified_dates = union_by_name(
        model.source(warehouse).select("modifieddate") for model in STAGING
    )
    return sorted(
        modified_dates.agg(F.collect_set(month_start("modifieddate"))).first()[0]
    )


def summarize_backfill_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly row counts and amounts of the staging tables under ``folder``, for reconciliation."""

    def read_staging(model: StagingModel, source: str) -> DataFrame:
        return spark.read.schema(
            f"{SCHEMAS[source]}, {MONTH_PARTITION_COLUMN} date"
        ).parquet(f"{folder}/{model.name}")

    headers = read_staging(ORDER_HEADER_STAGING, "sales_order_header").selectExpr(
        MONTH_PARTITION_COLUMN,
        "true AS header",
        f"{ORDER_HEADER_STAGING.amount} AS due",
    )
    lines = read_staging(ORDER_DETAIL_STAGING, "sales_order_detail").selectExpr(
        MONTH_PARTITION_COLUMN,
        "true AS line",
        f"{ORDER_DETAIL_STAGING.amount} AS revenue",
    )
    return (
        union_by_name([headers, lines])
        .groupBy(MONTH_PARTITION_COLUMN)
        .agg(
            F.count("header").alias("header_rows"),
            F.count("line").alias("detail_rows"),
            zero_if_null(F.sum("due")).alias("total_due"),
            zero_if_null(F.sum("revenue")).alias("total_revenue"),
        )
    )
