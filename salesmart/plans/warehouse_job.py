"""The warehouse job: load extracts into typed tables, check their keys and publish the views."""

import datetime
from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.keys import build_key_check_report
from salesmart.plans.runs import JobRun
from salesmart.session import map_concurrently, run_concurrently
from salesmart.sinks.catalog import Database
from salesmart.sinks.view_text import ViewText
from salesmart.sinks.workspace import stash
from salesmart.sources.lines import read_lines
from salesmart.warehouse import aliases, extracts, layouts, views
from salesmart.warehouse.layouts import (
    ALIAS_SCHEMAS,
    ENCODINGS,
    LAYOUTS,
    SCHEMA_OF,
    SCHEMAS,
)
from salesmart.warehouse.model import InstalledWarehouse
from salesmart.warehouse.records import DELIVERED_EXTRACTS, QUOTED_EXTRACTS

REPORTS_SCHEMA = "reports"
# Tables that an installation writes to the reports schema, mapped to their descriptions.
REPORT_TABLES = {
    "key_checks": "Findings for every declared key.",
    **{name: view.description for name, view in views.MATERIALIZED_VIEWS.items()},
}


def read_extracts(
    spark: SparkSession, folder: str, names: Iterable[str] = LAYOUTS
) -> DataFrame:
    """Read the lines of the extract files in ``folder``, using each extract's encoding."""
    return read_lines(spark, folder, {name: ENCODINGS[name] for name in names})


def load_extracts(
    lines: DataFrame,
    root: str,
    names: Collection[str] = DELIVERED_EXTRACTS,
    resume: bool = True,
) -> DataFrame:
    """Overwrite the named extracts' tables under ``root`` and return load counts covering every input line."""
    databases = _get_extract_databases(lines.sparkSession, root, names)
    with JobRun(
        lines.sparkSession, f"{root}/_delivery", resume
    ) as run, extracts.gathered(lines, names) as batch:
        _load_tables(run, *batch, databases)
    return extracts.get_load_counts(databases)


def load_and_reconcile(
    lines: DataFrame,
    root: str,
    names: Collection[str] = QUOTED_EXTRACTS,
    load_time: datetime.datetime | None = None,
) -> DataFrame:
    """Like ``load_extracts``, but also count multi-line records and the nulls and characters stored."""
    databases = _get_extract_databases(lines.sparkSession, root, names)
    with JobRun(lines.sparkSession, f"{root}/_delivery") as run, extracts.gathered(
        lines, names
    ) as (records, checksums):
        _load_tables(run, records, checksums, databases, load_time)
        multi_line_counts = stash(
            records.filter("multi_line")
            .groupBy(F.col("folder").alias("table_name"))
            .count()
        )
    load_stats = extracts.get_load_counts(databases).join(
        extracts.compute_control_totals(databases), "table_name"
    )
    return load_stats.join(multi_line_counts, "table_name", "left").selectExpr(
        "table_name",
        "lines_read AS records_read",
        "zeroifnull(count) AS multi_line_records",
        "malformed_lines AS malformed_records",
        "rule_breaking_lines AS rule_breaking_records",
        "rows_loaded",
        "null_values",
        "text_characters",
    )


def load_and_check_keys(
    lines: DataFrame, root: str, load_time: datetime.datetime | None = None
) -> DataFrame:
    """Run the first half of ``install``: overwrite all 68 tables, then store and return the key check results."""
    databases = _get_extract_databases(lines.sparkSession, root, LAYOUTS)
    reports = _get_reports_database(lines.sparkSession, root)
    with JobRun(lines.sparkSession, f"{root}/_install") as run, extracts.gathered(
        lines, LAYOUTS
    ) as (records, checksums):
        _load_tables(run, records, checksums, databases, load_time)
    return _store_key_checks(databases, checksums, reports)


def install(
    lines: DataFrame,
    root: str,
    load_time: datetime.datetime | None = None,
    fill_defaults: Collection[str] = (),
    resume: bool = True,
) -> DataFrame:
    """Install the whole warehouse under ``root`` and return load and key violation counts per table.

    All 68 tables are overwritten, and left empty if their extract is missing. Invalid lines go to
    ``<table>_quarantine``. In the extracts named by ``fill_defaults``, empty fields are first filled
    with their declared default. Key checks run after loading and never remove rows; their results
    are stored in ``reports.key_checks``. Finally, the alias views and report views are published.
    """
    spark = lines.sparkSession
    databases = _get_extract_databases(spark, root, LAYOUTS)
    reports = _get_reports_database(spark, root)
    with JobRun(spark, f"{root}/_install", resume) as run, extracts.gathered(
        lines, LAYOUTS
    ) as (records, checksums):
        _load_tables(run, records, checksums, databases, load_time, fill_defaults)
        if run.finished(*LAYOUTS):
            warehouse = InstalledWarehouse(spark.table)
            steps = {
                name: partial(views.refresh, warehouse, name, reports)
                for name in views.MATERIALIZED_VIEWS
            }
            steps["key_checks"] = partial(
                _store_key_checks, databases, checksums, reports
            )
            load_attempts = run.results_of(*LAYOUTS)
            # Always publish the views, even on a restart, since the catalog may be new.
            run_concurrently(
                spark,
                lambda: run.do(
                    steps,
                    lambda _: load_attempts,
                    lambda name: reports.attach(name, REPORT_TABLES[name]),
                ),
                lambda: publish_views(spark, root),
            )
    return _build_installation_report(
        extracts.get_load_counts(databases), reports.table("key_checks")
    )


def attach(spark: SparkSession, root: str) -> InstalledWarehouse:
    """Register the tables installed under ``root`` in a session that does not share the installation's metastore."""
    databases = _get_extract_databases(spark, root, LAYOUTS)
    map_concurrently(
        spark, lambda name: extracts.attach(name, databases[name]), LAYOUTS
    )
    reports = _get_reports_database(spark, root)
    map_concurrently(
        spark, lambda name: reports.attach(name, REPORT_TABLES[name]), REPORT_TABLES
    )
    return InstalledWarehouse(spark.table)


def publish_views(spark: SparkSession, root: str) -> None:
    """Create catalog views over the installed tables: the alias views, and the report views in ``reports``."""
    map_concurrently(spark, partial(_publish_aliases, spark, root), SCHEMAS)
    views.create_views(
        InstalledWarehouse(ViewText.of_table), _get_reports_database(spark, root)
    )


def _load_tables(
    run: JobRun,
    records: DataFrame,
    checksums: Mapping[str, str],
    databases: Mapping[str, Database],
    load_time: datetime.datetime | None = None,
    fill_defaults: Collection[str] = (),
) -> None:
    loaded_at = load_time or datetime.datetime.now()

    def load_table(name: str) -> None:
        if name in checksums:
            extracts.load_extract(
                records, name, databases[name], loaded_at, name in fill_defaults
            )
        else:
            extracts.create_empty_tables(name, databases[name])

    run.do(
        {name: partial(load_table, name) for name in databases},
        input_of=lambda name: (checksums.get(name), load_time, name in fill_defaults),
        recall=lambda name: extracts.attach(name, databases[name]),
    )


def _store_key_checks(
    databases: Mapping[str, Database],
    delivered_tables: Collection[str],
    reports: Database,
) -> DataFrame:
    tables = {
        name: databases[name].table(LAYOUTS[name].table)
        for name in delivered_tables or databases
    }
    keys = [*layouts.get_declared_keys(LAYOUTS), *layouts.get_alternate_keys(LAYOUTS)]
    return reports.replace(
        "key_checks",
        build_key_check_report(tables, keys, delivered_tables),
        REPORT_TABLES["key_checks"],
    )


def _get_reports_database(spark: SparkSession, root: str) -> Database:
    return Database(spark, REPORTS_SCHEMA, f"{root}/{REPORTS_SCHEMA}")


def _get_extract_databases(
    spark: SparkSession, root: str, names: Collection[str]
) -> dict[str, Database]:
    databases = {
        schema: Database(spark, schema, f"{root}/{schema}")
        for schema in {SCHEMA_OF[name] for name in names}
    }
    return {name: databases[SCHEMA_OF[name]] for name in names}


def _publish_aliases(spark: SparkSession, root: str, schema: str) -> None:
    database = Database(spark, ALIAS_SCHEMAS[schema], f"{root}/{ALIAS_SCHEMAS[schema]}")
    for layout in SCHEMAS[schema]:
        aliases.publish_alias(
            database, layout.alias, f"{schema}.{layout.table}", layout.alias_id
        )


def _build_installation_report(
    load_counts: DataFrame, key_checks: DataFrame
) -> DataFrame:
    violation_counts = key_checks.groupBy("table_name").agg(
        F.expr(
            "sum(if(constraint_kind = 'primary_key', violating_rows, 0)) AS repeated_key_rows"
        ),
        F.expr(
            "sum(if(constraint_kind = 'foreign_key', violating_rows, 0)) AS dangling_references"
        ),
    )
    return load_counts.join(violation_counts, "table_name", "right").fillna(0)
