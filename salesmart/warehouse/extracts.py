"""Parse tab-separated extracts into typed rows and assign rejection reasons to invalid records."""

import datetime
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.functions import cells
from salesmart.functions.fingerprints import checksum
from salesmart.operators.latest import deduplicate_by_max
from salesmart.operators.quality import union_by_name
from salesmart.sinks.catalog import (
    QUARANTINE_COLUMNS,
    Database,
    add_schema_comments,
    with_column_comments,
)
from salesmart.sinks.workspace import ScratchSpace
from salesmart.sources.tables import create_literal_df
from salesmart.warehouse.layouts import LAYOUTS, column_descriptions
from salesmart.warehouse.layouts.fields import Field, Generated, Layout
from salesmart.warehouse.records import (
    CONTINUED,
    DELIVERED_EXTRACTS,
    QUOTED_EXTRACTS,
    split_cells_sql,
    unquoted_line_sql,
    parse_records,
)

LINEAGE_COLUMNS = ("folder", "file_name", "line_no", "line_text")
# Ordering for deduplication: among records with the same key, the one with the highest values is the latest.
RECENCY_COLUMNS = ("modifieddate", "file_name", "line_no")


@contextmanager
def gathered(
    lines: DataFrame, extracts: Collection[str]
) -> Iterator[tuple[DataFrame, dict[str, str]]]:
    """Stage the given extracts and yield their records with a checksum for each non-empty extract.

    Records are staged in one pass and partitioned by extract, so each load reads only its own partition.
    The staged data is only available inside the ``with`` block.
    """
    extract_lines = lines.filter(F.col("folder").isin(*extracts))
    checksums = dict(
        extract_lines.groupBy("folder").agg(checksum(LINEAGE_COLUMNS)).collect()
    )
    records = parse_records(extract_lines, extracts)
    with ScratchSpace(lines.sparkSession) as scratch:
        staging_path = scratch.folder().path
        records.write.parquet(staging_path, partitionBy="folder")
        yield lines.sparkSession.read.schema(records.schema).parquet(
            staging_path
        ), checksums


def parse_and_validate_lines(
    lines: DataFrame,
    extract: str,
    load_time: datetime.datetime | None = None,
    fill_defaults: bool = False,
) -> DataFrame:
    """Return one row per extract record with its lineage columns, typed fields and rejection ``reason``.

    The reason is null for a valid record. Otherwise it is the parse error in ``flaw``, or the first failed
    check among ``field_count``, ``missing_value``, ``bad_value``, ``too_long`` and ``rule``. With
    ``fill_defaults``, empty fields get their declared default before validation and ``defaults_used``
    counts them. Time-dependent defaults and rules use ``load_time``, which defaults to the current time.
    """
    layout, load_time = LAYOUTS[extract], load_time or datetime.datetime.now()
    fields = layout.fields.items()
    raw_exprs = {
        name: f"get(cells, {position})" for position, name in enumerate(layout.fields)
    }
    defaults = {
        name: _default_sql(field, load_time)
        for name, field in fields
        if fill_defaults and field.default
    }
    filled_exprs = raw_exprs | {
        name: f"coalesce({raw_exprs[name]}, {default})"
        for name, default in defaults.items()
    }
    defaults_used = (
        " + ".join(f"int({raw_exprs[name]} IS NULL)" for name in defaults) or "0"
    )
    required_sql = ", ".join(
        filled_exprs[name]
        for name, field in fields
        if field.required and name not in defaults
    )
    return (
        parse_records(lines, [extract])
        .selectExpr(*LINEAGE_COLUMNS, "flaw", f"{split_cells_sql(extract)} AS cells")
        .selectExpr(
            "*",
            f"{unquoted_line_sql(extract)} RLIKE r'{_build_line_regex(layout)}' AS has_shape",
        )
        # The lambda also disables whole-stage codegen here, which would emit a method too large for the JVM to optimise.
        .selectExpr(
            "*",
            f"exists(array({required_sql}), cell -> cell IS NULL) AS incomplete",
            *(
                f"if(has_shape, {field.cell.convert_sql(filled_exprs[name])}, NULL) AS `{name}`"
                for name, field in fields
            ),
        )
        # explode() blocks predicate pushdown on the reason column. Otherwise Spark would push the filter
        # down, then split and convert the line again for every field that the reason references.
        .selectExpr(
            *LINEAGE_COLUMNS,
            *(f"`{name}`" for name in layout.fields),
            f"{defaults_used} AS defaults_used",
            f"explode(array({_rejection_reason_sql(layout, raw_exprs, load_time.date())})) AS reason",
        )
    )


def _build_line_regex(layout: Layout) -> str:
    """Build a regex requiring each field to be empty or match its type, without backtracking across fields."""
    *leading_patterns, last_pattern = (
        field.cell.shape or r"[^\t]++" for field in layout.fields.values()
    )
    return (
        r"\A"
        + "".join(rf"(?>(?:{pattern})?\t)" for pattern in leading_patterns)
        + rf"(?:{last_pattern})?\z"
    )


def _default_sql(field: Field, load_time: datetime.datetime) -> str:
    if field.default is Generated.LOAD_TIME:
        return f"'{load_time:%Y-%m-%d %H:%M:%S.%f}'"
    if field.default is Generated.NEW_UUID:
        # Hash the lineage columns so the UUID is deterministic across task retries and reloads.
        digest = "md5(concat_ws('/', folder, file_name, line_no, line_text))"
        return f"regexp_replace({digest}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
    return f"'{field.default}'"


def _rejection_reason_sql(
    layout: Layout, raw_exprs: dict[str, str], as_of: datetime.date
) -> str:
    fields = layout.fields.items()
    cast_failures = [
        f"(`{name}` IS NULL AND {raw_exprs[name]} IS NOT NULL)"
        for name, field in fields
        if field.cell.shape
    ]
    if layout.name in QUOTED_EXTRACTS:
        cast_failures += [
            f"{raw_exprs[name]} = ''"
            for name, field in fields
            if field.cell in (cells.UUID, cells.TIME_OF_DAY)
        ]
    length_inputs = {
        name: raw_exprs[name] if field.padding_counts else f"`{name}`"
        for name, field in fields
    }
    conditions_by_reason = {
        "field_count": [f"size(cells) != {len(fields)}"],
        "missing_value": ["incomplete"],
        "bad_value": ["NOT has_shape", *cast_failures],
        "too_long": [
            f"length({length_inputs[name]}) > {field.max_length}"
            for name, field in fields
            if field.max_length
        ],
        "rule": [f"NOT ({rule.format(as_of=as_of)})" for rule in layout.rules.values()],
    }
    when_clauses = " ".join(
        f"WHEN {' OR '.join(conditions)} THEN '{reason}'"
        for reason, conditions in conditions_by_reason.items()
        if conditions
    )
    return f"coalesce(flaw, CASE {when_clauses} END)"


def get_latest_records(lines: DataFrame, extract: str, *columns: str) -> DataFrame:
    """Return the key and requested columns of the latest valid record for each key."""
    key = LAYOUTS[extract].key
    return deduplicate_by_max(
        valid_rows(lines, extract).select(*key, *RECENCY_COLUMNS, *columns),
        key,
        RECENCY_COLUMNS,
    ).drop(*RECENCY_COLUMNS)


def valid_rows(lines: DataFrame, extract: str) -> DataFrame:
    """Return an extract's valid records, including lineage and the source values of computed fields."""
    return (
        parse_and_validate_lines(lines, extract)
        .filter("reason IS NULL")
        .drop("reason", "line_text", "defaults_used")
    )


def get_rejected_records(
    lines: DataFrame, extracts: Iterable[str] = DELIVERED_EXTRACTS
) -> DataFrame:
    """Return all invalid records with their lineage and rejection reason."""
    validated_df = union_by_name(
        parse_and_validate_lines(lines, extract).select(*QUARANTINE_COLUMNS)
        for extract in extracts
    )
    return validated_df.filter("reason IS NOT NULL")


def load_extract(
    lines: DataFrame,
    extract: str,
    database: Database,
    load_time: datetime.datetime | None = None,
    fill_defaults: bool = False,
) -> DataFrame:
    """Overwrite an extract's target and quarantine tables, and return the loaded rows."""
    layout = LAYOUTS[extract]
    validated_df = parse_and_validate_lines(
        lines, extract, load_time, fill_defaults
    ).select(*layout.stored_columns, *QUARANTINE_COLUMNS)
    output_df = with_column_comments(validated_df, column_descriptions(layout))
    return database.replace_with_quarantine(layout.table, output_df, layout.description)


def create_empty_tables(extract: str, database: Database) -> None:
    """Replace an extract's target and quarantine tables with empty ones, without running a Spark job."""
    layout = LAYOUTS[extract]
    database.clear_with_quarantine(
        layout.table, _build_table_schema(layout), layout.description
    )


def attach(extract: str, database: Database) -> None:
    """Register an extract's existing target and quarantine tables in a catalog that does not yet list them."""
    layout = LAYOUTS[extract]
    database.attach_with_quarantine(
        layout.table, _build_table_schema(layout), layout.description
    )


def _build_table_schema(layout: Layout) -> StructType:
    ddl = ", ".join(
        f"`{name}` {layout.fields[name].cell.spark_type}"
        for name in layout.stored_columns
    )
    return add_schema_comments(StructType.fromDDL(ddl), column_descriptions(layout))


def get_load_counts(databases: Mapping[str, Database]) -> DataFrame:
    """Count records read, rejected and loaded per extract, given a mapping of extract name to database."""
    conditions = {
        "lines_read": "true",
        "malformed_lines": "reason NOT IN ('rule', 'loaded')",
        "rule_breaking_lines": "reason = 'rule'",
        "rows_loaded": "reason = 'loaded'",
    }
    return count_outcomes(databases, conditions)


def count_outcomes(
    databases: Mapping[str, Database], conditions: Mapping[str, str]
) -> DataFrame:
    """Count records per ``table_name`` matching each condition on ``reason``, which is ``loaded`` for accepted rows."""
    loaded_df = _union_tables(databases, lambda layout: "'loaded' AS reason")
    quarantined_df = _union_tables(
        databases, lambda layout: "reason", "_quarantine"
    ).filter(F.col("reason") != CONTINUED)
    count_exprs = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    ]
    return _fill_missing_table_totals(
        loaded_df.union(quarantined_df).groupBy("table_name").agg(*count_exprs),
        databases,
    )


def compute_control_totals(databases: Mapping[str, Database]) -> DataFrame:
    """Compute ``null_values`` and ``text_characters`` over the loaded rows per ``table_name``, for reconciliation."""

    def build_metrics_sql(layout: Layout) -> str:
        cell_types = {
            f"`{name}`": layout.fields[name].cell for name in layout.stored_columns
        }
        null_count_sql = " + ".join(f"int({name} IS NULL)" for name in cell_types)
        text_columns = ", ".join(
            name
            for name, cell_type in cell_types.items()
            if cell_type in (cells.TEXT, cells.PADDED_TEXT)
        )
        return f"{null_count_sql} AS nulls, length(concat_ws('', {text_columns or 'NULL'})) AS characters"

    sum_exprs = [
        F.sum("nulls").alias("null_values"),
        F.sum("characters").alias("text_characters"),
    ]
    return _fill_missing_table_totals(
        _union_tables(databases, build_metrics_sql)
        .groupBy("table_name")
        .agg(*sum_exprs),
        databases,
    )


def _union_tables(
    databases: Mapping[str, Database],
    columns: Callable[[Layout], str],
    suffix: str = "",
) -> DataFrame:
    """Union the selected columns of each table in one SQL statement, so the plan is analysed once, not per union."""
    selects = (
        f"SELECT '{name}' AS table_name, {columns(LAYOUTS[name])} FROM {database.full_name(LAYOUTS[name].table + suffix)}"
        for name, database in databases.items()
    )
    return next(iter(databases.values())).spark.sql(" UNION ALL ".join(selects))


def _fill_missing_table_totals(totals: DataFrame, extracts: Iterable[str]) -> DataFrame:
    table_names = create_literal_df(
        totals.sparkSession, zip(extracts), "table_name string"
    )
    return table_names.join(totals, "table_name", "left").fillna(0)
