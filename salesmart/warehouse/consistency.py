"""Publish a copy of the warehouse with all primary and foreign key constraints enforced."""

import datetime
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.session import map_concurrently
from salesmart.sinks.catalog import QUARANTINE_COLUMNS, Database, with_column_comments
from salesmart.warehouse import extracts
from salesmart.warehouse.layouts import LAYOUTS, column_descriptions, get_declared_keys

_FOREIGN_KEYS = [key for key in get_declared_keys(LAYOUTS) if key.parent]
_FOREIGN_KEYS_BY_TABLE = {
    name: [key for key in _FOREIGN_KEYS if key.table == name] for name in LAYOUTS
}


def publish_consistent_copy(
    lines: DataFrame, database: Database, load_time: datetime.datetime
) -> DataFrame:
    """Overwrite all 68 tables with their valid, consistent records and return valid record counts by outcome.

    A record is written to ``<table>_quarantine`` as ``superseded`` if a later record has the same key, as
    ``orphan`` if it has no current parent record, and as ``dependent`` if its parent was quarantined.
    Parent tables are published before their children, so each table is validated in one pass.
    """
    sorter = TopologicalSorter(
        {
            name: [key.parent.table for key in keys]
            for name, keys in _FOREIGN_KEYS_BY_TABLE.items()
        }
    )
    sorter.prepare()
    with extracts.gathered(lines, LAYOUTS) as (records, checksums):

        def publish_table(extract: str) -> None:
            if extract not in checksums:
                extracts.create_empty_tables(extract, database)
                return
            layout = LAYOUTS[extract]
            valid_df = extracts.parse_and_validate_lines(
                records, extract, load_time
            ).filter("reason IS NULL")
            flagged_df = _with_rejection_reason(
                valid_df, extract, database, set(checksums)
            ).select(*layout.stored_columns, *QUARANTINE_COLUMNS)
            output_df = with_column_comments(flagged_df, column_descriptions(layout))
            database.replace_with_quarantine(
                layout.table, output_df, layout.description, show_values=True
            )

        while sorter.is_active():
            ready_extracts = sorter.get_ready()
            map_concurrently(database.spark, publish_table, ready_extracts)
            sorter.done(*ready_extracts)
    quarantine_conditions = {
        f"{reason}_rows": f"reason = '{reason}'"
        for reason in ("superseded", "orphan", "dependent")
    }
    conditions = {
        "valid_rows": "true",
        **quarantine_conditions,
        "published_rows": "reason = 'loaded'",
    }
    return extracts.count_outcomes(dict.fromkeys(LAYOUTS, database), conditions)


def _with_rejection_reason(
    valid_df: DataFrame, extract: str, database: Database, delivered_extracts: set[str]
) -> DataFrame:
    key = LAYOUTS[extract].key
    recency = F.struct(*extracts.RECENCY_COLUMNS)
    duplicate_keys = (
        valid_df.groupBy(*key)
        .agg(F.max(recency).alias("_latest"), F.count("*").alias("_held"))
        .filter("_held > 1")
    )
    df = lookup_join(valid_df, duplicate_keys, key)
    is_orphan = F.lit(False)
    has_quarantined_parent = F.lit(False)
    for index, foreign_key in enumerate(_FOREIGN_KEYS_BY_TABLE[extract]):
        parent_published = F.lit(None).cast("boolean")
        if foreign_key.parent.table in delivered_extracts:
            parent_keys = _get_current_keys(foreign_key.parent.table, database).toDF(
                *foreign_key.columns, f"_parent_{index}"
            )
            df = lookup_join(df, parent_keys, foreign_key.columns)
            parent_published = F.col(f"_parent_{index}")
        has_reference = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in foreign_key.columns)
        )
        is_orphan = is_orphan | (has_reference & parent_published.isNull())
        has_quarantined_parent = has_quarantined_parent | ~parent_published
    reason = (
        F.when(recency < F.col("_latest"), "superseded")
        .when(is_orphan, "orphan")
        .when(has_quarantined_parent, "dependent")
    )
    return df.withColumn("reason", reason)


def _get_current_keys(extract: str, database: Database) -> DataFrame:
    """Return a loaded table's current keys, flagged true if published and false if quarantined."""
    layout = LAYOUTS[extract]
    quarantined_df = database.table(f"{layout.table}_quarantine").filter(
        "reason != 'superseded'"
    )
    published_df = database.table(layout.table)
    return published_df.selectExpr(*layout.key, "true").union(
        quarantined_df.selectExpr(*layout.key, "false")
    )
