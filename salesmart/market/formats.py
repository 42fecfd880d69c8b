"""Readers and parsers for market feed files: prices, symbol lists and code definitions."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.cells import BIGINT, DATE, FINITE_DOUBLE
from salesmart.sources.lines import (
    get_data_lines,
    read_files_with_headers,
    get_file_text,
)

PRICE_FOLDER = "hist"
METADATA_FOLDER = "meta"
DIRECTORY_FOLDER = "directory"
DEFINITIONS_FOLDER = "definitions"
DEFINITIONS_FILE = "definitions.json"

# The price file header, and the target column name and type for each cell.
PRICE_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
PRICE_CELLS = {
    "trade_date": DATE,
    "open_price": FINITE_DOUBLE,
    "high_price": FINITE_DOUBLE,
    "low_price": FINITE_DOUBLE,
    "close_price": FINITE_DOUBLE,
    "adj_close": FINITE_DOUBLE,
    "volume": BIGINT,
}

# The header shared by the metadata file and the symbol directory.
SYMBOL_HEADER = (
    "Symbol",
    "Security Name",
    "Listing Exchange",
    "Market Category",
    "ETF",
    "Round Lot Size",
    "Test Issue",
    "Financial Status",
    "Feed Symbol",
)


def column_name(header_name: str) -> str:
    """Normalize a header name: lowercase it and replace each run of whitespace with ``_``."""
    return re.sub(r"\s+", "_", header_name).lower()


SYMBOL_COLUMNS = tuple(map(column_name, SYMBOL_HEADER))

# Split a CSV line into cells. A double-quoted cell may contain commas and escaped (doubled) quotes.
_QUOTED = '"(?:[^"]++|"")*+"'
_QUOTABLE_CELLS = rf"""transform(
    regexp_extract_all(line_text || ',', '({_QUOTED}|[^,]*+),'),
    cell -> if(cell RLIKE r'\A{_QUOTED}\z', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell))"""


def _with_cells(
    lines: DataFrame, cells_sql: str, columns: Iterable[str], *passthrough_columns: str
) -> DataFrame:
    """Map each line's cells to ``columns`` by position. Empty or missing cells become null; extras are ignored."""
    cell_columns = (
        F.nullif(F.get("_cells", index), F.lit("")).alias(column)
        for index, column in enumerate(columns)
    )
    return lines.withColumn("_cells", F.expr(cells_sql)).select(
        *passthrough_columns, *cell_columns
    )


def read_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<symbol>.csv`` files. Empty, missing or malformed cells become null; the rest of the row is kept."""
    return _parse_prices(
        read_files_with_headers(spark, folder).filter("NOT is_header")
    ).drop("file_name")


def parse_landed_prices(lines: DataFrame) -> DataFrame:
    """Parse prices from landed lines (batch or streaming), keeping ``file_name``, ``line_no`` and ``line_text``."""
    return _parse_prices(get_data_lines(lines, PRICE_FOLDER), "line_no", "line_text")


def _parse_prices(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    cells = _with_cells(
        lines,
        f"split(line_text, ',', {len(PRICE_CELLS) + 1})",
        PRICE_CELLS,
        "file_name",
        *passthrough_columns,
    )
    return cells.selectExpr(
        "file_name",
        *passthrough_columns,
        "if(endswith(file_name, '.csv'), left(file_name, length(file_name) - 4), file_name) AS symbol",
        *(
            f"{cell_type.read_sql(column)} AS {column}"
            for column, cell_type in PRICE_CELLS.items()
        ),
    )


def read_symbol_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV symbol metadata as untrimmed strings, taking column names from the first file's header.

    Falls back to ``SYMBOL_HEADER`` if there is no header.
    """
    lines = read_files_with_headers(spark, folder)
    header = (
        lines.filter("is_header")
        .agg(F.min_by(F.expr(_QUOTABLE_CELLS), "file_name"))
        .first()[0]
    )
    return _with_cells(
        lines.filter("NOT is_header"),
        _QUOTABLE_CELLS,
        map(column_name, header or SYMBOL_HEADER),
    )


def read_symbol_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pipe-delimited symbol list. ``list_order`` sorts rows by file name, then line order."""
    lines = read_files_with_headers(spark, folder).filter("NOT is_header")
    lines_with_order = lines.withColumn(
        "list_order", F.struct("file_name", "line_order")
    )
    return _with_cells(
        lines_with_order,
        rf"split(line_text, r'\|', {len(SYMBOL_COLUMNS) + 1})",
        SYMBOL_COLUMNS,
        "list_order",
    )


def read_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the multi-line JSON document of code definitions; see ``flatten_definitions``."""
    return flatten_definitions(
        spark.read.text(folder, wholetext=True, pathGlobFilter=DEFINITIONS_FILE)
    )


def parse_landed_definitions(lines: DataFrame) -> DataFrame:
    """Parse code definitions from landed lines; see ``flatten_definitions``."""
    return flatten_definitions(
        get_file_text(lines, DEFINITIONS_FOLDER, DEFINITIONS_FILE)
    )


def flatten_definitions(document: DataFrame) -> DataFrame:
    """Flatten ``{"Group": {"code": "text"}}`` in column ``value`` into ``(definition, code, meaning)`` rows.

    Groups and codes are parsed as maps, so they need not be known in advance. A malformed
    document produces no rows. For duplicate keys, the last occurrence is kept.
    """
    # from_json stops after the first value. Wrapping in an array turns trailing content into an error or a second element.
    json_array = F.expr("'[' || value || ']'")
    parsed = F.from_json(
        json_array,
        "array<map<string, map<string, string>>>",
        {"allowSingleQuotes": "false"},
    )
    return (
        document.select(parsed.alias("documents"))
        .selectExpr("if(size(documents) = 1, get(documents, 0), NULL) AS groups")
        .selectExpr(
            f"inline({_deduplicate_entries_sql('groups')}) AS (definition, codes)"
        )
        .selectExpr(
            "definition",
            f"inline({_deduplicate_entries_sql('codes')}) AS (code, meaning)",
        )
    )


def _deduplicate_entries_sql(map_column: str) -> str:
    later_keys = f"slice(map_keys({map_column}), i + 2, size({map_column}))"
    return f"filter(map_entries({map_column}), (entry, i) -> NOT array_contains({later_keys}, entry.key))"
