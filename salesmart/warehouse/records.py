"""Parse extract lines into records and split records into cells.

Most extracts are *quoted*: anywhere in a field, ``"`` opens a quoted section in which tabs and newlines
are literal and ``""`` is an escaped quote. Extracts in the regular delivery are unquoted, with one record
per line. Reviews are also unquoted, but their comments contain unescaped newlines.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.operators.quality import union_by_name
from salesmart.operators.running import running_max
from salesmart.sources.lines import get_folder_lines
from salesmart.warehouse.layouts import LAYOUTS

# Extracts included in the regular delivery; the others arrive only with a full installation.
DELIVERED_EXTRACTS = (
    "Address",
    "BillOfMaterials",
    "Document",
    "ProductDocument",
    "PurchaseOrderHeader",
    "PurchaseOrderDetail",
    "TransactionHistory",
    "TransactionHistoryArchive",
    "WorkOrder",
)
# For each extract with unescaped newlines, the regex that matches the first line of a record.
RECORD_START_PATTERNS = {"ProductReview": r"^\d+\t\d+\t"}
QUOTED_EXTRACTS = tuple(
    name
    for name in LAYOUTS
    if name not in (*DELIVERED_EXTRACTS, *RECORD_START_PATTERNS)
)

# The ``flaw`` value for continuation chunks of an oversized record. These chunks are not separate records.
CONTINUED = "continued"

_FILE_COLUMNS = ["folder", "file_name"]
_BLOCK_LINES = 2**14


def parse_records(lines: DataFrame, extracts: Collection[str]) -> DataFrame:
    """Parse the given extracts into records, each with its first line's columns, ``multi_line`` and ``flaw``.

    ``flaw`` is null, ``unfinished`` if the file ends mid-record, or ``too_long``.
    Input that is already parsed is only filtered to the given extracts.
    """
    if "flaw" in lines.columns:
        return lines.filter(F.col("folder").isin(*extracts))
    unquoted, quoted = (
        [name for name in extracts if name in group]
        for group in (DELIVERED_EXTRACTS, QUOTED_EXTRACTS)
    )
    record_dfs = [
        _parse_multiline_records(get_folder_lines(lines, name), name)
        for name in extracts
        if name in RECORD_START_PATTERNS
    ]
    if unquoted:
        record_dfs.append(
            _parse_single_line_records(get_folder_lines(lines, *unquoted))
        )
    if quoted:
        record_dfs.append(_parse_quoted_records(get_folder_lines(lines, *quoted)))
    return union_by_name(record_dfs)


def split_cells_sql(extract: str) -> str:
    """Return SQL that splits a record's ``line_text`` into cells. Empty cells are null unless quoted."""
    tab_split_sql = r"transform(split(line_text, '\t'), cell -> nullif(cell, ''))"
    if extract not in QUOTED_EXTRACTS:
        return tab_split_sql
    fields_sql = (
        r"""regexp_extract_all(line_text || '\t', r'\G((?:[^\t"]++|"[^"]*+")*+)\t')"""
    )
    # An escaped (doubled) quote is parsed as the end of one quoted section and the start of the next.
    unquote_sql = """regexp_replace(nullif(cell, ''), '"([^"]*+)"(?=("?))', '$1$2')"""
    return f"""if(contains(line_text, '"'), transform({fields_sql}, cell -> {unquote_sql}), {tab_split_sql})"""


def unquoted_line_sql(extract: str) -> str:
    """Return SQL that rebuilds a record from its unquoted ``cells``, replacing embedded tabs with spaces."""
    joined_cells_sql = (
        r"array_join(transform(cells, cell -> replace(cell, '\t', ' ')), '\t', '')"
    )
    return (
        f"""if(contains(line_text, '"'), {joined_cells_sql}, line_text)"""
        if extract in QUOTED_EXTRACTS
        else "line_text"
    )


def _parse_single_line_records(lines: DataFrame) -> DataFrame:
    columns = ("line_no", "line_text", "false AS multi_line", "string(NULL) AS flaw")
    return lines.filter("line_text != ''").selectExpr(*_FILE_COLUMNS, *columns)


def _concat_lines_sql() -> str:
    return r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"


def _parse_quoted_records(lines: DataFrame) -> DataFrame:
    """Parse quoted records. A line with an odd quote count (a ``switch``) opens or closes a multiline record.

    Files are partitioned into blocks of lines, and each block is joined to the quote state of the preceding
    blocks, so that no window partition holds all the lines of a large file.
    """
    has_odd_quotes = (
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 1"""
    )
    flagged_lines = lines.selectExpr(
        "*",
        f"line_no div {_BLOCK_LINES} AS block",
        f"if({has_odd_quotes}, line_no, NULL) AS switch",
    )
    file_window = Window.partitionBy(*_FILE_COLUMNS)
    preceding_blocks = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_unclosed_quote = F.sum("switches").over(file_window) % 2 == 1
    block_states = (
        flagged_lines.groupBy(*_FILE_COLUMNS, "block")
        .agg(
            F.count("switch").alias("switches"),
            F.max("switch").alias("last_switch"),
            F.max("line_no").alias("last"),
        )
        .select(
            *_FILE_COLUMNS,
            "block",
            F.zeroifnull(F.sum("switches").over(preceding_blocks)).alias(
                "switches_before"
            ),
            F.max("last_switch").over(preceding_blocks).alias("switch_before"),
            F.when(has_unclosed_quote, F.max("last_switch").over(file_window)).alias(
                "never_closed"
            ),
            F.max("last").over(file_window).alias("last_line"),
        )
    )
    preceding_lines = (
        Window.partitionBy(*_FILE_COLUMNS, "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        F.col("switches_before") + F.count("switch").over(preceding_lines)
    ) % 2 == 1
    previous_switch = F.greatest("switch_before", F.max("switch").over(preceding_lines))
    record_start = F.when(is_continuation, previous_switch).otherwise(F.col("switch"))
    lines_with_start = flagged_lines.join(
        block_states, [*_FILE_COLUMNS, "block"]
    ).withColumn("start", record_start)
    # An unterminated record may span the rest of a huge file, so keep only its first line.
    multiline_records = (
        lines_with_start.filter(
            "start IS NOT NULL AND (line_no > never_closed) IS NOT TRUE"
        )
        .groupBy(*_FILE_COLUMNS, "start", "never_closed", "last_line")
        .agg(F.expr(f"{_concat_lines_sql()} AS line_text"))
        .selectExpr(
            *_FILE_COLUMNS,
            "start AS line_no",
            "line_text",
            "last_line > start AS multi_line",
            "if(start = never_closed, 'unfinished', NULL) AS flaw",
        )
    )
    return _parse_single_line_records(lines_with_start.filter("start IS NULL")).union(
        multiline_records
    )


def _parse_multiline_records(lines: DataFrame, extract: str) -> DataFrame:
    record_start = F.when(
        F.col("line_text").rlike(RECORD_START_PATTERNS[extract]), F.col("line_no")
    )
    # Each newline counts toward a text field's maximum length, which bounds the line count of a valid record.
    # Longer records are aggregated in chunks of that size, all keyed by the record's first line number.
    max_lines = 1 + sum(
        field.max_length or 0 for field in LAYOUTS[extract].fields.values()
    )
    chunked_lines = (
        running_max(lines, "start", record_start, ["line_no"], ["file_name"])
        .withColumn("start", F.coalesce("start", "line_no"))
        .withColumn("piece", F.expr(f"(line_no - start) div {max_lines}"))
    )
    chunk_text = F.expr(rf"trim(TRAILING '\n' FROM {_concat_lines_sql()}) AS line_text")
    chunks = (
        chunked_lines.groupBy(*_FILE_COLUMNS, "start", "piece")
        .agg(chunk_text)
        .filter("line_text != ''")
    )
    oversized = chunked_lines.filter("piece > 0 AND line_text != ''").selectExpr(
        "file_name", "start", "'too_long' AS flaw"
    )
    return lookup_join(chunks, oversized.distinct(), ["file_name", "start"]).selectExpr(
        *_FILE_COLUMNS,
        "start AS line_no",
        "line_text",
        r"flaw IS NOT NULL OR contains(line_text, '\n') AS multi_line",
        f"if(piece > 0, '{CONTINUED}', flaw) AS flaw",
    )
