"""Character-by-character Python extract parser, used as a reference implementation for the Spark jobs."""

import datetime
import re
from collections import defaultdict
from decimal import Decimal
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from salesmart.functions import cells
from salesmart.sources.tables import get_table_path
from salesmart.warehouse.layouts import LAYOUTS


def parse_quoted_records(lines):
    """Yield ``(start_line_no, is_multiline, fields)`` per TSV record; ``fields`` is None for an unclosed quote."""
    text = "\n".join(line.removesuffix("\r") for line in lines) + "\n"
    fields = [None]
    in_quotes = False
    prev_char = ""
    start_line_no = 1
    line_no = 1
    for char in text:
        if char == '"':
            fields[-1] = (fields[-1] or "") + '"' * (prev_char == '"' and not in_quotes)
            in_quotes = not in_quotes
        elif in_quotes or char not in "\t\n":
            fields[-1] = (fields[-1] or "") + char
        elif char == "\t":
            fields.append(None)
        else:
            if fields != [None]:
                yield start_line_no, line_no > start_line_no, fields
            fields, start_line_no = [None], line_no + 1
        line_no = line_no + (char == "\n")
        prev_char = char
    if in_quotes:
        yield start_line_no, len(lines) > start_line_no, None


def parse_cell(text, field):
    """Parse a cell, raising ValueError if it violates the field's type or constraints."""
    cell_type = field.cell
    if text is None:
        is_valid = not field.required
        value = "/" if cell_type is cells.HIERARCHY_ID else None
    elif cell_type.shape and not re.fullmatch(
        cell_type.shape.replace(r"\p{XDigit}", "[0-9a-fA-F]"), text, re.ASCII
    ):
        is_valid, value = False, None
    elif bits := {
        cells.SMALLINT: 15,
        cells.INT: 31,
        cells.BIGINT: 63,
        cells.FLAG: 1,
    }.get(cell_type):
        is_valid = -(2**bits) <= int(text) < 2**bits
        value = int(text)
    elif decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", cell_type.spark_type):
        is_valid = abs(Decimal(text)) < 10 ** (
            int(decimal_match[1]) - int(decimal_match[2])
        )
        value = Decimal(text)
    elif cell_type in (cells.DATE, cells.TIMESTAMP):
        is_valid = True
        value = datetime.datetime.fromisoformat(text[:26])
    else:
        value = text.rstrip(" ") if cell_type is cells.PADDED_TEXT else text
        is_valid = (
            len(text) % 2 == 0
            if cell_type is cells.HIERARCHY_ID
            else len(value) <= (field.max_length or len(value))
        )
    if not is_valid:
        raise ValueError(text)
    return value


@cache
def judged_records(data_dir):
    """Parse and validate ``warehouse_lines``, returning the records grouped by extract.

    Each record has ``origin``, ``spans`` and ``outcome`` keys, plus its parsed values unless it is malformed.
    """
    lines_by_file = defaultdict(list)
    records_by_extract = defaultdict(list)
    for row in (
        pq.read_table(get_table_path(data_dir, "warehouse_lines"))
        .sort_by("line_no")
        .to_pylist()
    ):
        lines_by_file[row["folder"], row["file_name"]].append(row["line_text"])
    for (extract, file_name), lines in lines_by_file.items():
        for line_no, is_multiline, raw_values in parse_quoted_records(lines):
            try:
                cell_field_pairs = zip(
                    raw_values or (), LAYOUTS[extract].fields.items(), strict=True
                )
                values = {
                    column: parse_cell(text, field)
                    for text, (column, field) in cell_field_pairs
                } | {"outcome": "valid"}
            except ValueError:
                values = {"outcome": "malformed"}
            records_by_extract[extract].append(
                values | {"origin": (file_name, line_no), "spans": is_multiline}
            )
    for extract, records in records_by_extract.items():
        if well_formed := [
            record for record in records if record["outcome"] == "valid"
        ]:
            table = pa.table(
                {
                    column: [record[column] for record in well_formed]
                    for column in LAYOUTS[extract].fields
                }
            )
            predicate = " AND ".join(
                f"({rule})" for rule in ["true", *LAYOUTS[extract].rules.values()]
            )
            rule_results = (
                duckdb.from_arrow(table)
                .project(predicate.format(as_of="2014-07-01"))
                .fetchall()
            )
            for record, (passed,) in zip(well_formed, rule_results, strict=True):
                record["outcome"] = "rule" if passed is False else "valid"
    return records_by_extract
