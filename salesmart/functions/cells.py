"""Strict parsing of raw strings into typed values.

Spark's built-in casts are lenient: they trim, round, and accept ``2024`` as a date. Each type here
first validates the whole string against a regex, so invalid input returns null and never raises.
"""

from collections.abc import Callable
from dataclasses import dataclass

from salesmart.functions.hierarchy import node_path_sql


@dataclass(frozen=True)
class CellType:
    """A Spark type with an optional input regex (``shape``) and an optional converter that replaces the cast."""

    spark_type: str
    shape: str | None = None
    convert: Callable[[str], str] | None = None

    def convert_sql(self, text: str) -> str:
        """Return SQL that converts a string already matching ``shape``; out-of-range values become null."""
        return (
            self.convert(text)
            if self.convert
            else f"try_cast({text} AS {self.spark_type})"
        )

    def read_sql(self, text: str) -> str:
        """Return SQL that validates and converts a string expression; invalid values become null."""
        value = self.convert_sql(text)
        return (
            rf"CASE WHEN {text} RLIKE r'\A(?:{self.shape})\z' THEN {value} END"
            if self.shape
            else value
        )


def exact_decimal(precision: int, scale: int) -> CellType:
    """Return a cell type for plain decimals, such as ``.50`` or ``-3``, that fit without rounding."""
    return CellType(
        f"decimal({precision},{scale})", rf"-?(?=\.?\d)\d*(\.\d{{0,{scale}}}0*)?"
    )


_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
_UUID_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"

TEXT = CellType("string", convert=lambda text: text)
PADDED_TEXT = CellType("string", convert=lambda text: f"rtrim({text})")
SMALLINT = CellType("smallint", r"-?\d+")
INT = CellType("int", r"-?\d+")
BIGINT = CellType("bigint", r"-?\d+")
FINITE_DOUBLE = CellType(
    "double",
    r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    lambda text: f"if(abs(try_cast({text} AS double)) < double('inf'), try_cast({text} AS double), NULL)",
)
FLAG = CellType("boolean", "[01]")
DATE = CellType("date", _DATE_PATTERN)
TIMESTAMP = CellType("timestamp_ntz", f"{_DATE_PATTERN} {_TIME_PATTERN}")
TIME_OF_DAY = CellType("string", _TIME_PATTERN, lambda text: f"left({text}, 8)")
UUID = CellType(
    "string",
    rf"{_UUID_PATTERN}|\{{{_UUID_PATTERN}\}}",
    lambda text: f"lower(btrim({text}, '{{}}'))",
)
HIERARCHY_ID = CellType("string", r"\p{XDigit}*", node_path_sql)
