"""Shred XML documents into typed columns and rows.

``parse_xml_documents`` sets each row's current element to the document root, ``each_child`` explodes
its children into one row each, and ``with_items`` extracts values relative to the current element.
A document that is malformed or has an unexpected root yields no elements; it never fails the job.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from salesmart.functions import cells, xml
from salesmart.functions.cells import CellType
from salesmart.operators.spreading import repartition_small_input

TRIMMED = CellType("string", convert=lambda text: f"trim({text})")
INTEGER = CellType("int", r"[+-]?\d+")
BOOLEAN = CellType("boolean", "(?i)0|1|true|false")
DATE = CellType(
    "date", f"{cells.DATE.shape}Z?", lambda text: f"try_cast(left({text}, 10) AS date)"
)


def decimal(precision: int, scale: int) -> CellType:
    """Return the cell type for a decimal without an exponent, rounded to ``scale``."""
    return CellType(f"decimal({precision},{scale})", r"[+-]?(\d+\.?\d*|\.\d+)")


@dataclass(frozen=True)
class Item:
    """A field to extract from an XML path such as ``Name/First``, ``Phone[1]/Number`` or ``@Id``.

    Values are cast to type ``cell`` (null if invalid) or, without one, optionally truncated to ``cut`` characters.
    """

    path: str
    cell: CellType | None = None
    cut: int | None = None

    def read_sql(self, text: str) -> str:
        """Build SQL that converts the raw ``text`` expression to the item's value."""
        if self.cell:
            return self.cell.read_sql(text)
        return f"left({text}, {self.cut})" if self.cut else text

    def values_sql(self) -> str:
        """Build SQL for an array of the item's values under the current element, in document order."""
        return f"transform({xml.texts_sql('_element', self.path)}, text -> {self.read_sql('text')})"


XmlItems = Mapping[str, Item]


def get_item_paths(items: XmlItems, parent_path: str = "") -> list[str]:
    """Return the paths that ``parse_xml_documents`` must parse to read ``items`` under ``parent_path``."""
    return [f"{parent_path}/{item.path}".strip("/") for item in items.values()]


def parse_xml_documents(
    rows: DataFrame, column: str, root: str, paths: Iterable[str]
) -> DataFrame:
    """Replace an XML column with each document's root element, parsing only the given ``paths``."""
    return _with_parsed_xml(rows, column, root, paths).selectExpr(
        f"* EXCEPT ({column}, _parsed)", f"{xml.root_sql('_parsed', root)} AS _element"
    )


def _with_parsed_xml(
    rows: DataFrame, column: str, root: str, paths: Iterable[str]
) -> DataFrame:
    # Spark inlines a projected expression into every filter on it; a generator's output is evaluated only once.
    parse_expr = f"explode(array({xml.parse_sql(column, root, paths)})) AS _parsed"
    return (
        repartition_small_input(rows, bytes_per_task=2**15)
        if isinstance(rows, DataFrame)
        else rows
    ).selectExpr("*", parse_expr)


def each_child(rows: DataFrame, name: str, number: str) -> DataFrame:
    """Explode the current element's children called ``name`` into rows, with a 1-based index in column ``number``."""
    children = rows.selectExpr(
        "*", f"posexplode({xml.children_sql('_element', name)}) AS (_position, _child)"
    )
    return children.selectExpr(
        "* EXCEPT (_element, _position, _child)",
        f"_position + 1 AS {number}",
        "array(_child) AS _element",
    )


def with_items(rows: DataFrame, items: XmlItems) -> DataFrame:
    """Add each item's first value as a column."""
    text_exprs = [
        f"{xml.first_text_sql('_element', item.path)} AS {name}"
        for name, item in items.items()
    ]
    value_exprs = [f"{item.read_sql(name)} AS {name}" for name, item in items.items()]
    return rows.selectExpr("*", *text_exprs).selectExpr(
        f"* EXCEPT ({', '.join(items)})", *value_exprs
    )


def shred(rows: DataFrame, column: str, root: str, items: XmlItems) -> DataFrame:
    """Replace the XML column with each item's first value, preserving every input row."""
    return with_items(
        parse_xml_documents(rows, column, root, get_item_paths(items)), items
    ).drop("_element")


def shred_children(
    rows: DataFrame, column: str, root: str, child: str, number: str, items: XmlItems
) -> DataFrame:
    """Return one row per ``child`` of the root, with values extracted from that child only."""
    children = each_child(
        parse_xml_documents(rows, column, root, get_item_paths(items, child)),
        child,
        number,
    )
    return with_items(children, items).drop("_element")


def shred_by_position(
    rows: DataFrame, column: str, root: str, number: str, items: XmlItems
) -> DataFrame:
    """Zip the items' values into one row per position, indexed in column ``number``. Shorter arrays are null-padded."""
    arrays_df = parse_xml_documents(
        rows, column, root, get_item_paths(items)
    ).selectExpr(
        "* EXCEPT (_element)",
        *(f"{item.values_sql()} AS {name}" for name, item in items.items()),
    )
    names = ", ".join(items)
    zipped_df = arrays_df.selectExpr(
        f"* EXCEPT ({names})",
        f"posexplode(arrays_zip({names})) AS (_position, _values)",
    )
    return zipped_df.selectExpr(
        "* EXCEPT (_position, _values)", f"_position + 1 AS {number}", "_values.*"
    )


def filter_malformed_xml(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is non-null but is not a single well-formed XML document."""
    parsed_df = _with_parsed_xml(
        rows.filter(f"{column} IS NOT NULL"), column, "root", []
    )
    return parsed_df.filter(f"NOT {xml.well_formed_sql('_parsed', 'root')}").drop(
        "_parsed"
    )
