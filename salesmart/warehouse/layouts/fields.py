"""Field types and helpers for declaring extract layouts."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from salesmart.functions import cells
from salesmart.operators.quality import Rules


class Generated(Enum):
    """Default values generated at load time."""

    LOAD_TIME = "the load time"
    NEW_UUID = "a new identifier"


@dataclass(frozen=True)
class Field:
    """A tab-separated field. Computed fields, those with a ``formula``, appear in the source but are not stored."""

    cell: cells.CellType
    required: bool = True
    max_length: int | None = None
    default: str | Generated | None = None
    parent: str | None = None
    formula: str | None = None
    padding_counts: bool = True


@dataclass(frozen=True)
class Layout:
    """The schema and constraints of an extract and its target table.

    ``name`` is the extract's folder name and, in lower case, the table name. ``fields`` are in source
    order. ``alias`` names the table's alias view, which exposes column ``alias_id`` as ``id``.
    ``composite_references`` lists the composite foreign keys, and ``unique`` the fields other
    than the primary key that have a unique constraint.
    """

    name: str
    description: str
    fields: Mapping[str, Field]
    key: tuple[str, ...]
    alias: str
    alias_id: str | None
    rules: Rules = field(default_factory=dict)
    composite_references: Mapping[tuple[str, ...], str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        """The unqualified table name."""
        return self.name.lower()

    @property
    def stored_columns(self) -> list[str]:
        """The names of all non-computed fields."""
        return [
            name
            for name, field_spec in self.fields.items()
            if field_spec.formula is None
        ]


def layout(
    name: str,
    alias: str,
    description: str,
    fields: Mapping[str, Field],
    key: tuple[str, ...] = (),
    **options
) -> Layout:
    """Create an extract layout. The primary key and the alias view's ``id`` default to the first field."""
    first_field = next(iter(fields))
    return Layout(
        name,
        description,
        fields,
        key or (first_field,),
        alias,
        **{"alias_id": first_field, **options}
    )


ID = Field(cells.BIGINT)
INT = Field(cells.INT)
SMALLINT = Field(cells.SMALLINT)
MONEY = Field(cells.exact_decimal(19, 4))
QUANTITY = Field(cells.exact_decimal(8, 2))
HOURS = Field(cells.exact_decimal(9, 4))
FLAG = Field(cells.FLAG)
DATE = Field(cells.DATE)
TIME = Field(cells.TIME_OF_DAY)
TIMESTAMP = Field(cells.TIMESTAMP)
NODE = Field(cells.HIERARCHY_ID)


def text(max_length: int) -> Field:
    """Create a text field of at most ``max_length`` characters."""
    return Field(cells.TEXT, max_length=max_length)


def code(width: int) -> Field:
    """Create a code field of at most ``width`` characters after trailing spaces are trimmed."""
    return Field(cells.PADDED_TEXT, max_length=width, padding_counts=False)


def padded(width: int) -> Field:
    """Create a text field of at most ``width`` characters including padding, stored without trailing spaces."""
    return Field(cells.PADDED_TEXT, max_length=width)


def optional(base: Field) -> Field:
    """Return a nullable copy of ``base``."""
    return replace(base, required=False)


def default(base: Field, value: str | Generated) -> Field:
    """Return a copy of ``base`` with a default that can be used to fill empty values."""
    return replace(base, default=value)


def foreign_key(parent: str, base: Field = ID) -> Field:
    """Return a copy of ``base`` that references the primary key of the ``parent`` extract."""
    return replace(base, parent=parent)


def computed(base: Field, formula: str) -> Field:
    """Create a field that the source system derives from other fields using the SQL ``formula``."""
    return replace(base, required=False, formula=formula)


NAME = text(50)
LONG_TEXT = Field(cells.TEXT, required=False)
XML = LONG_TEXT
TIMESTAMP_DEFAULT_NOW = default(TIMESTAMP, Generated.LOAD_TIME)
MONEY_DEFAULT_ZERO = default(MONEY, "0")

# Trailing audit fields and validity period fields shared across extracts.
MODIFIED_DATE_FIELDS = {"modifieddate": TIMESTAMP_DEFAULT_NOW}
AUDIT_FIELDS = {
    "rowguid": default(Field(cells.UUID), Generated.NEW_UUID),
    **MODIFIED_DATE_FIELDS,
}
PERIOD_FIELDS = {"startdate": TIMESTAMP, "enddate": optional(TIMESTAMP)}
PERIOD_RULES = {"enddate": "enddate >= startdate"}
