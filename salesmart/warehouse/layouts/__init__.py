"""Registry of the warehouse's 68 extract layouts by name, and the metadata derived from them."""

from collections.abc import Collection

from salesmart.operators.keys import Key
from salesmart.warehouse.layouts import (
    humanresources,
    person,
    production,
    purchasing,
    sales,
)
from salesmart.warehouse.layouts.fields import Generated, Layout

SCHEMAS = {
    "person": person.LAYOUTS,
    "humanresources": humanresources.LAYOUTS,
    "production": production.LAYOUTS,
    "purchasing": purchasing.LAYOUTS,
    "sales": sales.LAYOUTS,
}
# Maps each schema to the schema that contains its alias views.
ALIAS_SCHEMAS = {
    "person": "pe",
    "humanresources": "hr",
    "production": "pr",
    "purchasing": "pu",
    "sales": "sa",
}

LAYOUTS = {layout.name: layout for layouts in SCHEMAS.values() for layout in layouts}
SCHEMA_OF = {
    layout.name: schema for schema, layouts in SCHEMAS.items() for layout in layouts
}
ENCODINGS = {
    name: "ISO-8859-1" if name in ("Address", "JobCandidate") else "UTF-8"
    for name in LAYOUTS
}


def get_declared_keys(extracts: Collection[str]) -> list[Key]:
    """Return the primary keys of the given extracts and the foreign keys between them."""
    keys = [Key(name, LAYOUTS[name].key) for name in extracts]
    for name in extracts:
        layout = LAYOUTS[name]
        references = {
            (column,): field.parent for column, field in layout.fields.items()
        }
        keys += [
            Key(name, columns, Key(parent, LAYOUTS[parent].key))
            for columns, parent in {**references, **layout.composite_references}.items()
            if parent in extracts
        ]
    return keys


def get_alternate_keys(extracts: Collection[str]) -> list[Key]:
    """Return the alternate keys (unique constraints) of the given extracts."""
    return [
        Key(name, (column,), alternate=True)
        for name in extracts
        for column in LAYOUTS[name].unique
    ]
