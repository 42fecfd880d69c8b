"""Document keys, and helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> Column:
    """Build a ``key`` that identifies and orders documents: by ``doc_id`` (nulls last), then by text hash.

    Rows with the same id but different texts are therefore distinct documents. Duplicate rows share
    a key, so they count as one document and have no relative order.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.hash("text").alias("variant")).alias("key")


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.nullif(key["id"], F.lit(_NULL_ID_SENTINEL))


def pack_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into a ``row`` struct column, alongside the given working columns."""
    return df.select(F.struct("*").alias("row"), *columns)


def unpack_rows(packed: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct and add the result columns, replacing existing columns of the same name."""
    field_names = packed.schema["row"].dataType.names
    input_columns = {
        name.lower() if name.lower() in result_columns else name: F.col("row")[name]
        for name in field_names
    }
    return packed.select(
        *(
            column.alias(name)
            for name, column in (input_columns | result_columns).items()
        )
    )


def unpack_rewritten_rows(packed: DataFrame, **result_columns: Column) -> DataFrame:
    """Call ``unpack_rows`` with the rewritten ``text`` column, updating ``n_chars`` (if present) where it changed."""
    if "n_chars" in packed.schema["row"].dataType.names:
        result_columns["n_chars"] = F.expr(
            "if(text <=> row.text, row.n_chars, length(text))"
        )
    return unpack_rows(packed, text=F.col("text"), **result_columns)
