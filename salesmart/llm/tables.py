"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.spreading import repartition_small_input
from salesmart.sources.tables import get_table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

_BYTES_PER_TASK = 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return repartition_small_input(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(
            get_table_path(data_dir, "documents")
        ),
        _BYTES_PER_TASK,
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table from ``data_dir``."""
    return repartition_small_input(
        spark.read.schema(PAGES_SCHEMA).parquet(get_table_path(data_dir, "pages")),
        _BYTES_PER_TASK,
    )
