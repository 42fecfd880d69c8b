"""Alias views, such as ``sa.soh``, that expose a table with its key copied to a leading ``id`` column."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.quality import union_by_name
from salesmart.sinks.catalog import Database

# Maps each nested source table to its alias and key column.
SOURCE_ALIASES = {
    "business_entities": ("pe.be", "businessentityid"),
    "addresses": ("pe.a", "addressid"),
    "employees": ("hr.e", "businessentityid"),
    "job_candidates": ("hr.jc", "jobcandidateid"),
    "products": ("pr.p", "productid"),
    "product_models": ("pr.pm", "productmodelid"),
    "sales_order_header": ("sa.soh", "salesorderid"),
    "sales_order_detail": ("sa.sod", "salesorderdetailid"),
}


def publish_alias(
    database: Database, view: str, table: str, id_column: str | None
) -> None:
    """Create or replace a catalog table's alias view, adding ``id`` only if ``id_column`` is given."""
    columns = f"{id_column} AS id, *" if id_column else "*"
    database.create_view(view, f"SELECT {columns} FROM {table}")


def publish_source_aliases(source_db: Database) -> list[str]:
    """Publish alias views for the registered source tables and return their names."""
    for table, (name, id_column) in SOURCE_ALIASES.items():
        schema, view = name.split(".")
        database = Database(source_db.spark, schema, (source_db.root / schema).path)
        publish_alias(database, view, source_db.full_name(table), id_column)
    return [name for name, _ in SOURCE_ALIASES.values()]


def describe_aliases(spark: SparkSession, view_names: Iterable[str]) -> DataFrame:
    """Query each alias view for its column count, row count, distinct ID count and ID range."""

    def profile_view(name: str) -> DataFrame:
        view_df = spark.table(name)
        return view_df.selectExpr(
            f"'{name}' AS view_name",
            f"{len(view_df.columns)} AS column_count",
            "count(*) AS row_count",
            "count(DISTINCT id) AS distinct_ids",
            "min(id) AS min_id",
            "max(id) AS max_id",
        )

    return union_by_name(map(profile_view, view_names))
