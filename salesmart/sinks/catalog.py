"""Manage tables and views in the Spark catalog."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salesmart.sinks.folders import HadoopFolder
from salesmart.sinks.workspace import get_named_folder
from salesmart.sources.tables import SCHEMAS, get_table_path

QUARANTINE_COLUMNS = ("folder", "file_name", "line_no", "reason", "line_text")
_QUARANTINE_SCHEMA = StructType(
    [
        StructField(name, LongType() if name == "line_no" else StringType())
        for name in QUARANTINE_COLUMNS
    ]
)

_RETAINED_VERSION_COUNT = 2
# Versions written and published by this process, keyed by table folder.
_WRITTEN_VERSIONS: dict[str, list[str]] = defaultdict(list)


class Database:
    """A catalog database of versioned Parquet tables under a single root folder.

    Replacing a table writes a new version and then updates the table's location. The previous
    version stays readable if the write fails, and stays available to in-flight readers if it
    succeeds. Each process retains the last two versions it wrote. Versions from earlier runs are
    never deleted; use ``find_superseded_versions`` to list them.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = HadoopFolder(spark, HadoopFolder(spark, root).qualified())
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_sql_string(self.root.path)}"
        )

    @classmethod
    def in_workspace(cls, spark: SparkSession, name: str) -> Database:
        """Create a database in the application's scratch space, for callers with no explicit location."""
        return cls(spark, name, get_named_folder(spark, name))

    def full_name(self, table_name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.name}`.`{table_name}`"

    def table(self, table_name: str) -> DataFrame:
        """Return a table or view as a DataFrame."""
        return self.spark.table(self.full_name(table_name))

    def replace(
        self, table_name: str, df: DataFrame, description: str = ""
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the stored table."""
        version = (self.root / table_name).next_version()
        df.write.parquet(version.path)
        version.mark_complete()
        table_df = self.register(table_name, version.path, df.schema, description)
        self._retire_own_versions(table_name, version)
        return table_df

    def replace_with_quarantine(
        self,
        table_name: str,
        validated_df: DataFrame,
        description: str = "",
        show_values: bool = False,
    ) -> DataFrame:
        """Replace a table and ``<table_name>_quarantine`` in one pass, and return the accepted rows.

        ``validated_df`` must contain the table's columns and ``QUARANTINE_COLUMNS``. Rows with a non-null
        ``reason`` are quarantined. If ``show_values`` is set, the quarantine also exposes the table's columns.
        """
        version = (self.root / table_name).next_version()
        schema = StructType(
            [
                field
                for field in validated_df.schema
                if field.name not in QUARANTINE_COLUMNS
            ]
        )
        validated_df.selectExpr(
            *(f"`{column}`" for column in schema.names),
            *(
                f"if(reason IS NULL, NULL, {column}) AS {column}"
                for column in QUARANTINE_COLUMNS
            ),
            "if(reason IS NULL, 'accepted', 'rejected') AS outcome",
        ).write.partitionBy("outcome").parquet(version.path)
        version.mark_complete()
        accepted_df = self._register_outcomes(
            table_name, version, schema, description, show_values
        )
        self._retire_own_versions(table_name, version)
        return accepted_df

    def clear_with_quarantine(
        self, table_name: str, schema: StructType, description: str = ""
    ) -> None:
        """Replace a table and its quarantine with empty tables."""
        version = (self.root / table_name).next_version()
        version.mark_complete()
        self._register_outcomes(table_name, version, schema, description)

    def attach_with_quarantine(
        self, table_name: str, schema: StructType, description: str = ""
    ) -> None:
        """Register the latest version of a table and its quarantine written by another session."""
        self._register_outcomes(
            table_name, self._stored_version(table_name), schema, description
        )

    def attach(self, table_name: str, description: str = "") -> DataFrame:
        """Register the latest version of a table that another session wrote with ``replace``."""
        path = self._stored_version(table_name).path
        return self.register(
            table_name, path, self.spark.read.parquet(path).schema, description
        )

    def _stored_version(self, table_name: str) -> HadoopFolder:
        version = (self.root / table_name).current_version()
        if version is None:
            raise FileNotFoundError(
                f"no table {table_name} is stored under {self.root.path}"
            )
        return version

    def _retire_own_versions(
        self, table_name: str, current_version: HadoopFolder
    ) -> None:
        version_names = _WRITTEN_VERSIONS[(self.root / table_name).path]
        version_names[:] = [
            *(name for name in version_names if name < current_version.name),
            current_version.name,
        ]
        while len(version_names) > _RETAINED_VERSION_COUNT:
            (self.root / table_name / version_names.pop(0)).discard()

    def _register_outcomes(
        self,
        table_name: str,
        version: HadoopFolder,
        schema: StructType,
        description: str,
        show_values: bool = False,
    ) -> DataFrame:
        accepted_dir = version / "outcome=accepted"
        rejected_dir = version / "outcome=rejected"
        accepted_dir.create()
        rejected_dir.create()
        quarantine_schema = StructType(
            [*_QUARANTINE_SCHEMA, *(schema if show_values else ())]
        )
        self.register(
            f"{table_name}_quarantine",
            rejected_dir.path,
            quarantine_schema,
            f"Input rejected from {table_name}.",
        )
        return self.register(table_name, accepted_dir.path, schema, description)

    def register(
        self, table_name: str, path: str, schema: StructType, description: str = ""
    ) -> DataFrame:
        """Register Parquet files in place as an external table, with column comments from ``schema``."""
        catalog = self.spark.catalog
        name = self.full_name(table_name)
        location = HadoopFolder(self.spark, path).qualified()
        if catalog.tableExists(name):
            existing = catalog.getTable(name)
            if existing.tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and is not an external table; it is left as it is"
                )
            if (existing.description or "") == description and _get_column_signatures(
                self.table(table_name).schema
            ) == _get_column_signatures(schema):
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}"
                )
                return self.table(table_name)
            self.spark.sql(f"DROP TABLE {name}")
        return catalog.createTable(name, location, "parquet", schema, description)

    def create_view(self, view_name: str, query: str) -> None:
        """Create or replace a view from a SQL query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view_name)} AS {query}")


def _get_column_signatures(schema: StructType) -> list[tuple]:
    return [(field.simpleString(), field.metadata.get("comment")) for field in schema]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def find_superseded_versions(
    root: HadoopFolder, depth: int = 2
) -> Iterator[HadoopFolder]:
    """Yield superseded table versions, which are no longer read, searching up to ``depth`` levels below ``root``."""
    for folder in root.subfolders():
        if folder.name.startswith("_") or "=" in folder.name:
            continue
        if current := folder.current_version():
            yield from (
                folder.version(number)
                for number in folder.version_numbers()
                if number < int(current.name)
            )
        elif depth > 1:
            yield from find_superseded_versions(folder, depth - 1)


def register_sources(
    spark: SparkSession, data_dir: str, tables: Iterable[str], database: str = "source"
) -> Database:
    """Register the given source tables in ``data_dir`` as external tables."""
    source_db = Database.in_workspace(spark, database)
    for table_name in tables:
        source_db.register(
            table_name,
            get_table_path(data_dir, table_name),
            StructType.fromDDL(SCHEMAS[table_name]),
        )
    return source_db


def add_schema_comments(
    schema: StructType, descriptions: Mapping[str, str]
) -> StructType:
    """Return the schema with a comment on each column listed in ``descriptions``."""
    return StructType(
        [
            (
                StructField(
                    field.name,
                    field.dataType,
                    metadata={"comment": descriptions[field.name]},
                )
                if field.name in descriptions
                else field
            )
            for field in schema
        ]
    )


def with_column_comments(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Attach column comments, which are persisted to the Parquet files and the catalog on write."""
    return df.to(add_schema_comments(df.schema, descriptions))


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a session-scoped temporary view of ``df`` and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
