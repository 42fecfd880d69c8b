"""Key and referential integrity checks that report violations without enforcing them. Counts are pre-aggregated."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from salesmart.functions.fingerprints import fingerprint
from salesmart.operators.joins import lookup_join
from salesmart.operators.quality import union_by_name
from salesmart.sources.tables import create_literal_df


@dataclass(frozen=True)
class Key:
    """A primary or unique key of a table, or a foreign key if ``parent`` is set."""

    table: str
    columns: tuple[str, ...]
    parent: "Key | None" = None
    alternate: bool = False

    @property
    def kind(self) -> str:
        """The SQL constraint type."""
        if self.parent:
            return "foreign_key"
        return "unique" if self.alternate else "primary_key"

    @property
    def tables(self) -> set[str]:
        """The tables required to check this key."""
        return {self.table, (self.parent or self).table}

    def __str__(self) -> str:
        declaration = f"{self.table}({', '.join(self.columns)})"
        return f"{declaration} -> {self.parent}" if self.parent else declaration


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once, with their row count in ``key_rows``."""
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("key_rows"))
        .filter("key_rows > 1")
    )


def find_key_conflicts(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Like ``find_duplicate_keys``, but add ``distinct_rows``: 1 for exact duplicates, more for conflicting rows."""
    versions = df.groupBy(*key_columns, *fingerprint(df.columns)).agg(
        F.count("*").alias("_copies")
    )
    counts = versions.groupBy(*key_columns).agg(
        F.sum("_copies").alias("key_rows"), F.count("*").alias("distinct_rows")
    )
    return counts.filter("key_rows > 1")


def with_key_row_count(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add ``key_rows``, the number of rows sharing each row's key, from the output of ``find_duplicate_keys``."""
    key_columns = [column for column in duplicate_keys.columns if column != "key_rows"]
    return lookup_join(df, duplicate_keys, key_columns).fillna({"key_rows": 1})


def find_missing_parent_ids(
    get_table: Callable[[str], DataFrame],
    parents: Mapping[str, DataFrame],
    references: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count ``orphan_rows`` per ``table_name``, ``column_name`` and ``missing_id``, ignoring null references.

    ``parents`` maps names to single-column DataFrames of ids, and ``references`` maps the same names
    to each ``table.column`` that references them. All ids go through one aggregation on numeric
    columns, so there is a single shuffle and no join that a hot key could skew.
    """
    foreign_keys = [
        (parent_no, slot, *reference.split("."))
        for parent_no, parent in enumerate(parents)
        for slot, reference in enumerate(references[parent])
    ]
    parent_dfs = [
        df.selectExpr(f"{n} AS parent_no", f"{df.columns[0]} AS id")
        for n, df in enumerate(parents.values())
    ]
    stack_args = defaultdict(list)
    for parent_no, slot, table, column in foreign_keys:
        stack_args[table].append(f"{parent_no}, {column}, {slot}")
    child_dfs = [
        get_table(table).selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (parent_no, id, slot)"
        )
        for table, args in stack_args.items()
    ]
    counts_sql = ", ".join(
        f"count_if(slot = {slot})" for slot in range(max(map(len, references.values())))
    )
    orphans = (
        union_by_name([*child_dfs, *parent_dfs])
        .filter("id IS NOT NULL")
        .groupBy("parent_no", "id")
        .agg(
            F.expr("bool_or(slot IS NULL) AS is_known"),
            F.expr(f"array({counts_sql}) AS holders"),
        )
        .filter("NOT is_known")
        .selectExpr(
            "parent_no",
            "id AS missing_id",
            "posexplode(holders) AS (slot, orphan_rows)",
        )
        .filter("orphan_rows > 0")
    )
    names = create_literal_df(
        orphans.sparkSession,
        foreign_keys,
        "parent_no int, slot int, table_name string, column_name string",
    )
    return orphans.join(names, ["parent_no", "slot"]).select(
        "table_name", "column_name", "missing_id", "orphan_rows"
    )


def check_keys(tables: Mapping[str, DataFrame], keys: Sequence[Key]) -> DataFrame:
    """Return one row per key with its ``rows_checked``, ``violating_keys`` and ``violating_rows``.

    A primary or unique key is violated by a value that is duplicated or contains a null, a foreign
    key by a fully non-null value missing from its parent. Each table is scanned once, however many
    keys involve it, and all keys share one shuffle. A table absent from ``tables`` is treated as empty.
    """

    def unpivot_key_values(table: str) -> DataFrame:
        # Parent values are grouped with child values at weight 0, marking them as present without being counted.
        uses = [
            (key_no, key, 1) for key_no, key in enumerate(keys) if key.table == table
        ]
        uses += [
            (key_no, key.parent, 0)
            for key_no, key in enumerate(keys)
            if key.parent and key.parent.table == table
        ]
        stack_args = ", ".join(
            f"{key_no}, {keys[key_no].parent is None}, {weight}, {_key_value_sql(tables[table], key.columns)}"
            for key_no, key, weight in uses
        )
        output_columns = "key_no, identifies, weight, id, rest, incomplete"
        return tables[table].selectExpr(
            f"stack({len(uses)}, {stack_args}) AS ({output_columns})"
        )

    required_tables = {key.table for key in keys} | {
        key.parent.table for key in keys if key.parent
    }
    key_values = union_by_name(
        unpivot_key_values(table) for table in tables if table in required_tables
    )
    violation_counts = (
        key_values.groupBy("key_no", "identifies", "id", "rest", "incomplete")
        .agg(F.sum("weight").alias("holders"), F.expr("min(weight) = 0 AS has_parent"))
        .withColumn(
            "broken",
            F.expr(
                "if(identifies, incomplete OR holders > 1, NOT (incomplete OR has_parent))"
            ),
        )
        .groupBy("key_no")
        .agg(
            F.expr("sum(holders) AS rows_checked"),
            F.expr("count_if(broken) AS violating_keys"),
            F.expr("sum(holders) FILTER (WHERE broken) AS violating_rows"),
        )
    )
    declared_keys = create_literal_df(
        key_values.sparkSession,
        ((n, key.table, key.kind, str(key)) for n, key in enumerate(keys)),
        "key_no int, table_name string, constraint_kind string, declaration string",
    )
    return (
        declared_keys.join(violation_counts, "key_no", "left").drop("key_no").fillna(0)
    )


def build_key_check_report(
    tables: Mapping[str, DataFrame],
    keys: Sequence[Key],
    delivered_tables: Collection[str],
) -> DataFrame:
    """Run ``check_keys`` and add each key's columns, parent table and ``status`` (``holds`` or ``violated``).

    If the table or its parent is not in ``delivered_tables``, the status is ``not_checked`` and the
    violation counts are null.
    """
    key_metadata = create_literal_df(
        next(iter(tables.values())).sparkSession,
        (
            (
                str(key),
                ",".join(key.columns),
                key.parent and key.parent.table,
                set(delivered_tables) >= key.tables,
            )
            for key in keys
        ),
        "declaration string, key_columns string, parent_table string, checked boolean",
    )
    results = check_keys(tables, keys).join(key_metadata, "declaration")
    return results.selectExpr(
        "table_name",
        "constraint_kind",
        "key_columns",
        "parent_table",
        "rows_checked",
        *(
            f"if(checked, {column}, NULL) AS {column}"
            for column in ("violating_keys", "violating_rows")
        ),
        "CASE WHEN NOT checked THEN 'not_checked' WHEN violating_rows > 0 THEN 'violated' ELSE 'holds' END AS status",
    )


def _key_value_sql(df: DataFrame, columns: Sequence[str]) -> str:
    """Build SQL that casts any key to a common schema: a leading integer, the rest as strings, and a has-null flag."""
    leading, *rest = (
        columns
        if isinstance(df.schema[columns[0]].dataType, IntegralType)
        else ("NULL", *columns)
    )
    rest_sql = (
        f"array({', '.join(f'string({column})' for column in rest)})"
        if rest
        else "cast(NULL AS array<string>)"
    )
    return f"bigint({leading}), {rest_sql}, {' OR '.join(f'{column} IS NULL' for column in columns)}"
