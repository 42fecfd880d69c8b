"""Row-level data quality rules and column profiling. Violations are reported, not enforced.

Rules map a name to a SQL condition. As with a CHECK constraint, only false violates a rule; null passes.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

Rules = Mapping[str, str]


def one_of(column: str, *codes: str) -> str:
    """Build a SQL condition that ``column`` is one of the upper-case ``codes``, ignoring case and trailing spaces."""
    return f"upper(rtrim({column})) IN ({', '.join(map(repr, codes))})"


def not_negative(*columns: str) -> dict[str, str]:
    """Build rules requiring each column to be at least 0."""
    return {column: f"{column} >= 0" for column in columns}


def positive(*columns: str) -> dict[str, str]:
    """Build rules requiring each column to be greater than 0."""
    return {column: f"{column} > 0" for column in columns}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    # Spark analyses the whole plan at every union, so use a balanced tree to scale to dozens of DataFrames.
    dfs = list(dfs)
    midpoint = len(dfs) // 2
    if midpoint == 0:
        return dfs[0]
    return union_by_name(dfs[:midpoint]).unionByName(
        union_by_name(dfs[midpoint:]), allowMissingColumns=True
    )


def prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend constant columns, such as the name of the table that was checked."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def find_rule_violations(
    df: DataFrame, rules: Rules, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and violated rule, with ``rule_name`` and the ``keep_columns``."""
    cases_sql = ", ".join(
        f"CASE WHEN NOT ({condition}) THEN '{name}' END"
        for name, condition in rules.items()
    )
    any_violated = " OR ".join(f"NOT ({condition})" for condition in rules.values())
    return df.filter(any_violated).selectExpr(
        f"explode(array_compact(array({cases_sql}))) AS rule_name", *keep_columns
    )


def count_rule_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Count ``rows_checked`` and ``violations`` per ``rule_name`` in a single scan."""
    counts_sql = ", ".join(
        f"'{name}', count_if(NOT ({condition}))" for name, condition in rules.items()
    )
    return (
        df.selectExpr("count(*) AS rows_checked", f"map({counts_sql}) AS counts")
        .selectExpr("rows_checked", "explode(counts) AS (rule_name, violations)")
        .select("rule_name", "rows_checked", "violations")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, row and null counts, maximum string length and comment, from a single scan."""
    profiles = [
        F.expr(
            f"named_struct('column_name', '{field.name}', 'ordinal_position', {position}, 'row_count', count(*), "
            f"'null_count', count(*) - count(`{field.name}`), 'max_length', "
            + (
                f"max(length(`{field.name}`)))"
                if isinstance(field.dataType, StringType)
                else "int(NULL))"
            )
        ).withField("description", F.lit(field.metadata.get("comment")).cast("string"))
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
