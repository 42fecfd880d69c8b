"""Exact quantiles per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.operators.running import running_sum
from salesmart.sinks.workspace import checkpoint

MAX_GROUP_ROWS = 1_000_000


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fraction: float,
    extra_aggs: Sequence[Column] = (),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row per group with its keys, the linearly interpolated ``quantile`` and any ``extra_aggs``.

    Rows where ``column`` is null are excluded. Spark's ``percentile`` holds a whole group in memory,
    so it is only used for groups of up to ``max_group_rows``; larger ones are ranked across many tasks.
    """
    df = df.filter(F.col(column).isNotNull())
    large_groups = checkpoint(
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > max_group_rows)
    )

    def compute_in_memory(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(
            F.percentile(column, fraction).alias("quantile"), *extra_aggs
        )

    if large_groups.isEmpty():
        return compute_in_memory(df)
    positions = large_groups.select(
        *keys, ((F.col("_rows") - 1) * fraction).alias("_position")
    )
    large_group_rows = lookup_join(df, positions, keys, "inner")
    aggregates = (
        large_group_rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), *extra_aggs)
        .drop("_rows")
    )
    large_group_quantiles = lookup_join(
        _interpolate_quantile(large_group_rows, keys, column), aggregates, keys
    )
    return compute_in_memory(lookup_join(df, positions, keys, "left_anti")).unionByName(
        large_group_quantiles
    )


def _interpolate_quantile(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    value_counts = df.groupBy(*keys, "_position", column).count()
    cumulative_counts = running_sum(
        value_counts, "_through", F.col("count"), [column], keys
    )
    bounds = cumulative_counts.groupBy(*keys, "_position").agg(
        F.expr(f"min({column}) FILTER (WHERE _through > floor(_position)) AS _below"),
        F.expr(f"min({column}) FILTER (WHERE _through > ceil(_position)) AS _above"),
    )
    return bounds.selectExpr(
        *keys, "_below + (_above - _below) * (_position - floor(_position)) AS quantile"
    )
