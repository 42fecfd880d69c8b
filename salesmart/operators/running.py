"""Running aggregates over window partitions too large for one task.

Spark processes each window partition in a single task. Here the rows are range-partitioned evenly
instead; each range is aggregated independently, then combined with the carry-over from earlier ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.sinks.workspace import checkpoint


def running_sum(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` per key through the current row. ``value`` must not be null."""
    return _with_running_aggregate(
        df,
        name,
        value,
        order_by,
        keys,
        F.sum,
        lambda local, offset: local + F.zeroifnull(offset),
    )


def running_max(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``: the maximum of ``value`` per key through the current row, ignoring nulls."""
    return _with_running_aggregate(df, name, value, order_by, keys, F.max, F.greatest)


def with_row_index(
    df: DataFrame, name: str, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name``: a consecutive, zero-based row index within each key."""
    return running_sum(df, name, F.lit(1), order_by, keys).withColumn(
        name, F.col(name) - 1
    )


def _with_running_aggregate(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[str],
    keys: Sequence[str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to ensure both reads below see the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(aggregate(value).alias("_total"))
        .select(
            *keys,
            "_range",
            aggregate("_total").over(preceding_ranges).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    local_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a range's first key can continue from an earlier range, so at most one row per range is broadcast.
    return (
        lookup_join(partitioned_df, F.broadcast(carryover_df), [*keys, "_range"])
        .withColumn(
            name, combine(aggregate(value).over(local_window), F.col("_carried"))
        )
        .drop("_range", "_carried")
    )
