"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result never depends on row order. Unlike a ranking
    window, this partially aggregates each key before the shuffle, however many rows it has.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreakers)).alias("_winner")
    )
    return max_rows.selectExpr(
        *(column if column in keys else f"_winner.{column}" for column in df.columns)
    )
