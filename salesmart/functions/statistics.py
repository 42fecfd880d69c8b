"""Aggregate expressions with stable results regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(column: str) -> Column:
    """Return whether the group has at least two distinct non-null values."""
    return F.expr(f"min({column}) < max({column})")


def sample_std(column: str) -> Column:
    """Return the sample standard deviation: null for a single value and exactly 0 for constant values.

    Merging partial aggregates can introduce floating-point error even when the variance is zero.
    """
    return F.expr(f"stddev_samp({column}) * if(min({column}) = max({column}), 0, 1)")
