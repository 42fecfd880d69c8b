"""Row hashes for comparing wide rows without shuffling all their columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Iterable[str]) -> list[Column]:
    """Return a null-safe 128-bit hash of ``columns`` as two 64-bit columns.

    The probability of any collision among a trillion distinct rows is about one in 10^15.
    """
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    values = ", ".join(f"`{column}` IS NULL, `{column}`" for column in columns)
    return [
        F.expr(f"xxhash64({salt}, {values}) AS fingerprint_{salt}") for salt in (1, 2)
    ]


def checksum(columns: Iterable[str]) -> Column:
    """Return an order-independent aggregate checksum of a group's rows."""
    return F.sum(fingerprint(columns)[0].cast("decimal(38)")).cast("string")
