"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.spreading import estimate_size_bytes

# A key is hot if it accounts for at least 1/N of the rows, which also limits the number of hot keys to N.
HOT_KEY_SHARE_DENOMINATOR = 100
# Hot key detection runs only on tables larger than SALT_FROM_BYTES, using a sample of about _SAMPLE_BYTES.
SALT_FROM_BYTES = 32 * 2**20
_SAMPLE_BYTES = 2**20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, such as an aggregate, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    partitions. Skew handling applies only if the join shares no shuffle with the step before or after
    it. A plain join on grouping columns would share one; a join on null-safe keys never does.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    also: Sequence[str] = (),
) -> DataFrame:
    """Run a salted ``lookup_join``, for fact rows that cannot be pre-aggregated and a lookup too large to broadcast.

    AQE handles skew only once a partition is several times the median size. This join always distributes
    a hot key's rows across all tasks and replicates its few lookup rows to each. ``also`` lists
    additional join keys.
    """
    hot_keys = _find_hot_keys(rows, key)
    if not hot_keys:
        return lookup_join(rows, lookup, [key, *also], how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.col(key).isin(*hot_keys) | (
        F.col(key).isNull() & F.lit(None in hot_keys)
    )
    num_salts = F.when(is_hot, 4 * num_partitions).otherwise(1)
    # The salt is a deterministic hash of the row, so a retried task sends each row to the same partition.
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted_rows, replicated_lookup, [key, *also, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(rows: DataFrame, key: str) -> list:
    size_bytes = estimate_size_bytes(rows)
    if size_bytes <= SALT_FROM_BYTES:
        return []
    sample = rows.select(key).sample(min(1.0, _SAMPLE_BYTES / size_bytes), seed=0)
    counts = sample.rollup(key).agg(
        F.count("*").alias("held"), F.grouping(key).alias("is_total")
    )
    top_counts = counts.orderBy(F.desc("is_total"), F.desc("held")).take(
        1 + HOT_KEY_SHARE_DENOMINATOR
    )
    return [
        row[key]
        for row in top_counts[1:]
        if row.held * HOT_KEY_SHARE_DENOMINATOR >= top_counts[0].held
    ]
