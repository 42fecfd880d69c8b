"""Write Parquet datasets partitioned by month, overwriting individual partitions."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.sinks.folders import HadoopFolder

MONTH_PARTITION_COLUMN = "month_start"


def write_months(df: DataFrame, output_dir: str) -> None:
    """Overwrite the ``month_start`` partitions present in ``df``, leaving other partitions unchanged."""
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    writer = df.hint("rebalance", MONTH_PARTITION_COLUMN).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(output_dir, mode="overwrite", partitionBy=MONTH_PARTITION_COLUMN)


def overwrite_month_partitions(
    df: DataFrame,
    timestamp_col: str,
    start: datetime.date,
    end: datetime.date,
    output_dir: str,
) -> None:
    """Overwrite the month partitions in ``[start, end)`` by ``timestamp_col``, emptying those with no input rows."""
    if start.day != 1 or end.day != 1 or start > end:
        raise ValueError(
            f"an interval runs from the first of a month to that of a later one, not {start} to {end}"
        )
    interval_df = df.filter(
        f"{timestamp_col} >= TIMESTAMP_NTZ '{start}' AND {timestamp_col} < TIMESTAMP_NTZ '{end}'"
    )
    dataset = HadoopFolder(df.sparkSession, output_dir)
    existing_partitions = {
        name
        for name in dataset.names()
        if f"{MONTH_PARTITION_COLUMN}={start}"
        <= name
        < f"{MONTH_PARTITION_COLUMN}={end}"
    }
    write_months(
        interval_df.withColumn(MONTH_PARTITION_COLUMN, month_start(timestamp_col)),
        output_dir,
    )
    if existing_partitions:
        written_months = interval_df.agg(
            F.collect_set(month_start(timestamp_col))
        ).first()[0]
        for stale_partition in existing_partitions - {
            f"{MONTH_PARTITION_COLUMN}={month}" for month in written_months
        }:
            df.limit(0).write.parquet(
                (dataset / stale_partition).path, mode="overwrite"
            )
