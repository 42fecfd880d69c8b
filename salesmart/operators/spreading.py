"""Repartitioning to use all cores when processing a row costs far more than reading it."""

from pyspark.sql import DataFrame

_ROW_GROUP_BYTES = 128 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on file sizes for a scan. Does not trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_input(df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Repartition for more parallelism if the input files are too small to give every core a row group.

    A row group is read by one task, however expensive its rows are to parse. ``bytes_per_task``
    is the on-disk input size that justifies an additional task. Large inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(cores, size_bytes // bytes_per_task)
    should_repartition = (
        num_tasks > 1
        and size_bytes < cores * _ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_tasks
    )
    return df.repartition(num_tasks) if should_repartition else df
