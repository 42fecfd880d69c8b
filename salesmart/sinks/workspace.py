"""Scratch space that outlives any executor, under the folder named in ``spark.checkpoint.dir``."""

import math
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import default_settings
from salesmart.sinks.folders import HadoopFolder

# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROWS_PER_FILE = 2**17


def get_shared_root(spark: SparkSession) -> str:
    """Return this application's folder in the shared checkpoint directory.

    ``spark.checkpoint.dir`` is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir()


def get_named_folder(spark: SparkSession, name: str) -> str:
    """Return a shared folder path that is stable for the lifetime of the application."""
    return f"{get_shared_root(spark)}/{name}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in the shared scratch space."""
    return get_named_folder(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet to truncate its lineage and give Spark accurate size statistics.

    Use this instead of ``checkpoint`` in loops: size estimates multiply with every join and survive a checkpoint.
    """
    return store(df, new_scratch_folder(df.sparkSession, "stash"))


def store(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite a Parquet dataset, mark it complete and read it back."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.mode("overwrite").parquet(output_dir)
    HadoopFolder(df.sparkSession, output_dir).mark_complete()
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def limit_output_files(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a DataFrame of at most ``max_rows`` rows to avoid one small file per shuffle partition."""
    return df.coalesce(max(1, math.ceil(max_rows / _ROWS_PER_FILE)))


class ScratchSpace:
    """Context manager that provides a shared folder for intermediate results and deletes it on exit.

    To keep a result beyond the ``with`` block, pass it to the module-level ``stash`` inside the block.
    """

    def __init__(self, spark: SparkSession):
        self._root = HadoopFolder(spark, new_scratch_folder(spark, "scratch"))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._root.discard()

    def folder(self) -> HadoopFolder:
        """Return a unique subfolder of this scratch space."""
        return self._root / uuid.uuid4().hex[:12]

    def stash(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame and read it back. The result is valid until the ``with`` block exits."""
        return store(df, self.folder().path)
