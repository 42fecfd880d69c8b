"""Parquet tables maintained by streaming jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.sinks.folders import HadoopFolder
from salesmart.sinks.workspace import ScratchSpace, store

RANGE_PARTITION_COLUMN = "key_range"


class RangePartitionedTable:
    """A Parquet dataset partitioned by ``key_range``, an integer derived from each row's key.

    Any Parquet reader can open the folder. A batch reads and writes only the partitions it affects.
    """

    def __init__(self, folder: HadoopFolder, schema: StructType, key_range: Column):
        self._folder = folder
        self._schema = StructType(schema.fields.copy()).add(
            RANGE_PARTITION_COLUMN, "long"
        )
        self._key_range = F.zeroifnull(key_range).cast("long")

    def rows(self, partitions: set[int] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        self._folder.create()
        df = self._folder.spark.read.schema(self._schema).parquet(self._folder.path)
        return (
            df
            if partitions is None
            else df.filter(F.col(RANGE_PARTITION_COLUMN).isin(*partitions))
        ).drop(RANGE_PARTITION_COLUMN)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(df, "append")

    def upsert(
        self,
        batch_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> set[int]:
        """Upsert a batch and return the affected partition values.

        Each affected partition is overwritten with ``merge`` applied to its existing and incoming rows.
        The result is staged first and marked with the batch ID. A retried batch only copies the staged
        data, so the upsert is idempotent even after a partial failure.
        """
        staging_folder = HadoopFolder(self._folder.spark, f"{self._folder.path}-staged")
        with ScratchSpace(staging_folder.spark) as scratch:
            batch_df = scratch.stash(batch_df)
            affected_partitions = set(
                batch_df.agg(F.collect_set(self._key_range)).first()[0]
            )
            if (
                affected_partitions
                and not (staging_folder / f"_batch_{batch_id}").is_complete()
            ):
                store(
                    merge(batch_df.unionByName(self.rows(affected_partitions))),
                    staging_folder.path,
                )
                (staging_folder / f"_batch_{batch_id}").mark_complete()
        if affected_partitions:
            self._write(
                staging_folder.spark.read.schema(batch_df.schema).parquet(
                    staging_folder.path
                ),
                "overwrite",
            )
        return affected_partitions

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = (
            df.withColumn(RANGE_PARTITION_COLUMN, self._key_range)
            .hint("rebalance", RANGE_PARTITION_COLUMN)
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path, mode, RANGE_PARTITION_COLUMN
        )
