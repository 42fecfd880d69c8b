"""Base classes for running streaming queries and upserting micro-batches into a result table."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesmart.session import default_settings
from salesmart.sinks.folders import HadoopFolder
from salesmart.sinks.workspace import new_scratch_folder
from salesmart.streaming.tables import RangePartitionedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder`` (by default, a new scratch folder)."""

    def __init__(self, stream_df: DataFrame, folder: str | None = None):
        self._stream = stream_df
        self._spark = stream_df.sparkSession
        self._folder = HadoopFolder(
            self._spark, folder or new_scratch_folder(self._spark, "stream")
        )

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return a stream writer configured with the job's sink."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self._writer()
            .option("checkpointLocation", (self._folder / "progress").path)
            .trigger(**trigger)
        )
        # AQE does not repartition state, so use the cluster's default parallelism unless the session overrides it.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                self._spark.sparkContext.defaultParallelism
            )
        }
        with default_settings(self._spark, _STATE_SETTINGS | shuffle_settings):
            return writer.start()

    def run(self, trigger_interval: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate and return the stored result."""
        self.start(trigger_interval).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """Upserts each micro-batch into the table at ``<folder>/result``, keeping one row per key."""

    def __init__(
        self, stream_df: DataFrame, partition_expr: Column, folder: str | None = None
    ):
        super().__init__(stream_df, folder)
        self._table = RangePartitionedTable(
            self._folder / "result", self._prepare(stream_df, 0).schema, partition_expr
        )

    @abstractmethod
    def _prepare(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Transform a micro-batch to the result schema, with one row per key."""

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Reduce result rows to one per key. The output must not depend on how the input was batched."""

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(self._prepare(batch_df, batch_id), self._merge, batch_id)

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.outputMode("update").foreachBatch(
            self._store_batch
        )

    def result(self) -> DataFrame:
        return self._table.rows()
