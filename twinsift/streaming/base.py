"""Base classes for streaming jobs, with shared startup logic and one folder per job for checkpoint and outputs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from twinsift.storage import materialize, scratch_scope

# State is unbounded without a watermark, so keep it on disk in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and outputs under ``folder`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start the job. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        unset_keys = [
            key for key in _STATE_DEFAULTS if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, _STATE_DEFAULTS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""


class MicroBatchJob(StreamJob):
    """A job that runs batch operators on each micro-batch. ``_apply`` must be idempotent, as batches can be replayed."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._arrivals(stream_df).writeStream.foreachBatch(self._run_batch)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Read back through the job's session, because the stream's cloned session has AQE disabled.
            self._apply(materialize(batch_df, self.spark), batch_id)

    def _arrivals(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``_apply``."""
        return stream_df

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the outputs for one materialized micro-batch."""
