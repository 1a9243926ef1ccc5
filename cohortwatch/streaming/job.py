"""Shared logic for starting and resuming streaming jobs and writing each micro-batch exactly once.

Events can arrive weeks late and must still be counted, so only `daily_close` uses a watermark. Other state
is retained for the whole course, on disk in RocksDB, and holds only aggregates per student and item.
Data that grows with event volume, such as the IDs used for deduplication, is kept in stored tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortwatch.runtime import session_settings, temporary_steps

Source = TypeVar("Source")

# Defaults, applied only where the session has no value set.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# A backlog can hold thousands of files, and Spark would otherwise launch one listing task per file.
BACKLOG_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a micro-batch, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class StreamJob(ABC, Generic[Source]):
    """Base class for a streaming job that keeps its checkpoint and tables in one folder.

    A new job on the same folder resumes from the checkpoint. Spark may then replay the last
    micro-batch, which the tables in `sources.stores` detect by its batch ID.
    """

    stateful = True
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, source: Source) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch's output to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all data stored so far."""

    def start(
        self, source: Source, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the job with a trigger interval such as '1 minute', or by default run until it has caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        # A streaming query keeps a copy of the session settings that it starts with.
        with session_settings(
            self.spark, self._unless_set(STATE_SETTINGS) if self.stateful else {}
        ):
            return writer.start()

    def catch_up(self, source: Source) -> DataFrame:
        """Process all available data, stop, and return the result."""
        with session_settings(self.spark, self._unless_set(BACKLOG_SETTINGS)):
            self.start(source).awaitTermination()
        return self.read()

    def _unless_set(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            if not self.stateful:
                self.store(rows, batch_id)
                return
            with cached(rows):
                # Compute every partition to commit the state, even if `store` then skips a replayed batch.
                rows.count()
                self.store(rows, batch_id)
