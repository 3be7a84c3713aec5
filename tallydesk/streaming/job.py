"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallydesk.sources.files import join
from tallydesk.sources.store import LayeredTableSpec, TableStore
from tallydesk.sources.workspace import short_lived_results

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SETTING_LOCK = Lock()


class StreamJob(ABC):
    """A job that consumes a change stream and stores its output and checkpoints in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of its last completed batch."""

    def start(
        self, changes: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job. Set ``every`` (e.g. ``"1 minute"``) to run at that interval."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_dir = join(self.folder, "progress")
        sinks = self.sinks(changes)
        with _use_rocksdb_state_store(self.spark):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=join(checkpoint_dir, name)
                )
                for name, sink in sinks.items()
            ]

    def catch_up(self, changes: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        queries = self.start(changes)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends ``df`` exactly once to the job's Parquet directory ``name``."""
        return df.writeStream.format("parquet").option("path", join(self.folder, name))


class StoreJob(StreamJob):
    """A job that stores its output in ``tables`` and updates them in a single commit per batch."""

    tables: ClassVar[Mapping[str, LayeredTableSpec]]

    @abstractmethod
    def prepare(self, changes: DataFrame) -> DataFrame:
        """Build the stream whose batches are passed to `update`. Aggregations emit only changed rows."""

    @abstractmethod
    def update(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        """Stage the table updates for one batch."""

    def open_store(self) -> TableStore:
        """Open the job's table store as of its last completed batch."""
        return TableStore(self.spark, join(self.folder, "state"), self.tables)

    def sinks(self, changes: DataFrame) -> dict[str, DataStreamWriter]:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            store = self.open_store()
            commit_once(
                store, batch, batch_id, lambda: self.update(store, batch, batch_id)
            )

        writer = self.prepare(changes).writeStream.outputMode("update")
        return {"update": writer.foreachBatch(process_batch)}


def commit_once(
    store: TableStore,
    batch: DataFrame,
    batch_id: int,
    stage_updates: Callable[[], None],
) -> None:
    """Apply a batch idempotently: call ``stage_updates`` and commit the result with the batch ID.

    Spark replays a batch if the query stopped before checkpointing it. An already committed batch
    is written to the noop sink, because stateful operators only save state when it is consumed.
    """
    last_batch_id = store.notes.get("batch_id", -1)
    if batch_id == last_batch_id:
        batch.write.format("noop").mode("append").save()
    elif batch_id == last_batch_id + 1:
        store.notes["batch_id"] = batch_id
        with short_lived_results():
            stage_updates()
            store.commit()
    else:
        raise RuntimeError(
            f"the saved progress is at batch {batch_id}, the state at {last_batch_id}"
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless a provider is configured.

    Without a watermark, state is unbounded and must be kept off the executor heap.
    """
    with _SETTING_LOCK:
        configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
        spark.conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            if not configured_provider:
                spark.conf.unset(_STATE_STORE_SETTING)
