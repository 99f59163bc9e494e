"""Base class for streaming jobs: directory layout, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallwatch.session import preferred_settings
from stallwatch.sources.files import small_file_settings
from stallwatch.sources.keyed_tables import KeyedTable
from stallwatch.sources.scratch import scratch_scope
from stallwatch.sources.tables import MicroBatch

# State never expires, so keep it on executor disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Merge incoming files into tables under `root`. Restarting with the same root resumes from the checkpoint.

    A job's checkpoint and its own tables are stored in the `name` subdirectory, so all jobs can share one root.
    """

    name: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def source(self, landing_dir: str, files_per_batch: int | None) -> DataFrame:
        """Build the job's input stream from the files in the landing directory."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Merge one micro-batch of `source` into the tables. Must be idempotent, as a restart may replay it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input processed so far. Safe to read while the stream is running."""

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or with `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.source(landing_dir, files_per_batch)
            .writeStream.outputMode("update")
            .trigger(**trigger)
        )
        checkpoint_dir = f"{self.root}/{self.name}/_checkpoint"
        with preferred_settings(self.spark, STATE_SETTINGS):
            return writer.foreachBatch(self._absorb_and_tidy).start(
                checkpointLocation=checkpoint_dir
            )

    def run(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> None:
        """Like `start`, but block until the query terminates."""
        with preferred_settings(self.spark, small_file_settings(self.spark)):
            self.start(landing_dir, files_per_batch, every).awaitTermination()

    def catch_up(
        self, landing_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all available files and return the result."""
        self.run(landing_dir, files_per_batch)
        return self.result()

    def table(self, name: str, *keys: str) -> KeyedTable:
        """Return a keyed table in this job's subdirectory."""
        return KeyedTable(self.spark, f"{self.root}/{self.name}/{name}", keys)

    def _absorb_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.absorb(batch_df, MicroBatch(self.name, batch_id))


def merge_batch_once(
    table: KeyedTable,
    batch_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch: MicroBatch,
) -> None:
    """Merge a micro-batch into a table, unless it was already committed before a restart."""
    if table.has_batch(batch):
        # Spark only commits streaming state when the micro-batch is consumed, so write it to the noop sink.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.fold(batch_df, combine, batch)
