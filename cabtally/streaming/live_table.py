"""Base classes for streaming jobs: checkpointing, table storage and exactly-once micro-batches.

Trips can arrive weeks late and must still be counted, so no job uses a watermark. A job keeps its
state either in its stored table, to which each micro-batch appends only its changes, or in Spark's
state store.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabtally import paths
from cabtally.session import default_settings
from cabtally.sinks.folders import replace_table
from cabtally.sinks.merging import MergeSpec
from cabtally.sinks.stored_table import StoredTable

# Without a watermark, state is never evicted and would outgrow the heap, so keep it on disk in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and all of its output under one `folder`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including stateful ones, that precede `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: int) -> None:
        """Write one micro-batch of the prepared stream. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored result."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval such as `15 minutes`, process available input and stop."""
        checkpoint_path = f"{self.folder}/checkpoint"
        if not paths.exists(self.spark, checkpoint_path) and self.read().inputFiles():
            raise ValueError(
                f"{self.folder} holds results but no checkpoint, so input would be counted again"
            )
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        with default_settings(stream.sparkSession, STATE_SETTINGS):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.read()


class LiveTable(StreamJob):
    """A job that merges each micro-batch into a stored table exactly once.

    To guarantee this, `apply` must end with a single commit that records the `batch` ID, and any
    writes before that commit must be idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_expr: Column | None = None,
        merge: MergeSpec | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.table = StoredTable(
            spark, f"{folder}/table", schema, partition_expr, merge
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Merge a micro-batch that has not yet been committed to the table."""

    def present(self, stored_df: DataFrame) -> DataFrame:
        """Transform the stored rows into the job's result."""
        return stored_df

    def process(self, batch_df: DataFrame, batch: int) -> None:
        last_committed_batch = self.table.properties.get("batch", -1)
        if batch > last_committed_batch:
            self.apply(batch_df, batch)
        elif batch == last_committed_batch:
            # The batch is already committed, but stateful operators must still run to save their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise ValueError(
                f"the checkpoint under {self.folder} is older than the table beside it"
            )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        self.table = self.table.reopened()
        return super().start(stream, every)

    def read(self) -> DataFrame:
        return self.present(self.table.reopened().read())

    def set_aside(self, name: str, df: DataFrame, batch: int) -> None:
        """Write `df` to the side table `name`. A replayed micro-batch overwrites its own partition."""
        replace_table(df, f"{self.folder}/{name}/batch={batch}")

    def read_side_table(self, name: str) -> DataFrame:
        """Read the side table `name`, including its `batch` partition column."""
        return self.spark.read.parquet(f"{self.folder}/{name}")
