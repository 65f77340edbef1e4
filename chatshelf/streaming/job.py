"""Base classes and helpers for streaming and incremental jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatshelf.runtime.scratch import short_lived_scratch
from chatshelf.sources.stored_table import StoredTable
from chatshelf.sources.tables import SCHEMAS


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


class StreamJob(ABC):
    """Base class for jobs that update the tables in their folder from a stream.

    The checkpoint is stored in the same folder. On restart, Spark replays the unfinished micro-batch
    with the same ID, and each table commits a batch only once, which gives exactly-once semantics.
    No watermarks are used, so late data is never dropped.
    """

    # Name of the input table this job consumes.
    source = "messages"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply the transformations that run on the stream before ``foreachBatch``."""

    @abstractmethod
    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        """Update the tables with a prepared batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all processed batches."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or keep running if given a ``trigger_interval`` such as ``"1 minute"``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, epoch_id: self._take(
                    f"stream batch {epoch_id}", batch_df
                )
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _take(self, batch_id: str, batch_df: DataFrame) -> None:
        with short_lived_scratch(self.spark):
            self.store(batch_id, batch_df)

    def _table(self, name: str, schema: str, keys: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, keys)


class IncrementalJob(StreamJob):
    """A job that keeps all state in its tables, so batches can also be applied without a stream."""

    def apply(self, batch_id: str, df: DataFrame) -> None:
        """Process an input batch identified by ``batch_id``, such as its file name. Reapplying a batch is a no-op."""
        self._take(batch_id, self.prepare(df))
