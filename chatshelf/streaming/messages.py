"""Deduplicated message tables that tolerate repeated and out-of-order delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.operators.messages import CLEANED_SCHEMA
from chatshelf.runtime.scratch import materialize_with_metrics
from chatshelf.settings import DEFAULTS, ChatSettings
from chatshelf.sources.tables import SCHEMAS
from chatshelf.streaming.job import IncrementalJob


class MessageArchive(IncrementalJob):
    """Merge raw messages from overlapping exports by ID. Insert-only, since messages with the same ID are identical."""

    schema = SCHEMAS["messages"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = self._table("messages", self.schema)

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(self.messages.columns)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        incoming, id_range = materialize_with_metrics(
            batch_df.distinct(), lowest=F.min("id"), highest=F.max("id")
        )
        # When IDs increase over time, Parquet predicate pushdown on this range skips most of the archive.
        existing = (
            self.messages.read()
            .filter(F.col("id").between(id_range["lowest"], id_range["highest"]))
            .select("id")
        )
        self.messages.commit(batch_id, incoming.join(existing, "id", "left_anti"))

    def result(self) -> DataFrame:
        return self.messages.read()


class CleanMessageArchive(MessageArchive):
    """Archive cleaned messages, deduplicated by ID."""

    schema = CLEANED_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, settings: ChatSettings = DEFAULTS
    ):
        super().__init__(spark, folder)
        self.settings = settings

    def prepare(self, df: DataFrame) -> DataFrame:
        return self.settings.clean(df)
