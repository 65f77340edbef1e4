"""Incrementally updated link targets and GIF leaderboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.operators import gifs
from chatshelf.plans.chat import Chat
from chatshelf.runtime.scratch import materialize
from chatshelf.settings import DEFAULTS, ChatSettings
from chatshelf.streaming.job import IncrementalJob, StreamJob


class LinkTargets(IncrementalJob):
    """Upsert the latest image for each URL from batches of fetched pages."""

    source = "link_pages"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.targets = self._table(
            "targets", "url string, gif_url string, fetched_at timestamp_ntz", ["url"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return gifs.extract_fetch_results(df)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        self.targets.merge(batch_id, gifs.newest_targets(batch_df), gifs.newest_targets)

    def result(self) -> DataFrame:
        return self.targets.read()


class GifLeaderboards(StreamJob):
    """Track each author's most used GIFs, resolving links against the pages stored at job startup.

    Spark keeps all counts in its state store and emits those updated by each batch. Counts only increase,
    so an author's new top N can be computed from the updated counts and the previous top N.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_dir: str,
        settings: ChatSettings = DEFAULTS,
        size: int = gifs.LEADERBOARD_SIZE,
    ):
        super().__init__(spark, folder)
        self.host, self.size = settings.gif_host, size
        self.targets = materialize(Chat(spark, data_dir).link_targets)
        schema = "author string, place int, gif_url string, uses bigint"
        self.leaders = self._table("leaders", schema, ["author", "place"])

    def prepare(self, df: DataFrame) -> DataFrame:
        return gifs.count_gif_uses(
            gifs.resolve_links(gifs.extract_posted_links(df, self.host), self.targets)
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        updated_counts = materialize(batch_df)
        leaders = self.leaders.read(updated_counts.select("author").distinct()).drop(
            "place"
        )
        candidates = (
            leaders.union(updated_counts)
            .groupBy("author", "gif_url")
            .agg(F.max("uses").alias("uses"))
        )
        self.leaders.commit(batch_id, gifs.top_gifs(candidates, self.size))

    def result(self) -> DataFrame:
        return self.leaders.read()
