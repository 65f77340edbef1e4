"""Streaming profanity and sentiment metrics. Messages are counted on arrival, without waiting for sessions to end.

Word lookup tables are loaded from the data folder and prepared once at job startup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.operators.profanity import (
    hit_count_columns,
    lemmas_affecting_counts,
    flag_lexicon_hits,
    with_hit_rate,
)
from chatshelf.operators.sentiment import (
    SENTIMENT_LABELS,
    SentimentModel,
    sentiment_count_columns,
    with_sentiment_shares,
)
from chatshelf.operators.words import normalize_texts, explode_normalized_words
from chatshelf.plans.chat import Chat
from chatshelf.runtime.scratch import materialize, materialize_all
from chatshelf.settings import DEFAULTS, ChatSettings
from chatshelf.streaming.job import IncrementalJob, StreamJob

WINDOW_DAYS = 7


def _dated_messages(df: DataFrame, settings: ChatSettings) -> DataFrame:
    messages = settings.clean(df).select(
        "author", F.col("created_at").cast("date").alias("local_day"), "content"
    )
    return messages.filter("local_day IS NOT NULL")


class ProfanityRates(StreamJob):
    """Count messages, words and lexicon hits per author and day using a stateful streaming aggregation."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_dir: str,
        settings: ChatSettings = DEFAULTS,
    ):
        super().__init__(spark, folder)
        chat = Chat(spark, data_dir, settings)
        self.settings = settings
        self.stop_words, lemmas, self.lexicon = materialize_all(
            chat.stop_words, chat.lemmas, chat.lexicon
        )
        # Prune the lemma table: if it is too large to broadcast, every batch has to shuffle all of its words.
        self.lemmas = materialize(
            lemmas_affecting_counts(lemmas, self.stop_words, self.lexicon)
        )
        schema = "author string, local_day date, n_messages bigint, words bigint, hits bigint, rate double"
        self.days = self._table("days", schema, ["author", "local_day"])

    def prepare(self, df: DataFrame) -> DataFrame:
        messages = _dated_messages(df, self.settings).filter("author IS NOT NULL")
        words = flag_lexicon_hits(
            explode_normalized_words(messages, self.stop_words, self.lemmas),
            self.lexicon,
        )
        n_messages = F.expr("count_if(position = 0) AS n_messages")
        return with_hit_rate(
            words.groupBy(self.days.keys).agg(n_messages, *hit_count_columns())
        )

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        if self.days.holds(batch_id):
            # Consume the replayed batch: Spark commits streaming state only after all rows have been computed.
            batch_df.write.format("noop").mode("append").save()
        # Stateful streams run without adaptive query execution. There is at most one row per author and day.
        self.days.commit(batch_id, self.days.in_buckets(batch_df))

    def result(self) -> DataFrame:
        return self.days.read()


class SentimentShares(IncrementalJob):
    """Track chat-wide sentiment shares over multi-day sliding windows, with a new window starting each midnight."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_dir: str,
        settings: ChatSettings = DEFAULTS,
        model: SentimentModel | None = None,
        window_days: int = WINDOW_DAYS,
    ):
        super().__init__(spark, folder)
        self.chat = Chat(spark, data_dir, settings)
        self.model = model
        self.window_days = window_days
        self.stop_words, self.lemmas = materialize_all(
            self.chat.stop_words, self.chat.lemmas
        )
        schema = "window_start date, positive bigint, neutral bigint, negative bigint"
        self.windows = self._table("windows", schema, ["window_start"])

    def prepare(self, df: DataFrame) -> DataFrame:
        return _dated_messages(df, self.chat.settings).drop("author")

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        classified = self.chat.classify(
            normalize_texts(batch_df, self.stop_words, self.lemmas), self.model
        )
        # Pre-aggregate by day to avoid exploding every message into each of its windows.
        daily_counts = classified.groupBy("local_day").agg(*sentiment_count_columns())
        exploded = daily_counts.withColumn(
            "age", F.expr(f"explode(sequence(0, {self.window_days - 1}))")
        )
        by_window = exploded.groupBy(
            F.date_sub("local_day", "age").alias("window_start")
        )
        self.windows.add_totals(
            batch_id,
            by_window.agg(*(F.sum(label).alias(label) for label in SENTIMENT_LABELS)),
        )

    def result(self) -> DataFrame:
        shares = with_sentiment_shares(self.windows.read())
        n_messages = F.expr(" + ".join(SENTIMENT_LABELS)).alias("n_messages")
        return shares.select(
            "window_start",
            n_messages,
            *(f"{label}_share" for label in SENTIMENT_LABELS),
        )
