"""The end-to-end chat analysis as a single resumable run."""

import uuid
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.functions.text import word_count
from chatshelf.operators import activity, entities, gifs, profanity, sentiment
from chatshelf.operators.entities import Tagger
from chatshelf.operators.sentiment import SentimentModel
from chatshelf.operators.words import explode_words
from chatshelf.plans.chat import Chat, StagedChat
from chatshelf.plans.words import publish_prepared_sessions, read_prepared_sessions
from chatshelf.runtime.concurrency import run_concurrently
from chatshelf.runtime.files import fingerprint
from chatshelf.runtime.partitioning import ensure_min_parallelism
from chatshelf.runtime.scratch import materialize, scratch_path
from chatshelf.settings import DEFAULTS, ChatSettings
from chatshelf.sources.author_reports import publish_author_reports, read_author_reports
from chatshelf.sources.run_outputs import RunOutputs
from chatshelf.sources.tables import validate_required_columns, table_fingerprints
from chatshelf.sources.versions import read_published_table

REQUIRED_COLUMNS = {
    "messages": ("id", "author", "content", "created_at"),
    "link_pages": ("url", "fetched_at", "http_status", "html"),
    "word_forms": ("word", "parse_no", "lemma"),
    "stop_words": ("word", "lang"),
    "profanity_lines": ("raw_line",),
    "sentiment_weights": ("token", "w_neutral", "w_positive", "w_negative"),
    "entity_phrases": ("phrase",),
}


def chat_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChatSettings = DEFAULTS,
    model: SentimentModel | None = None,
    tagger: Tagger | None = None,
    run_name: str = "",
) -> DataFrame:
    """Write all seven chat reports, each to a directory named after it, and return one summary row per report.

    Outputs already completed with the same input files and settings are skipped, so restarting an interrupted
    run computes only what is missing. Custom models cannot be fingerprinted, so their reports are always recomputed
    unless ``run_name`` is set, which asserts that the models match those of the earlier run with that name.
    """
    overrides = {
        "profanity_lines": settings.lexicon_file,
        "sentiment_weights": model,
        "entity_phrases": tagger,
    }
    required_tables = {
        name: columns
        for name, columns in REQUIRED_COLUMNS.items()
        if overrides.get(name) is None
    }
    validate_required_columns(spark, data_dir, required_tables)
    lexicon_fingerprint = settings.lexicon_file and fingerprint(
        spark, settings.lexicon_file
    )
    run_fingerprint = repr(
        (
            run_name,
            settings,
            table_fingerprints(spark, data_dir, required_tables),
            lexicon_fingerprint,
        )
    )

    chat = StagedChat(spark, data_dir, settings)
    run = _ChatAnalysisRun(
        chat,
        output_dir or scratch_path(spark, "chat-analysis"),
        run_fingerprint,
        run_name,
    )
    run_concurrently(
        spark, run.store_leaderboards, partial(run.store_text_reports, model, tagger)
    )
    return run.summary()


class _ChatAnalysisRun(RunOutputs):
    """Builds and publishes the seven outputs of a chat analysis."""

    def __init__(
        self, chat: Chat, output_dir: str, run_fingerprint: str, run_name: str
    ):
        super().__init__(chat.spark, output_dir, run_fingerprint)
        self.chat, self.run_name = chat, run_name

    def made_by(self, model: SentimentModel | Tagger | None) -> RunOutputs:
        """Return the outputs for ``model``. A custom model in an unnamed run gets a random ID to force a recompute."""
        return (
            self
            if model is None or self.run_name
            else RunOutputs(self.spark, self.output_dir, uuid.uuid4().hex)
        )

    def store_leaderboards(self) -> None:
        if self.is_due("gif_leaderboards"):
            reports = gifs.build_leaderboards(
                gifs.count_gif_uses(self.chat.resolved_links)
            )
            publish_author_reports(
                reports, self.path("gif_leaderboards"), batch=self.identity
            )

    def store_text_reports(
        self, model: SentimentModel | None, tagger: Tagger | None
    ) -> None:
        if self.is_due("prepare_sessions"):
            publish_prepared_sessions(
                self.chat, self.path("prepare_sessions"), self.identity
            )
        sessions = ensure_min_parallelism(
            read_prepared_sessions(self.spark, self.path("prepare_sessions"))
        )

        def build_sentiment_report() -> DataFrame:
            return sentiment.aggregate_author_sentiment(
                self.chat.classify(sessions, model)
            )

        def build_profanity_report() -> DataFrame:
            flagged = profanity.flag_lexicon_hits(
                explode_words(sessions), self.chat.lexicon
            )
            return profanity.rank_authors(profanity.count_hits_by_author(flagged))

        run_concurrently(
            self.spark,
            partial(self.store_entity_reports, sessions, tagger),
            partial(
                self.made_by(model).store_table,
                "sentiment_report",
                build_sentiment_report,
            ),
            partial(self.store_table, "profanity_report", build_profanity_report),
            partial(
                self.store_table,
                "hourly_activity",
                lambda: activity.hourly_activity(sessions),
            ),
        )

    def store_entity_reports(self, sessions: DataFrame, tagger: Tagger | None) -> None:
        report_builders = {
            "entity_ranking": entities.rank_entities,
            "author_entity_clouds": entities.author_clouds,
        }

        @cache
        def get_tagged_sessions() -> DataFrame:
            return materialize(
                self.chat.tag(sessions, tagger)
                .select("author", "entities")
                .filter("size(entities) > 0")
            )

        for output_name, builder in report_builders.items():
            self.made_by(tagger).store_table(
                output_name, lambda builder=builder: builder(get_tagged_sessions())
            )

    def summary(self) -> DataFrame:
        outputs = {
            "gif_leaderboards": (read_author_reports, "uses"),
            "prepare_sessions": (read_prepared_sessions, word_count(F.col("content"))),
            "hourly_activity": (read_published_table, "sessions"),
            "profanity_report": (read_published_table, "hits"),
            "sentiment_report": (read_published_table, "positive"),
            "entity_ranking": (read_published_table, "mentions"),
            "author_entity_clouds": (read_published_table, "mentions"),
        }
        summary_dfs = [
            reader(self.spark, self.path(output_name)).select(
                F.lit(output_name).alias("output_name"),
                F.count("*").alias("n_rows"),
                F.coalesce(F.sum(measure), F.lit(0)).alias("total"),
            )
            for output_name, (reader, measure) in outputs.items()
        ]
        return reduce(DataFrame.union, summary_dfs)
