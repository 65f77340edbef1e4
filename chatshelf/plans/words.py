"""Jobs that normalize chat text and analyze its vocabulary.

They read ``messages``, ``word_forms`` and ``stop_words``.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatshelf.functions.text import has_min_words, tokenize
from chatshelf.operators import vocabulary
from chatshelf.operators.inference import ModelLoader
from chatshelf.operators.ranking import sort_balanced
from chatshelf.operators.sessions import drop_short_sessions
from chatshelf.operators.spelling import correct_words
from chatshelf.operators.words import count_words
from chatshelf.plans.chat import Chat
from chatshelf.runtime.files import write_json
from chatshelf.runtime.scratch import materialize, output_path
from chatshelf.settings import DEFAULTS, ChatSettings
from chatshelf.sources.csv_files import write_csv
from chatshelf.sources.versions import VersionedFolder, publish_table

log = logging.getLogger(__name__)

PREPARED_SCHEMA = "content string, author string, created_at timestamp_ntz"


def publish_prepared_sessions(chat: Chat, path: str, batch: str = "") -> None:
    """Store the prepared sessions as a Parquet ``table`` and, newest first, as ``csv``, with ``row_counts.json``."""
    row_counts = Observation()
    merged_df = chat.merged.observe(
        row_counts,
        F.expr("coalesce(sum(n_messages), 0) AS cleaned_rows"),
        F.count("*").alias("sessions"),
        F.count(
            F.when(has_min_words(F.col("content"), chat.settings.min_words), 1)
        ).alias("kept_sessions"),
    )
    prepared_df = chat.normalize(
        drop_short_sessions(merged_df, chat.settings.min_words)
    )
    with VersionedFolder(chat.spark, path).publish(batch) as version:
        prepared_df.select("content", "author", "created_at").write.parquet(
            f"{version.path}/table"
        )
        stored_df = chat.spark.read.schema(PREPARED_SCHEMA).parquet(
            f"{version.path}/table"
        )
        write_csv(
            sort_balanced(stored_df, [F.desc_nulls_last("created_at"), "author"]),
            f"{version.path}/csv",
        )
        write_json(chat.spark, f"{version.path}/row_counts.json", row_counts.get)
    log.info("Rows after each stage: %s", row_counts.get)


def read_prepared_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the prepared sessions from a versioned folder."""
    return spark.read.schema(PREPARED_SCHEMA).parquet(
        f"{VersionedFolder(spark, path).latest()}/table"
    )


def prepare_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChatSettings = DEFAULTS,
) -> DataFrame:
    """Sessionize and lemmatize raw messages, remove stop words, and save the result for text analysis."""
    path = output_path(spark, output_dir, "prepare_sessions")
    publish_prepared_sessions(Chat(spark, data_dir, settings), path)
    return read_prepared_sessions(spark, path)


def word_lists(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Return the profanity lexicon and the stop words used by the analysis jobs."""
    chat = Chat(spark, data_dir, settings)
    lexicon_df = chat.lexicon.selectExpr("'profanity' AS list_name", "word")
    return lexicon_df.union(chat.stop_words.selectExpr("'stop'", "word"))


def session_vocabulary(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """List every word that reaches lemmatization with its counts and lemma, to show gaps in dictionary coverage."""
    chat = Chat(spark, data_dir, settings)
    counts_df = vocabulary.count_session_words(chat.kept_pieces)
    return vocabulary.dictionary_coverage(counts_df, chat.table("word_forms")).select(
        *counts_df.columns, "parses", "lemma"
    )


def correct_spelling(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Map each out-of-vocabulary word to the nearest known word within edit distance 2, and to its lemma."""
    chat = Chat(spark, data_dir, settings)
    words_df = chat.kept_pieces.select(
        F.explode_outer(tokenize(F.lower("content"))).alias("word")
    ).dropna()
    counts_df = materialize(
        words_df.groupBy("word").agg(F.count("*").alias("occurrences"))
    )
    return correct_words(counts_df, chat.table("word_forms"))


def analyze_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ChatSettings = DEFAULTS,
    analyzer: ModelLoader | None = None,
) -> DataFrame:
    """Publish a ``word_forms`` table for the chat's words. Without an analyzer, lemmas are inferred from suffixes."""
    word_forms_df = vocabulary.analyze_words(
        Chat(spark, data_dir, settings).cleaned, analyzer
    )
    return publish_table(word_forms_df, output_path(spark, output_dir, "word_forms"))


def guess_unknown_lemmas(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Infer a lemma for each out-of-vocabulary word from known words with the same suffix."""
    chat = Chat(spark, data_dir, settings)
    word_forms_df = chat.table("word_forms")
    counts_df = count_words(chat.cleaned, tokenize(F.lower("content"))).select(
        "word", "occurrences"
    )
    return vocabulary.guess_lemmas(
        counts_df.join(word_forms_df, "word", "left_anti"), word_forms_df
    )


def author_keywords(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Return each author's top 20 keywords by TF-IDF."""
    return vocabulary.author_keywords(Chat(spark, data_dir, settings).prepared_words())


def frequent_words(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Find lemmas that reach 0.2% of all words (topics or stop word candidates), using bounded memory."""
    return vocabulary.frequent_words(Chat(spark, data_dir, settings).prepared_words())


def estimate_author_cardinality(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Estimate distinct GIF and word counts per author, using bounded memory. Also reads ``link_pages``."""
    chat = Chat(spark, data_dir, settings)
    gif_counts_df = vocabulary.estimate_cardinality(
        chat.resolved_links, "author", "gif_url"
    )
    word_counts_df = vocabulary.estimate_cardinality(
        chat.prepared_words(), "author", "word"
    )
    return (
        chat.messages.select("author")
        .dropna()
        .distinct()
        .join(
            gif_counts_df.toDF("author", "gif_uses", "distinct_gifs"), "author", "left"
        )
        .join(
            word_counts_df.toDF("author", "words", "distinct_words"), "author", "left"
        )
        .select("author", "gif_uses", "words", "distinct_gifs", "distinct_words")
        .fillna(0)
    )
