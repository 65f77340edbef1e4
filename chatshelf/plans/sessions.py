"""Jobs for message cleaning, sessionization and activity statistics. They read only the ``messages`` table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.operators import activity
from chatshelf.operators.messages import local_time
from chatshelf.operators.moments import shape_aggregates
from chatshelf.operators.ranking import number_rows
from chatshelf.operators.sessions import (
    compute_session_stats_per_gap,
    get_latest_sessions,
    number_sessions,
)
from chatshelf.plans.chat import Chat
from chatshelf.runtime.literals import distinct_values_table
from chatshelf.settings import DEFAULTS, ChatSettings

GAP_SWEEP_SECONDS = (300, 600, 1200, 1800, 3600)
GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def parse_message_times(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Return each message's raw timestamp string with its parsed local time and hour, which are null if invalid."""
    local_timestamp = local_time(
        F.col("created_at"), settings.utc_offset_hours, settings.time_formats
    ).alias("created_at")
    times = Chat(spark, data_dir, settings).messages.select(
        "id", F.col("created_at").alias("raw_time"), local_timestamp
    )
    return times.withColumn("hour_of_day", F.hour("created_at"))


def clean_messages(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Strip tags, links and characters outside the chat's alphabet, and convert timestamps to local time."""
    return Chat(spark, data_dir, settings).cleaned


def sort_messages_by_author(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Assign each cleaned message a global row number, ordered by author, time and id with nulls last."""
    cleaned = Chat(spark, data_dir, settings).cleaned
    sort_keys = [F.asc_nulls_last(name) for name in ("author", "created_at", "id")]
    return number_rows(cleaned, sort_keys).select("place", *cleaned.columns)


def assign_sessions(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Assign each cleaned message a per-author session number."""
    return number_sessions(Chat(spark, data_dir, settings).stored, settings.rule)


def merge_sessions(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Concatenate the messages in each session, because authors often split one thought across several messages."""
    return Chat(spark, data_dir, settings).merged.select(
        "author", "content", "started_at", "created_at", "n_messages"
    )


def merge_sessions_day_wrap(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Merge sessions with each gap taken modulo one day, for comparison with results computed that way."""
    return merge_sessions(spark, data_dir, replace(settings, wrap_days=True))


def latest_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = DEFAULTS,
    size: int = 100,
) -> DataFrame:
    """Return the latest sessions that meet the minimum word count, before text normalization."""
    return get_latest_sessions(
        Chat(spark, data_dir, settings).stored, size, settings.rule, settings.min_words
    )


def stage_row_counts(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Count the raw rows and the rows remaining after cleaning, merging and dropping short sessions."""
    chat = Chat(spark, data_dir, settings)
    counts = chat.session_sizes.selectExpr(
        "coalesce(sum(n_messages), 0) AS cleaned_rows",
        "count(*) AS sessions",
        f"count_if(n_words >= {settings.min_words}) AS kept_sessions",
    )
    return counts.select(
        chat.messages.groupBy().count().scalar().alias("raw_rows"), "*"
    )


def hourly_activity(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Count each author's sessions by the local hour in which they ended, excluding short sessions."""
    filtered_sessions = Chat(spark, data_dir, settings).session_sizes.filter(
        F.col("n_words") >= settings.min_words
    )
    return activity.hourly_activity(filtered_sessions)


def session_length_shape(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Compute the mean, maximum, skewness and kurtosis of session word counts per author."""
    by_author = (
        Chat(spark, data_dir, settings)
        .session_sizes.filter("author IS NOT NULL")
        .groupBy("author")
    )
    return by_author.agg(
        F.count("*").alias("sessions"),
        F.avg("n_words").alias("mean_words"),
        F.max("n_words").alias("max_words"),
        *shape_aggregates("n_words", decimals=6),
    )


def session_gap_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: ChatSettings = DEFAULTS,
    gaps: Sequence[int] = GAP_SWEEP_SECONDS,
) -> DataFrame:
    """Compute session counts and sizes for each candidate gap threshold, to help choose one."""
    by_gap = compute_session_stats_per_gap(
        Chat(spark, data_dir, settings).cleaned, gaps
    ).groupBy("gap_seconds")
    counts = by_gap.agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("n_words") >= settings.min_words).alias("kept_sessions"),
        F.max("n_messages").alias("max_messages"),
    )
    return (
        distinct_values_table(spark, gaps, "gap_seconds int")
        .join(counts, "gap_seconds", "left")
        .fillna(0)
    )


def gap_quantiles(
    spark: SparkSession, data_dir: str, settings: ChatSettings = DEFAULTS
) -> DataFrame:
    """Compute each author's p50, p90 and p99 gap between messages, in seconds, to assess the session gap threshold."""
    return activity.pause_quantiles(
        Chat(spark, data_dir, settings).cleaned, GAP_QUANTILES
    )
