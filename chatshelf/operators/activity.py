"""Hourly activity and gaps between messages, per author."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatshelf.functions.times import seconds_between, time_bucket
from chatshelf.operators.sessions import SECONDS_PER_DAY, is_orphan


def add_session_hour(sessions: DataFrame) -> DataFrame:
    """Filter to sessions with an author and a timestamp, and add the ``hour_of_day`` in which each ended."""
    return sessions.filter(~is_orphan()).withColumn("hour_of_day", F.hour("created_at"))


def hourly_activity(sessions: DataFrame) -> DataFrame:
    """Count each author's ``sessions`` per ``hour_of_day``. Hours with no sessions are omitted."""
    return (
        add_session_hour(sessions)
        .groupBy("author", "hour_of_day")
        .agg(F.count("*").alias("sessions"))
    )


def gap_histogram(messages: DataFrame) -> DataFrame:
    """Return ``(author, pause, n)``: the frequency of each gap, in whole seconds, between an author's messages.

    Window size is bounded by the time range rather than by message volume: messages are aggregated to one
    row per second, gaps are computed within each day, and gaps across days need only one row per day.
    The same ``(author, pause)`` may appear in multiple rows.
    """
    per_second = (
        messages.groupBy("author", time_bucket(F.col("created_at"), 1).alias("second"))
        .agg(
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
            F.count("*").alias("n"),
        )
        .filter("author IS NOT NULL AND first IS NOT NULL")
    )
    day_window = Window.partitionBy("author", F.expr(f"second div {SECONDS_PER_DAY}"))
    gap = seconds_between(
        F.lag("last").over(day_window.orderBy("second")), F.col("first")
    )
    # The first row of each day has a null gap; it holds the day's start and end for computing cross-day gaps.
    gaps = per_second.withColumns(
        {"pause": gap, "last": F.max("last").over(day_window)}
    ).selectExpr(
        "author",
        """stack(2,
            pause, if(pause IS NULL, first, NULL), if(pause IS NULL, last, NULL), 1L,
            0L, NULL, NULL, n - 1
        ) AS (pause, day_start, day_end, n)""",
    )
    counts = (
        gaps.filter("n > 0")
        .groupBy("author", "pause", "day_start", "day_end")
        .agg(F.sum("n").alias("n"))
    )
    previous_end = F.lag("day_end").over(
        Window.partitionBy("author").orderBy("day_start")
    )
    cross_day_gap = seconds_between(previous_end, F.col("day_start"))
    return counts.select(
        "author", F.coalesce("pause", cross_day_gap).alias("pause"), "n"
    ).filter("pause IS NOT NULL")


def pause_quantiles(messages: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Return each author's ``n_gaps`` and gap quantiles, with one column per entry in ``quantiles``."""
    author_window = Window.partitionBy("author")
    ranked = gap_histogram(messages).withColumns(
        {
            "rank": F.sum("n").over(author_window.orderBy("pause")),
            "n_gaps": F.sum("n").over(author_window),
        }
    )
    aggs = [
        F.expr(f"min(pause) FILTER (WHERE rank >= {q} * n_gaps)").alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy("author", "n_gaps").agg(*aggs)
