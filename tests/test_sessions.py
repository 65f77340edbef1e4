"""Tests for sessionization rules, using synthetic chat messages."""

from datetime import datetime, timedelta

import pytest

from chatshelf.operators.messages import CLEANED_SCHEMA, clean_messages
from chatshelf.operators.sessions import (
    SessionRule,
    compute_session_stats,
    merge_sessions,
    number_sessions,
)
from chatshelf.plans.imports import unify_exports
from chatshelf.plans.sessions import hourly_activity
from chatshelf.settings import ChatSettings
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_message,
    collect_rows,
    settings_of,
    write_table,
)

START = datetime(2024, 1, 1, 23, 50)


def create_messages_with_gaps(spark, gaps):
    """Create messages "0", "1", ... from one author, separated by the given gaps in seconds."""
    timestamps = [
        START + timedelta(seconds=sum(gaps[:i])) for i in range(len(gaps) + 1)
    ]
    return make_df(
        spark,
        [(i, "ann", str(i), ts) for i, ts in enumerate(timestamps)],
        CLEANED_SCHEMA,
    )


def texts(sessions_df):
    return [
        content
        for _, content in sorted(
            collect_rows(sessions_df.select("started_at", "content"))
        )
    ]


def test_gap_is_inclusive_and_counted_in_whole_seconds(spark):
    assert texts(
        merge_sessions(create_messages_with_gaps(spark, [1200, 1200.999999, 1201]))
    ) == ["0 1 2", "3"]


def test_gap_includes_whole_days_unless_wrap_days_is_set(spark):
    messages_df = create_messages_with_gaps(spark, [86400 + 300, 86400 - 300])
    assert texts(merge_sessions(messages_df)) == ["0", "1", "2"]
    assert texts(merge_sessions(messages_df, SessionRule(wrap_days=True))) == [
        "0 1",
        "2",
    ]


def test_session_has_no_maximum_length(spark, as_if_large):
    messages_df = create_messages_with_gaps(spark, [1100] * 400).repartition(5)
    assert texts(merge_sessions(messages_df)) == [" ".join(map(str, range(401)))]
    assert collect_rows(compute_session_stats(messages_df)) == [
        ("ann", START, START + timedelta(seconds=440_000), 401, 401)
    ]


def test_skewed_author_spans_partitions_without_splitting_sessions(spark, as_if_large):
    sessions_df = merge_sessions(
        create_messages_with_gaps(spark, [700, 700, 5000] * 100)
    )
    assert texts(sessions_df) == [f"{i} {i + 1} {i + 2}" for i in range(0, 300, 3)] + [
        "300"
    ]
    assert sessions_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_symbol_only_message_extends_session(spark):
    raw_messages = [
        make_message(1, "ann", "a", "2024-01-01 10:00"),
        make_message(2, "ann", "!!!", "2024-01-01 10:15"),
        make_message(3, "ann", "b", "2024-01-01 10:30"),
        make_message(4, "ann", "<@1>https://gifs.example/x", "2024-01-01 10:45"),
    ]
    sessions_df = merge_sessions(
        clean_messages(make_df(spark, raw_messages, "messages"))
    )
    assert collect_rows(sessions_df.select("content", "created_at")) == [
        ("a  b", datetime(2024, 1, 1, 13, 30))
    ]


def test_duplicates_with_null_author_or_timestamp_form_separate_sessions(
    spark, as_if_large
):
    rows = (
        [(9, "ann", "x", START)]
        + [(1, "ann", "a b", None)] * 7
        + [(2, None, "c", START)] * 3
    )
    messages_df = make_df(spark, rows, CLEANED_SCHEMA).repartition(3)
    stats_df = compute_session_stats(messages_df).select(
        "author", "n_messages", "n_words"
    )
    assert_same_rows(
        stats_df, [("ann", 1, 1)] + [("ann", 1, 2)] * 7 + [(None, 1, 1)] * 3
    )
    numbered_df = number_sessions(messages_df).select("id", "session_no")
    assert_same_rows(
        numbered_df,
        [
            (9, 1),
            *((1, session_no) for session_no in range(2, 9)),
            (2, 1),
            (2, 2),
            (2, 3),
        ],
    )


def test_hourly_activity_applies_custom_settings(spark, tmp_path):
    rows = [
        make_message(1, "ann", "éa", "2024-01-01 10:00"),
        make_message(2, "ann", "é", "2024-01-01 11:00"),
    ]
    write_table(tmp_path, "messages", rows)
    settings = ChatSettings(
        alphabet="a-zé", utc_offset_hours=-5, gap_seconds=3600, min_words=2
    )
    assert collect_rows(hourly_activity(spark, str(tmp_path), settings)) == [
        ("ann", 6, 1)
    ]


def test_unify_exports_normalizes_regional_timestamps(spark, tmp_path):
    timestamps_by_formats = {
        ("dd.MM.yyyy HH:mm", "iso"): [
            "10.03.2024 02:30",
            "2024-03-10 02:45",
            "31.02.2024 10:00",
        ],
        ("dd/MM/yyyy HH:mm:ss",): ["10/03/2024 03:00:05", "03/13/2024 10:00:00"],
        ("MMM d, yyyy h:mm a", "d MMM yyyy HH:mm XXX"): [
            "Mar 10, 2024 12:00 AM",
            "10 Mar 2024 05:10 +02:00",
        ],
    }
    exports, ids = [], iter(range(9))
    for formats, timestamps in timestamps_by_formats.items():
        exports.append(
            (
                make_df(
                    spark,
                    [make_message(next(ids), "ann", "a", ts) for ts in timestamps],
                    "messages",
                ),
                formats,
            )
        )
    # Daylight saving time skips 02:00-03:00 on this date in this time zone.
    with settings_of(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = sorted(
            collect_rows(
                unify_exports(exports, str(tmp_path)).select(
                    "id", "created_at", "session_no"
                )
            )
        )
    expected_times = [(5, 30), (5, 45), None, (6, 0, 5), None, (3, 0), (6, 10)]
    timestamps = [
        time_parts and datetime(2024, 3, 10, *time_parts)
        for time_parts in expected_times
    ]
    assert actual == list(zip(range(7), timestamps, [2, 2, 3, 2, 4, 1, 2], strict=True))


def test_session_rule_rejects_negative_gap():
    with pytest.raises(ValueError, match="negative"):
        SessionRule(-1)
