"""Tests that run jobs on a small synthetic dataset and compare the output with hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from chatshelf.cli import JOBS
from chatshelf.settings import ChatSettings
from chatshelf.sources.author_reports import read_author_report
from tests.helpers import (
    assert_same_rows,
    make_message,
    collect_rows,
    run_cases_concurrently,
    write_table,
)

A, B, C = (f"https://gifs.example/{name}" for name in "abc")
FETCHED = datetime(2024, 3, 1)
PAGE = '<meta property="og:image" content="x.gif">'
TABLES = {
    "messages": [
        make_message(1, "ann", "Кошки хорошо и нью", "2024-01-31 10:00"),
        make_message(2, "ann", f"Йорк дурак {A}", "2024-01-31T11:10+01:00"),
        make_message(3, "ann", f"плохо, плохо <b>кот</b> {B} чё", "2024-02-01 20:30"),
        make_message(4, "user1", A, "2024-01-31 10:00"),
        make_message(5, "user1", f"a b c кошик {C}", "02/01/2024 22:00"),
        make_message(6, "user1", None, None),
        make_message(7, "user1", "hi", "junk"),
    ],
    "link_pages": [
        (A, FETCHED, 200, PAGE),
        (B, FETCHED, 200, PAGE),
        (C, FETCHED, 404, PAGE),
    ],
    "word_forms": [("кошки", 1, "кот")],
    "stop_words": [("и", "russian"), ("the", "english")],
    "profanity_lines": [(" Дурак",), ("",)],
    "sentiment_weights": [
        ("хорошо", 0, 1000, 0),
        ("плохо", 0, 0, 1000),
        ("и", 0, 0, 1000),
    ],
    "entity_phrases": [("кот", "person"), ("нью йорк", "place")],
    # The test split contains book 7 and user 3's rating of book 4.
    "books": [
        (1, "The Cat", "Ann", "1990", "P"),
        (2, "cat, dog", " Bo", "2010", "P"),
        (7, "Dog dog bird", "Cy", "0", None),
        (8, " ", "Ann", "2000", "P"),
    ],
    "ratings": [
        (1, 1, 2),
        (1, 1, 4),
        (2, 1, 5),
        (1, 2, 10),
        (2, 7, 6),
        (3, 4, 7),
        (3, 2, 0),
        (None, 1, 9),
    ],
    "matrix_cells": [
        (1, "a", 0, 0, 2),
        (1, "a", 0, 1, 3),
        (1, "b", 0, 0, 4),
        (1, "b", 1, 0, 5),
    ],
    "sample_values": [(1, 0.0), (1, 0.0), (1, 3.0)],
    "embeddings": [(1, [2.0]), (2, [3.0])],
}

# Local end times of the three sessions with at least four words.
FIRST = datetime(2024, 1, 31, 13, 10)
SECOND = datetime(2024, 2, 1, 23, 30)
THIRD = datetime(2024, 2, 2, 1)
START = datetime(2024, 1, 31, 13)
CLEANED_TEXTS = {
    FIRST: "Кошки хорошо и нью Йорк дурак ",
    SECOND: "плохо плохо кот  чё",
    THIRD: "a b c кошик ",
}
NORMALIZED_TEXTS = {
    FIRST: "кот хорошо нью йорк дурак",
    SECOND: "плохо плохо кот",
    THIRD: "a b c кошик",
}
LOCAL_TIMES = {1: START, 2: FIRST, 3: SECOND, 4: START, 5: THIRD, 6: None, 7: None}
RARE_TERM_IDF = math.log(3 / 2) + 1

# Job name -> (space-separated columns to compare, all expected rows).
EXPECTED = {
    "message_local_times": ("*", list(LOCAL_TIMES.items())),
    "message_hours": (
        "*",
        [(1, 13), (2, 13), (3, 23), (4, 13), (5, 1), (6, None), (7, None)],
    ),
    "parse_message_times": ("id created_at", list(LOCAL_TIMES.items())),
    "clean_messages": (
        "id content",
        [
            (1, "Кошки хорошо и нью"),
            (2, "Йорк дурак "),
            (3, CLEANED_TEXTS[SECOND]),
            (5, CLEANED_TEXTS[THIRD]),
            (7, "hi"),
        ],
    ),
    "texts_without_stop_words": (
        "*",
        [
            *[
                (1, "кошки хорошо нью"),
                (2, "йорк дурак httpsgifsexamplea"),
                (3, "плохо плохо bкотb httpsgifsexampleb"),
            ],
            *[
                (4, "httpsgifsexamplea"),
                (5, "a b c кошик httpsgifsexamplec"),
                (6, None),
                (7, "hi"),
            ],
        ],
    ),
    "sort_messages_by_author": ("place id", [(1, 1), (2, 2), (3, 3), (4, 5), (5, 7)]),
    "assign_sessions": ("id session_no", [(1, 1), (2, 1), (3, 2), (5, 1), (7, 2)]),
    "merge_sessions": ("created_at content", [*CLEANED_TEXTS.items(), (None, "hi")]),
    "merge_sessions_day_wrap": (
        "started_at n_messages",
        [(START, 2), (SECOND, 1), (THIRD, 1), (None, 1)],
    ),
    "latest_sessions": (
        "place content",
        [
            (1, CLEANED_TEXTS[THIRD]),
            (2, CLEANED_TEXTS[SECOND]),
            (3, CLEANED_TEXTS[FIRST]),
        ],
    ),
    "stage_row_counts": ("*", [(7, 5, 4, 3)]),
    "hourly_activity": ("*", [("ann", 13, 1), ("ann", 23, 1), ("user1", 1, 1)]),
    "session_length_shape": (
        "*",
        [("ann", 2, 5.0, 6, 0.0, -2.0), ("user1", 2, 2.5, 4, 0.0, -2.0)],
    ),
    "session_gap_sweep": (
        "*",
        [(300, 5, 3, 1), *((gap, 4, 3, 2) for gap in (600, 1200, 1800, 3600))],
    ),
    "gap_quantiles": ("*", [("ann", 2, 600, 123_600, 123_600)]),
    "posted_gif_links": (
        "id link",
        [(1, None), (2, A), (3, B), (4, A), (5, C), (6, None), (7, None)],
    ),
    "page_preview_images": ("*", [(A, FETCHED, "x.gif"), (B, FETCHED, "x.gif")]),
    "resolve_gif_links": (
        "id gif_url",
        [(2, "x.gif"), (3, "x.gif"), (4, "x.gif"), (5, None)],
    ),
    "gif_leaderboards": (
        "author place uses distinct_gifs",
        [("ann", 1, 2, 1), ("user1", 1, 1, 1)],
    ),
    "listed_author_gif_totals": (
        "*",
        [("user1", 2, 2, 1, 1), *((f"user{n}", 0, 0, 0, 0) for n in range(2, 10))],
    ),
    "gif_popularity": ("*", [("x.gif", 3, 2, 2, "ann")]),
    "link_fetch_backlog": ("*", [(C, 1, 1, FETCHED)]),
    "prepare_sessions": ("created_at content", list(NORMALIZED_TEXTS.items())),
    "lexicon_entries": ("*", [("дурак",)]),
    "word_lists": (
        "*",
        [("profanity", "дурак"), ("stop", "и"), ("stop", "чё"), ("stop", "че")],
    ),
    "session_vocabulary": (
        "*",
        [
            *[("кошки", 1, 1, 1, "кот"), ("плохо", 2, 1, 0, None)],
            *(
                (word, 1, 1, 0, None)
                for word in "хорошо и нью йорк дурак кот чё a b c кошик".split()
            ),
        ],
    ),
    "correct_spelling": ("distance lemma", [(1, "кот"), *[(None, None)] * 11]),
    "author_keywords": (
        "place term score",
        [
            *[
                (1, "кот", 2 * RARE_TERM_IDF),
                (2, "плохо", 2 * RARE_TERM_IDF),
                (3, "дурак", RARE_TERM_IDF),
                (4, "йорк", RARE_TERM_IDF),
            ],
            *[
                (5, "нью", RARE_TERM_IDF),
                (6, "хорошо", RARE_TERM_IDF),
                (1, "кошик", RARE_TERM_IDF),
            ],
        ],
    ),
    "author_hit_counts": ("*", [("ann", 1), ("user1", 0)]),
    "author_word_counts": ("*", [("ann", 8), ("user1", 4)]),
    "profanity_report": ("*", [("ann", 1, 8, 0.125, 1, 1), ("user1", 0, 4, 0.0, 2, 2)]),
    "flag_profane_sessions": ("*", [("ann", FIRST, 5, 1, ["дурак"])]),
    "classify_sentiment": (
        "created_at confidence",
        [
            (FIRST, math.e / (math.e + 2)),
            (SECOND, math.e**2 / (math.e**2 + 2)),
            (THIRD, 1 / 3),
        ],
    ),
    "session_labels": (
        "*",
        [
            ("ann", FIRST, 1, "позитив"),
            ("ann", SECOND, 2, "негатив"),
            ("user1", THIRD, 0, "нейтрально"),
        ],
    ),
    "author_mood_counts": ("*", [("ann", 1, 0, 1), ("user1", 0, 1, 0)]),
    "author_mood_shares": ("*", [("ann", 0.5, 0.0, 0.5), ("user1", 0.0, 1.0, 0.0)]),
    "extract_entities": (
        "created_at entities",
        [(FIRST, ["кот", "нью йорк"]), (SECOND, ["кот"]), (THIRD, [])],
    ),
    "entity_ranking": ("*", [("кот", 2, 1), ("нью йорк", 1, 2)]),
    "author_entity_weights": ("*", [("ann", "кот", 1.0), ("ann", "нью йорк", 0.5)]),
    "entity_cooccurrence": ("*", [("кот", "нью йорк", 1, 0.5)]),
    "entity_sentiment": (
        "*",
        [("кот", 2, 1, 0, 1, 0.0), ("нью йорк", 1, 1, 0, 0, 1.0)],
    ),
    "monthly_tone_trend": (
        "*",
        [
            ("ann", date(2024, 1, 1), 1, 0.2, 1.0, 0.0, None),
            ("ann", date(2024, 2, 1), 1, 0.0, 0.0, 1.0, 0.0),
            ("user1", date(2024, 2, 1), 1, 0.0, 0.0, 0.0, None),
        ],
    ),
    "author_profiles": (
        "*",
        [
            ("ann", 3, 2, 13, 0.125, 0.5, 0.5, "x.gif", "кот"),
            ("user1", 4, 1, 1, 0.0, 0.0, 0.0, "x.gif", None),
        ],
    ),
    # Without normalization, the first session's stop word ties positive and negative sentiment, and one entity is missed.
    "compare_model_inputs": (
        "*",
        [
            ("негатив", "позитив", 1, 1, 2, 0),
            ("негатив", "негатив", 1, 1, 1, 1),
            (*["нейтрально"] * 2, 1, 0, 0, 1),
        ],
    ),
    "chat_analysis_run": (
        "n_rows total",
        [(2, 3), (3, 12), (3, 3), (2, 1), (2, 1), (2, 3), (2, 3)],
    ),
    "clean_books": (
        "book_author pub_year publisher",
        [("Ann", 1990, "P"), ("Bo", 2010, "P"), ("Cy", None, "unknown")],
    ),
    "normalize_titles": (
        "*",
        [(1, "cat", 1), (2, "cat dog", 2), (7, "dog dog bird", 3)],
    ),
    "book_training_table": (
        "mean_rating split_name",
        [(4.0, "train"), (10.0, "train"), (6.0, "test")],
    ),
    "encode_book_categories": (
        "*",
        [(1, "train", 0, 0), (2, "train", 1, 0), (7, "test", 2, 1)],
    ),
    "standardize_book_features": (
        "*",
        [
            (1, "train", -1.0, 0.0, -1.0, 1.0),
            (2, "train", 1.0, 0.0, 1.0, -1.0),
            (7, "test", 3.0, 0.0, 0.0, -1.0),
        ],
    ),
    "title_tfidf": (
        "book_id term weight",
        [
            (1, "cat", 1.0),
            (2, "cat", 1 / math.hypot(1, RARE_TERM_IDF)),
            (2, "dog", RARE_TERM_IDF / math.hypot(1, RARE_TERM_IDF)),
            (7, "dog", 1.0),
        ],
    ),
    "assemble_book_features": (
        "book_id feature_no",
        [
            (1, 0),
            (2, 0),
            (2, 1),
            (7, 1),
            *(
                (book_id, feature_no)
                for book_id in (1, 2, 7)
                for feature_no in range(1000, 1004)
            ),
        ],
    ),
    "publisher_rating_shape": (
        "*",
        [("P", 2, 3, 6.0, 0.47033, -1.5), ("unknown", 1, 1, 6.0, None, None)],
    ),
    "clean_ratings": (
        "*",
        [
            (1, 1, 3.0, 2),
            (2, 1, 5.0, 1),
            (1, 2, 10.0, 1),
            (2, 7, 6.0, 1),
            (3, 4, 7.0, 1),
        ],
    ),
    "split_ratings": (
        "user_id split_name",
        [*[(1, "train"), (2, "train")] * 2, (3, "test")],
    ),
    "book_mean_ratings": (
        "*",
        [
            (1, 1, 4.0, 2),
            (2, 1, 4.0, 2),
            (1, 2, 10.0, 1),
            (2, 7, 6.0, 1),
            (3, 4, 7.0, 1),
        ],
    ),
    "baseline_rating_errors": ("n_test mae", [(1, 1.0)] * 4),
    "co_rated_books": ("*", [(1, 1, 2, 1), (1, 2, 7, 1), (2, 1, 1, 1), (7, 1, 1, 1)]),
    "matrix_products": ("*", [(1, 0, 0, 23)]),
    "gram_matrix": ("*", [(0, 0, 13.0)]),
    "sample_skewness": ("*", [(1, 0.71)]),
    "sample_kurtosis": ("*", [(1, -1.5)]),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in TABLES.items():
        write_table(input_dir, table_name, rows)
    return str(input_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_cases_concurrently(
        lambda job: collect_rows(
            JOBS[job](spark, data_dir).select(EXPECTED[job][0].split())
        ),
        EXPECTED,
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED[job][1])


def test_overwrites_reports_only_for_requested_authors(spark, data_dir, tmp_path):
    for authors, top_n in ((("ann", "user1"), 9), (("ann", "nobody"), 1)):
        JOBS["requested_author_reports"](
            spark, data_dir, str(tmp_path), ChatSettings(authors=authors), top_n
        )
    expected = {
        "ann": [
            ("hour", 1, "13", 1),
            ("hour", 2, "23", 1),
            ("gif", 1, "x.gif", 2),
            ("entity", 1, "кот", 2),
        ],
        "user1": [("hour", 1, "1", 1), ("gif", 1, "x.gif", 1)],
        "nobody": [],
    }
    for author, rows in expected.items():
        assert_same_rows(
            read_author_report(spark, f"{tmp_path}/author_reports", author).drop(
                "author"
            ),
            rows,
        )
