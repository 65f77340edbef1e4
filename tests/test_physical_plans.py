"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from chatshelf.cli import JOBS
from chatshelf.plans.chat import Chat
from chatshelf.runtime import scratch


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def get_physical_plan(job_name):
        JOBS[job_name](spark, tiny_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "entity_sentiment",
        "flag_profane_sessions",
        "gif_popularity",
        "matrix_products",
        "title_tfidf",
    ],
)
def test_job_avoids_python_udfs_and_uses_equi_joins(plan_of, name):
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan_of(name))


def test_hourly_activity_scans_four_columns_once_without_collect_list(plan_of):
    plan = plan_of("hourly_activity")
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<id:bigint,author:string,content:string,created_at:string>"
    ]
    assert "collect_list" not in plan


def test_session_annotation_does_not_shuffle_words(plan_of):
    for name in ("classify_sentiment", "extract_entities"):
        assert not re.search(
            r"Exchange hashpartitioning\([^)]*(_row_id|position)", plan_of(name)
        )


@pytest.mark.parametrize(
    "name",
    ["sentiment_report", "entity_sentiment", "author_profiles", "session_vocabulary"],
)
def test_aggregation_jobs_do_not_concatenate_session_content(plan_of, name):
    assert not re.search(r"collect_list\([^)]*content", plan_of(name))


@pytest.mark.parametrize("stage", ["prepared", "session_moods"])
def test_text_is_cleaned_shuffled_and_joined_once(
    spark, tiny_dir, as_if_large, monkeypatch, capsys, stage
):
    materialized_columns = []
    original_stored_at = scratch._stored_at
    monkeypatch.setattr(
        scratch,
        "_stored_at",
        lambda df, path: materialized_columns.append(df.columns)
        or original_stored_at(df, path),
    )
    chat = Chat(spark, tiny_dir)
    (chat.prepared if stage == "prepared" else chat.session_moods()).explain(
        "formatted"
    )
    plan = capsys.readouterr().out

    assert materialized_columns == [
        ["id", "author", "content", "created_at"],
        ["word", "_lemmas"],
    ]
    assert "messages.parquet" not in plan
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*\bcontent#", plan)) == 1
    assert len(re.findall(r"Left keys \[\d+\]: \[word#", plan)) == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan_of("author_top_gifs"))


def test_author_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[.*In\(author", plan_of("listed_author_gif_totals")
    )


def test_tables_above_threshold_are_not_broadcast(plan_of, as_if_large):
    for name in ("entity_sentiment", "resolve_gif_links", "book_mean_ratings"):
        assert "Broadcast" not in plan_of(name)
