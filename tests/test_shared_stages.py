"""Tests that multi-report jobs avoid redundant scans of the messages."""

import pytest

from chatshelf.operators import joins
from chatshelf.operators.sessions import merge_sessions
from chatshelf.plans.annotations import author_profiles
from chatshelf.plans.chat import Chat
from chatshelf.plans.chat_run import chat_analysis_run
from chatshelf.plans.definitions import sql_definition
from chatshelf.runtime import scratch
from tests.awkward_data import TABLES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_message,
    settings_of,
    write_table,
)

CLEANED_COLUMNS = ["id", "author", "content", "created_at"]


@pytest.fixture
def scratch_tables(monkeypatch):
    """Record scratch table writes and return a function that looks up the tables by column list."""
    tables = []
    original_stored_at = scratch._stored_at

    def stored_at_spy(df, path):
        tables.append(table := original_stored_at(df, path))
        return table

    monkeypatch.setattr(scratch, "_stored_at", stored_at_spy)
    return lambda columns: [table for table in tables if table.columns == columns]


@pytest.fixture
def searched_for_hot_keys(monkeypatch):
    """Record the input files scanned during hot key detection."""
    scanned_files = set()
    original_salt_counts = joins._salt_counts
    monkeypatch.setattr(
        joins,
        "_salt_counts",
        lambda df, keys: scanned_files.update(df.inputFiles())
        or original_salt_counts(df, keys),
    )
    return scanned_files


def test_analysis_run_rescans_only_small_tables(
    spark, awkward_dir, as_if_large, scratch_tables, searched_for_hot_keys
):
    assert_matches_sql(
        chat_analysis_run(spark, awkward_dir),
        awkward_dir,
        sql_definition("chat_analysis_run"),
    )

    [cleaned_df], [tagged_df] = scratch_tables(CLEANED_COLUMNS), scratch_tables(
        ["author", "entities"]
    )
    assert searched_for_hot_keys
    assert searched_for_hot_keys.isdisjoint(
        cleaned_df.inputFiles() + Chat(spark, awkward_dir).messages.inputFiles()
    )
    assert tagged_df.filter("size(entities) = 0").isEmpty()


def test_session_merge_does_not_recount_materialized_messages(
    spark, awkward_dir, capsys
):
    Chat(spark, awkward_dir).merged.explain()
    assert capsys.readouterr().out.count("FileScan") == 2


@pytest.mark.parametrize("n_messages", [0, 10**12])
def test_sessions_are_independent_of_message_count_hint(spark, awkward_dir, n_messages):
    messages_df = Chat(spark, awkward_dir).stored
    hinted_df = merge_sessions(messages_df, n_messages=n_messages)
    baseline_df = merge_sessions(messages_df)
    assert_same_rows(hinted_df.drop("_stretch"), baseline_df.drop("_stretch"))


@pytest.fixture
def wordy_dir(spark, tmp_path):
    """Write the edge-case dataset with a large dictionary and a hot join key. The added data is synthetic."""
    word_forms = [f"form{i}" for i in range(10_000)]
    extra_rows = {
        "word_forms": [(form, 1, f"lemma{form}") for form in word_forms],
        "messages": [
            make_message(
                11, "wordy", " и ".join(word_forms) + " нью", "2024-01-01 10:00"
            ),
            make_message(12, "wordy", "и", "2024-01-01 10:20"),
            make_message(13, "wordy", "йорке", "2024-01-01 10:40"),
        ],
    }
    for table_name, rows in TABLES.items():
        write_table(tmp_path, table_name, rows + extra_rows.get(table_name, []))
    return str(tmp_path)


def test_profiles_look_up_words_once(spark, wordy_dir, scratch_tables, capsys):
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        profiles_df = author_profiles(spark, wordy_dir)
        assert_matches_sql(profiles_df, wordy_dir, sql_definition("author_profiles"))
    profiles_df.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")

    assert len(scratch_tables(["word", "_lemmas"])) == 1
    assert "_salt" in final_plan
    assert final_plan.count("Generate posexplode(regexp_extract_all(lower(content") == 1


def test_profiles_match_sql_without_broadcast_joins(spark, wordy_dir, as_if_large):
    assert_matches_sql(
        author_profiles(spark, wordy_dir), wordy_dir, sql_definition("author_profiles")
    )


def test_profiles_are_empty_for_empty_input(spark, empty_dir):
    assert author_profiles(spark, empty_dir).collect() == []


def test_profiles_use_custom_tagger(spark, awkward_dir):
    profiles = author_profiles(
        spark, awkward_dir, tagger=lambda: lambda texts: [["name"]] * len(texts)
    ).collect()
    assert {(row.sessions > 0, row.top_entity) for row in profiles} == {
        (True, "name"),
        (False, None),
    }
