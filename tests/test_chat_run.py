import csv
import json
import shutil
from pathlib import Path

import pytest

from chatshelf.operators import profanity
from chatshelf.plans.chat_run import chat_analysis_run
from chatshelf.plans.definitions import sql_definition
from chatshelf.plans.words import prepare_sessions
from chatshelf.sources.versions import VersionedFolder
from tests.helpers import assert_matches_sql, run_sql, write_table


def test_failed_run_resumes_and_changed_input_triggers_full_rerun(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    output_dir = tmp_path / "output"

    def run_and_count_versions():
        summary_df = chat_analysis_run(spark, str(data_dir), str(output_dir))
        assert_matches_sql(
            summary_df, str(data_dir), sql_definition("chat_analysis_run")
        )
        return [
            len(VersionedFolder(spark, str(folder)).history())
            for folder in output_dir.iterdir()
        ]

    def simulate_failure(_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(profanity, "rank_authors", simulate_failure)
        chat_analysis_run(spark, str(data_dir), str(output_dir))
    assert len(list(output_dir.iterdir())) == 6
    assert run_and_count_versions() == [1] * 7

    write_table(data_dir, "messages", [])
    assert run_and_count_versions() == [2] * 7


def test_changing_model_invalidates_cached_reports(spark, awkward_dir, tmp_path):
    def count_positive_sessions(scores):
        summary_df = chat_analysis_run(
            spark,
            awkward_dir,
            str(tmp_path),
            model=lambda: lambda batch: [scores] * len(batch),
        )
        return summary_df.filter("output_name = 'sentiment_report'").first().total

    assert (
        count_positive_sessions([0.0, 1.0, 0.0])
        > 0
        == count_positive_sessions([0.0, 0.0, 1.0])
    )
    assert len(VersionedFolder(spark, f"{tmp_path}/prepare_sessions").history()) == 1


def test_missing_column_fails_run_before_writing(spark, awkward_dir, tmp_path):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    write_table(data_dir, "stop_words", [], file_name="entity_phrases")
    with pytest.raises(ValueError, match="entity_phrases lacks phrase"):
        chat_analysis_run(spark, str(data_dir), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_sessions_are_saved_newest_first_with_row_counts(
    spark, awkward_dir, tmp_path, as_if_large
):
    prepare_sessions(spark, awkward_dir, str(tmp_path))
    version_dir = Path(VersionedFolder(spark, f"{tmp_path}/prepare_sessions").latest())
    timestamps = []
    for file in sorted(version_dir.glob("csv/*.csv")):
        header, *records = csv.reader(file.read_text(encoding="utf-8").splitlines())
        assert header == ["content", "author", "created_at"]
        timestamps += [record[2] for record in records]
    assert timestamps == sorted(timestamps, reverse=True)

    [expected] = (
        run_sql(awkward_dir, sql_definition("stage_row_counts"))
        .drop_columns("raw_rows")
        .to_pylist()
    )
    assert json.loads((version_dir / "row_counts.json").read_text()) == expected
    assert len(timestamps) == expected["kept_sessions"]
