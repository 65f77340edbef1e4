import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from chatshelf.runtime.files import fingerprint
from chatshelf.runtime.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    short_lived_scratch,
)
from chatshelf.sources import versions
from chatshelf.sources.author_reports import (
    PER_AUTHOR_FOLDER_DIGITS,
    SHARED_FOLDER_DIGITS,
    publish_author_reports,
    read_author_report,
    read_author_reports,
)
from chatshelf.sources.stored_table import StoredTable
from chatshelf.sources.versions import (
    VersionedFolder,
    publish_table,
    read_published_table,
)
from chatshelf.sources.word_lists import read_lexicon
from tests.helpers import assert_same_rows, make_df, collect_rows

COUNTS_SCHEMA = "key string, n bigint"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        publish_table(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id"),
            str(tmp_path),
        )
    assert_same_rows(read_published_table(spark, str(tmp_path)), [(0,), (1,)])


def test_concurrent_write_conflict_is_detected(spark, tmp_path):
    folder = VersionedFolder(spark, f"{tmp_path}/a, b")
    with pytest.raises(RuntimeError, match="Another job"), folder.publish(
        "slow"
    ), folder.publish("fast"):
        pass
    assert folder.holds("fast")
    assert not folder.holds("slow")


def test_table_applies_upserts_and_deletes_idempotently(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    assert collect_rows(table.read()) == []
    table.commit("first", make_df(spark, [("a", 1), ("b", 2), ("c", 3)], COUNTS_SCHEMA))
    changes = [("a", 1, True), ("b", 2, True), ("b", 20, False), ("d", 4, False)]
    table.commit(
        "second", make_df(spark, changes, f"{COUNTS_SCHEMA}, _deleted boolean")
    )
    table.commit("first", make_df(spark, [("a", 1)], COUNTS_SCHEMA))
    assert_same_rows(table.read(), [("b", 20), ("c", 3), ("d", 4)])
    assert collect_rows(table.read(make_df(spark, [("a",), ("b",)], "key string"))) == [
        ("b", 20)
    ]


def test_key_lookup_prunes_partitions(spark, tmp_path):
    StoredTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], buckets=20).commit(
        "all", make_df(spark, [(str(i), i) for i in range(300)], COUNTS_SCHEMA)
    )
    table = StoredTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], buckets=3)
    matched_df = table.read(make_df(spark, [("7",)], "key string"))
    assert collect_rows(matched_df) == [("7", 7)]
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (1, 20)


def test_current_version_and_batch_lookups_do_not_list_full_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MARKERS_PER_PAGE", 3)
    folder = VersionedFolder(spark, str(tmp_path))
    listed_names = []
    original_list_names = versions.list_names
    for batch_id in range(1, 41):
        with folder.publish(f"batch {batch_id}", full=batch_id == 38) as version:
            assert version.number == batch_id
    assert len(folder.history()) == 40

    monkeypatch.setattr(
        versions,
        "list_names",
        lambda *args: listed_names.extend(names := original_list_names(*args)) or names,
    )
    assert [version.number for version in folder.current()] == [38, 39, 40]
    assert folder.holds("batch 1") and not folder.holds("batch 41")
    assert len(listed_names) == 5


def test_folder_with_unpaged_markers_is_not_treated_as_empty(spark, tmp_path):
    (tmp_path / versions.PUBLISH_MARKERS_DIR).mkdir()
    (tmp_path / versions.PUBLISH_MARKERS_DIR / "000000001-full-0-0").touch()
    with pytest.raises(RuntimeError, match="first page"):
        VersionedFolder(spark, str(tmp_path)).current()


def test_fingerprint_detects_same_size_rewrite_in_nested_folder(spark, tmp_path):
    file = tmp_path / "year=2024" / "part-0"
    file.parent.mkdir()
    file.write_text("old")
    os.utime(file, (1, 1))
    original_fingerprint = fingerprint(spark, str(tmp_path))
    file.write_text("new")
    assert fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_compaction_preserves_rows_and_committed_batch_ids(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["key"], compaction_interval=2
    )
    for batch_id, delta in enumerate([2, -1, -1]):
        table.add_totals(
            str(batch_id), make_df(spark, [("kept", 1), ("gone", delta)], COUNTS_SCHEMA)
        )
    assert len(table.folder.current()) == 1
    table.add_totals("0", make_df(spark, [("kept", 1)], COUNTS_SCHEMA))
    assert collect_rows(table.read()) == [("kept", 3)]


@pytest.mark.parametrize("digits", [SHARED_FOLDER_DIGITS, PER_AUTHOR_FOLDER_DIGITS])
def test_reports_preserve_arbitrary_author_names_and_replace_previous_version(
    spark, tmp_path, digits
):
    schema = "author string, place int, uses bigint"
    publish_author_reports(
        make_df(spark, [("left the chat", 1, 1)], schema), str(tmp_path), digits
    )
    authors = [
        "ann",
        "ANN",
        "",
        "007",
        "../a=b%2F:",
        "__HIVE_DEFAULT_PARTITION__",
        "лиса 🦊" * 99,
    ]
    rows = [(author, rank, 9 - rank) for rank in (2, 3, 1) for author in authors]
    publish_author_reports(make_df(spark, rows, schema), str(tmp_path), digits)
    assert_same_rows(read_author_reports(spark, str(tmp_path)), rows)
    for author in authors:
        assert collect_rows(read_author_report(spark, str(tmp_path), author)) == [
            (author, 1, 8),
            (author, 2, 7),
            (author, 3, 6),
        ]
    assert read_author_report(spark, str(tmp_path), "left the chat").isEmpty()


def test_lexicon_file_is_trimmed_and_lowercased(spark, tmp_path):
    (tmp_path / "words.txt").write_bytes("Ёж\r\n\u00a0ёж \n\n\t\nдва  Слова".encode())
    assert_same_rows(
        read_lexicon(spark, str(tmp_path / "words.txt")), [("ёж",), ("два  слова",)]
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        temp_files = [
            Path(file.removeprefix("file://"))
            for file in materialize(outer_df).inputFiles()
        ]
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(fake_spark, "table")
