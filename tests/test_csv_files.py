"""Tests for CSV reading and writing. All records are synthetic, and some are intentionally malformed."""

import csv
import io
import random

import pytest
from pyspark.ml.linalg import Vectors

from chatshelf.plans.imports import import_catalogs, import_messages, import_ratings
from chatshelf.sources.csv_files import (
    NULL_VALUES,
    CsvFormat,
    read_csv,
    read_csv_records,
    write_csv,
)
from chatshelf.sources.feature_files import publish_feature_file, read_feature_file
from chatshelf.sources.tables import read_table
from chatshelf.sources.versions import read_published_table
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_message,
    collect_rows,
    settings_of,
)

SCHEMA = "id bigint, text string"
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "700"}


def write_csv_file(tmp_path, content, name="input.csv", encoding="utf-8"):
    (tmp_path / name).write_bytes(content.encode(encoding, "surrogateescape"))
    return str(tmp_path / name)


@pytest.mark.parametrize("encoding", ["utf-8-sig", "utf-16", "utf-16-be"])
def test_multiline_csv_file_is_split_across_partitions(
    spark, tmp_path, as_if_large, encoding
):
    rng, buffer = random.Random(8), io.StringIO()
    # In UTF-16, the last two fragments contain the bytes of a line feed across a character boundary.
    fragments = ["a", ",", '"', "\n", "\n", "\r\n", '"\n', "Āਅ", "ਅĀ"]
    rows = [
        (*("".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in "ab"), n)
        for n in range(500)
    ]
    rows.insert(200, ("many lines\n" * 300, "x", -1))
    csv.writer(buffer).writerows([("a", "b", "id"), *rows])
    path = write_csv_file(tmp_path, buffer.getvalue(), encoding=encoding)
    csv_format = CsvFormat(encoding=encoding)
    with settings_of(spark, SMALL_PARTITION_CONF):
        df = read_csv(spark, path, "a string, b string, id bigint", layout=csv_format)
    actual = collect_rows(df.selectExpr("*", "spark_partition_id()"))
    assert_same_rows([row[:3] for row in actual], rows)
    assert len({row[3] for row in actual}) > 4


def test_malformed_records_do_not_corrupt_adjacent_records(spark, tmp_path):
    malformed_lines = [
        '0,"The "B" side"',
        '0,5" disk',
        '0,"never closed',
        "0,a,b",
        "0,\udcff",
        '0,"cut off',
    ]
    valid_rows = [
        (row_id, f"two\nlines {row_id}" if row_id % 400 == 399 else "plain")
        for row_id in range(1190)
    ]
    lines = [
        f'{row_id},"{text}"' if "\n" in text else f"{row_id},{text}"
        for row_id, text in valid_rows
    ]
    for i, line in enumerate(malformed_lines):
        lines.insert(200 * i, line)
    with settings_of(spark, SMALL_PARTITION_CONF):
        records_df = read_csv_records(
            spark, write_csv_file(tmp_path, "\n".join(["id,text", *lines])), SCHEMA
        )
    malformed_rows = [
        (None, None, line.replace("\udcff", "\N{REPLACEMENT CHARACTER}"))
        for line in malformed_lines
    ]
    assert_same_rows(records_df, [(*row, None) for row in valid_rows] + malformed_rows)


def test_catalogs_with_different_formats_import_into_one_table(spark, tmp_path):
    column_mapping = dict(
        zip(
            ["book_id", "book_title", "book_author", "pub_year", "publisher"],
            "NТAYP",
            strict=True,
        )
    )
    first_path = write_csv_file(
        tmp_path, 'P;Y;A;Т;N\r\nИзд;1999;;"а;б";1\r\n;;;"Pub;2\r\n', "a.csv", "cp1251"
    )
    second_path = write_csv_file(
        tmp_path,
        "|".join([*column_mapping, "more"]) + "\n3| Élan |\\|||x\n",
        "b.csv",
        "latin-1",
    )
    sources = [
        (first_path, CsvFormat(";", "windows-1251", column_mapping)),
        (second_path, CsvFormat("|", "ISO-8859-1")),
    ]
    books_df = import_catalogs(spark, sources, f"{tmp_path}/data")
    assert_same_rows(
        books_df,
        [(0, 1, "а;б", None, "1999", "Изд"), (1, 3, " Élan ", "\\", None, None)],
    )
    quarantined_df = read_published_table(
        spark, f"{tmp_path}/data/quarantine/catalog_records"
    )
    assert collect_rows(quarantined_df) == [(0, first_path, ';;;"Pub;2')]


def test_records_with_unescaped_or_unclosed_quotes_are_quarantined(spark, tmp_path):
    books_csv = 'book_id,book_title,book_author,pub_year,publisher\n1,A,,,\n2,B,,,"Pub\n3,C,,,\n4,"The "B" side",,,\n5,E,,,'
    paths = write_csv_file(tmp_path, books_csv, "b.csv"), write_csv_file(
        tmp_path, "user_id,book_id,rating\n", "r.csv"
    )
    report_df = import_ratings(spark, *paths, f"{tmp_path}/data")
    assert_same_rows(report_df, [("books", "accepted", 3), ("books", "malformed", 2)])


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(4)
    fragments = [*'a ,"\\\n\r\t#\0\x85\u2028\ufeffя🦊', "\r\n", '""', '\\"']
    rows = [
        tuple(
            "".join(rng.choices(fragments, k=rng.randint(0, 4))) or None for _ in "abc"
        )
        for _ in range(5000)
    ]
    rows += [(None, None, None), ("x" * 200_000, None, "y")]
    schema = "a string, b string, c string"
    write_csv(make_df(spark, rows, schema), f"{tmp_path}/out")
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", schema), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_columns_are_resolved_by_name(spark, tmp_path, line_end):
    path = write_csv_file(
        tmp_path,
        line_end.join(
            ['\ufefftext,extra.info,"id"', '"two\r\nlines",x,1', "plain,y,2", ""]
        ),
    )
    assert_same_rows(read_csv(spark, path, SCHEMA), [(1, "two\r\nlines"), (2, "plain")])


def test_unnamed_index_column_is_ignored(spark, tmp_path):
    assert collect_rows(
        read_csv(spark, write_csv_file(tmp_path, ",id,text\n0,7,a\n"), SCHEMA)
    ) == [(7, "a")]


def test_missing_column_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks text"):
        read_csv(spark, write_csv_file(tmp_path, "id,txt\n1,a\n"), SCHEMA)


def test_file_with_mismatched_header_is_rejected(spark, tmp_path):
    write_csv_file(tmp_path, "id,text\n1,a longer file\n", "first.csv")
    write_csv_file(tmp_path, "text,id\n2,3\n", "second.csv")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


@pytest.mark.parametrize(
    "record", ["2", "2,a,b", "two,a", '2,"a"b"', '2,"never closed\n3,c']
)
def test_malformed_record_fails_job(spark, tmp_path, record):
    with pytest.raises(Exception, match="Malformed|Unescaped"):
        read_csv(
            spark, write_csv_file(tmp_path, f"id,text\n1,a\n{record}\n"), SCHEMA
        ).collect()


def test_import_messages_writes_input_table(spark, tmp_path):
    texts = [*NULL_VALUES, "", "na", " NA"]
    rows = [
        make_message(message_id, "ann", text, "junk")
        for message_id, text in enumerate(texts)
    ]
    write_csv(make_df(spark, rows, "messages"), f"{tmp_path}/export")
    import_messages(spark, f"{tmp_path}/export", f"{tmp_path}/data")
    expected_texts = [text if text in ("na", " NA") else None for text in texts]
    expected = [
        make_message(message_id, "ann", text, "junk")
        for message_id, text in enumerate(expected_texts)
    ]
    assert_same_rows(read_table(spark, f"{tmp_path}/data", "messages"), expected)


def test_invalid_books_and_ratings_are_quarantined(spark, tmp_path):
    books_csv = 'book_id,book_title,book_author,pub_year,publisher\n1,"NA\n",,,\n2,\u00a0,,,\n,Title,,,\n3,Short\n'
    ratings_csv = (
        "user_id,book_id,rating\n7,1,10\n7,2,1\n7,1,0\n7,1,11\n,1,0\n7,1,good\n"
    )
    data_dir = f"{tmp_path}/data"
    report_df = import_ratings(
        spark,
        write_csv_file(tmp_path, books_csv, "b.csv"),
        write_csv_file(tmp_path, ratings_csv, "r.csv"),
        data_dir,
    )
    assert sum(n for _, _, n in collect_rows(report_df)) == 10
    assert collect_rows(read_table(spark, data_dir, "books")) == [
        (1, "NA\n", None, None, None)
    ]
    assert_same_rows(read_table(spark, data_dir, "ratings"), [(7, 1, 10), (7, 2, 1)])
    quarantined_ratings_df = read_published_table(
        spark, f"{data_dir}/quarantine/ratings"
    ).select("verdict", "malformed_record")
    expected = [
        ("unscored", None),
        ("off_scale", None),
        ("missing_field", None),
        ("malformed", "7,1,good"),
    ]
    assert_same_rows(quarantined_ratings_df, expected)
    quarantined_books_df = read_published_table(
        spark, f"{data_dir}/quarantine/books"
    ).select("verdict")
    assert_same_rows(quarantined_books_df, zip(["no_title", "no_id", "malformed"]))


def test_feature_file_preserves_precision_and_validates_header(spark, tmp_path):
    features_df = spark.createDataFrame(
        [(Vectors.sparse(3, {1: 1 / 3, 2: 1e-30}), 7.25)], ["features", "y"]
    )
    path = publish_feature_file(features_df, ["a", "b", "c"], str(tmp_path))
    assert spark.read.csv(path, header=True).columns == ["a", "b", "c", "y"]
    assert (
        read_feature_file(spark, path, ["a", "b", "c"]).collect()
        == features_df.collect()
    )
    with pytest.raises(Exception, match="Not a line"):
        read_feature_file(spark, path, ["a", "c", "b"]).collect()
