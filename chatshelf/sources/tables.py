"""Schemas and readers for the input tables.

A data folder stores each table as ``<name>.parquet`` (a single file or a folder of files), or as a
versioned folder ``<name>`` written by an import job.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatshelf.runtime.concurrency import run_concurrently
from chatshelf.runtime.files import exists, fingerprint
from chatshelf.sources.versions import VersionedFolder

SCHEMAS = {
    "messages": (
        "id bigint, channel string, author string, author_id bigint, content string, "
        "created_at string, pinned boolean, mentions string, attachments string"
    ),
    "link_pages": "url string, fetched_at timestamp_ntz, http_status int, html string",
    "word_forms": "word string, parse_no int, lemma string",
    "stop_words": "word string, lang string",
    "profanity_lines": "raw_line string",
    "sentiment_weights": "token string, w_neutral int, w_positive int, w_negative int",
    "entity_phrases": "phrase string, kind string",
    "books": "book_id bigint, book_title string, book_author string, pub_year string, publisher string",
    "ratings": "user_id bigint, book_id bigint, rating int",
    "matrix_cells": "pair_id bigint, side string, i bigint, j bigint, v bigint",
    "sample_values": "sample_id bigint, x double",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_paths(spark: SparkSession, data_dir: str, table_name: str) -> list[str]:
    """Return an input table's data paths, including the original source unless a full version has replaced it."""
    source_path = f"{data_dir}/{table_name}.parquet"
    versions = VersionedFolder(spark, f"{data_dir}/{table_name}").current()
    include_source = not versions or (
        not versions[0].full and exists(spark, source_path)
    )
    return [source_path] * include_source + [version.path for version in versions]


def table_fingerprints(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> list[str]:
    """Return fingerprints that change whenever any file in the given tables changes."""
    paths = [
        path
        for table_name in table_names
        for path in table_paths(spark, data_dir, table_name)
    ]
    return run_concurrently(
        spark, *(partial(fingerprint, spark, path) for path in paths)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        *table_paths(spark, data_dir, table_name)
    )


def validate_required_columns(
    spark: SparkSession, data_dir: str, required_columns: dict[str, Iterable[str]]
) -> None:
    """Raise ``ValueError`` if any table is missing a required column. Reads only Parquet footers."""
    errors = []
    for table_name, columns in required_columns.items():
        actual_columns = spark.read.parquet(
            *table_paths(spark, data_dir, table_name)
        ).columns
        if missing_columns := [
            column for column in columns if column not in actual_columns
        ]:
            errors.append(f"{table_name} lacks {', '.join(missing_columns)}")
    if errors:
        raise ValueError(f"Unusable input in {data_dir}: {'; '.join(errors)}")
