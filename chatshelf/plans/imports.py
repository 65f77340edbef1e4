"""Jobs that ingest input tables into a data directory."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.operators.sessions import number_sessions
from chatshelf.runtime.concurrency import run_concurrently
from chatshelf.runtime.partitioning import ensure_min_parallelism
from chatshelf.runtime.scratch import materialize
from chatshelf.settings import DEFAULTS, ChatSettings
from chatshelf.sources.csv_files import (
    MALFORMED_COLUMN,
    NULL_VALUES,
    DEFAULT_CSV_FORMAT,
    CsvFormat,
    read_csv,
    read_csv_records,
)
from chatshelf.sources.tables import SCHEMAS
from chatshelf.sources.validation import is_accepted, validate_books, validate_ratings
from chatshelf.sources.versions import publish_table
from chatshelf.sources.word_lists import standard_stop_words


def import_messages(
    spark: SparkSession,
    messages_csv: str,
    data_dir: str,
    layout: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Load a chat's CSV export as the ``messages`` table. A missing column or a malformed record fails the job."""
    messages = read_csv(spark, messages_csv, SCHEMAS["messages"], NULL_VALUES, layout)
    return publish_table(messages, f"{data_dir}/messages")


def unify_exports(
    exports: Sequence[tuple[DataFrame, Sequence[str]]],
    output_dir: str,
    settings: ChatSettings = DEFAULTS,
) -> DataFrame:
    """Clean raw exports, each with its own timestamp formats, and union them into ``unified_messages`` in one time zone.

    Each message keeps its export number and raw timestamp string. ``session_no`` is assigned across all exports.
    """
    columns = ["export_no", "id", "author", "content", "raw_time", "created_at"]
    cleaned_exports = []
    for export_no, (messages, time_formats) in enumerate(exports):
        tagged_messages = ensure_min_parallelism(messages).selectExpr(
            "*", f"{export_no} AS export_no", "created_at AS raw_time"
        )
        cleaned_exports.append(
            replace(settings, time_formats=tuple(time_formats)).clean(
                tagged_messages, "export_no", "raw_time"
            )
        )
    sessionized = number_sessions(
        materialize(reduce(DataFrame.union, cleaned_exports)), settings.rule, columns
    )
    return publish_table(sessionized, f"{output_dir}/unified_messages")


def import_catalogs(
    spark: SparkSession, sources: Sequence[tuple[str, CsvFormat]], data_dir: str
) -> DataFrame:
    """Load CSV files from several sources, each in its own format, into one ``books`` table tagged with ``source_no``.

    The raw text of each malformed record is written to ``quarantine/catalog_records`` with its source number and path.
    """

    def read_source(source_no: int, path: str, layout: CsvFormat) -> DataFrame:
        records = read_csv_records(spark, path, SCHEMAS["books"], layout=layout)
        return records.select(
            F.lit(source_no).alias("source_no"), F.lit(path).alias("source"), "*"
        )

    source_dfs = run_concurrently(
        spark,
        *(
            partial(read_source, source_no, *source)
            for source_no, source in enumerate(sources)
        ),
    )
    records = materialize(reduce(DataFrame.union, source_dfs))
    publish_table(
        records.select("source_no", "source", MALFORMED_COLUMN).dropna(),
        f"{data_dir}/quarantine/catalog_records",
    )
    return publish_table(
        records.filter(F.col(MALFORMED_COLUMN).isNull()).drop(
            "source", MALFORMED_COLUMN
        ),
        f"{data_dir}/books",
    )


def import_stop_words(
    spark: SparkSession, languages: Sequence[str], data_dir: str
) -> DataFrame:
    """Publish the standard stop words for the given languages as the ``stop_words`` table."""
    return publish_table(
        standard_stop_words(spark, languages), f"{data_dir}/stop_words"
    )


def import_ratings(
    spark: SparkSession,
    books_csv: str,
    ratings_csv: str,
    data_dir: str,
    layout: CsvFormat = DEFAULT_CSV_FORMAT,
    batch: str = "",
) -> DataFrame:
    """Load CSV files as the ``books`` and ``ratings`` tables, and return row counts by source and validation result.

    Invalid rows are written to ``quarantine/books`` and ``quarantine/ratings`` with their ``verdict``. All four
    tables are published with ``batch`` as the batch ID, and ``ratings`` is published last.
    """
    book_records, rating_records = run_concurrently(
        spark,
        partial(read_csv_records, spark, books_csv, SCHEMAS["books"], layout=layout),
        partial(
            read_csv_records, spark, ratings_csv, SCHEMAS["ratings"], layout=layout
        ),
    )
    books = materialize(validate_books(book_records))
    ratings = materialize(validate_ratings(rating_records, books.filter(is_accepted())))
    validation_results = []
    for source, validated_df in (("books", books), ("ratings", ratings)):
        publish_table(
            validated_df.filter(~is_accepted()),
            f"{data_dir}/quarantine/{source}",
            batch,
        )
        publish_table(
            validated_df.filter(is_accepted()).drop("verdict", MALFORMED_COLUMN),
            f"{data_dir}/{source}",
            batch,
        )
        validation_results.append(
            validated_df.select(F.lit(source).alias("source"), "verdict")
        )
    return (
        reduce(DataFrame.union, validation_results)
        .groupBy("source", "verdict")
        .agg(F.count("*").alias("n_rows"))
    )
