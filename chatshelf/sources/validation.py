"""Validation of imported book and rating records. The first matching rule determines each row's ``verdict``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.text import has_min_words
from chatshelf.operators.joins import lookup_join
from chatshelf.operators.ratings import HIGHEST_RATING, LOWEST_RATING, NOT_SCORED
from chatshelf.sources.csv_files import MALFORMED_COLUMN


def is_accepted() -> Column:
    """Return a predicate on ``verdict`` that matches rows that passed validation."""
    return F.col("verdict").startswith("accepted")


def validate_books(records: DataFrame) -> DataFrame:
    """Add ``verdict``: ``malformed``, ``no_id``, ``no_title`` or ``accepted``."""
    verdict = (
        F.when(F.col(MALFORMED_COLUMN).isNotNull(), "malformed")
        .when(F.col("book_id").isNull(), "no_id")
        .when(has_min_words(F.col("book_title"), 1), "accepted")
        .otherwise("no_title")
    )
    return records.withColumn("verdict", verdict)


def validate_ratings(records: DataFrame, books: DataFrame) -> DataFrame:
    """Add ``verdict``. Valid ratings with no match in ``books`` are still usable and get ``accepted_unknown_book``."""
    catalog = books.select("book_id").distinct().withColumn("in_catalog", F.lit(True))
    verdict = (
        F.when(F.col(MALFORMED_COLUMN).isNotNull(), "malformed")
        .when(
            F.expr("user_id IS NULL OR book_id IS NULL OR rating IS NULL"),
            "missing_field",
        )
        .when(F.col("rating") == NOT_SCORED, "unscored")
        .when(~F.col("rating").between(LOWEST_RATING, HIGHEST_RATING), "off_scale")
        .when(F.col("in_catalog"), "accepted")
        .otherwise("accepted_unknown_book")
    )
    return lookup_join(records, catalog, "book_id").select(
        *records.columns, verdict.alias("verdict")
    )
