"""Book catalog cleaning, title normalization and training data for the linear model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.splits import split_name
from chatshelf.functions.text import trim_white_space, word_count
from chatshelf.operators.ranking import top_per_group
from chatshelf.operators.words import normalize_texts

UNKNOWN = "unknown"
EARLIEST_YEAR, LATEST_YEAR = 1450, 2025


def clean_books(books: DataFrame, latest_year: int = LATEST_YEAR) -> DataFrame:
    """Clean books that have an id and a title, and deduplicate by id, keeping the first row in sort order."""

    def fill_unknown(name: str) -> Column:
        return F.when(F.col(name) != "", F.col(name)).otherwise(UNKNOWN).alias(name)

    attributes = ["book_title", "book_author", "pub_year", "publisher"]
    trimmed = books.withColumns(
        {name: trim_white_space(F.col(name)) for name in attributes}
    )
    year = F.when(
        F.col("pub_year").rlike(r"\A[0-9]{4}\z"), F.col("pub_year").try_cast("int")
    )
    typed = trimmed.filter("book_id IS NOT NULL AND book_title != ''").select(
        "book_id",
        "book_title",
        fill_unknown("book_author"),
        F.when(year.between(EARLIEST_YEAR, latest_year), year).alias("pub_year"),
        fill_unknown("publisher"),
    )
    return top_per_group(
        typed, ["book_id"], [F.asc_nulls_last(name) for name in attributes], 1
    ).drop("place")


def normalize_titles(books: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Lowercase titles, remove punctuation and stop words, and return ``(book_id, normalized_title, n_words)``."""
    titles = normalize_texts(
        books.selectExpr("book_id", "book_title AS content"), stop_words
    )
    return titles.withColumn("n_words", word_count(F.col("content"))).withColumnRenamed(
        "content", "normalized_title"
    )


def label_books(books: DataFrame, book_stats: DataFrame) -> DataFrame:
    """Add ``mean_rating``, ``rating_count`` and ``split_name`` (``train``, ``test``, or ``unrated`` if no ratings).

    Splitting by book prevents target leakage, since all ratings of a book share the same target.
    """
    split = F.when(F.col("mean_rating").isNull(), "unrated").otherwise(
        split_name("book_id")
    )
    return books.join(book_stats, "book_id", "left").withColumn("split_name", split)
