"""Jobs that clean the book catalog and build features from it.

They read ``books``, plus ``ratings`` and ``stop_words`` when targets or title words are needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.functions.arrays import literal_array, vector_entries
from chatshelf.functions.splits import TRAIN_FILTER
from chatshelf.models.book_features import (
    ENCODED_COLUMNS,
    SCALED_COLUMNS,
    BookFeatures,
    CategoryCodes,
    Scaling,
    TitleVocabulary,
)
from chatshelf.operators import books
from chatshelf.operators.joins import lookup_join
from chatshelf.operators.moments import shape_aggregates
from chatshelf.operators.words import build_stop_list
from chatshelf.plans.ratings import book_rating_stats, clean_ratings
from chatshelf.runtime.scratch import materialize, output_path
from chatshelf.sources.tables import read_table
from chatshelf.sources.versions import publish_table

TITLE_LANGUAGE = "english"


def title_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop words to remove from titles."""
    return build_stop_list(read_table(spark, data_dir, "stop_words"), TITLE_LANGUAGE)


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw catalog into one typed row per book."""
    return books.clean_books(read_table(spark, data_dir, "books"))


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each title and remove punctuation and stop words."""
    return books.normalize_titles(
        clean_books(spark, data_dir), title_stop_words(spark, data_dir)
    )


def build_labelled_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every book in the catalog with its mean rating, if any, and its train/test split."""
    return books.label_books(
        clean_books(spark, data_dir), book_rating_stats(spark, data_dir)
    )


def book_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated books with their attributes, mean rating and a deterministic train/test split."""
    return build_labelled_catalog(spark, data_dir).filter("mean_rating IS NOT NULL")


def encode_book_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode authors and publishers, fitting the encoding on the training set only."""
    dataset = materialize(book_training_table(spark, data_dir))
    return (
        CategoryCodes.fit(dataset.filter(TRAIN_FILTER))
        .transform(dataset)
        .select("book_id", "split_name", *ENCODED_COLUMNS)
    )


def standardize_book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the category codes, year and rating count using the training set's mean and standard deviation."""
    dataset = materialize(book_training_table(spark, data_dir))
    encoded = CategoryCodes.fit(dataset.filter(TRAIN_FILTER)).transform(dataset)
    return (
        Scaling.fit(encoded.filter(TRAIN_FILTER), SCALED_COLUMNS)
        .transform(encoded)
        .select("book_id", "split_name", *SCALED_COLUMNS)
    )


def title_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each title, using the 1,000 most frequent terms in the training titles."""
    dataset = materialize(book_training_table(spark, data_dir))
    vocabulary = TitleVocabulary.fit(
        dataset.filter(TRAIN_FILTER), title_stop_words(spark, data_dir)
    )
    entries = F.inline(vector_entries(F.col("title_vector"))).alias("term_no", "weight")
    term = literal_array(vocabulary.terms, "string")[F.col("term_no")].alias("term")
    return (
        vocabulary.transform(dataset)
        .select("book_id", entries)
        .select("book_id", term, "term_no", "weight")
    )


def assemble_book_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a feature vector and target for each training and test book, and return one row per vector entry."""
    dataset = materialize(book_training_table(spark, data_dir))
    features = BookFeatures.fit(
        dataset.filter(TRAIN_FILTER), title_stop_words(spark, data_dir)
    )
    vectors = features.transform(dataset).selectExpr(
        "book_id", "features", "mean_rating AS y", "split_name"
    )
    published = publish_table(vectors, output_path(spark, output_dir, "book_features"))
    entries = F.inline(features.entries(F.col("features"))).alias(
        "feature_no", "feature_value"
    )
    return published.select("book_id", entries, "y", "split_name")


def publisher_rating_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's rating distribution: mean, skewness and kurtosis."""
    publishers = clean_books(spark, data_dir).select("book_id", "publisher")
    by_publisher = lookup_join(
        clean_ratings(spark, data_dir), publishers, "book_id", "inner"
    ).groupBy("publisher")
    return by_publisher.agg(
        F.count_distinct("book_id").alias("n_books"),
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        *shape_aggregates("rating", decimals=6),
    )
