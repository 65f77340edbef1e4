"""Jobs that clean, split and summarize the ``ratings`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.functions.splits import TRAIN_FILTER
from chatshelf.models.biases import BiasSettings, BiasSolver
from chatshelf.operators import ratings
from chatshelf.operators.cooccurrence import top_cooccurring_members
from chatshelf.runtime.scratch import materialize_with_metrics
from chatshelf.sources.tables import read_table


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw ratings to one explicit rating per user and book."""
    return ratings.clean_ratings(read_table(spark, data_dir, "ratings"))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned ratings deterministically into about 80% for training and 20% for testing."""
    return ratings.split_ratings(clean_ratings(spark, data_dir))


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rated book with its mean rating and rating count."""
    return ratings.compute_book_stats(clean_ratings(spark, data_dir))


def book_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each user's rating with the book's mean over all users, and add the book's rating count."""
    return ratings.with_book_stats(clean_ratings(spark, data_dir))


def baseline_rating_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error of the mean baselines, which a factorization model must beat to justify its cost."""
    return ratings.evaluate_baselines(split_ratings(spark, data_dir))


def rating_biases(
    spark: SparkSession, data_dir: str, settings: BiasSettings = BiasSettings()
) -> DataFrame:
    """Estimate each user's expected rating for an average book, and each book's from an average user."""
    train_df, metrics = materialize_with_metrics(
        split_ratings(spark, data_dir).filter(TRAIN_FILTER), mean=F.avg("rating")
    )
    global_mean = metrics["mean"] or ratings.MIDDLE_RATING
    expected_rating = (F.col("bias") + global_mean).alias("expected_rating")
    return (
        BiasSolver(train_df, global_mean, settings)
        .solve()
        .select("kind", "member_id", "n_ratings", expected_rating)
    )


def rating_support_core(
    spark: SparkSession, data_dir: str, min_ratings: int = 5
) -> DataFrame:
    """Filter the ratings to their k-core, where every user and book has enough ratings to learn factors from."""
    return ratings.filter_k_core(clean_ratings(spark, data_dir), min_ratings)


def co_rated_books(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the top ``size`` co-rated books for each book, ranked by number of shared users."""
    memberships = clean_ratings(spark, data_dir).selectExpr(
        "user_id AS group", "book_id AS member"
    )
    return top_cooccurring_members(memberships, size).toDF(
        "book_id", "place", "other_book_id", "shared_users"
    )
