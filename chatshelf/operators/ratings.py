"""Book ratings: cleaning, dataset splits, averages and prediction error metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.scores import clip
from chatshelf.functions.splits import split_name
from chatshelf.operators.joins import lookup_join, materialize_if_large
from chatshelf.runtime.scratch import (
    RollingTable,
    materialize_with_metrics,
    short_lived_scratch,
)

LOWEST_RATING, HIGHEST_RATING = 1, 10
MIDDLE_RATING = (LOWEST_RATING + HIGHEST_RATING) / 2
NOT_SCORED = 0
USER_BOOK_KEY = ["user_id", "book_id"]


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep raw ratings with a non-null user and book and a rating within the valid range."""
    return ratings.dropna(subset=USER_BOOK_KEY).filter(
        F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate valid ratings by user and book, returning the mean ``rating`` and the row count ``n_scores``."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(USER_BOOK_KEY)
        .agg(F.avg("rating").alias("rating"), F.count("*").alias("n_scores"))
    )


def split_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, book_id, rating, split_name)`` for cleaned ratings."""
    return ratings.select(
        *USER_BOOK_KEY, "rating", split_name(*USER_BOOK_KEY).alias("split_name")
    )


def find_unscored_pairs(ratings: DataFrame) -> DataFrame:
    """Return the user-book pairs in the raw ratings that are marked ``NOT_SCORED`` and have no valid rating."""
    interactions = ratings.dropna(subset=USER_BOOK_KEY).filter(
        F.col("rating").between(NOT_SCORED, HIGHEST_RATING)
    )
    return (
        interactions.groupBy(USER_BOOK_KEY)
        .agg(F.max("rating").alias("best"))
        .filter(F.col("best") == NOT_SCORED)
        .select(USER_BOOK_KEY)
    )


def compute_book_stats(ratings: DataFrame) -> DataFrame:
    """Compute ``mean_rating`` and ``rating_count`` per book from cleaned ratings."""
    return ratings.groupBy("book_id").agg(
        F.avg("rating").alias("mean_rating"), F.count("*").alias("rating_count")
    )


def with_book_stats(ratings: DataFrame) -> DataFrame:
    """Replace each cleaned rating with its book's statistics from :func:`compute_book_stats`."""
    stats = materialize_if_large(compute_book_stats(ratings))
    return lookup_join(ratings, stats, "book_id").select(
        *USER_BOOK_KEY, "mean_rating", "rating_count"
    )


def filter_k_core(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Return the largest subset of cleaned ratings in which every user and book has at least ``min_ratings``.

    Dropping a user can push a book below the threshold and vice versa, so users and books are pruned alternately
    until no rows are removed. Each iteration is materialized, replacing the previous one, to keep query plans small.
    """
    rolling_table = RollingTable(ratings.sparkSession)
    core, metrics = rolling_table.replace_with_totals(
        ratings.select(*USER_BOOK_KEY, "rating"), rows=F.count("*")
    )
    while metrics["rows"]:
        pruned, previous_metrics = core, metrics
        with short_lived_scratch(ratings.sparkSession):
            for key in USER_BOOK_KEY:
                infrequent_keys = (
                    pruned.groupBy(key)
                    .count()
                    .filter(F.col("count") < min_ratings)
                    .select(key)
                )
                pruned = lookup_join(
                    pruned, materialize_if_large(infrequent_keys), key, "left_anti"
                )
            core, metrics = rolling_table.replace_with_totals(
                pruned.select(core.columns), rows=F.count("*")
            )
        if metrics == previous_metrics:
            break
    return core


def clip_to_scale(prediction: Column) -> Column:
    """Clip a predicted rating to the valid range."""
    return clip(prediction, LOWEST_RATING, HIGHEST_RATING)


def mean_absolute_error(label_col: str, prediction: Column | float) -> Column:
    """Return an aggregate for the mean absolute error of ``prediction`` against ``label_col``; null for no rows."""
    return F.avg(F.abs(F.col(label_col) - prediction))


def evaluate_baselines(ratings: DataFrame) -> DataFrame:
    """Return ``(predictor, n_test, mae)`` for four baselines built from the training means of split ratings."""
    ratings, metrics = materialize_with_metrics(
        ratings, mean=F.expr("avg(if(split_name = 'train', rating, NULL))")
    )
    train = ratings.filter("split_name = 'train'")
    test = ratings.filter("split_name = 'test'")
    for key in USER_BOOK_KEY:
        test = lookup_join(
            test,
            materialize_if_large(
                train.groupBy(key).agg(F.avg("rating").alias(f"mean_of_{key}"))
            ),
            key,
        )
    global_mean = F.lit(metrics["mean"]).cast("double")
    user_mean, book_mean = (
        F.coalesce(f"mean_of_{key}", global_mean) for key in USER_BOOK_KEY
    )
    predictors = {
        "global_mean": global_mean,
        "user_mean": user_mean,
        "book_mean": book_mean,
        "both_means": clip_to_scale(user_mean + book_mean - global_mean),
    }
    errors = test.agg(
        F.count("*").alias("n_test"),
        *(
            mean_absolute_error("rating", prediction).alias(name)
            for name, prediction in predictors.items()
        ),
    )
    return errors.unpivot("n_test", list(predictors), "predictor", "mae").select(
        "predictor", "n_test", "mae"
    )
