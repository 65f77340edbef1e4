"""Jobs that train, tune, evaluate and apply the matrix factorization model of user ratings.

They read ``ratings``. The model is saved as ``user_model`` in the output directory.
"""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.functions.splits import TEST_FILTER, TRAIN_FILTER, is_held_out
from chatshelf.models.evaluation import TRIAL_SCHEMA, release_check, tune
from chatshelf.models.recommendations import recommend
from chatshelf.models.user_rating import FactorSettings, FactorTrainer, UserRatingModel
from chatshelf.operators.joins import lookup_join
from chatshelf.operators.ranking import number_rows_per_group
from chatshelf.operators.ratings import (
    USER_BOOK_KEY,
    mean_absolute_error,
    find_unscored_pairs,
)
from chatshelf.plans.book_model import score_book_catalog
from chatshelf.plans.books import clean_books
from chatshelf.plans.ratings import clean_ratings, split_ratings
from chatshelf.runtime.concurrency import run_concurrently
from chatshelf.runtime.literals import literal_table
from chatshelf.runtime.scratch import materialize, materialize_with_metrics, output_path
from chatshelf.sources.csv_files import publish_csv, read_csv
from chatshelf.sources.tables import read_table
from chatshelf.sources.versions import publish_table

log = logging.getLogger(__name__)

MAX_USER_MAE = 1.3
DEFAULTS = FactorSettings()


def train_user_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FactorSettings = DEFAULTS,
) -> DataFrame:
    """Train and save the model, log its test MAE, and return its predictions for the test set."""
    split_df = materialize(split_ratings(spark, data_dir))
    model = UserRatingModel.fit(split_df.filter(TRAIN_FILTER), settings)
    predictions, metrics = materialize_with_metrics(
        model.predict(split_df.filter(TEST_FILTER)).select(
            *USER_BOOK_KEY, "rating", "prediction"
        ),
        mae=mean_absolute_error("rating", F.col("prediction")),
    )
    log.info("Mean absolute error on the test ratings: %s", metrics["mae"])
    model.save(output_path(spark, output_dir, "user_model"), metrics["mae"])
    return predictions


def check_saved_user_model(
    spark: SparkSession, model_path: str, test_csv: str, max_mae: float = MAX_USER_MAE
) -> DataFrame:
    """Evaluate a saved model on a test CSV and check whether it meets the MAE threshold for release."""
    model = UserRatingModel.load(spark, model_path)
    test_df = read_csv(spark, test_csv, "user bigint, book bigint, rating double").toDF(
        *USER_BOOK_KEY, "rating"
    )
    return release_check(model.predict(test_df), "rating", model.global_mean, max_mae)


def check_user_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FactorSettings = DEFAULTS,
) -> DataFrame:
    """Train and save the model, write the test set as CSV, and run the release check on both."""
    split_df = materialize(split_ratings(spark, data_dir))
    model_path = output_path(spark, output_dir, "user_model")
    UserRatingModel.fit(split_df.filter(TRAIN_FILTER), settings).save(model_path)
    test_df = split_df.filter(TEST_FILTER).selectExpr(
        "user_id AS user", "book_id AS book", "rating"
    )
    return check_saved_user_model(
        spark, model_path, publish_csv(test_df, f"{model_path}_test")
    )


def tune_user_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factor_counts: Sequence[int] = (4, 12),
    penalties: Sequence[float] = (0.08, 0.14),
) -> DataFrame:
    """Grid-search factor count and penalty, validating within the training set; refit, save and test the best model."""
    grid = [
        FactorSettings(n_factors, penalty)
        for n_factors, penalty in product(factor_counts, penalties)
    ]
    model, trials = tune(
        split_ratings(spark, data_dir), USER_BOOK_KEY, "rating", FactorTrainer, grid
    )
    model.save(output_path(spark, output_dir, "user_model"))
    rows = [
        (params.n_factors, params.penalty, *trial) for params, trial in trials.items()
    ]
    return literal_table(spark, rows, f"n_factors int, penalty double, {TRIAL_SCHEMA}")


def export_rating_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FactorSettings = DEFAULTS,
) -> DataFrame:
    """Publish the model as one table of biases and factors, so other systems can score any user-book pair."""
    model = UserRatingModel.fit(
        materialize(split_ratings(spark, data_dir).filter(TRAIN_FILTER)), settings
    )
    global_mean = F.lit(model.global_mean).alias("global_mean")
    factors = model.members.select(
        "kind", "member_id", "n_ratings", global_mean, "bias", "factors"
    )
    return publish_table(factors, output_path(spark, output_dir, "rating_factors"))


def cold_start_errors(
    spark: SparkSession, data_dir: str, settings: FactorSettings = DEFAULTS
) -> DataFrame:
    """Break down the test error by whether the user and the book were seen in training."""
    split_df = materialize(split_ratings(spark, data_dir))
    model = UserRatingModel.fit(split_df.filter(TRAIN_FILTER), settings)
    segment = F.expr(
        "if(user_known, if(book_known, 'both_known', 'new_book'), if(book_known, 'new_user', 'both_new'))"
    )
    by_segment = model.predict(split_df.filter(TEST_FILTER)).groupBy(
        segment.alias("segment")
    )
    return by_segment.agg(
        F.count("*").alias("n_test"),
        mean_absolute_error("rating", model.global_mean).alias("baseline_mae"),
        mean_absolute_error("rating", F.col("prediction")).alias("mae"),
    )


def add_users_to_saved_model(
    spark: SparkSession, model_path: str, ratings: DataFrame
) -> UserRatingModel:
    """Fold the new users from the given cleaned ratings into a saved model, without retraining it."""
    UserRatingModel.load(spark, model_path).with_new_users(ratings).save(model_path)
    return UserRatingModel.load(spark, model_path)


def add_late_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FactorSettings = DEFAULTS,
) -> DataFrame:
    """Evaluate user fold-in: train with 20% of users held out, add them, and score the test set before and after."""
    split_df = materialize(
        split_ratings(spark, data_dir).withColumn("is_late", is_held_out("user_id"))
    )
    train_df = split_df.filter(TRAIN_FILTER)
    model_path = output_path(spark, output_dir, "user_model")
    base_model = UserRatingModel.fit(train_df.filter("NOT is_late"), settings)
    base_model.save(model_path)
    updated_model = add_users_to_saved_model(
        spark, model_path, train_df.filter("is_late")
    )
    predictions = split_df.filter(TEST_FILTER).drop("split_name")
    for prediction_col, model in {
        "old_prediction": base_model,
        "new_prediction": updated_model,
    }.items():
        predictions = model.predict(predictions).select(
            *predictions.columns, F.col("prediction").alias(prediction_col)
        )
    return predictions


def recommend_books(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FactorSettings = DEFAULTS,
    size: int = 10,
) -> DataFrame:
    """Train on all ratings and publish each user's top ``size`` unrated books by predicted rating."""
    ratings = materialize(clean_ratings(spark, data_dir))
    model = UserRatingModel.fit(ratings, settings)
    model.save(output_path(spark, output_dir, "user_model"))
    return publish_table(
        recommend(model, ratings, size),
        output_path(spark, output_dir, "recommendations"),
    )


def rank_unscored_books(
    spark: SparkSession, data_dir: str, settings: FactorSettings = DEFAULTS
) -> DataFrame:
    """Rank each user's listed but unrated books by user model score, then book model score. Also reads the book tables."""
    user_model, book_scores = run_concurrently(
        spark,
        lambda: UserRatingModel.fit(
            materialize(split_ratings(spark, data_dir).filter(TRAIN_FILTER)), settings
        ),
        lambda: materialize(
            score_book_catalog(spark, data_dir).join(
                clean_books(spark, data_dir), "book_id"
            )
        ),
    )
    books = book_scores.selectExpr("book_id", "book_title", "prediction AS book_score")
    unrated_pairs = lookup_join(
        find_unscored_pairs(read_table(spark, data_dir, "ratings")),
        books,
        "book_id",
        "inner",
    )
    predictions = user_model.predict(unrated_pairs).selectExpr(
        *USER_BOOK_KEY, "book_title", "prediction AS user_score", "book_score"
    )
    return number_rows_per_group(
        predictions,
        ["user_id"],
        [F.desc("user_score"), F.desc("book_score"), "book_id"],
    )
