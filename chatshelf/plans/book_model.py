"""Jobs that train, tune, validate and apply the linear model of a book's mean rating.

They read ``books``, ``ratings`` and ``stop_words``. The model is saved as ``book_model`` in the output directory.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.functions.splits import TEST_FILTER, TRAIN_FILTER
from chatshelf.models.book_rating import DEFAULT_PENALTY, BookRatingModel, RidgeTrainer
from chatshelf.models.category_effects import CategoryModel
from chatshelf.models.evaluation import TRIAL_SCHEMA, compute_mae, release_check, tune
from chatshelf.operators.ratings import mean_absolute_error
from chatshelf.plans.books import (
    book_training_table,
    build_labelled_catalog,
    title_stop_words,
)
from chatshelf.runtime.literals import literal_table
from chatshelf.runtime.scratch import materialize, materialize_with_metrics, output_path
from chatshelf.sources.feature_files import publish_feature_file, read_feature_file

log = logging.getLogger(__name__)

MAX_BOOK_MAE = 1.5
PENALTY_GRID = (0.0001, 0.0003, 0.001, 0.003)
TRAINING_PENALTY = 0.0003


def ridge_book_scores(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Score all rated books using the exact ridge solution, so the scores are reproducible."""
    dataset = materialize(book_training_table(spark, data_dir))
    model = BookRatingModel.fit(
        dataset.filter(TRAIN_FILTER), title_stop_words(spark, data_dir), penalty
    )
    return model.predict(dataset).selectExpr(
        "book_id", "split_name", "mean_rating AS y", "prediction"
    )


def book_model_weights(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit the model and list the weight of each title term and attribute, to show what raises a book's rating."""
    train_df = materialize(book_training_table(spark, data_dir).filter(TRAIN_FILTER))
    model = BookRatingModel.fit(train_df, title_stop_words(spark, data_dir), penalty)
    terms = model.features.vocabulary.terms
    feature_names = terms + model.features.names[len(terms) :]
    rows = [
        (index, feature_names[index], model.weights[index], model.intercept)
        for index in model.features.used_positions
    ]
    return literal_table(
        spark, rows, "feature_no int, feature string, weight double, intercept double"
    )


def train_book_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = TRAINING_PENALTY,
) -> DataFrame:
    """Train and save the model, log its test MAE, and return its test set predictions."""
    dataset = materialize(book_training_table(spark, data_dir))
    model = BookRatingModel.fit(
        dataset.filter(TRAIN_FILTER), title_stop_words(spark, data_dir), penalty
    )
    predictions, metrics = materialize_with_metrics(
        model.predict(dataset.filter(TEST_FILTER)).selectExpr(
            "book_id", "mean_rating AS y", "prediction"
        ),
        mae=mean_absolute_error("y", F.col("prediction")),
    )
    log.info("Mean absolute error on the test books: %s", metrics["mae"])
    model.save(output_path(spark, output_dir, "book_model"), metrics["mae"])
    return predictions


def check_saved_book_model(
    spark: SparkSession, model_path: str, test_csv: str, max_mae: float = MAX_BOOK_MAE
) -> DataFrame:
    """Check whether a book model is accurate enough to release, using only the saved model and a test CSV."""
    model = BookRatingModel.load(spark, model_path)
    predictions = model.predict_from_features(
        read_feature_file(spark, test_csv, model.features.names)
    )
    return release_check(predictions, "y", model.training_mean, max_mae)


def check_book_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = TRAINING_PENALTY,
) -> DataFrame:
    """Train and save the model, write the test set features as CSV, and run the release check on both artifacts."""
    dataset = materialize(book_training_table(spark, data_dir))
    model = BookRatingModel.fit(
        dataset.filter(TRAIN_FILTER), title_stop_words(spark, data_dir), penalty
    )
    model_path = output_path(spark, output_dir, "book_model")
    model.save(model_path)
    test_df = model.features.transform(dataset.filter(TEST_FILTER)).selectExpr(
        "features", "mean_rating AS y"
    )
    test_csv = publish_feature_file(test_df, model.features.names, f"{model_path}_test")
    return check_saved_book_model(spark, model_path, test_csv)


def score_book_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = TRAINING_PENALTY,
) -> DataFrame:
    """Train and save a model without the rating count feature, then score every book, including unrated ones."""
    catalog = materialize(build_labelled_catalog(spark, data_dir))
    model_path = output_path(spark, output_dir, "book_model")
    stop_words = title_stop_words(spark, data_dir)
    BookRatingModel.fit(
        catalog.filter(TRAIN_FILTER), stop_words, penalty, use_rating_count=False
    ).save(model_path)
    predictions = BookRatingModel.load(spark, model_path).predict(catalog)
    return predictions.select("book_id", "split_name", "mean_rating", "prediction")


def author_publisher_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Estimate the expected rating for each author and publisher, controlling for title, year and each other."""
    dataset = materialize(book_training_table(spark, data_dir))
    model = CategoryModel.fit(
        dataset.filter(TRAIN_FILTER), title_stop_words(spark, data_dir), penalty
    )
    test_mae = compute_mae(model.predict(dataset.filter(TEST_FILTER)), "mean_rating")
    log.info("Mean absolute error on the test books: %s", test_mae)
    model.save(output_path(spark, output_dir, "category_model"), test_mae)
    return model.effects.select(
        "kind",
        "name",
        "n_books",
        (F.col("effect") + model.intercept).alias("expected_rating"),
    )


def tune_book_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Tune the penalty by validation within the training set, then refit, save and test the best model."""
    make_trainer = partial(RidgeTrainer, stop_words=title_stop_words(spark, data_dir))
    model, trials = tune(
        book_training_table(spark, data_dir),
        ["book_id"],
        "mean_rating",
        make_trainer,
        penalties,
    )
    model.save(output_path(spark, output_dir, "book_model"))
    rows = [(f"penalty={penalty}", *trial) for penalty, trial in trials.items()]
    return literal_table(spark, rows, f"setting string, {TRIAL_SCHEMA}")
