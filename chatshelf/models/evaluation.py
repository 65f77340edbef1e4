"""Hyperparameter tuning and model release checks."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.splits import (
    TEST_FILTER,
    TRAIN_FILTER,
    is_held_out,
    split_sizes,
)
from chatshelf.operators.ratings import mean_absolute_error
from chatshelf.runtime.concurrency import run_concurrently
from chatshelf.runtime.scratch import materialize_with_metrics

TRIAL_SCHEMA = "validation_mae double, chosen boolean, test_mae double, n_train bigint, n_test bigint"


def compute_mae(predictions: DataFrame, label_col: str) -> float | None:
    """Return the mean absolute error of ``prediction``, or ``None`` if the input is empty."""
    return predictions.select(
        mean_absolute_error(label_col, F.col("prediction"))
    ).first()[0]


class TrialResult(NamedTuple):
    """Metrics for one hyperparameter setting. Only the chosen setting has a test MAE."""

    validation_mae: float | None
    chosen: bool
    test_mae: float | None
    n_train: int
    n_test: int


def tune(
    split_df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    make_trainer: Callable[[DataFrame], Any],
    param_grid: Sequence[Any],
) -> tuple[Any, dict[Any, TrialResult]]:
    """Grid search with a 20% validation holdout, then refit the best setting on all training rows and test it.

    Returns the best model and each setting's trial result. ``make_trainer(df).fit(params).predict(df)`` must add
    a ``prediction`` column. A trainer holds the state shared by all settings, and the fits run concurrently.
    """
    spark = split_df.sparkSession
    split_df, sizes = materialize_with_metrics(split_df, **split_sizes())
    train_df = split_df.filter(TRAIN_FILTER)
    is_validation = is_held_out(*key_cols, seed="validation")
    tuning_trainer, full_trainer = run_concurrently(
        spark,
        lambda: make_trainer(train_df.filter(~is_validation)),
        lambda: make_trainer(train_df),
    )

    def validate(params: Any) -> float | None:
        return compute_mae(
            tuning_trainer.fit(params).predict(train_df.filter(is_validation)),
            label_col,
        )

    validation_maes = dict(
        zip(
            param_grid,
            run_concurrently(
                spark, *(partial(validate, params) for params in param_grid)
            ),
            strict=True,
        )
    )
    best_params = min(param_grid, key=lambda params: validation_maes[params] or 0)
    model = full_trainer.fit(best_params)
    test_maes = {
        best_params: compute_mae(model.predict(split_df.filter(TEST_FILTER)), label_col)
    }
    return model, {
        params: TrialResult(mae, params == best_params, test_maes.get(params), **sizes)
        for params, mae in validation_maes.items()
    }


def release_check(
    predictions: DataFrame, label_col: str, training_mean: float, max_mae: float
) -> DataFrame:
    """Check that the model's MAE is at most ``max_mae``.

    Returns one row with ``n_test``, ``mae``, ``baseline_mae`` (always predicting the training mean), ``max_mae``
    and ``passed``.
    """
    metrics = predictions.agg(
        F.count("*").alias("n_test"),
        mean_absolute_error(label_col, F.col("prediction")).alias("mae"),
        mean_absolute_error(label_col, training_mean).alias("baseline_mae"),
        F.lit(max_mae).alias("max_mae"),
    )
    return metrics.withColumn("passed", F.expr("(mae <= max_mae) IS TRUE"))
