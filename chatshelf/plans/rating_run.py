"""Resumable end-to-end rating pipeline: import, train, evaluate, release and score."""

from collections.abc import Callable
from functools import cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.functions.splits import TEST_FILTER, TRAIN_FILTER
from chatshelf.models.book_rating import BookRatingModel
from chatshelf.models.evaluation import release_check
from chatshelf.models.user_rating import FactorSettings, UserRatingModel
from chatshelf.operators.joins import lookup_join
from chatshelf.operators.ratings import USER_BOOK_KEY, find_unscored_pairs
from chatshelf.plans.book_model import MAX_BOOK_MAE, TRAINING_PENALTY
from chatshelf.plans.books import book_training_table, clean_books, title_stop_words
from chatshelf.plans.imports import import_ratings
from chatshelf.plans.ratings import split_ratings
from chatshelf.plans.user_model import DEFAULTS, MAX_USER_MAE
from chatshelf.runtime.concurrency import run_concurrently
from chatshelf.runtime.files import fingerprint
from chatshelf.runtime.scratch import materialize, scratch_path
from chatshelf.sources.csv_files import DEFAULT_CSV_FORMAT, CsvFormat
from chatshelf.sources.run_outputs import RunOutputs
from chatshelf.sources.tables import read_table, table_fingerprints
from chatshelf.sources.versions import read_published_table

Model = BookRatingModel | UserRatingModel


class _ModelSpec(NamedTuple):
    """Training, evaluation and scoring configuration for one model. Nothing is computed until a step needs to run."""

    model_type: type[Model]
    split: Callable[[], DataFrame]
    fit: Callable[[DataFrame], Model]
    truth: str
    max_mae: float
    scores: Callable[[Model], DataFrame]


def rating_release_run(
    spark: SparkSession,
    books_csv: str,
    ratings_csv: str,
    stop_words_dir: str,
    output_dir: str | None = None,
    layout: CsvFormat = DEFAULT_CSV_FORMAT,
    settings: FactorSettings = DEFAULTS,
    max_book_mae: float = MAX_BOOK_MAE,
    max_user_mae: float = MAX_USER_MAE,
) -> DataFrame:
    """Import both files, train both models, and release and apply each one whose test MAE is within its threshold.

    The output directory holds the imported ``tables`` and, for ``book`` and ``user``, a ``candidate`` model and its
    ``test`` results. Only a passing candidate replaces the ``released`` model and its ``scores``. Steps already
    completed with the same files and settings are skipped. ``stop_words_dir`` must contain the ``stop_words`` table.
    """
    fingerprints = [fingerprint(spark, books_csv), fingerprint(spark, ratings_csv)]
    fingerprints += table_fingerprints(spark, stop_words_dir, ["stop_words"])
    run_id = repr((fingerprints, layout, settings, max_book_mae, max_user_mae))
    run = RunOutputs(spark, output_dir or scratch_path(spark, "rating-release"), run_id)
    tables_dir = run.path("tables")
    if run.is_due("tables/ratings"):
        import_ratings(spark, books_csv, ratings_csv, tables_dir, layout, run_id)

    stop_words = title_stop_words(spark, stop_words_dir)
    model_specs = {
        "book": _ModelSpec(
            BookRatingModel,
            partial(book_training_table, spark, tables_dir),
            partial(
                BookRatingModel.fit,
                stop_words=stop_words,
                penalty=TRAINING_PENALTY,
                use_rating_count=False,
            ),
            "mean_rating",
            max_book_mae,
            lambda model: model.predict(clean_books(spark, tables_dir)).select(
                "book_id", "prediction"
            ),
        ),
        "user": _ModelSpec(
            UserRatingModel,
            partial(split_ratings, spark, tables_dir),
            partial(UserRatingModel.fit, settings=settings),
            "rating",
            max_user_mae,
            lambda model: model.predict(_read_unscored_pairs(spark, tables_dir)).select(
                *USER_BOOK_KEY, "prediction"
            ),
        ),
    }
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(
                partial(_release_model, run, *named_spec)
                for named_spec in model_specs.items()
            ),
        ),
    )


def _read_unscored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return user-book pairs for catalog books that are listed but unrated. The import quarantines these rows."""
    rated_df = read_table(spark, tables_dir, "ratings")
    unrated_df = read_published_table(spark, f"{tables_dir}/quarantine/ratings").filter(
        "verdict = 'unscored'"
    )
    pairs = find_unscored_pairs(rated_df.union(unrated_df.select(rated_df.columns)))
    return lookup_join(
        pairs,
        read_table(spark, tables_dir, "books").select("book_id"),
        "book_id",
        "left_semi",
    )


def _release_model(run: RunOutputs, name: str, recipe: _ModelSpec) -> DataFrame:
    """Run the pending pipeline steps for one model and return a one-row summary."""
    spark = run.spark
    model_outputs = RunOutputs(run.spark, run.path(name), run.identity)
    get_split = cache(lambda: materialize(recipe.split()))
    if model_outputs.is_due("candidate"):
        recipe.fit(get_split().filter(TRAIN_FILTER)).save(
            model_outputs.path("candidate"), batch=run.identity
        )
    model = recipe.model_type.load(spark, model_outputs.path("candidate"))

    model_outputs.store_table(
        "test", lambda: _evaluate_model(model, get_split(), recipe)
    )
    evaluation_df = read_published_table(spark, model_outputs.path("test"))
    evaluation, n_scored = evaluation_df.first(), 0
    if evaluation.released:
        if model_outputs.is_due("released"):
            model.save(model_outputs.path("released"), evaluation.mae, run.identity)
        model_outputs.store_table("scores", lambda: recipe.scores(model))
        n_scored = read_published_table(spark, model_outputs.path("scores")).count()
    return evaluation_df.select(
        F.lit(name).alias("model"),
        "*",
        F.lit(n_scored).cast("bigint").alias("n_scored"),
    )


def _evaluate_model(model: Model, split_df: DataFrame, recipe: _ModelSpec) -> DataFrame:
    n_train, train_mean = (
        split_df.filter(TRAIN_FILTER)
        .select(F.count("*"), F.zeroifnull(F.avg(recipe.truth)))
        .first()
    )
    evaluation_df = release_check(
        model.predict(split_df.filter(TEST_FILTER)),
        recipe.truth,
        train_mean,
        recipe.max_mae,
    )
    metric_exprs = [
        f"if({n_train} > 0, {metric}, NULL) AS {metric}"
        for metric in ("mae", "baseline_mae")
    ]
    return evaluation_df.selectExpr(
        f"{n_train}L AS n_train",
        "n_test",
        *metric_exprs,
        f"passed AND {n_train} > 0 AS released",
    )
