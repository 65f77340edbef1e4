import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from chatshelf.functions.splits import TRAIN_FILTER
from chatshelf.models.category_effects import CATEGORIES, CategoryModel
from chatshelf.plans.book_model import author_publisher_effects
from chatshelf.plans.books import book_training_table, title_stop_words
from chatshelf.plans.definitions import sql_definition
from chatshelf.runtime.scratch import materialize
from tests.helpers import assert_same_rows, collect_rows, run_sql


def solve_effects_with_numpy(data_dir, penalty):
    """Solve the normal equations with NumPy and return ``(kind, name, n_books, expected_rating)`` per category."""
    query_names = ("book_training_table", "title_tfidf", "standardize_book_features")
    books, title_tfidf, scaled_features = (
        run_sql(data_dir, sql_definition(name)).to_pandas().set_index("book_id")
        for name in query_names
    )
    books = books[books["split_name"] == "train"]
    categories = [
        (kind, name)
        for kind, column in CATEGORIES.items()
        for name in books[column].unique()
    ]
    indicators = np.array(
        [books[CATEGORIES[kind]] == name for kind, name in categories]
    ).T
    tfidf_matrix = (
        title_tfidf.pivot(columns="term_no", values="weight")
        .reindex(books.index)
        .fillna(0)
    )
    design = np.c_[
        np.ones(len(books)),
        indicators,
        tfidf_matrix,
        scaled_features["year_z"][books.index],
    ]
    penalty_matrix = np.diag([0] + [penalty * len(books)] * (design.shape[1] - 1))
    intercept, *effects = np.linalg.solve(
        design.T @ design + penalty_matrix, design.T @ books["mean_rating"]
    ).tolist()
    book_counts = indicators.sum(axis=0).tolist()
    return [
        (*category, n, intercept + effect)
        for category, n, effect in zip(categories, book_counts, effects, strict=False)
    ]


def test_effects_match_closed_form_solution(spark, small_dir):
    assert_same_rows(
        author_publisher_effects(spark, small_dir),
        solve_effects_with_numpy(small_dir, 0.0001),
        tolerance=1e-3,
    )


def test_categories_beyond_max_joint_converge_and_unseen_categories_have_no_effect(
    spark, awkward_dir, tmp_path
):
    train_df = materialize(book_training_table(spark, awkward_dir).where(TRAIN_FILTER))
    CategoryModel.fit(
        train_df, title_stop_words(spark, awkward_dir), penalty=2.0, max_joint=3
    ).save(str(tmp_path))
    model = CategoryModel.load(spark, str(tmp_path))
    actual = [
        (*row[:3], row[3] + model.intercept) for row in collect_rows(model.effects)
    ]
    assert_same_rows(actual, solve_effects_with_numpy(awkward_dir, 2.0), tolerance=1e-3)

    unseen_df = spark.sql(
        "SELECT 'zzz' AS book_title, 'new' AS book_author, int(NULL) AS pub_year, 'new' AS publisher"
    )
    assert model.predict(unseen_df).first().prediction == pytest.approx(model.intercept)


def test_strongly_regularized_categories_are_not_fitted_on_driver(
    spark, awkward_dir, monkeypatch
):
    feature_counts = []
    original_fit = LinearRegression.fit

    def spy_fit(estimator, df):
        fitted_model = original_fit(estimator, df)
        feature_counts.append(fitted_model.numFeatures)
        return fitted_model

    monkeypatch.setattr(LinearRegression, "fit", spy_fit)
    train_df = materialize(book_training_table(spark, awkward_dir).where(TRAIN_FILTER))
    model = CategoryModel.fit(
        train_df, title_stop_words(spark, awkward_dir), penalty=2.0
    )
    expected = solve_effects_with_numpy(awkward_dir, 2.0)
    assert max(feature_counts) < len(model.weights) + len(expected) / 2
    assert_same_rows(
        [(*row[:3], row[3] + model.intercept) for row in collect_rows(model.effects)],
        expected,
        tolerance=1e-3,
    )


def test_empty_training_set_returns_no_effects(spark, empty_dir):
    assert collect_rows(author_publisher_effects(spark, empty_dir)) == []
