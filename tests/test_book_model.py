import numpy as np
import pandas as pd
import pytest

from chatshelf.models.book_rating import DEFAULT_PENALTY, BookRatingModel
from chatshelf.plans import book_model
from chatshelf.plans.definitions import sql_definition
from tests.helpers import assert_same_rows, make_df, collect_rows, run_sql, write_table

RUNS = [
    (book_model.check_book_rating_model, "medium_dir"),
    (book_model.train_book_rating_model, "medium_dir"),
    (book_model.tune_book_rating_model, "small_dir"),
    (book_model.ridge_book_scores, "small_dir"),
    (book_model.ridge_book_scores, "awkward_dir"),
    (book_model.book_model_weights, "awkward_dir"),
    (book_model.score_book_catalog, "medium_dir"),
    (book_model.check_book_rating_model, "empty_dir"),
]


def solve_ridge_with_numpy(data_dir):
    """Solve the ridge normal equations with NumPy and return per-book predictions and feature weights."""
    entries = run_sql(data_dir, sql_definition("assemble_book_features")).to_pandas()
    features = entries.pivot(
        index="book_id", columns="feature_no", values="feature_value"
    ).fillna(0)
    books = entries.groupby("book_id").first()
    train_mask = books["split_name"] == "train"
    x = features.to_numpy() - features[train_mask].mean().to_numpy()
    y = books["y"][train_mask]
    gram = x[train_mask].T @ x[train_mask] + len(y) * DEFAULT_PENALTY * np.eye(
        x.shape[1]
    )
    weights = np.linalg.solve(gram, x[train_mask].T @ (y - y.mean()))
    predictions = zip(books.index, (x @ weights + y.mean()).tolist(), strict=True)
    return predictions, zip(features.columns, weights.tolist(), strict=True)


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
def test_fit_matches_closed_form_solution(finished, request, data):
    predictions = [
        (row.book_id, row.prediction)
        for row in finished(book_model.ridge_book_scores, data).rows
    ]
    assert_same_rows(
        predictions,
        solve_ridge_with_numpy(request.getfixturevalue(data))[0],
        tolerance=1e-8,
    )


def test_weights_are_listed_by_feature_name(finished, awkward_dir):
    weights = finished(book_model.book_model_weights, "awkward_dir").rows
    assert_same_rows(
        [(row.feature_no, row.weight) for row in weights],
        solve_ridge_with_numpy(awkward_dir)[1],
        tolerance=1e-8,
    )
    assert {"cat", "война", "year_z"} <= {row.feature for row in weights}


def test_reloaded_model_preserves_mae_and_beats_mean_baseline(finished):
    [check] = finished(book_model.check_book_rating_model, "medium_dir").rows
    errors = [
        abs(y - prediction)
        for _, y, prediction in finished(
            book_model.train_book_rating_model, "medium_dir"
        ).rows
    ]
    assert (check.n_test, check.mae) == (
        len(errors),
        pytest.approx(np.mean(errors), abs=1e-9),
    )
    assert check.passed
    assert check.mae < check.baseline_mae


def test_catalog_mae_is_below_threshold_and_mean_baseline(finished):
    scored_df = pd.DataFrame(
        row.asDict()
        for row in finished(book_model.score_book_catalog, "medium_dir").rows
    )
    train_df, test_df = (
        scored_df[scored_df["split_name"] == split] for split in ("train", "test")
    )
    baseline_mae = (
        (test_df["mean_rating"] - train_df["mean_rating"].mean()).abs().mean()
    )
    assert (test_df["mean_rating"] - test_df["prediction"]).abs().mean() < min(
        baseline_mae, book_model.MAX_BOOK_MAE
    )


def test_saved_model_scores_unrated_and_unseen_books(spark, finished, medium_dir):
    run = finished(book_model.score_book_catalog, "medium_dir")
    scored_df = pd.DataFrame(row.asDict() for row in run.rows)
    catalog = run_sql(medium_dir, sql_definition("clean_books"))
    assert sorted(scored_df["book_id"]) == sorted(catalog["book_id"].to_pylist())
    assert np.isfinite(scored_df["prediction"]).all()
    assert (
        scored_df["mean_rating"].isna() == (scored_df["split_name"] == "unrated")
    ).all()

    schema = "book_title string, book_author string, pub_year int, publisher string"
    unseen_df = make_df(
        spark,
        [("zzz", "Nobody", None, "Nowhere"), ("!", "No one", None, "Elsewhere")],
        schema,
    )
    model = BookRatingModel.load(spark, f"{run.output_dir}/book_model")
    first, second = collect_rows(model.predict(unseen_df).select("prediction"))
    assert first == second
    assert np.isfinite(first)


def test_tuning_saves_and_tests_only_best_model(spark, finished):
    run = finished(book_model.tune_book_rating_model, "small_dir")
    trials = run.rows
    [best_trial] = [trial for trial in trials if trial.chosen]
    assert best_trial.validation_mae == min(trial.validation_mae for trial in trials)
    assert [trial for trial in trials if trial.test_mae is not None] == [best_trial]
    assert best_trial.test_mae <= book_model.MAX_BOOK_MAE
    assert (
        best_trial.setting
        == f"penalty={BookRatingModel.load(spark, f'{run.output_dir}/book_model').penalty}"
    )


def test_single_training_book_predicts_its_own_rating(spark, tmp_path):
    write_table(
        tmp_path,
        "books",
        [(2, "A cat", None, None, None), (3, "A dog", None, None, None)],
    )
    write_table(tmp_path, "ratings", [(1, 2, 9)])
    write_table(tmp_path, "stop_words", [])
    scored_df = book_model.score_book_catalog(spark, str(tmp_path))
    assert_same_rows(scored_df, [(2, "train", 9.0, 9.0), (3, "unrated", None, 9.0)])


def test_check_fails_on_empty_test_set(finished):
    assert finished(book_model.check_book_rating_model, "empty_dir").rows == [
        (0, None, None, 1.5, False)
    ]
