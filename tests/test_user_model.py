from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from chatshelf.functions.splits import TEST_FILTER, TRAIN_FILTER
from chatshelf.models.recommendations import recommend
from chatshelf.models.user_rating import MEMBERS_SCHEMA, FactorSettings, UserRatingModel
from chatshelf.plans import ratings, user_model
from chatshelf.plans.definitions import sql_definition
from chatshelf.runtime.scratch import CHECKPOINT_SETTING
from chatshelf.sources.tables import read_table
from chatshelf.sources.versions import read_published_table
from chatshelf.streaming.ratings import RatingPredictions
from tests.awkward_data import TABLES
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    settings_of,
    measure_shuffle_bytes,
    write_table,
)

RUNS = [
    (user_model.train_user_rating_model, "medium_dir"),
    (user_model.add_late_users, "medium_dir"),
    (user_model.tune_user_rating_model, "tiny_dir"),
    (user_model.recommend_books, "awkward_dir"),
    (user_model.rank_unscored_books, "awkward_dir"),
    (user_model.export_rating_factors, "small_dir"),
    (user_model.check_user_rating_model, "small_dir"),
    (ratings.rating_biases, "small_dir"),
    (user_model.check_user_rating_model, "empty_dir"),
    (user_model.recommend_books, "empty_dir"),
    (ratings.rating_biases, "empty_dir"),
    (ratings.rating_support_core, "empty_dir"),
]


def run_sql_definition(data_dir, name, condition="true"):
    return collect_rows(run_sql(data_dir, f"{sql_definition(name)} WHERE {condition}"))


def get_best_baseline_mae(data_dir):
    return min(
        mae for _, _, mae in run_sql_definition(data_dir, "baseline_rating_errors")
    )


def check_biases(biases, data_dir):
    train_rows = run_sql_definition(data_dir, "split_ratings", TRAIN_FILTER)
    pairs = [(("user", user), ("book", book)) for user, book, _, _ in train_rows]
    counts = Counter(member for pair in pairs for member in pair)
    design = np.array([[member in pair for member in counts] for pair in pairs], float)
    targets = np.array([rating for _, _, rating, _ in train_rows])
    damping = np.diag([15 if kind == "user" else 10 for kind, _ in counts])
    baselines = targets.mean() + np.linalg.solve(
        design.T @ design + damping, design.T @ (targets - targets.mean())
    )
    expected = [
        (*member, n, baseline)
        for (member, n), baseline in zip(
            counts.items(), baselines.tolist(), strict=True
        )
    ]
    assert_same_rows(biases, expected, tolerance=1e-6)


def test_biases_match_closed_form_solution(finished, small_dir):
    check_biases(finished(ratings.rating_biases, "small_dir").rows, small_dir)


def test_biases_with_skewed_user_and_book_keys(spark, awkward_dir, as_if_large):
    check_biases(ratings.rating_biases(spark, awkward_dir), awkward_dir)


def prune_by_min_count(rows, min_count):
    user_counts = Counter(row[0] for row in rows)
    book_counts = Counter(row[1] for row in rows)
    filtered_rows = [
        row[:3]
        for row in rows
        if min(user_counts[row[0]], book_counts[row[1]]) >= min_count
    ]
    return (
        filtered_rows
        if len(filtered_rows) == len(rows)
        else prune_by_min_count(filtered_rows, min_count)
    )


@pytest.mark.parametrize("minimum", [5, 7])
def test_k_core_matches_iterative_pruning(spark, awkward_dir, minimum):
    expected = prune_by_min_count(
        run_sql_definition(awkward_dir, "clean_ratings"), minimum
    )
    assert_same_rows(ratings.rating_support_core(spark, awkward_dir, minimum), expected)


def test_k_core_handles_cascading_removals(spark, tmp_path):
    core_rows = [(user, book, 5) for user in (-1, 0) for book in (-1, 0)]
    write_table(
        tmp_path,
        "ratings",
        core_rows
        + [(user, book, 5) for user in range(1, 7) for book in (user - 1, user)],
    )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    markers_before = set(checkpoint_dir.rglob("_SUCCESS"))
    assert_same_rows(
        ratings.rating_support_core(spark, str(tmp_path), 2).drop("rating"),
        [row[:2] for row in core_rows],
    )
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - markers_before) == 1


def test_model_outperforms_all_baselines(finished, medium_dir):
    predictions = finished(user_model.train_user_rating_model, "medium_dir").rows
    assert_same_rows(
        [row[:3] for row in predictions],
        [
            row[:3]
            for row in run_sql_definition(medium_dir, "split_ratings", TEST_FILTER)
        ],
    )
    assert all(1 <= prediction <= 10 for *_, prediction in predictions)
    assert np.mean(
        [abs(rating - prediction) for *_, rating, prediction in predictions]
    ) < get_best_baseline_mae(medium_dir)


def test_streaming_predictions_outperform_all_baselines(
    spark, finished, medium_dir, tmp_path
):
    model_path = f"{finished(user_model.train_user_rating_model, 'medium_dir').output_dir}/user_model"
    job = RatingPredictions(spark, str(tmp_path), model_path)
    job.apply("all", read_table(spark, medium_dir, "ratings"))
    predictions = {row[:2]: row[3] for row in collect_rows(job.result())}
    errors = [
        abs(predictions[row[:2]] - row[2])
        for row in run_sql_definition(medium_dir, "split_ratings", TEST_FILTER)
    ]
    assert np.mean(errors) < min(
        get_best_baseline_mae(medium_dir), user_model.MAX_USER_MAE
    )


def collect_member_vectors(model):
    return {
        (row.kind, row.member_id): np.array([row.bias, *row.factors])
        for row in model.members.collect()
    }


def solve_user_least_squares(model, vectors, rows):
    """Solve for a user's bias and factors with NumPy, appending L2 regularization rows to the design matrix."""
    settings = model.settings
    book_vectors = np.array(
        [
            vectors.get(("book", book), np.zeros(settings.n_factors + 1))
            for _, book, _ in rows
        ]
    )
    targets = (
        np.array([rating for *_, rating in rows])
        - model.global_mean
        - book_vectors[:, 0]
    )
    penalties = [settings.bias_damping] + [
        settings.penalty * (len(rows) + settings.prior_ratings)
    ] * settings.n_factors
    design = np.vstack(
        [np.c_[np.ones(len(rows)), book_vectors[:, 1:]], np.diag(np.sqrt(penalties))]
    )
    return np.linalg.lstsq(design, np.r_[targets, np.zeros(len(penalties))])[0]


def test_skewed_user_factors_match_least_squares_regardless_of_partitioning(spark):
    rng = np.random.default_rng(2)
    schema = "user_id bigint, book_id bigint, rating double"
    hot_user_rows = [(2**40, book, float(rng.integers(1, 11))) for book in range(300)]
    other_rows = [
        (book % 40 + offset, book, float(rng.integers(1, 11)))
        for book in range(300)
        for offset in (0, 1)
    ]
    settings = FactorSettings(n_factors=3, penalty=0.02, iterations=2)
    single_partition_vectors = collect_member_vectors(
        UserRatingModel.fit(
            make_df(spark, hot_user_rows + other_rows, schema).coalesce(1), settings
        )
    )
    with settings_of(spark, LARGE_TABLE_CONF):
        model = UserRatingModel.fit(
            make_df(spark, hot_user_rows + other_rows, schema).repartition(7), settings
        )
    vectors = collect_member_vectors(model)
    assert vectors["user", 2**40] == pytest.approx(
        solve_user_least_squares(model, vectors, hot_user_rows), abs=1e-9
    )
    assert all(
        vectors[member] == pytest.approx(vector, abs=1e-9)
        for member, vector in single_partition_vectors.items()
    )

    new_user_rows = [(-1, 0, 9.0), (-1, 1, 2.0), (-1, 999, 7.0)]
    updated_vectors = collect_member_vectors(
        model.with_new_users(make_df(spark, [*new_user_rows, (2**40, 0, 1.0)], schema))
    )
    assert updated_vectors.pop(("user", -1)) == pytest.approx(
        solve_user_least_squares(model, vectors, new_user_rows), abs=1e-9
    )
    assert updated_vectors.keys() == vectors.keys() and all(
        (updated_vectors[member] == vectors[member]).all() for member in vectors
    )


def test_adding_late_users_lowers_their_mae_without_affecting_other_users(
    finished, medium_dir
):
    rows = finished(user_model.add_late_users, "medium_dir").rows
    assert_same_rows(
        [row[:3] for row in rows],
        [
            row[:3]
            for row in run_sql_definition(medium_dir, "split_ratings", TEST_FILTER)
        ],
    )
    assert all(row.is_late or row.old_prediction == row.new_prediction for row in rows)

    train_pdf = pd.DataFrame(
        run_sql_definition(medium_dir, "split_ratings", TRAIN_FILTER)
    )
    global_mean = train_pdf[2].mean()
    user_means = train_pdf.groupby(0)[2].mean()
    book_means = train_pdf.groupby(1)[2].mean()
    for is_late in (False, True):
        group = [row for row in rows if row.is_late == is_late]
        predictions = [
            (
                *row[-2:],
                user_means.get(row.user_id, global_mean)
                + book_means.get(row.book_id, global_mean)
                - global_mean,
            )
            for row in group
        ]
        old_mae, new_mae, baseline_mae = np.abs(
            np.clip(predictions, 1, 10) - [[row.rating] for row in group]
        ).mean(axis=0)
        assert (
            new_mae < min(baseline_mae, user_model.MAX_USER_MAE)
            and (new_mae < old_mae) == is_late
        )


def test_exported_factors_reproduce_reported_mae(finished, small_dir):
    rows_by_member = {
        (row.kind, row.member_id): row
        for row in finished(user_model.export_rating_factors, "small_dir").rows
    }
    errors = []
    for user, book, rating, _ in run_sql_definition(
        small_dir, "split_ratings", TEST_FILTER
    ):
        matched_rows = [
            rows_by_member[member]
            for member in (("user", user), ("book", book))
            if member in rows_by_member
        ]
        interaction = (
            np.dot(matched_rows[0].factors, matched_rows[1].factors)
            if len(matched_rows) == 2
            else 0
        )
        prediction = (
            next(iter(rows_by_member.values())).global_mean
            + sum(row.bias for row in matched_rows)
            + interaction
        )
        errors.append(abs(np.clip(prediction, 1, 10) - rating))
    [metrics] = finished(user_model.check_user_rating_model, "small_dir").rows
    assert (metrics.n_test, metrics.mae, metrics.passed) == (
        len(errors),
        pytest.approx(np.mean(errors), abs=1e-6),
        True,
    )


def test_cold_start_falls_back_to_global_mean(spark, tmp_path):
    cold_start_rows = [(1000 + i, 1000 + i, 1 + i % 10) for i in range(30)]
    write_table(tmp_path, "ratings", TABLES["ratings"] + cold_start_rows)
    segments = {
        row.segment: row
        for row in user_model.cold_start_errors(spark, str(tmp_path)).collect()
    }
    assert segments["both_new"].mae == segments["both_new"].baseline_mae
    assert sum(row.n_test for row in segments.values()) == len(
        run_sql_definition(str(tmp_path), "split_ratings", TEST_FILTER)
    )


def test_tuning_saves_and_tests_only_the_best_model(spark, finished, tiny_dir):
    run = finished(user_model.tune_user_rating_model, "tiny_dir")
    trials = run.rows
    [best_trial] = [trial for trial in trials if trial.chosen]
    assert len(trials) == 4
    assert best_trial.validation_mae == min(trial.validation_mae for trial in trials)
    assert [trial for trial in trials if trial.test_mae is not None] == [best_trial]
    assert best_trial.test_mae <= user_model.MAX_USER_MAE
    assert best_trial.n_train + best_trial.n_test == len(
        run_sql_definition(tiny_dir, "clean_ratings")
    )
    assert UserRatingModel.load(
        spark, f"{run.output_dir}/user_model"
    ).settings == FactorSettings(*best_trial[:2])


def compute_top_k_books(model, rated_pairs, k):
    members = model.members.collect()
    books = [row for row in members if row.kind == "book"]
    for user in (row for row in members if row.kind == "user"):
        scores = {
            book.member_id: model.global_mean
            + user.bias
            + book.bias
            + float(np.dot(user.factors, book.factors))
            for book in books
            if (user.member_id, book.member_id) not in rated_pairs
        }
        for rank, book_id in enumerate(
            sorted(scores, key=lambda book_id: (-scores[book_id], book_id))[:k], 1
        ):
            yield user.member_id, rank, book_id, scores[book_id]


def test_pruned_search_matches_brute_force(spark, as_if_large):
    # Multiples of 0.25 are exact in floating point, so scores can tie exactly. The IDs exceed float64 precision.
    rng, base_id = np.random.default_rng(6), 2**60
    members = [
        (
            kind,
            base_id + i,
            1,
            rng.integers(-8, 8) / 4,
            (rng.integers(-3, 4, 3) * (i % 4) / 4).tolist(),
        )
        for kind, count in (("user", 30), ("book", 90))
        for i in range(count)
    ]
    model = UserRatingModel(
        6.0, make_df(spark, members, MEMBERS_SCHEMA), FactorSettings(3)
    )
    rated_pairs = {
        (base_id + user, base_id + book)
        for user in range(30)
        for book in range(90)
        if rng.random() < user / 28
    }
    rated_df = make_df(spark, rated_pairs, "user_id bigint, book_id bigint")
    recommendations_df = recommend(
        model, rated_df, 5, books_per_block=8, users_per_shard=9
    )
    assert_same_rows(recommendations_df, compute_top_k_books(model, rated_pairs, 5))


def test_block_needed_by_few_users_is_not_replicated_to_every_shard(spark):
    rng = np.random.default_rng(7)
    n_books = 4000
    n_factors = 40
    users = [("user", user, 1, 0.0, [0.0] * n_factors) for user in range(200)]
    books = [
        ("book", book, 1, -100.0 * book, rng.random(n_factors).tolist())
        for book in range(n_books)
    ]
    model = UserRatingModel(
        6.0, make_df(spark, users + books, MEMBERS_SCHEMA), FactorSettings(n_factors)
    )
    # Only the ten users who rated every book in the first block need candidates from later blocks.
    rated_df = make_df(
        spark,
        [(user, book) for user in range(10) for book in range(100)],
        "user_id bigint, book_id bigint",
    )

    def check_recommendations():
        recommendations_df = recommend(
            model, rated_df, 1, books_per_block=100, users_per_shard=10
        ).select("user_id", "book_id")
        assert_same_rows(
            recommendations_df, [(user, 100 if user < 10 else 0) for user in range(200)]
        )

    assert (
        0
        < measure_shuffle_bytes(spark, check_recommendations)
        < 4 * n_books * n_factors * 8
    )


def test_published_recommendations_match_saved_model(spark, finished, awkward_dir):
    run = finished(user_model.recommend_books, "awkward_dir")
    model = UserRatingModel.load(spark, f"{run.output_dir}/user_model")
    rated_pairs = {row[:2] for row in run_sql_definition(awkward_dir, "clean_ratings")}
    assert_same_rows(
        read_published_table(spark, f"{run.output_dir}/recommendations"),
        compute_top_k_books(model, rated_pairs, 10),
    )


def test_ranks_all_books_with_only_implicit_feedback(finished, awkward_dir):
    book_ids = {row[0] for row in run_sql_definition(awkward_dir, "clean_books")}
    implicit_pairs = {
        (user, book)
        for user, book, rating in TABLES["ratings"]
        if rating == 0 and user and book in book_ids
    }
    ranked_rows = finished(user_model.rank_unscored_books, "awkward_dir").rows
    assert_same_rows(
        [row[:2] for row in ranked_rows],
        implicit_pairs
        - {row[:2] for row in run_sql_definition(awkward_dir, "clean_ratings")},
    )
    expected_ranks = Counter()
    for user, *_, rank in sorted(
        ranked_rows, key=lambda row: (-row[3], -row[4], row[1])
    ):
        expected_ranks[user] += 1
        assert rank == expected_ranks[user]


def test_jobs_handle_empty_ratings(finished):
    assert finished(user_model.check_user_rating_model, "empty_dir").rows == [
        (0, None, None, 1.3, False)
    ]
    for job in (
        user_model.recommend_books,
        ratings.rating_biases,
        ratings.rating_support_core,
    ):
        assert finished(job, "empty_dir").rows == []
