"""Tests for matrix factorization shuffle volume and the correctness of its shuffle optimizations."""

import numpy as np
import pytest

from chatshelf.models.user_rating import FactorSettings, FactorTrainer, UserRatingModel
from chatshelf.runtime.scratch import materialize
from tests.helpers import make_df, measure_shuffle_bytes
from tests.test_user_model import solve_user_least_squares, collect_member_vectors

N_RATINGS = 12_000
WIDE = FactorSettings(n_factors=20, iterations=1)
VECTOR_BYTES = 8 * (WIDE.n_factors + 1)


@pytest.fixture(scope="module")
def scattered(spark):
    """Return about four ratings per user and per book, spread across different files."""
    columns = [
        "id % 3000 AS user_id",
        "id % 3001 AS book_id",
        "double(1 + pmod(hash(id), 10)) AS rating",
    ]
    return materialize(spark.range(N_RATINGS, numPartitions=4).selectExpr(*columns))


def test_training_step_shuffles_at_most_one_vector_per_rating(spark, scattered):
    max_shuffle_bytes = (
        4 * N_RATINGS * VECTOR_BYTES
    )  # Three training steps plus the initial partitioning.
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: UserRatingModel.fit(scattered, WIDE))
        < max_shuffle_bytes
    )


def test_factors_are_exact_when_hot_users_rate_hot_books(spark):
    rng, id_offset = np.random.default_rng(3), 2**60
    pairs = {(0, book) for book in range(80)} | {(user, 0) for user in range(80)}
    pairs |= {(-1, book) for book in range(1, 80)}
    pairs |= {(user, book) for user, book in rng.integers(1, 80, (100, 2)).tolist()}
    rows = [
        (id_offset + user, id_offset + book, float(rng.integers(1, 11)))
        for user, book in sorted(pairs)
    ]
    trainer = FactorTrainer(
        make_df(spark, rows, "user_id bigint, book_id bigint, rating double")
    )
    initial_model, model = (
        trainer.fit(FactorSettings(3, 0.02, iterations)) for iterations in (0, 1)
    )

    vectors = collect_member_vectors(model)
    initial_user_vectors = {
        ("book", member_id): vector
        for (kind, member_id), vector in collect_member_vectors(initial_model).items()
        if kind == "user"
    }
    assert len(vectors) == 81 + 80
    for kind, member_id, n_ratings, *_ in model.members.collect():
        keyed_ratings = (
            rows
            if kind == "user"
            else [(book, user, rating) for user, book, rating in rows]
        )
        member_ratings = [row for row in keyed_ratings if row[0] == member_id]
        expected = solve_user_least_squares(
            model, vectors if kind == "user" else initial_user_vectors, member_ratings
        )
        assert n_ratings == len(member_ratings) and vectors[
            kind, member_id
        ] == pytest.approx(expected, abs=1e-9)


def test_adding_users_shuffles_vectors_instead_of_normal_equations(spark, scattered):
    factors_expr = f"transform(sequence(1, {WIDE.n_factors}), place -> sin(id * 31 + place)) AS factors"
    books_df = spark.range(3001).selectExpr(
        "'book' AS kind",
        "id AS member_id",
        "1L AS n_ratings",
        "0D AS bias",
        factors_expr,
    )
    model = UserRatingModel(5.5, materialize(books_df), WIDE)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: model.with_new_users(scattered))
        < 2 * N_RATINGS * VECTOR_BYTES
    )
