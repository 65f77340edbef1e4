"""Tests for the quality and toxicity classifiers. All low-quality and toxic examples are synthetic."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from chatshelf.llm.ftrl import Ftrl
from chatshelf.llm.labelled import HoldoutSplit, sample_labelled_docs
from chatshelf.llm.quality import (
    QualityModel,
    compute_term_weights,
    project_to_unit_vectors,
)
from chatshelf.llm.queries import quality_scores, toxicity_scores
from chatshelf.llm.tables import read_table
from chatshelf.llm.toxicity import ToxicityModel
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.corpora import (
    make_documents,
    random_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
    write_corpus,
)

JOBS = [(quality_scores, "quality", 4, 2), (toxicity_scores, "toxic", 3, 1)]


def text_of(doc_id: int) -> str:
    """Generate a text. Every third is low quality; every fourth is toxic, marked only by the order of two shared words."""
    words = random_text(doc_id, 40, vocabulary=300).split()
    words[7], words[9] = ("go", "away") if doc_id % 4 == 0 else ("away", "go")
    return (" " if doc_id % 3 else "$$$ ").join(words)


ROWS = [(doc_id, text_of(doc_id)) for doc_id in range(240)]
EDGE_CASE_ROWS = [
    (None, text_of(1000)),
    (1, None),
    (2, ""),
    (2, ""),
    (3, f"{random_text('long', 100_000, 300)} go far away"),
]


def labels(spark, rows):
    return make_df(spark, rows, "doc_id bigint, label int")


@pytest.mark.parametrize(("job", "label", "modulus", "remainder"), JOBS)
def test_holdout_recall_is_high_for_both_classes(
    spark, medium_dir, job, label, modulus, remainder
):
    rows = (
        job(spark, medium_dir)
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % modulus == remainder)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for value in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == value
                    for row in rows
                    if row.held_out and row[label] == value
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize(("job", "label", "modulus", "remainder"), JOBS)
def test_holdout_labels_do_not_leak_into_scores(
    spark, tmp_path_factory, job, label, modulus, remainder
):
    def compute_scores(flip: bool):
        flip_mask = [
            flip and zlib.crc32(str(doc_id).encode()) % modulus == remainder
            for doc_id, _ in ROWS
        ]
        label_rows = [
            (n, int((n % 3 > 0) ^ flip_mask[n]), int((n % 4 == 0) ^ flip_mask[n]))
            for n, _ in ROWS
        ]
        return job(
            spark,
            write_corpus(spark, tmp_path_factory.mktemp("corpus"), ROWS, label_rows),
        )

    assert_same_rows(compute_scores(flip=True), compute_scores(flip=False))


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs_df = make_documents(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c"), (None, "d")],
    )
    labels_df = labels(
        spark, [(1, 0), (1, 1), (2, 1), (3, 0), (4, None), (5, 7), (None, 1), (9, 1)]
    )
    assert_same_rows(
        sample_labelled_docs(docs_df, labels_df, 10).select("text", "label"),
        [("a", 1), ("", 0)],
    )
    assert sample_labelled_docs(docs_df, labels_df, 1).count() == 1
    assert collect_rows(
        docs_df.filter("doc_id IS NULL").select(HoldoutSplit(1, 0).contains())
    ) == [(False,)]


def test_quality_score_matches_exact_weighted_knn(spark):
    model = QualityModel.fit(
        make_documents(spark, ROWS),
        labels(spark, [(doc_id, doc_id % 2) for doc_id in range(200)]),
    )
    scored_rows = check_and_drop_clashing_columns(
        model.score(
            with_clashing_columns(make_documents(spark, ROWS[190:] + EDGE_CASE_ROWS)), 5
        )
    )
    assert len(scored_rows) == 50 + len(EDGE_CASE_ROWS)
    for row in scored_rows:
        similarities = (
            model.vectors
            @ project_to_unit_vectors(
                compute_term_weights(pa.array([row["text"] or ""])),
                model.centre,
                model.axes,
            )[0]
        )
        nearest = np.argsort(similarities)[-5:]
        expected_score = (
            np.average(model.labels[nearest], weights=similarities[nearest])
            if row["text"]
            else 0
        )
        assert row["score"] == pytest.approx(expected_score, abs=1e-4)


def test_quality_score_includes_all_tied_neighbours(spark):
    docs_df = make_documents(
        spark, [(1, "the same"), (2, "the same"), (3, "$$$ OTHER 123")]
    )
    model = QualityModel.fit(docs_df, labels(spark, [(1, 0), (2, 1), (3, 0)]))
    assert_same_rows(
        model.score(docs_df, neighbours=1).select("doc_id", "score"),
        [(1, 0.5), (2, 0.5), (3, 0.0)],
        1e-4,
    )


def test_toxicity_model_learns_and_persists_sparse_skip_gram_weights(spark, tmp_path):
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)])
    ToxicityModel.fit(
        with_clashing_columns(make_documents(spark, ROWS)), labels_df
    ).save(spark, f"{tmp_path}/model.json")
    model = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    assert 0 < len(model.weights) < 10

    holdout_df = with_clashing_columns(
        make_documents(spark, ROWS[200:] + EDGE_CASE_ROWS)
    )
    non_toxic_rows = [
        tuple(row.values())
        for row in check_and_drop_clashing_columns(model.drop_toxic(holdout_df))
    ]
    assert_same_rows(
        non_toxic_rows, [row for row in ROWS[200:] if row[0] % 4] + EDGE_CASE_ROWS[1:4]
    )
    null_text_row = model.score(make_documents(spark, [(1, None)])).first()
    assert null_text_row.score == pytest.approx(1 / (1 + math.exp(-model.intercept)))


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_model_fitted_without_labels_returns_neutral_score(spark, kind):
    docs_df = make_documents(spark, ROWS[:2])
    assert collect_rows(
        kind.fit(docs_df, labels(spark, [])).score(docs_df).select("score")
    ) == [(0.5,), (0.5,)]


def test_ftrl_converges_near_regularized_optimum():
    rng = np.random.default_rng(0)
    features = rng.random((400, 12)) < 0.3
    targets = rng.random(400) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1])
    )
    optimizer = Ftrl(alpha=0.5, l1=8, l2=0, passes=150)
    weights, intercept = optimizer.fit(
        [np.flatnonzero(row) for row in features], targets.astype(int), 12
    )
    gradient = (
        1 / (1 + np.exp(-features.astype(float) @ weights - intercept)) - targets
    ) @ features
    assert weights[0] > 0 > weights[1] and np.count_nonzero(weights) < 6
    assert np.abs(gradient[weights != 0]) == pytest.approx(optimizer.l1, abs=1)
    assert np.all(np.abs(gradient[weights == 0]) < optimizer.l1 + 1)
