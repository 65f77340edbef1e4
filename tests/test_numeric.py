import random
from fractions import Fraction

import numpy as np
import pytest

from chatshelf.operators.matrices import multiply, multiply_pairs
from chatshelf.operators.moments import (
    merge_moment_summaries,
    compute_shape_statistics,
    summarize_moments,
)
from chatshelf.plans.definitions import sql_definition
from chatshelf.plans.numeric import matrix_products
from chatshelf.sources.tables import read_table
from chatshelf.sources.versions import read_published_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_rows,
    settings_of,
)

SKEWED_SAMPLE = [2, 3, 2, 5, 7, 2, 2, 8]


def to_matrix_entries(matrix):
    return [(i, j, int(value)) for (i, j), value in np.ndenumerate(np.array(matrix))]


def multiply_matrices(spark, a, b):
    return multiply(
        *(
            make_df(spark, to_matrix_entries(matrix), "i bigint, j bigint, v bigint")
            for matrix in (a, b)
        )
    )


# Products that are easy to check by hand, plus one that would lose precision as a double.
@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ([[1, 2, 3], [4, 5, 6]], [[7, 8], [9, 10], [11, 12]], [[58, 64], [139, 154]]),
        (
            [[1, 2, 3], [4, 5, 6], [7, 8, 9]],
            [[1, 0, 0], [0, 1, 0], [0, 0, 1]],
            [[1, 2, 3], [4, 5, 6], [7, 8, 9]],
        ),
        ([[1, 2, 3], [4, 5, 6]], [[0, 0], [0, 0], [0, 0]], [[0, 0], [0, 0]]),
        ([[1, 2, 3]], [[4], [5], [6]], [[32]]),
        ([[3]], [[4]], [[12]]),
        ([[3_000_000_001]], [[3_000_000_001]], [[9_000_000_006_000_000_001]]),
    ],
)
def test_multiply_matches_known_products(spark, a, b, expected):
    assert_same_rows(multiply_matrices(spark, a, b), to_matrix_entries(expected))


def test_multiply_rejects_incompatible_shapes(spark):
    with pytest.raises(ValueError, match="2 x 2 by 1 x 2"):
        multiply_matrices(spark, [[1, 2], [3, 4]], [[1, 2]])


@pytest.mark.parametrize(
    ("a", "b"), [([[2**32, 1]], [[2**32], [1]]), ([[2**31] * 2], [[2**31]] * 2)]
)
def test_overflow_raises_even_without_ansi_mode(spark, a, b):
    with settings_of(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match="Overflow"
    ):
        multiply_matrices(spark, a, b).collect()


def test_product_is_independent_of_tiling(spark, awkward_dir):
    products_df, _ = multiply_pairs(
        read_table(spark, awkward_dir, "matrix_cells"), band_width=3, tile_side=2
    )
    assert_matches_sql(products_df, awkward_dir, sql_definition("matrix_products"))


def test_rejected_pairs_are_reported_with_their_shapes(spark, awkward_dir, tmp_path):
    matrix_products(spark, awkward_dir, str(tmp_path))
    expected = [(3, 2, 2, 1, 2, "mismatch"), (4, None, None, 2, 2, "missing_side")]
    assert_same_rows(read_published_table(spark, f"{tmp_path}/refused_pairs"), expected)


def compute_exact_skewness_kurtosis(values):
    """Compute skewness and excess kurtosis from exact rational moments, scaled to avoid float overflow or underflow."""
    values = [Fraction(value) for value in values]
    mean = sum(values) / len(values)
    value_range = max(values) - min(values)
    m2, m3, m4 = (
        float(
            sum((value - mean) ** k for value in values) / value_range**k / len(values)
        )
        for k in (2, 3, 4)
    )
    return m3 / m2**1.5, m4 / m2**2 - 3


def create_samples_df(spark, samples):
    return make_df(
        spark,
        [(key, float(x)) for key, sample in enumerate(samples) for x in sample],
        "sample_values",
    )


def compute_skewness_kurtosis(spark, samples, decimals=2):
    summaries_df = summarize_moments(
        create_samples_df(spark, samples), "sample_id", "x"
    )
    return [
        row[2:]
        for row in sorted(
            collect_rows(compute_shape_statistics(summaries_df, "sample_id", decimals))
        )
    ]


def test_shape_statistics_match_known_values(spark):
    actual = compute_skewness_kurtosis(
        spark, [[2, 3, 5, 7, 8], SKEWED_SAMPLE, [0.1] * 9, [4]]
    )
    assert str(actual) == "[(0.0, -1.57), (0.76, -1.1), (None, None), (None, None)]"


def test_shape_statistics_are_accurate_for_large_random_samples(spark):
    rng = random.Random(5)
    samples = [
        [rng.random() for _ in range(10_000)],
        rng.choices(range(1, 100), k=10_000),
    ]
    assert np.allclose(
        compute_skewness_kurtosis(spark, samples, 10),
        [compute_exact_skewness_kurtosis(sample) for sample in samples],
        atol=1e-9,
    )


EXTREME_SAMPLES = [
    [x + 2**52 for x in SKEWED_SAMPLE],
    [x * 1e-300 for x in SKEWED_SAMPLE],
    [x * 5e-324 for x in SKEWED_SAMPLE],
    [(x - 5) * 5e307 for x in SKEWED_SAMPLE],
]


def test_shape_statistics_are_shift_and_scale_invariant(spark):
    assert np.allclose(
        compute_skewness_kurtosis(spark, EXTREME_SAMPLES, 10),
        compute_exact_skewness_kurtosis(SKEWED_SAMPLE),
        atol=1e-9,
    )


def test_merged_summaries_match_full_sample_statistics(spark):
    first_df, second_df, third_df = (
        summarize_moments(
            create_samples_df(spark, [sample[part] for sample in EXTREME_SAMPLES]),
            "sample_id",
            "x",
        )
        for part in (slice(0, 1), slice(1, 5), slice(5, None))
    )
    merged_df = merge_moment_summaries(
        merge_moment_summaries(first_df.union(second_df), "sample_id").union(third_df),
        "sample_id",
    )
    expected = [
        (key, len(SKEWED_SAMPLE), *compute_exact_skewness_kurtosis(SKEWED_SAMPLE))
        for key in range(len(EXTREME_SAMPLES))
    ]
    assert_same_rows(compute_shape_statistics(merged_df, "sample_id", 10), expected)
