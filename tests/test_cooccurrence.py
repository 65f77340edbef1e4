import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from chatshelf.operators.cooccurrence import (
    top_cooccurring_members,
    count_cooccurrences,
)
from tests.helpers import assert_same_rows, make_df, collect_rows


def test_tiling_counts_each_pair_once(spark):
    rng = random.Random(1)
    weighted_sets = [
        (sorted(rng.sample(range(15), size)), rng.randint(1, 3))
        for size in (0, 1, 2, 3, 4, 7, 9, 15)
    ]
    expected = Counter(
        pair
        for members, weight in weighted_sets
        for pair in list(combinations(members, 2)) * weight
    )
    counts_df = count_cooccurrences(
        make_df(spark, weighted_sets, "members array<int>, weight bigint"), tile_side=3
    )
    assert_same_rows(counts_df, [(*pair, n) for pair, n in expected.items()])


@pytest.mark.parametrize("giant_sizes", [(), (110,), (115, 100, 90, 70, 30)])
def test_top_cooccurring_members_match_brute_force(spark, as_if_large, giant_sizes):
    rng = random.Random(2)
    groups = [
        rng.sample(range(120), size)
        for size in [*giant_sizes, *rng.choices(range(1, 12), k=25)]
    ]
    pair_counts = Counter(
        pair for members in groups for pair in permutations(members, 2)
    )
    expected = [
        (a, rank, b, -neg_count)
        for a in range(120)
        for rank, (neg_count, b) in enumerate(
            sorted((-pair_counts[a, b], b) for b in range(120) if pair_counts[a, b])[
                :4
            ],
            1,
        )
    ]
    rows = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    assert_same_rows(
        top_cooccurring_members(
            make_df(spark, rows, "group bigint, member bigint"), 4, tile_side=3
        ),
        expected,
    )


def test_many_large_groups_avoid_pair_explosion(spark):
    # Expanding these 100 groups, which share two distinct sets of 5,000 members, would produce over a billion pairs.
    memberships_df = spark.range(500_000).selectExpr(
        "id div 5000 AS group", "id % 10000 AS member"
    )
    top_df = top_cooccurring_members(memberships_df, 2)
    assert collect_rows(top_df.selectExpr("count(*)", "max(b)", "min(shared)")) == [
        (20_000, 5002, 50)
    ]


def test_single_large_group_avoids_pair_explosion(spark):
    # Expanding this group would produce ten billion pairs.
    memberships_df = spark.range(100_000).selectExpr("1L AS group", "id AS member")
    top_df = top_cooccurring_members(memberships_df, 2)
    assert collect_rows(top_df.selectExpr("count(*)", "max(b)", "max(shared)")) == [
        (200_000, 2, 1)
    ]
