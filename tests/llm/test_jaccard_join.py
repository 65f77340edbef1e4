from collections import Counter

import numpy as np
import pytest

from chatshelf.llm import linking
from chatshelf.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from chatshelf.llm.shared_parts import MIN_HOT_KEY_COUNT, shared_parts
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    random_text,
    compute_shingles,
    find_similar_set_pairs,
    min_connected_nodes,
    with_clashing_columns,
    check_and_drop_clashing_columns,
    words_of,
)

_family = random_text("family", 120)
_passage = random_text("passage", 60)
_sliding = random_text("sliding", 400).split()
_seven_word_text = random_text("seven", 7)
TEXTS = [
    *(replace_random_words(_family, n, n % 6) for n in range(90)),
    *(f"{_passage} {random_text(n, 2 + n % 20)}" for n in range(60)),
    *(" ".join(_sliding[start : start + 100]) for start in range(0, 300, 12)),
    *(random_text(n, 20 + n, vocabulary=2) for n in range(70)),
    _seven_word_text,
    f"{_seven_word_text} exactly",
    f"unlike so {_seven_word_text}",
    "Short ONE",
    "short\n\tone",
    "short one two",
    "Ä",
    "ä",
    "la " * 50,
    "la " * 5,
    "la " * 4,
    None,
    "",
    " \n",
    random_text("long", 60_000),
    replace_random_words(random_text("long", 60_000), "long", 500),
]
ROWS = [(7919 * i % 1009 - 500, text) for i, text in enumerate(TEXTS)]
SHINGLE_SETS = {doc_id: compute_shingles(words_of(text)) for doc_id, text in ROWS}


@pytest.fixture
def small_crowds(monkeypatch):
    """Force shingles shared by a few dozen documents onto the hot-key path meant for those shared by millions."""
    monkeypatch.setattr("chatshelf.llm.shared_parts.MAX_MEMBER_ENTRIES", 0)


@pytest.mark.parametrize("percent", [75, 50])
def test_components_match_brute_force(spark, as_if_large, small_crowds, percent):
    components = min_connected_nodes(
        SHINGLE_SETS, find_similar_set_pairs(SHINGLE_SETS, percent)
    )
    assert max(Counter(components.values()).values()) > 2 * MIN_HOT_KEY_COUNT
    expected = [
        (doc_id, len(SHINGLE_SETS[doc_id]), components[doc_id])
        for doc_id in SHINGLE_SETS
    ]
    assert_same_rows(
        find_near_duplicates(
            with_clashing_columns(make_documents(spark, ROWS, 2)), percent
        ),
        expected,
    )


def check_components(spark, rows) -> dict[int, int]:
    shingle_sets = {doc_id: compute_shingles(words_of(text)) for doc_id, text in rows}
    components = min_connected_nodes(shingle_sets, find_similar_set_pairs(shingle_sets))
    assert_same_rows(
        find_near_duplicates(make_documents(spark, rows)).drop("n_shingles"),
        components.items(),
    )
    return components


def make_near_duplicates(text: str, n_copies: int = 60) -> list[str]:
    return [f"{text} {random_text((text, i), 1)}" for i in range(n_copies)]


def make_pages_with_footer(footer: str) -> list[str]:
    """Generate unrelated pages with a shared footer, making it more frequent than any article."""
    return [f"{random_text((footer, i), 200)} {footer}" for i in range(130)]


def test_large_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    article = random_text("article", 60)
    story = random_text("story", 200)
    footers = [random_text(n, 40) for n in "xy"]
    # One article with two frequent footers: the clusters share their rarest shingles but are not connected.
    unlinked = [
        text
        for footer in footers
        for text in make_near_duplicates(f"{article} {footer}")
        + make_pages_with_footer(footer)
    ]
    # Two near-duplicate versions of a story, whose shared shingles have an anthology as their pivot.
    anthology = [
        f"{story} {random_text('other stories', 300)}",
        *make_pages_with_footer(random_text("other stories", 300)),
    ]
    linked = [
        text
        for ending in "ab"
        for text in make_near_duplicates(f"{story} {random_text(ending, 20)}")
    ]
    rows = list(enumerate(unlinked + anthology + linked))

    original_verified = linking._verified
    comparison_counts = []

    def count_and_verify(pairs, percent):
        comparison_counts.append(pairs.count())
        return original_verified(pairs, percent)

    monkeypatch.setattr(linking, "_verified", count_and_verify)
    components = check_components(spark, rows)
    assert sorted(Counter(components.values()).values())[-4:] == [1, 60, 60, 120]
    assert sum(comparison_counts) < 2 * len(rows)


def test_clusters_with_dissimilar_representatives_merge_via_other_members(
    spark, as_if_large
):
    article = random_text("article", 200)
    footers = [random_text(n, 25) for n in "xy"]
    credits = [random_text(n, 20) for n in "ab"]
    texts = []
    for footer, credit in zip(footers, credits, strict=True):
        without_credit = f"{article} {footer} {random_text(footer, 3)}"
        texts += [
            *make_near_duplicates(f"{article} {footer} {credit}"),
            without_credit,
            *make_pages_with_footer(f"{footer} {credit}"),
        ]
    assert (
        max(Counter(check_components(spark, list(enumerate(texts))).values()).values())
        == 122
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    min_id_by_set = {
        frozenset(SHINGLE_SETS[doc_id]): doc_id
        for doc_id in sorted(SHINGLE_SETS, reverse=True)
    }
    pairs = find_similar_set_pairs(
        {doc_id: SHINGLE_SETS[doc_id] for doc_id in sorted(min_id_by_set.values())}
    )
    expected = [
        (
            a,
            b,
            len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
            / len(SHINGLE_SETS[a] | SHINGLE_SETS[b]),
        )
        for a, b in pairs
    ]
    assert_same_rows(find_similar_pairs(make_documents(spark, ROWS)), expected)


def test_deduplication_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (random_text(seed, 100) for seed in "abc")
    expected = [(1, text_a), (5, text_b), (None, text_c), (7, None), (8, "")]
    duplicates = [
        (1, text_a),
        (5, replace_random_words(text_a, 1, 1)),
        (None, replace_random_words(text_a, 2, 1)),
        (6, text_b.upper()),
        (None, text_c),
        (7, None),
    ]
    deduped_rows = check_and_drop_clashing_columns(
        drop_near_duplicates(
            with_clashing_columns(make_documents(spark, expected + duplicates))
        )
    )
    assert_same_rows([tuple(row.values()) for row in deduped_rows], expected)


def test_key_hot_in_one_partition_is_counted_across_all_partitions(spark, small_crowds):
    schema = "member bigint, set_id bigint"
    n_sets = 3 * MIN_HOT_KEY_COUNT
    hot_df = make_df(
        spark,
        [(member, set_id) for member in (1, 2) for set_id in range(n_sets)],
        schema,
    ).coalesce(1)
    cold_df = make_df(
        spark, [(1, -1), (2, -1), (1, 0), (3, 0), (3, -1), (4, -1), (4, -1)], schema
    ).coalesce(1)

    def extract_entries(batches):
        return (
            (np.array(batch["member"]), np.array(batch["set_id"])) for batch in batches
        )

    parts_df = shared_parts(hot_df.union(cold_df), extract_entries, 100).select(
        "set_id", "frequency", "weight"
    )
    assert_same_rows(
        parts_df,
        [*((n, n_sets + 1, 2) for n in range(-1, n_sets)), (-1, 2, 1), (0, 2, 1)],
    )
