import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chatshelf.llm.decontamination import drop_contaminated, find_contamination
from chatshelf.llm.suffix_array import SENTINEL, SuffixArray
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    make_documents,
    random_text,
    compute_shingles,
    with_clashing_columns,
    check_and_drop_clashing_columns,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = random_text("question", 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (10, "A second text of item ten"),
    (9, "Preamble. " + QUESTION),
    (2, "Élan vital!"),
    (3, "la " * 40),
    (4, None),
    (5, "?!"),
    (None, "nameless item"),
    *(
        (100 + n, random_text(n, random.Random(n).randrange(6, 25), vocabulary=2))
        for n in range(25)
    ),
]
ROWS = [
    (1, f"Before it. {QUESTION.upper().replace(' ', ',_')}; after it."),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:19])),
    (4, "Élan, VITAL"),
    (5, "élan vital"),
    (6, "la " * 5000),
    (7, None),
    (8, ""),
    (None, "a nameless item, and a second text of item ten"),
    (9, random_text("long", 100_000) + " " + QUESTION),
    (4, "Élan, VITAL"),
    *((100 + n, random_text(-n, 60, vocabulary=2)) for n in range(25)),
]


def compute_expected_overlap(text: str | None) -> tuple[int, int, list[str]]:
    words = words_of(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    item_ids_by_ngram = {}
    for item_id, item_text in BENCHMARK_ITEMS:
        for ngram in compute_shingles(words_of(item_text, WORD_PATTERN), 10):
            item_ids_by_ngram.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    for width in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(words) - width + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_item_ids |= item_ids
    return len(words), len(matched_positions), sorted(matched_item_ids)


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id bigint, text string")


@given(
    st.lists(st.integers(0, 3), max_size=60), st.lists(st.integers(0, 3), max_size=12)
)
def test_suffix_array_finds_all_occurrences_at_every_depth(words, patterns):
    words, patterns = [*words, SENTINEL], [*patterns, SENTINEL]
    suffix_array = SuffixArray(np.array(words))
    actual = {
        (depth, suffix, position)
        for depth, *matches in suffix_array.search(np.array(patterns))
        for suffix, low, high in zip(*matches, strict=True)
        for position in suffix_array.order[low:high]
    }
    assert actual == {
        (depth, suffix, position)
        for suffix in range(len(patterns))
        for depth in range(1, patterns.index(SENTINEL, suffix) - suffix + 1)
        for position in range(len(words))
        if words[position : position + depth] == patterns[suffix : suffix + depth]
    }


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 600], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force_ngram_overlap(spark, block_bytes):
    docs_df = with_clashing_columns(make_documents(spark, ROWS))
    actual = check_and_drop_clashing_columns(
        find_contamination(docs_df, create_benchmark_df(spark), block_bytes=block_bytes)
    )
    assert_same_rows(
        [
            (row["doc_id"], row["n_words"], row["n_hit"], row["item_ids"])
            for row in actual
        ],
        [(doc_id, *compute_expected_overlap(text)) for doc_id, text in ROWS],
    )


def test_reports_maximal_matches_with_source_item_and_offset(spark):
    excerpt = " ".join(QUESTION.split()[4:20])
    docs_df = make_documents(
        spark, [(1, f"one two {excerpt} three Élan vital preamble {QUESTION}")]
    )
    row = find_contamination(docs_df, create_benchmark_df(spark)).first()
    assert row.matches == [(2, 18, "10", 4), (19, 21, "2", 0), (21, 52, "9", 0)]


def test_drops_only_contaminated_documents(spark):
    clean_rows = check_and_drop_clashing_columns(
        drop_contaminated(
            with_clashing_columns(make_documents(spark, ROWS)),
            create_benchmark_df(spark),
        )
    )
    assert_same_rows(
        [tuple(row.values()) for row in clean_rows],
        [row for row in ROWS if not compute_expected_overlap(row[1])[1]],
    )


def test_empty_benchmark_keeps_all_documents(spark):
    assert_same_rows(
        drop_contaminated(make_documents(spark, ROWS), create_benchmark_df(spark, [])),
        ROWS,
    )
