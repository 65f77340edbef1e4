import hashlib
import re
from collections import Counter

import pytest

from chatshelf.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    text_digest,
)
from tests.helpers import assert_same_rows, collect_rows, settings_of
from tests.llm.corpora import (
    make_documents,
    random_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)

LONG_TEXT = random_text("long", 200_000)
ROWS = [
    *(
        (doc_id, "the hot\ttext" if doc_id % 2 else "the  hot text")
        for doc_id in range(100, 160)
    ),
    *((doc_id, f"text {doc_id // 2}") for doc_id in range(200, 290)),
    (100, "the  hot text"),
    (None, "the hot text"),
    (1, None),
    (2, ""),
    (3, " "),
    (4, "\r\n\x0b\x0c"),
    (5, "Case"),
    (6, "case"),
    (7, "case "),
    (8, "no\u00a0break"),
    (9, "no break"),
    (9, "no break"),
    (None, "only without id"),
    (None, "only without id"),
    (-(2**62), LONG_TEXT),
    (11, LONG_TEXT),
    (12, LONG_TEXT + "!"),
]


def digest(text: str | None) -> bytes:
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).digest()


def build_expected_rows() -> list[tuple]:
    group_sizes = Counter(digest(text) for _, text in ROWS)
    canonical_ids = {}
    rows = []
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0)):
        key = digest(text)
        is_first = key not in canonical_ids
        rows.append(
            (
                doc_id,
                canonical_ids.setdefault(key, doc_id),
                group_sizes[key],
                is_first,
                key,
            )
        )
    return rows


@pytest.mark.parametrize(
    "counters",
    [1, 4, None],
    ids=["nothing heavy", "one heavy text", "everything heavy"],
)
def test_duplicate_groups_are_independent_of_heavy_hitter_selection(
    spark, as_if_large, counters
):
    assert_same_rows(
        find_exact_duplicates(
            with_clashing_columns(make_documents(spark, ROWS)), counters
        ),
        build_expected_rows(),
    )


@pytest.mark.parametrize("counters", [4, None])
def test_deduplication_keeps_one_unchanged_row_per_group(spark, counters):
    deduped_rows = check_and_drop_clashing_columns(
        drop_exact_duplicates(
            with_clashing_columns(make_documents(spark, ROWS)), counters
        )
    )
    assert all((row["doc_id"], row["text"]) in ROWS for row in deduped_rows)
    expected = [
        (doc_id, key) for doc_id, _, _, is_kept, key in build_expected_rows() if is_kept
    ]
    assert_same_rows(
        [(row["doc_id"], digest(row["text"])) for row in deduped_rows], expected
    )


def test_finds_all_heavy_hitters_across_batches_and_partitions(spark):
    rows = [
        (n, f"heavy {n % 7}" if n % 7 < 3 else f"rare {n % 500}") for n in range(3000)
    ]
    digests_df = make_documents(spark, rows, 5).select(
        "doc_id", text_digest().alias("digest")
    )
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        heavy_hitters = collect_rows(
            find_heavy_hitters(digests_df, len(rows), counters=7)
        )
    assert sorted(heavy_hitters) == sorted(
        (digest(f"heavy {n}"), n, 429) for n in range(3)
    )
