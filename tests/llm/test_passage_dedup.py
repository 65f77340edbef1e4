import numpy as np
import pyarrow as pa
import pytest

from chatshelf.llm.minhash import Banding
from chatshelf.llm.passage_dedup import remove_duplicate_passages
from chatshelf.llm.texts import Words
from tests.helpers import assert_same_rows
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

_paragraph = random_text("paragraph", 200)
_pasted = random_text("pasted", 50)
_too_short = random_text("short", 49)
ROWS = list(
    enumerate(
        [
            *(
                f"{random_text(n, 30)}\n{replace_random_words(_paragraph, n, n % 5)}\nAll rights reserved."
                for n in range(60)
            ),
            *(
                f"{random_text(('a', n), 7 * n)} {_pasted} {random_text(('b', n), 100)}"
                for n in range(40)
            ),
            *(
                f"{random_text(('c', n), 20)} {_too_short} {random_text(('d', n), 20)}\n{_too_short}"
                for n in range(3)
            ),
            "É " + _pasted.upper().replace(" ", "\n", 30),
            replace_random_words(_paragraph, "far", 40),
            "\n".join([random_text("own", 80)] * 3),
            f"{random_text('long', 100_000)} {_pasted}",
            None,
            "",
        ]
    )
)


def compute_expected_removed_positions() -> dict[int, set[int]]:
    """Return the word positions that should be removed from each document."""
    removed = {doc_id: set() for doc_id, _ in ROWS}
    first_seen = {}
    paragraphs = {}
    for doc_id, text in ROWS:
        words, start = words_of(text), 0
        for i in range(len(words) - 49):
            if first_seen.setdefault(hash(tuple(words[i : i + 50])), doc_id) < doc_id:
                removed[doc_id].update(range(i, i + 50))
        for line_words in map(words_of, (text or "").split("\n")):
            if len(line_words) >= 50:
                paragraphs[doc_id, start, start + len(line_words)] = compute_shingles(
                    line_words
                )
            start += len(line_words)
    for (doc_id, start, end), canonical in min_connected_nodes(
        paragraphs, find_similar_set_pairs(paragraphs)
    ).items():
        if canonical[0] < doc_id:
            removed[doc_id].update(range(start, end))
    return removed


def test_removed_passages_match_brute_force(spark, as_if_large):
    expected = compute_expected_removed_positions()
    texts = dict(ROWS)
    results = check_and_drop_clashing_columns(
        remove_duplicate_passages(with_clashing_columns(make_documents(spark, ROWS, 2)))
    )
    assert sorted(row["doc_id"] for row in results) == sorted(texts)
    for row in results:
        text, removed_positions = texts[row["doc_id"]], expected[row["doc_id"]]
        assert row["n_removed_words"] == len(removed_positions)
        assert words_of(row["text"]) == [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        removed_text = " ".join(
            text[span["start"] : span["end"]] for span in row["removed"]
        )
        assert words_of(removed_text) == [
            word for i, word in enumerate(words_of(text)) if i in removed_positions
        ]
        assert removed_positions or row["text"] == text


def test_removes_near_duplicate_paragraph_but_keeps_copies_with_null_or_same_id(spark):
    words = random_text("whole", 130).split()
    near_duplicate = " ".join(
        "changed" if i in (43, 86) else word for i, word in enumerate(words)
    )
    original = " ".join(words)
    rows = [
        (1, original),
        (1, original),
        (None, original),
        (2, "Another text"),
        (2, f"Title\n{near_duplicate}\nEnd"),
    ]
    expected = [*((*row, 0) for row in rows[:-1]), (2, "Title\n\nEnd", 130)]
    assert_same_rows(
        remove_duplicate_passages(make_documents(spark, rows)).drop("removed"), expected
    )


def test_lsh_meets_recall_at_threshold_without_matching_unrelated_texts():
    # Each text has 70 shingles and each pair shares 60, giving a Jaccard similarity of exactly 0.75.
    sequences = [random_text(n, 84).split() for n in range(2000)]
    words = Words(
        pa.array(
            [
                " ".join(window)
                for sequence in sequences
                for window in (sequence[:74], sequence[10:])
            ]
        )
    )
    band_hashes = Banding.tuned(0.75).band_hashes(
        words.shingle_sets(words.bounds[:-1], words.bounds[1:])
    )
    assert np.mean((band_hashes[::2] == band_hashes[1::2]).any(axis=1)) > 0.99
    assert not (band_hashes[2::2] == band_hashes[1:-1:2]).any()


def test_rejects_unachievable_recall_target():
    with pytest.raises(ValueError, match="cannot give a recall"):
        Banding.tuned(0.01, recall=0.999, max_hashes=10)
