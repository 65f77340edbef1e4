"""Detect duplicate passages that are not aligned with line breaks.

Paragraph-level matching misses a passage pasted into the middle of a paragraph, so every fixed-width sliding window
of words is also treated as a paragraph. A window's signature is a single MinHash, which adjacent windows usually
share. Those windows are shuffled as one row to the bucket for that hash, where collisions are checked for equality.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    find_runs,
)
from chatshelf.llm.buckets import count_buckets, map_buckets
from chatshelf.llm.texts import SHINGLE_WORDS, Words, iter_row_blocks

# A segment is a run of consecutive windows in one document. A segment without hashes is a known duplicate.
_SEGMENT_SCHEMA = "doc_id bigint, version bigint, start bigint, n_windows bigint"
_BUCKETED_SEGMENT_SCHEMA = f"{_SEGMENT_SCHEMA}, bucket bigint, hashes array<bigint>"


def find_duplicate_windows(docs: DataFrame, width: int, n_words: int) -> DataFrame:
    """Return word ranges (``doc_id``, ``version``, ``start``, ``end``) covering windows also found under a smaller id.

    ``docs`` must have non-null ``doc_id``, ``version`` and ``text``. ``n_words`` is its estimated total word count.
    """
    segments = docs.mapInArrow(
        partial(_build_segments, width, count_buckets(docs, n_words)),
        _BUCKETED_SEGMENT_SCHEMA,
    )
    duplicates = map_buckets(segments, _find_bucket_duplicates, _SEGMENT_SCHEMA)
    return duplicates.select(
        "doc_id",
        "version",
        "start",
        (F.col("start") + F.col("n_windows") + width - 1).alias("end"),
    )


def _build_segments(
    width: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segments. In-block duplicates are resolved map-side, so a hot passage sends its bucket one row per block."""
    for block in iter_row_blocks(batches):
        words = Words(block["text"])
        window_counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
        rows = sizes_to_parent_indices(window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        if not len(starts):
            continue
        doc_ids = block["doc_id"].to_numpy()[rows]
        hashes = words.sequence_hashes(starts, width)
        is_duplicate = _has_earlier_duplicate(hashes, doc_ids)
        buckets = (
            mix64(
                np.where(
                    is_duplicate, doc_ids, _sliding_minhashes(words, width)[starts]
                )
            )
            % n_buckets
        )
        run_starts, run_lengths = find_runs(rows, buckets, is_duplicate)
        hash_offsets = sizes_to_offsets(
            np.where(is_duplicate[run_starts], 0, run_lengths)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[run_starts],
                "version": block["version"].take(rows[run_starts]),
                "start": starts[run_starts] - words.bounds[rows[run_starts]],
                "n_windows": run_lengths,
                "bucket": buckets[run_starts],
                "hashes": pa.ListArray.from_arrays(hash_offsets, hashes[~is_duplicate]),
            }
        )


def _sliding_minhashes(words: Words, width: int) -> np.ndarray:
    """Return the minimum shingle hash of the window starting at each word."""
    shingle_words = min(SHINGLE_WORDS, width)
    minhashes = words.sequence_hashes(
        np.arange(len(words.values) - shingle_words + 1), shingle_words
    )
    n_covered = 1
    n_shingles = width - shingle_words + 1
    while n_covered < n_shingles:
        step = min(n_covered, n_shingles - n_covered)
        minhashes = np.minimum(minhashes[:-step], minhashes[step:])
        n_covered = n_covered + step
    return minhashes


def _find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
    hash_counts = pc.list_value_length(bucket["hashes"]).to_numpy()
    rows = sizes_to_parent_indices(hash_counts)
    starts = concat_ranges(bucket["start"].to_numpy(), hash_counts)
    is_duplicate = _has_earlier_duplicate(
        pc.list_flatten(bucket["hashes"]).to_numpy(), bucket["doc_id"].to_numpy()[rows]
    )
    run_starts, run_lengths = find_runs(rows, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    doc_keys = {
        name: bucket[name].take(rows[run_starts]) for name in ("doc_id", "version")
    }
    duplicates = pa.table(
        {**doc_keys, "start": starts[run_starts], "n_windows": run_lengths}
    )
    return pa.concat_tables(
        [duplicates, bucket.filter(hash_counts == 0).select(duplicates.column_names)]
    )


def _has_earlier_duplicate(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    run_starts, run_lengths = find_runs(hashes[order])
    ordered_doc_ids = doc_ids[order]
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[order] = ordered_doc_ids > np.repeat(
        np.minimum.reduceat(ordered_doc_ids, run_starts), run_lengths
    )
    return is_duplicate
