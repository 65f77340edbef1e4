"""Detect benchmark contamination in training documents using suffix arrays over the training corpus.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it for every
benchmark suffix. The corpus is never shuffled. The benchmark is broadcast in blocks of bounded size, and each
block requires one pass over the corpus.

Words are delimited by ASCII punctuation, whitespace and control characters, and only A to Z are lowercased.
A match must span at least ``window`` words, or the whole of a shorter item. Items without words never match.
Item IDs are compared as strings, with null treated as an empty string; rows that share an ID count as one item.
Each document row is checked independently, regardless of its ID or any duplicates. Null text has no words.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    sorted_unique_pairs,
)
from chatshelf.llm.suffix_array import SENTINEL, SuffixArray
from chatshelf.llm.tables import temp_column_names
from chatshelf.llm.texts import NON_ALPHANUMERIC, Words, block_udf, text_or_empty
from chatshelf.runtime.scratch import RollingTable

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

_FINDINGS_SCHEMA = (
    "struct<n_words: bigint, item_ids: array<string>, "
    "matches: array<struct<start: bigint, end: bigint, item_id: string, item_start: bigint>>>"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the ``text`` of the benchmark items.

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match.
    - ``item_ids``: the sorted IDs of all matching items.
    - ``matches``: the longest exact matches in order, each with ``start`` and ``end`` word offsets in the document,
      the matching ``item_id``, and the word offset ``item_start`` in that item. Ties resolve to the first item.
    """
    annotated_df, findings_col = _search_benchmark(
        docs_df, benchmark_df, window, block_bytes
    )
    findings = F.col(findings_col)
    return annotated_df.withColumns(
        {
            "n_words": findings["n_words"],
            "n_hit": _count_covered_words(findings["matches"]),
            "item_ids": findings["item_ids"],
            "matches": findings["matches"],
        }
    ).drop(findings_col)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the documents that have no benchmark match, with their columns unchanged."""
    annotated_df, findings_col = _search_benchmark(
        docs_df, benchmark_df, window, block_bytes
    )
    return annotated_df.filter(F.size(F.col(findings_col)["matches"]) == 0).drop(
        findings_col
    )


def _search_benchmark(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of findings merged across all benchmark blocks. Return the DataFrame and that column's name."""
    findings_col, block_col = temp_column_names("found", "more")
    search_exprs = (
        _search_block(block, window)
        for block in _broadcast_blocks(benchmark_df, block_bytes)
    )
    annotated_df = docs_df.withColumn(findings_col, next(search_exprs))
    checkpoint = RollingTable(docs_df.sparkSession)
    for search_expr in search_exprs:
        merged = F.col(findings_col)
        for field in ("item_ids", "matches"):
            merged = merged.withField(
                field,
                F.sort_array(
                    F.array_union(F.col(findings_col)[field], F.col(block_col)[field])
                ),
            )
        annotated_df = (
            checkpoint.replace(annotated_df)
            .withColumn(block_col, search_expr)
            .withColumn(findings_col, merged)
            .drop(block_col)
        )
    return annotated_df, findings_col


def _broadcast_blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Hash-partition the benchmark into one or more blocks of about ``block_bytes`` and broadcast each block."""
    item_id = text_or_empty(F.col("item_id").cast("string"))
    items_df = benchmark_df.select(
        item_id.alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(n_blocks):
        block = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
        ).toArrow()
        sorted_block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        yield benchmark_df.sparkSession.sparkContext.broadcast(sorted_block)


def _search_block(block: Broadcast, window: int) -> Column:
    search_udf = block_udf(
        lambda: partial(_search_shard, _BenchmarkBlock(block.value, window)),
        _FINDINGS_SCHEMA,
        SHARD_BYTES,
    )
    return search_udf(text_or_empty())


def _count_covered_words(matches: Column) -> Column:
    def add_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["end"])
        return F.struct(
            (acc["n"] + end - F.greatest(acc["end"], match["start"])).alias("n"),
            end.alias("end"),
        )

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        matches, F.struct(zero.alias("n"), zero.alias("end")), add_match
    )["n"]


class _BenchmarkBlock:
    """A benchmark block encoded as a single sequence of word IDs."""

    def __init__(self, block: pa.Table, window: int):
        words = Words(block["text"].combine_chunks(), NON_ALPHANUMERIC)
        self.ids = block["item_id"].combine_chunks()
        self.vocabulary = words.values.unique()
        self.words, self.starts, self.item_of = self.number(words)
        # Minimum match length, in words, for each suffix.
        self.needed = np.full(len(self.words), window)
        self.needed[self.starts] = np.minimum(np.diff(words.bounds), window)

    def number(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word IDs with a sentinel after each text, each text's start offset, and each position's text index.

        Out-of-vocabulary words can never match the benchmark, so they are also encoded as the sentinel.
        """
        word_ids = (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(SENTINEL - 1)
            .to_numpy()
            + 1
        )
        sizes = np.diff(words.bounds) + 1
        return (
            np.insert(word_ids, words.bounds[1:], SENTINEL),
            sizes_to_offsets(sizes)[:-1],
            sizes_to_parent_indices(sizes),
        )


def _search_shard(items: _BenchmarkBlock, texts: pa.Array) -> pa.Array:
    words = Words(texts, NON_ALPHANUMERIC)
    word_ids, doc_starts, doc_indices = items.number(words)
    suffix_array = SuffixArray(word_ids)

    # For each shard position, track the length of the longest match starting there and its benchmark suffix.
    match_lengths, match_suffixes = np.zeros((2, len(word_ids)), np.int64)
    hits = [np.zeros((2, 0), np.int64)]
    for depth, suffixes, low, high in suffix_array.search(items.words):
        meets_min_length = items.needed[suffixes] <= depth
        suffixes = suffixes[meets_min_length]
        low = low[meets_min_length]
        high = high[meets_min_length]
        # Suffixes with a common prefix share a range; deduplicate so each range is visited only once.
        low, first_indices, range_indices = np.unique(
            low, return_index=True, return_inverse=True
        )
        sizes = high[first_indices] - low
        positions = suffix_array.order[concat_ranges(low, sizes)]
        position_ranges = sizes_to_parent_indices(sizes)
        match_lengths[positions], match_suffixes[positions] = (
            depth,
            suffixes[first_indices][position_ranges],
        )
        if (is_new := items.needed[suffixes] == depth).any():
            range_items = sorted_unique_pairs(
                range_indices[is_new], items.item_of[suffixes[is_new]]
            )
            hits.append(
                _join_on_range(
                    sorted_unique_pairs(position_ranges, doc_indices[positions]),
                    range_items,
                )
            )

    starts = np.flatnonzero(match_lengths)
    starts = starts[
        np.diff(np.maximum.accumulate(starts + match_lengths[starts]), prepend=0) > 0
    ]
    offsets = starts - doc_starts[doc_indices[starts]]
    match_items = items.item_of[match_suffixes[starts]]
    matches = pa.StructArray.from_arrays(
        [
            offsets,
            offsets + match_lengths[starts],
            items.ids.take(match_items),
            match_suffixes[starts] - items.starts[match_items],
        ],
        ["start", "end", "item_id", "item_start"],
    )
    hit_docs, hit_items = sorted_unique_pairs(*np.concatenate(hits, axis=1))
    # Rows with the same ID are adjacent, so dictionary encoding preserves their sort order.
    encoded_ids = items.ids.dictionary_encode()
    hit_docs, hit_ids = sorted_unique_pairs(
        hit_docs, encoded_ids.indices.to_numpy()[hit_items]
    )

    def group_by_doc(docs: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(docs, minlength=len(texts))).astype(np.int32),
            values,
        )

    return pa.StructArray.from_arrays(
        [
            np.diff(words.bounds),
            group_by_doc(hit_docs, encoded_ids.dictionary.take(hit_ids)),
            group_by_doc(doc_indices[starts], matches),
        ],
        ["n_words", "item_ids", "matches"],
    )


def _join_on_range(
    range_docs: tuple[np.ndarray, np.ndarray],
    range_items: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Join documents to benchmark items on suffix array range, returning their indices as a two-row array."""
    (doc_ranges, docs), (item_ranges, items) = range_docs, range_items
    starts = np.searchsorted(doc_ranges, item_ranges)
    sizes = np.searchsorted(doc_ranges, item_ranges, "right") - starts
    return np.stack([docs[concat_ranges(starts, sizes)], np.repeat(items, sizes)])
