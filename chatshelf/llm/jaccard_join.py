"""Exact Jaccard similarity join on word shingles, using grouped prefix filtering.

Shingles are ordered by ascending exact frequency. Two similar sets must share a shingle within short prefixes
of that order. Documents with the same prefix and size form one group (Bouros, Ge and Mamoulis,
"Spatio-textual Similarity Joins", 2012). Group pairs are pruned by length and positional filters before they are
expanded to their members and verified.

Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle size forms
a single shingle, and a text with no words matches nothing. Shingles and sets are compared by 64-bit hashes.
Rows with a null id are included and sort last; rows that share an id are distinguished by their text.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.llm.arrays import concat_ranges
from chatshelf.llm.linking import (
    SIMILARITY_PERCENT,
    find_all_edges,
    complete_components,
    group_by_prefix,
    find_pivot_edges,
)
from chatshelf.llm.shared_parts import Entries, shared_parts
from chatshelf.llm.tables import document_key, temp_column_names
from chatshelf.llm.texts import (
    SHINGLE_WORDS,
    ShingleSets,
    Words,
    block_udf,
    iter_row_blocks,
    text_or_empty,
)
from chatshelf.operators.joins import lookup_join
from chatshelf.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived_shuffles,
)


class _SimilarityIndex(NamedTuple):
    """Per-row ``key``, ``set_id`` and ``size``; each set's ``first`` key; and the tables for the similarity join."""

    rows: DataFrame
    distinct_sets: DataFrame
    sets: DataFrame
    postings: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each row."""
    rows = _assign_representatives(docs, percent, shingle_words)
    return rows.select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("winner.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row per connected component, the one with the smallest id, preserving the schema."""
    (key_col,) = temp_column_names("key")
    rows = _assign_representatives(docs, percent, shingle_words)
    duplicates = materialize(
        rows.filter(F.col("key") != F.col("winner")).select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(duplicates, key_col, "left_anti")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` for every similar pair of distinct shingle sets.

    Each set is identified by its smallest document id. A cluster of near duplicates has quadratically many pairs;
    :func:`find_near_duplicates` avoids enumerating them.
    """
    index = _build_index(docs, percent, shingle_words)
    edges = find_all_edges(index.sets, index.postings, percent)
    set_keys = index.distinct_sets.select("set_id", "first")
    keyed_edges = edges.join(set_keys, "set_id").join(
        set_keys.toDF("other_set_id", "other_first"), "other_set_id"
    )
    return keyed_edges.select(
        F.least("first", "other_first")["doc_id"].alias("doc_id"),
        F.greatest("first", "other_first")["doc_id"].alias("other_id"),
        "similarity",
    )


def _assign_representatives(
    docs: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Return each row's ``key`` and ``size``, with the smallest key in its component as ``winner``."""
    with short_lived_shuffles(docs.sparkSession):
        index = _build_index(docs, percent, shingle_words)
        pivot_edges = find_pivot_edges(index.sets, index.postings, percent)
        components = complete_components(
            pivot_edges, index.sets, index.postings, percent
        )
        assigned = index.distinct_sets.join(components, "set_id", "left")
        assigned = materialize(
            assigned.select(
                "set_id", "first", F.coalesce("component", "set_id").alias("component")
            )
        )
        clusters = assigned.groupBy("component").agg(
            F.min("first").alias("winner"), F.count("*").alias("n_sets")
        )
        with_cluster = lookup_join(
            assigned, materialize(clusters.filter(F.col("n_sets") > 1)), "component"
        )
        representatives = materialize(
            with_cluster.select("set_id", F.coalesce("winner", "first").alias("winner"))
        )
    return lookup_join(index.rows, representatives, "set_id").select(
        "key", "size", F.coalesce("winner", "key").alias("winner")
    )


def _build_index(docs: DataFrame, percent: int, shingle_words: int) -> _SimilarityIndex:
    describe_udf = block_udf(
        lambda: partial(_describe_sets, shingle_words),
        "struct<set_id: bigint, size: bigint>",
    )
    doc_sets = docs.select(
        document_key().alias("key"), describe_udf(text_or_empty()).alias("set")
    ).select("key", "set.*")
    rows, metrics = materialize_with_metrics(doc_sets, n_shingles=F.sum("size"))
    non_empty = rows.filter(F.col("size") > 0)
    distinct_sets = materialize(
        non_empty.groupBy("set_id", "size").agg(F.min("key").alias("first"))
    )

    texts = docs.select(text_or_empty().alias("text"))
    parts = shared_parts(
        texts, partial(_iter_shingle_entries, shingle_words), metrics["n_shingles"] or 0
    )
    return _SimilarityIndex(
        rows, distinct_sets, *group_by_prefix(parts, distinct_sets, percent)
    )


def _build_shingle_sets(shingle_words: int, texts: pa.Array) -> ShingleSets:
    words = Words(texts)
    return words.shingle_sets(words.bounds[:-1], words.bounds[1:], shingle_words)


def _describe_sets(shingle_words: int, texts: pa.Array) -> pa.Array:
    sets = _build_shingle_sets(shingle_words, texts)
    return pa.StructArray.from_arrays([sets.ids, sets.sizes], ["set_id", "size"])


def _iter_shingle_entries(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Entries]:
    for block in iter_row_blocks(batches):
        sets = _build_shingle_sets(shingle_words, block["text"])
        ids, first_idx = np.unique(sets.ids, return_index=True)
        yield sets.shingles[
            concat_ranges(sets.bounds[first_idx], sets.sizes[first_idx])
        ], np.repeat(ids, sets.sizes[first_idx])
