"""Cross-document passage deduplication using MinHash LSH on paragraphs.

A paragraph is a line of at least ``min_words`` words. Paragraphs that collide in a band are verified by the exact
Jaccard similarity of their shingles and clustered into connected components. Each component keeps the paragraphs of
the document with the smallest id. :mod:`Sliding windows <chatshelf.llm.sliding_paragraphs>` also catch verbatim
passages of ``min_words`` words that start or end mid-line. Shorter duplicates, and duplicates within a single
document, are not removed.

Words are tokenized as in :mod:`chatshelf.llm.jaccard_join` and compared by 64-bit hashes. Rows with a null id are
skipped and keep their text. Rows that share an id are not deduplicated against each other.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.llm.linking import (
    SIMILARITY_PERCENT,
    complete_components,
    group_by_prefix,
    find_pivot_edges,
)
from chatshelf.llm.minhash import RECALL, Banding
from chatshelf.llm.shared_parts import Entries, shared_parts
from chatshelf.llm.sliding_paragraphs import find_duplicate_windows
from chatshelf.llm.tables import temp_column_names
from chatshelf.llm.texts import Words, block_udf, iter_row_blocks, text_or_empty
from chatshelf.operators.joins import lookup_join
from chatshelf.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived_shuffles,
)

MIN_PASSAGE_WORDS = 50

# Size of a short word plus a space. Only used for sizing buckets.
_BYTES_PER_WORD = 5
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]
_PARAGRAPH_SCHEMA = "doc_id bigint, version bigint, start bigint, end bigint, set_id bigint, size bigint, bands array<bigint>"
_DEDUPED_TEXT_SCHEMA = "struct<text: string, removed: array<struct<start: int, end: int>>, n_words: bigint>"


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_PASSAGE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    recall: float = RECALL,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_removed_words`` and ``removed`` (spans in the original text).

    Offsets are zero-based code points with an exclusive end. Whitespace around a span is preserved, and text with
    nothing to remove is unchanged, including nulls. ``recall`` is the probability of finding a paragraph pair whose
    similarity is exactly ``percent``; it is higher for more similar pairs, and exact duplicates are always found.
    """
    version_col, spans_col, result_col = temp_column_names("version", "spans", "cut")
    banding = Banding.tuned(percent / 100, recall)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text"), text_or_empty()
    ).toDF(*_DOCUMENT_KEY_COLUMNS, "text")
    texts = texts.filter(F.col("doc_id").isNotNull())
    with short_lived_shuffles(docs.sparkSession):
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        duplicate_windows = materialize(
            find_duplicate_windows(texts, min_words, n_bytes // _BYTES_PER_WORD)
        )
        duplicates = _find_duplicate_paragraphs(
            texts, min_words, percent, banding
        ).unionByName(duplicate_windows)
        doc_spans = duplicates.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias(spans_col)
        )
        doc_spans = materialize(doc_spans).withColumnRenamed("version", version_col)

    remove_spans_udf = block_udf(lambda: _remove_spans_from_block, _DEDUPED_TEXT_SCHEMA)
    has_duplicates = F.col(spans_col).isNotNull()
    return (
        docs.withColumn(version_col, F.xxhash64("text"))
        .join(doc_spans, ["doc_id", version_col], "left")
        .withColumn(
            result_col,
            remove_spans_udf(
                F.struct(
                    F.when(has_duplicates, text_or_empty()).otherwise(""), spans_col
                )
            ),
        )
        .withColumns(
            {
                "text": F.when(has_duplicates, F.col(result_col)["text"]).otherwise(
                    F.col("text")
                ),
                "removed": F.col(result_col)["removed"],
                "n_removed_words": F.col(result_col)["n_words"],
            }
        )
        .drop(version_col, spans_col, result_col)
    )


def _find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, percent: int, banding: Banding
) -> DataFrame:
    """Return the document key, ``start`` and ``end`` of each paragraph whose component has a smaller ``doc_id``."""
    paragraphs = texts.mapInArrow(
        partial(_extract_paragraphs, min_words, banding), _PARAGRAPH_SCHEMA
    )
    paragraphs, metrics = materialize_with_metrics(paragraphs, n=F.count("*"))
    collisions = shared_parts(
        paragraphs.select("set_id", "bands"),
        _iter_band_entries,
        metrics["n"] * banding.bands,
    )
    collisions = materialize(collisions.select("set_id", F.col("part").alias("token")))
    first_occurrence = F.min(F.struct(*_DOCUMENT_KEY_COLUMNS, "start", "end")).alias(
        "first"
    )
    distinct_sets = materialize(
        paragraphs.groupBy("set_id", "size").agg(
            first_occurrence, F.count("*").alias("n_paragraphs")
        )
    )

    sets, postings = _build_weighted_sets(
        texts, distinct_sets.join(collisions, "set_id", "left_semi"), percent
    )
    buckets = materialize(
        collisions.join(sets.drop("weights"), "set_id").withColumnRenamed(
            "set_id", "leader"
        )
    )
    # Most sets in a bucket match its pivot. Comparing the unmatched ones with every other set would be quadratic in a
    # large cluster, so they are only compared with colliding paragraphs that pass the prefix filter.
    pivot_edges = find_pivot_edges(sets, buckets.unionByName(postings), percent)
    components = complete_components(pivot_edges, sets, postings, percent)
    assigned = distinct_sets.join(components, "set_id", "left")
    assigned = materialize(
        assigned.withColumn("component", F.coalesce("component", "set_id"))
    )

    clusters = assigned.groupBy("component").agg(
        F.min("first.doc_id").alias("keeper"), F.sum("n_paragraphs").alias("n")
    )
    clusters = materialize(clusters.filter(F.col("n") > 1))
    representatives = lookup_join(
        assigned.select("set_id", "component"), clusters, "component", "inner"
    )
    clustered = lookup_join(
        paragraphs.drop("bands"),
        materialize(representatives.select("set_id", "keeper")),
        "set_id",
        "inner",
    )
    return clustered.filter(F.col("doc_id") != F.col("keeper")).select(
        *_DOCUMENT_KEY_COLUMNS, "start", "end"
    )


def _build_weighted_sets(
    texts: DataFrame, candidates: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Extract the shingles of one paragraph per candidate set and prepare the sets for verification."""
    candidates, metrics = materialize_with_metrics(
        candidates.select("set_id", "size", "first.*"), n=F.sum("size")
    )
    doc_spans = candidates.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "end")).alias("wanted")
    )
    parts = shared_parts(
        texts.join(doc_spans, _DOCUMENT_KEY_COLUMNS).select("text", "wanted"),
        _iter_shingle_entries,
        metrics["n"] or 0,
    )
    return group_by_prefix(parts, candidates, percent)


def _extract_paragraphs(
    min_words: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_row_blocks(batches):
        words = Words(block["text"])
        line_bounds = words.line_bounds()
        is_paragraph = np.diff(line_bounds) >= min_words
        starts = line_bounds[:-1][is_paragraph]
        ends = line_bounds[1:][is_paragraph]
        row_indices, sets = words.text_of[starts], words.shingle_sets(starts, ends)
        band_offsets = banding.bands * np.arange(len(starts) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                **{
                    name: block[name].take(row_indices)
                    for name in _DOCUMENT_KEY_COLUMNS
                },
                "start": starts - words.bounds[row_indices],
                "end": ends - words.bounds[row_indices],
                "set_id": sets.ids,
                "size": sets.sizes,
                "bands": pa.ListArray.from_arrays(
                    band_offsets, banding.band_hashes(sets).ravel()
                ),
            }
        )


def _iter_band_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    for batch in batches:
        set_ids = batch["set_id"].take(pc.list_parent_indices(batch["bands"]))
        yield batch["bands"].flatten().to_numpy(), set_ids.to_numpy()


def _iter_shingle_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
    for block in iter_row_blocks(batches):
        words, spans = Words(block["text"]), block["wanted"]
        offsets = np.repeat(words.bounds[:-1], pc.list_value_length(spans).to_numpy())
        sets = words.shingle_sets(
            *(
                offsets + spans.flatten().field(name).to_numpy()
                for name in ("start", "end")
            )
        )
        yield sets.shingles, np.repeat(sets.ids, sets.sizes)


def _remove_spans_from_block(rows: pa.StructArray) -> pa.Array:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    results = list(
        map(_remove_spans, rows.field(0).to_pylist(), rows.field(1).to_pylist())
    )
    return pa.array(
        results,
        pa.struct({"text": pa.string(), "removed": spans_type, "n_words": pa.int64()}),
    )


def _remove_spans(
    text: str, word_spans: list[dict[str, int]] | None
) -> tuple[str, list[tuple[int, int]], int]:
    """Remove sorted, possibly overlapping word spans from the text.

    Return the remaining text, the removed character spans and the number of words removed.
    """
    merged = []
    for span in word_spans or []:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span["end"])
        else:
            merged.append([span["start"], span["end"]])
    words = list(_WORD.finditer(text))
    removed_spans = [
        (words[start].start(), words[end - 1].end()) for start, end in merged
    ]
    offsets = [0, *(offset for span in removed_spans for offset in span), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )
    return remaining_text, removed_spans, sum(end - start for start, end in merged)
