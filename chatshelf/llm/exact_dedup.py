"""Exact deduplication with skew handling for heavy hitters.

A Misra-Gries summary finds the digests shared by many documents. These are counted exactly and the id to keep
for each is broadcast, so their duplicates are resolved map-side. The remaining digests are shuffled as usual,
and none of them is frequent enough to fill a task.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space. The
row with the smallest ``doc_id`` is kept. Null ids sort last, and only one of several identical rows is kept.
Null text is treated as an empty string, and empty input produces empty output.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatshelf.llm.tables import temp_column_names
from chatshelf.llm.texts import text_or_empty
from chatshelf.runtime.partitioning import get_shuffle_partitions
from chatshelf.runtime.scratch import materialize, materialize_with_metrics

MIN_COUNTERS = 1024
_COUNTERS_PER_TASK = 4


def text_digest(text: Column | str = "text") -> Column:
    """Return the binary SHA-256 digest of the text after collapsing whitespace runs to single spaces."""
    # The pattern skips single spaces, which avoids a replacement for almost every word.
    return F.unhex(
        F.sha2(
            F.regexp_replace(
                text_or_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
            ),
            256,
        )
    )


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return only ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    Text is never shuffled. ``counters`` limits the size of the summary and the broadcast. By default, any digest
    that would fill a quarter of a shuffle task is treated as a heavy hitter.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(docs, counters)
    joined = digests.join(F.broadcast(heavy_hitters), "digest", "left")
    is_heavy_duplicate = F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    digest_window = Window.partitionBy("digest")
    shuffled = joined.filter(~is_heavy_duplicate).select(
        "doc_id",
        F.min("doc_id").over(digest_window).alias("keep_id"),
        F.coalesce("group_size", F.count("*").over(digest_window)).alias("group_size"),
        (
            F.row_number().over(digest_window.orderBy(F.asc_nulls_last("doc_id"))) == 1
        ).alias("kept"),
        "digest",
    )
    return shuffled.unionByName(
        joined.filter(is_heavy_duplicate).withColumn("kept", F.lit(False))
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate rows by text, preserving the schema. Heavy-hitter duplicates are dropped before the shuffle."""
    digest_col, keep_col, rank_col = temp_column_names("digest", "winner", "place")
    _, heavy_hitters = _compute_digests_and_heavy_hitters(docs, counters)
    heavy_hitters = heavy_hitters.select(
        F.col("digest").alias(digest_col), F.struct("keep_id").alias(keep_col)
    )
    return (
        docs.withColumn(digest_col, text_digest())
        .join(F.broadcast(heavy_hitters), digest_col, "left")
        .filter(
            F.col(keep_col).isNull()
            | F.col("doc_id").eqNullSafe(F.col(keep_col)["keep_id"])
        )
        .withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(digest_col).orderBy(F.asc_nulls_last("doc_id"))
            ),
        )
        .filter(F.col(rank_col) == 1)
        .drop(digest_col, keep_col, rank_col)
    )


def find_heavy_hitters(digests: DataFrame, n_rows: int, counters: int) -> DataFrame:
    """Return exactly the digests that occur in more than ``n_rows / (counters + 1)`` rows.

    The output columns are ``digest``, ``keep_id`` and ``group_size``.
    """
    summaries = digests.select("digest").mapInArrow(
        partial(_summarize_partition, counters), "digest binary, n bigint"
    )
    # Merge the Misra-Gries summaries by summing their counters and keeping the largest.
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "digest")
        .limit(counters)
    )
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > n_rows // (counters + 1))
    )


def _compute_digests_and_heavy_hitters(
    docs: DataFrame, counters: int | None
) -> tuple[DataFrame, DataFrame]:
    counters = counters or max(
        MIN_COUNTERS, _COUNTERS_PER_TASK * get_shuffle_partitions(docs)
    )
    digests, metrics = materialize_with_metrics(
        docs.select("doc_id", text_digest().alias("digest")), n_rows=F.count("*")
    )
    return digests, materialize(
        find_heavy_hitters(digests, metrics["n_rows"], counters)
    )


def _summarize_partition(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the Misra-Gries summary of a partition, one batch at a time."""
    summary = Counter()
    for batch in batches:
        summary.update(batch["digest"].to_pylist())
        if len(summary) > counters:
            decrement = sorted(summary.values())[-counters - 1]
            summary = Counter(
                {
                    digest: n - decrement
                    for digest, n in summary.items()
                    if n > decrement
                }
            )
    yield pa.record_batch(
        {
            "digest": pa.array(list(summary), pa.binary()),
            "n": pa.array(summary.values(), pa.int64()),
        }
    )
