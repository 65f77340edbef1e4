"""Ranking operators that avoid moving an entire table or group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatshelf.functions.arrays import literal_array
from chatshelf.operators.joins import lookup_join, materialize_if_large
from chatshelf.runtime.scratch import materialize_with_metrics

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle (for ``k`` up to 1,000 by default), so even the
    largest group shuffles only ``k`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows overall, with a 1-based rank in ``place``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def sort_balanced(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort like ``orderBy``, but let rows with equal sort keys span partitions to avoid skew."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based row number in the given sort order.

    Rows are range-sorted and materialized with their position within each partition. Offsetting that
    position by the sizes of the preceding partitions gives the global row number.
    """
    position = F.col("_position")
    partition_id = F.shiftright(position, _ROW_BITS).cast("int")
    sorted_df = sort_balanced(df, order).withColumn(
        "_position", F.monotonically_increasing_id()
    )
    materialized, metrics = materialize_with_metrics(
        sorted_df, last_partition=F.coalesce(F.max(partition_id), F.lit(0))
    )
    preceding_ids = range(metrics["last_partition"])
    partition_sizes = (
        dict(materialized.groupBy(partition_id).count().collect())
        if preceding_ids
        else {}
    )
    offsets = literal_array(
        accumulate((partition_sizes.get(i, 0) for i in preceding_ids), initial=1),
        "bigint",
    )
    return materialized.withColumn(
        output_col, offsets[partition_id] + position % (1 << _ROW_BITS)
    ).drop("_position")


def number_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    output_col: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size. Null keys also form a group."""
    numbered = number_rows(df, [*group_cols, *order], output_col).withColumn(
        "_group", F.struct(*group_cols)
    )
    group_offsets = materialize_if_large(
        numbered.groupBy("_group").agg(F.min(output_col).alias("_start"))
    )
    rank = F.col(output_col) - F.col("_start") + 1
    return lookup_join(numbered, group_offsets, "_group").select(
        *df.columns, rank.alias(output_col)
    )
