"""Shuffle packed hashes into buckets small enough to sort in memory."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.runtime.partitioning import get_shuffle_partitions

ENTRIES_PER_BUCKET = 1 << 20


def count_buckets(df: DataFrame, n_entries: int) -> int:
    """Return the number of buckets for ``n_entries``, rounded up to a multiple of the shuffle partition count."""
    n_partitions = get_shuffle_partitions(df)
    return n_partitions * max(
        1, math.ceil(n_entries / ENTRIES_PER_BUCKET / n_partitions)
    )


def map_buckets(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each ``bucket``. Buckets are partitioned round-robin, as hashing so few would cause skew."""
    bucketed_df = df.withColumn("bucket", F.col("bucket").cast("int"))
    return (
        bucketed_df.repartitionById(get_shuffle_partitions(df), "bucket")
        .groupBy("bucket")
        .applyInArrow(func, schema)
    )
