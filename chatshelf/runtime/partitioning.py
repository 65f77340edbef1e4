"""Helpers for partitioning DataFrames and inspecting their query plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_ID = "_row_id"

# Spark's minimum file split size, which is too large for compute-heavy workloads.
_MIN_FILE_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_ROWS_PER_CHUNK = 256


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes for a stored table. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle. Does not trigger a job."""
    return "+- Exchange " in df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to ``repartition`` prevents Spark from coalescing partitions that are small but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored table whose files are too small to give each core a task; leave larger ones unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions <= 1 or size_bytes >= num_cores * _MIN_FILE_SPLIT_BYTES:
        return df
    # Keep adjacent rows in the same partition so that partial aggregation can still combine them.
    return df.repartition(
        num_partitions, F.expr(f"monotonically_increasing_id() div {_ROWS_PER_CHUNK}")
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Prepend a unique row ID column to distinguish duplicate rows, without a shuffle.

    Sorting within partitions first keeps the IDs deterministic across task retries.
    """
    return df.sortWithinPartitions(*df.columns).select(
        F.monotonically_increasing_id().alias(ROW_ID), "*"
    )
