"""Joins between a large, possibly skewed fact table and a lookup table of any size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.functions.arrays import literal_array
from chatshelf.runtime.partitioning import (
    fits_broadcast,
    needs_shuffle,
    get_shuffle_partitions,
)
from chatshelf.runtime.scratch import materialize

# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
_SALTS_PER_TASK = 8


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an aggregate that is estimated to be too large to broadcast, to get its actual size.

    Otherwise the optimizer assumes that an aggregate is as large as its input.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``facts`` with a ``lookup`` table that has a bounded number of rows per join key.

    A small lookup table is broadcast. Otherwise, each hot key is salted across tasks in proportion
    to its row count. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    return prepare_lookup(facts, lookup, keys, how)(lookup)


def prepare_lookup(
    facts: DataFrame,
    size_reference: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Plan a :func:`lookup_join` once, for reuse with any lookup table no larger than ``size_reference``.

    Pass ``key_counts``, the approximate ``count`` of each join key in ``facts``, if it is cheaper than scanning them.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(size_reference):
        return lambda lookup: facts.join(F.broadcast(lookup), keys, how)
    if facts.isStreaming:
        return lambda lookup: facts.join(lookup, keys, how)

    if key_counts is None:
        # Detecting hot keys takes an extra pass, so materialize to avoid recomputing upstream shuffles.
        facts = materialize(facts) if needs_shuffle(facts) else facts
        key_counts = facts.select(*keys, F.lit(1).alias("count"))
    salt_counts = _salt_counts(key_counts, keys)
    if not salt_counts:
        return lambda lookup: facts.join(lookup, keys, how)

    key_hash = F.xxhash64(*keys)
    counts = F.map_from_arrays(
        literal_array(salt_counts, "bigint"),
        literal_array(salt_counts.values(), "bigint"),
    )
    n_salts = F.when(key_hash.isin(list(salt_counts)), counts[key_hash]).otherwise(1)
    # The partition ID spreads out duplicate rows and, unlike a random salt, is stable across task retries.
    salted = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), n_salts)
    )

    def join_salted(lookup: DataFrame) -> DataFrame:
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")

    return join_salted


def _salt_counts(key_counts: DataFrame, keys: list[str]) -> dict[int, int]:
    """Return the number of salts by key hash, for keys with more than half an average partition's rows."""
    n_partitions = get_shuffle_partitions(key_counts)
    sizes = (
        key_counts.withColumn("key_hash", F.xxhash64(*keys))
        .rollup("key_hash")
        .agg(F.sum("count").alias("size"))
    )
    # Fewer than 2 * n_partitions keys can exceed the threshold, and the first row is the rollup total.
    largest = dict(sizes.orderBy(F.desc("size")).limit(2 * n_partitions + 1).collect())
    total = largest.pop(None, 0)
    key_loads = {
        key_hash: n_partitions * size / total for key_hash, size in largest.items()
    }
    return {
        key_hash: math.ceil(_SALTS_PER_TASK * load)
        for key_hash, load in key_loads.items()
        if load > 0.5
    }
