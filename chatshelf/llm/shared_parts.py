"""Compress a collection of sets to their shared members, preserving intersection sizes.

A member that occurs in only one set contributes to no intersection. Members that occur in exactly the same sets are
interchangeable and collapse into one weighted *part*. A set of a thousand shingles usually reduces to a few parts or
none, and the size of any intersection still equals the total weight of the common parts.

Members and set ids are 64-bit hashes. They are packed into arrays for the shuffle, costing just over 8 bytes per
member when sets are larger than the number of buckets, and 16 bytes otherwise.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.llm.arrays import sizes_to_offsets, mix64, find_runs
from chatshelf.llm.buckets import ENTRIES_PER_BUCKET, count_buckets, map_buckets
from chatshelf.runtime.scratch import materialize

Entries = tuple[np.ndarray, np.ndarray]

# A member is a hot key if its count in one batch exceeds MIN_HOT_KEY_COUNT and extrapolates to more than
# MAX_MEMBER_ENTRIES overall. Hot keys are counted by partial aggregation instead of being collected in one bucket.
MAX_MEMBER_ENTRIES = ENTRIES_PER_BUCKET // 16
MIN_HOT_KEY_COUNT = 16

_PLAIN, _CROWDED, _NOTICE = range(3)
_PACKED_SCHEMA = (
    "bucket bigint, members array<bigint>, set_ids array<bigint>, roles array<tinyint>"
)


def shared_parts(
    df: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterable[Entries]],
    n_entries: int,
) -> DataFrame:
    """Return ``set_id``, ``part``, ``weight`` and ``frequency`` (the number of sets containing the part, at least 2).

    ``extract_entries`` maps a partition's batches to parallel arrays of members and set ids; duplicates are allowed.
    ``n_entries`` is the estimated total number of entries, and determines the number of buckets.
    """
    n_buckets = count_buckets(df, n_entries)
    hot_key_fraction = MAX_MEMBER_ENTRIES / max(n_entries, 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_into_buckets(*entries, n_buckets, hot_key_fraction)
            for entries in _coalesce_entries(extract_entries(batches))
        )

    packed = df.mapInArrow(pack_partition, _PACKED_SCHEMA)
    shared = materialize(
        map_buckets(
            packed, _find_shared_entries, "set_id bigint, part bigint, frequency bigint"
        )
    )

    hot_entries = (
        shared.filter(F.col("frequency").isNull())
        .select("set_id", F.col("part").alias("member"))
        .distinct()
    )
    part = F.bit_xor(F.xxhash64("set_id")).alias("part")
    hot_key_stats = hot_entries.groupBy("member").agg(
        part, F.count("*").alias("frequency")
    )
    # Materializing the aggregate makes this a plain join, so adaptive query execution can split its skewed partitions.
    hot_parts = hot_entries.join(materialize(hot_key_stats), "member").drop("member")
    entries = shared.filter(F.col("frequency") > 1).unionByName(
        hot_parts.filter(F.col("frequency") > 1)
    )
    return entries.groupBy("set_id", "part", "frequency").agg(
        F.count("*").alias("weight")
    )


def _coalesce_entries(chunks: Iterable[Entries]) -> Iterator[Entries]:
    """Concatenate small chunks so that each bucket receives a few rows with long arrays."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(members) for members, _ in buffer) >= ENTRIES_PER_BUCKET:
            yield tuple(np.concatenate(buffer, axis=1))
            buffer = []
    if buffer:
        yield tuple(np.concatenate(buffer, axis=1))


def _pack_into_buckets(
    members: np.ndarray, set_ids: np.ndarray, n_buckets: int, hot_key_fraction: float
) -> pa.RecordBatch:
    """Bucket entries by member. Hot keys are salted with the set id, and each sends one marker to its unsalted bucket."""
    sorted_members = np.sort(members)
    threshold = max(MIN_HOT_KEY_COUNT, int(hot_key_fraction * len(members)))
    hot_keys = np.unique(
        sorted_members[threshold:][
            sorted_members[threshold:] == sorted_members[:-threshold]
        ]
    )
    is_hot = pc.is_in(members, pa.array(hot_keys)).to_numpy(zero_copy_only=False)
    buckets = (
        np.concatenate([np.where(is_hot, set_ids ^ members, members), hot_keys])
        % n_buckets
    )
    columns = {
        "members": np.concatenate([members, hot_keys]),
        "set_ids": np.concatenate([set_ids, np.zeros_like(hot_keys)]),
        "roles": np.concatenate(
            [np.where(is_hot, _CROWDED, _PLAIN), np.full_like(hot_keys, _NOTICE)]
        ).astype(np.int8),
    }
    # A stable sort by bucket keeps equal set ids adjacent, so they compress well.
    order = np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
    run_starts, run_lengths = find_runs(buckets[order])
    offsets = sizes_to_offsets(run_lengths).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column[order])
        for name, column in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[run_starts]], **list_columns})


def _find_shared_entries(bucket: pa.Table) -> pa.Table:
    """Return entries whose member is in multiple sets. Hot keys pass through as their own part, with null frequency."""
    members, set_ids, roles = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("members", "set_ids", "roles")
    )
    hot_keys = np.unique(members[roles != _PLAIN])
    sorted_members = np.sort(members)
    repeated = pa.array(
        np.union1d(
            sorted_members[1:][sorted_members[1:] == sorted_members[:-1]], hot_keys
        )
    )
    is_candidate = pc.is_in(members, repeated).to_numpy(zero_copy_only=False) & (
        roles != _NOTICE
    )
    members = members[is_candidate]
    set_ids = set_ids[is_candidate]

    order = np.lexsort((set_ids, members))
    distinct_indices = order[find_runs(members[order], set_ids[order])[0]]
    members = members[distinct_indices]
    set_ids = set_ids[distinct_indices]
    run_starts, frequencies = find_runs(members)
    is_hot = np.isin(members[run_starts], hot_keys)
    parts = np.where(
        is_hot, members[run_starts], np.add.reduceat(mix64(set_ids), run_starts)
    )
    frequency = pa.array(
        np.repeat(frequencies, frequencies), mask=np.repeat(is_hot, frequencies)
    )
    entries = pa.table(
        {
            "set_id": set_ids,
            "part": np.repeat(parts, frequencies),
            "frequency": frequency,
        }
    )
    return entries.filter(np.repeat(is_hot | (frequencies > 1), frequencies))
