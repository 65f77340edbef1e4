"""Block-partitioned ratings for alternating least squares (ALS; Zhou et al., 2008).

Each step shuffles vectors but no ratings. Users and books (*members*) are hash-partitioned into *blocks*, and a
*tile* holds the ratings between one user block and one book block. A task solves one block from its tiles, then
sends each block of the other kind one message with the deduplicated vectors it needs. A *vector* is a member's
bias followed by its factors.

A *hot* member is a skewed key with too many ratings for one task. Each block of the other kind sends a partial sum
of that member's normal equations instead, which spreads the work across tasks and keeps the solution exact.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatshelf.runtime.scratch import materialize

OTHER_KIND = {"user": "book", "book": "user"}

# More blocks mean more copies of each vector, so the block count grows only to bound per-task memory.
MIN_BLOCKS = 6
RATINGS_PER_BLOCK = 5_000_000

_RATINGS_PER_BATCH = 1 << 14
_MEMBERS_SCHEMA = "member_id bigint, n_ratings bigint, vector array<double>"
_MESSAGE_FIELDS = pa.schema(
    {
        "block": "int32",
        "other_block": "int32",
        "vectors": "binary",
        "hot_ids": "binary",
        "hot_sums": "binary",
    }
)
_MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_FIELDS).simpleString()
# Arrays for one side of a tile. ``places`` indexes into ``ids``; ``other_places`` indexes into the received vectors.
_TILE_ARRAYS = {
    "ids": np.int64,
    "places": np.int32,
    "other_places": np.int32,
    "offsets": np.float64,
    "sent_places": np.int32,
    "hot_ids": np.int64,
    "hot_places": np.int32,
    "hot_offsets": np.float64,
}
_TILE_SCHEMA = "kind string, block int, other_block int, " + ", ".join(
    f"{name} binary" for name in _TILE_ARRAYS
)

Tiles = list[dict[str, Any]]
# Maps each member's summed outer products of ``(1, *other_factors, target)`` to its vector.
Solver = Callable[[np.ndarray], np.ndarray]


class RatingBlocks:
    """The tiles of stored ``(user_id, book_id, rating)`` rows, built once for any number of fits."""

    def __init__(self, ratings: DataFrame, n_ratings: int, global_mean: float):
        self.n_blocks = max(MIN_BLOCKS, math.ceil(n_ratings / RATINGS_PER_BLOCK))
        id_exprs = [f"bigint({kind}_id) AS {kind}" for kind in OTHER_KIND]
        centered_ratings = ratings.selectExpr(
            *id_exprs, f"rating - {global_mean}D AS offset"
        ).dropna()

        # Safe to collect: fewer than 2 * n_blocks members of each kind can exceed half a block's ratings.
        rating_counts = (
            centered_ratings.unpivot([], list(OTHER_KIND), "kind", "member_id")
            .groupBy("kind", "member_id")
            .count()
        )
        hot_members = rating_counts.where(
            F.col("count") > n_ratings / self.n_blocks / 2
        ).collect()
        hot_ids = {
            kind: [row.member_id for row in hot_members if row.kind == kind]
            for kind in OTHER_KIND
        }

        block_cols = {
            f"{kind}_block": F.expr(self._block_of(kind)) for kind in OTHER_KIND
        }
        # Partition by diagonal to spread the tiles of a hot user or book across tasks.
        diagonal = F.col("user_block") + F.col("book_block")
        by_tile = self._placed(
            centered_ratings.withColumns(block_cols).withColumn("block", diagonal)
        ).groupBy("block", *block_cols)
        self.tiles = materialize(
            by_tile.applyInArrow(lambda tile: _pack_tile(tile, hot_ids), _TILE_SCHEMA)
        )

    @contextmanager
    def alternation(
        self, vector_size: int, solver: Solver
    ) -> Iterator[Callable[[DataFrame, int], DataFrame]]:
        """Persist the tiles on executor disks and yield a function of ``(books, n_steps)`` that runs ALS.

        The function alternately solves for users and books, initializing missing books to zero vectors. It returns
        the members solved in the last step, which should be materialized before the context exits.
        """
        # Make the plan unique, or concurrent fits would share one cache entry and the first to finish would drop it.
        tagged_tiles = self.tiles.withColumn("owner", F.lit(uuid.uuid4().hex))
        cached_tiles = {
            kind: self._placed(tagged_tiles.where(F.col("kind") == kind)).persist(
                StorageLevel.DISK_ONLY
            )
            for kind in OTHER_KIND
        }
        try:
            # The planner only knows a cache's partitioning once it is populated.
            cached_tiles["user"].union(cached_tiles["book"]).count()
            yield partial(self._alternate, cached_tiles, vector_size, solver)
        finally:
            for tiles in cached_tiles.values():
                tiles.unpersist()

    def _alternate(
        self,
        cached_tiles: dict[str, DataFrame],
        vector_size: int,
        solver: Solver,
        books: DataFrame,
        n_steps: int,
    ) -> DataFrame:
        def apply_per_block(
            kind: str, df: DataFrame, func: Callable, schema: str
        ) -> DataFrame:
            # toDF assigns new attribute IDs, which cogroup needs when both sides share lineage.
            tiles = (
                cached_tiles[kind].toDF(*cached_tiles[kind].columns).groupBy("block")
            )
            cogrouped = tiles.cogroup(self._placed(df).groupBy("block"))
            return cogrouped.applyInArrow(
                lambda packed, inputs: func(_unpack_tiles(packed), inputs), schema
            )

        def build_initial_messages(tiles: Tiles, members: pa.Table) -> pa.Table:
            return _build_messages(tiles, *_lookup_vectors(tiles, members, vector_size))

        def run_step(tiles: Tiles, messages: pa.Table) -> pa.Table:
            ids, _, vectors = _solve_vectors(tiles, messages, vector_size, solver)
            return _build_messages(tiles, ids, vectors)

        def run_final_step(tiles: Tiles, messages: pa.Table) -> pa.Table:
            ids, counts, vectors = _solve_vectors(tiles, messages, vector_size, solver)
            vector_array = pa.ListArray.from_arrays(
                np.arange(0, vectors.size + 1, vector_size, dtype=np.int32),
                vectors.ravel(),
            )
            return pa.table(
                {"member_id": ids, "n_ratings": counts, "vector": vector_array}
            )

        block_expr = f"{self._block_of('member_id')} AS block"
        book_vectors = books.selectExpr(
            block_expr, "member_id", "array_prepend(factors, bias) AS vector"
        )
        kind, messages = "user", apply_per_block(
            "book", book_vectors, build_initial_messages, _MESSAGE_SCHEMA
        )
        for _ in range(n_steps - 1):
            kind, messages = OTHER_KIND[kind], apply_per_block(
                kind, messages, run_step, _MESSAGE_SCHEMA
            )
        return apply_per_block(
            kind, messages, run_final_step, _MEMBERS_SCHEMA
        ).selectExpr(
            f"'{kind}' AS kind",
            "member_id",
            "n_ratings",
            "vector[0] AS bias",
            f"slice(vector, 2, {vector_size}) AS factors",
        )

    def _block_of(self, id_col: str) -> str:
        return f"int(pmod(xxhash64(`{id_col}`), {self.n_blocks}))"

    def _placed(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per block; hash partitioning so few keys would cause skew."""
        return df.repartitionById(self.n_blocks, "block")


def _pack_tile(ratings: pa.Table, hot_ids: dict[str, list[int]]) -> pa.Table:
    """Serialize a tile as one row per kind. A hot member's own block holds only its ratings with other hot members."""
    ratings = ratings.sort_by([(kind, "ascending") for kind in OTHER_KIND])
    offsets = ratings["offset"].to_numpy()
    ids = {kind: ratings[kind].to_numpy() for kind in OTHER_KIND}
    is_hot = {
        kind: np.isin(ids[kind], np.array(hot_ids[kind], np.int64))
        for kind in OTHER_KIND
    }
    is_local = {
        kind: ~is_hot[kind] | is_hot[other_kind]
        for kind, other_kind in OTHER_KIND.items()
    }
    rows = []
    for kind, other_kind in OTHER_KIND.items():
        unique_ids, indices = np.unique(ids[kind], return_inverse=True)
        arrays = {
            "ids": unique_ids,
            "places": indices[is_local[kind]],
            "other_places": np.unique(
                ids[other_kind][is_local[kind]], return_inverse=True
            )[1],
            "offsets": offsets[is_local[kind]],
            "sent_places": np.flatnonzero(np.bincount(indices[is_local[other_kind]])),
            "hot_ids": ids[other_kind][~is_local[other_kind]],
            "hot_places": indices[~is_local[other_kind]],
            "hot_offsets": offsets[~is_local[other_kind]],
        }
        block, other_block = (
            ratings[f"{name}_block"][0].as_py() for name in (kind, other_kind)
        )
        packed = {
            name: arrays[name].astype(dtype).tobytes()
            for name, dtype in _TILE_ARRAYS.items()
        }
        rows.append(
            {
                "kind": kind,
                "block": np.int32(block),
                "other_block": np.int32(other_block),
                **packed,
            }
        )
    return pa.Table.from_pylist(rows)


def _unpack_tiles(packed: pa.Table) -> Tiles:
    """Deserialize a block's tiles, sorted by ``other_block``."""
    rows = sorted(packed.to_pylist(), key=lambda row: row["other_block"])
    return [
        row
        | {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _TILE_ARRAYS.items()
        }
        for row in rows
    ]


def _member_ids(tiles: Tiles) -> np.ndarray:
    ids = np.sort(
        np.concatenate([np.empty(0, np.int64), *(tile["ids"] for tile in tiles)])
    )
    return np.r_[ids[:1], ids[1:][ids[1:] != ids[:-1]]]


def _lookup_vectors(
    tiles: Tiles, members: pa.Table, vector_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's member IDs and their vectors from ``members``, defaulting to zeros."""
    ids = _member_ids(tiles)
    known_vectors = (
        members["vector"].combine_chunks().flatten().to_numpy().reshape(-1, vector_size)
    )
    _, target_indices, source_indices = np.intersect1d(
        ids, members["member_id"].to_numpy(), return_indices=True
    )
    vectors = np.zeros((len(ids), vector_size))
    vectors[target_indices] = known_vectors[source_indices]
    return ids, vectors


def _build_messages(tiles: Tiles, ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """Build one message per destination block, with the vectors it needs and partial sums for its hot members."""
    messages = []
    for tile in tiles:
        indices = np.searchsorted(ids, tile["ids"])
        hot_ids, hot_indices = np.unique(tile["hot_ids"], return_inverse=True)
        hot_sums = np.zeros((len(hot_ids), vectors.shape[1] + 1, vectors.shape[1] + 1))
        for members, sums in _iter_normal_equations(
            len(hot_ids),
            hot_indices,
            vectors,
            indices[tile["hot_places"]],
            tile["hot_offsets"],
        ):
            hot_sums[members] = sums
        arrays = {
            "vectors": vectors[indices[tile["sent_places"]]],
            "hot_ids": hot_ids,
            "hot_sums": hot_sums,
        }
        packed = {name: array.tobytes() for name, array in arrays.items()}
        messages.append(
            {"block": tile["other_block"], "other_block": tile["block"], **packed}
        )
    return pa.Table.from_pylist(messages, _MESSAGE_FIELDS)


def _solve_vectors(
    tiles: Tiles, messages: pa.Table, vector_size: int, solver: Solver
) -> tuple[np.ndarray, ...]:
    """Solve one block and return its member IDs, rating counts and least-squares vectors."""
    by_sender = np.argsort(messages["other_block"].to_numpy())

    def unpack_field(name: str, dtype: type) -> list[np.ndarray]:
        return [
            np.frombuffer(messages[name][row].as_buffer(), dtype) for row in by_sender
        ]

    ids = _member_ids(tiles)
    chunks = unpack_field("vectors", np.float64)
    other_vectors = np.concatenate(chunks).reshape(-1, vector_size)
    starts = np.cumsum([0, *map(len, chunks[:-1])]) // vector_size
    indices = np.concatenate(
        [np.searchsorted(ids, tile["ids"])[tile["places"]] for tile in tiles]
    )
    other_indices = np.concatenate(
        [
            tile["other_places"] + start
            for tile, start in zip(tiles, starts, strict=True)
        ]
    )
    offsets = np.concatenate([tile["offsets"] for tile in tiles])
    hot_indices = np.searchsorted(
        ids, np.concatenate(unpack_field("hot_ids", np.int64))
    )
    hot_sums = np.concatenate(unpack_field("hot_sums", np.float64)).reshape(
        -1, vector_size + 1, vector_size + 1
    )

    counts = np.empty(len(ids), np.int64)
    vectors = np.empty((len(ids), vector_size))
    for members, sums in _iter_normal_equations(
        len(ids), indices, other_vectors, other_indices, offsets
    ):
        in_batch = np.isin(hot_indices, members)
        np.add.at(
            sums, np.searchsorted(members, hot_indices[in_batch]), hot_sums[in_batch]
        )
        counts[members], vectors[members] = sums[:, 0, 0], solver(sums)
    return ids, counts, vectors


def _iter_normal_equations(
    n_members: int,
    indices: np.ndarray,
    other_vectors: np.ndarray,
    other_indices: np.ndarray,
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ascending member indices with their summed outer products for the solver.

    Members are batched by rating count, so a batch can be computed as one matrix product.
    """
    counts = np.bincount(indices, minlength=n_members)
    by_member = np.argsort(indices, kind="stable")
    starts = np.cumsum(counts) - counts
    by_count = np.argsort(counts, kind="stable")
    for count, group_start, group_size in zip(
        *np.unique(counts[by_count], return_index=True, return_counts=True), strict=True
    ):
        group = by_count[group_start : group_start + group_size]
        batch_size = math.ceil(_RATINGS_PER_BATCH / max(count, 1))
        for members in np.split(group, range(batch_size, group_size, batch_size)):
            sums = np.zeros(
                (len(members), other_vectors.shape[1] + 1, other_vectors.shape[1] + 1)
            )
            for chunk_start in range(0, count, _RATINGS_PER_BATCH):
                rating_indices = by_member[
                    starts[members, None]
                    + np.arange(
                        chunk_start, min(count, chunk_start + _RATINGS_PER_BATCH)
                    )
                ]
                rows = other_vectors[other_indices[rating_indices]]
                rows = np.concatenate(
                    [rows, offsets[rating_indices, None] - rows[..., :1]], axis=2
                )
                # The bias is the coefficient of a constant first feature.
                rows[..., 0] = 1
                sums += rows.mT @ rows
            yield members, sums
