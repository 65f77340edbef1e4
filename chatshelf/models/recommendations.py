"""Exact top-k recommendations of unrated books from a matrix factorization, pruning most user-book pairs.

Books are sorted by their score's upper bound for a typical user and split into blocks. Every user is
scored against the first block, which sets a threshold that any other book must meet. By the
Cauchy-Schwarz inequality, no book scores above its bias plus the product of the two factor norms, so each
user is then scored only against blocks whose upper bound meets that threshold.

The ``gain`` column is the book's bias plus the dot product of the user and book factors: the part of the score
that varies by book. ``reach`` is the L2 norm of the user's factors, and ``bar`` is the user's gain threshold.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.models.user_rating import UserRatingModel
from chatshelf.operators.joins import lookup_join, materialize_if_large
from chatshelf.operators.ranking import number_rows, top_per_group
from chatshelf.runtime.partitioning import get_shuffle_partitions
from chatshelf.runtime.scratch import materialize

# A task processes one user shard and one book block at a time. Larger sizes reduce replication of both.
BOOKS_PER_BLOCK = 4096
USERS_PER_SHARD = 8192

_USERS_PER_BATCH = 128
_ROUNDING_MARGIN = 1e-9


def recommend(
    model: UserRatingModel,
    ratings: DataFrame,
    k: int,
    books_per_block: int = BOOKS_PER_BLOCK,
    users_per_shard: int = USERS_PER_SHARD,
) -> DataFrame:
    """Return each user's top ``k`` books by unclipped score, excluding pairs in ``ratings``.

    The output columns are ``(user_id, place, book_id, score)``, where ``place`` is the rank.
    """
    users = model.of_kind("user").withColumn("reach", _l2_norm("user_factors"))
    mean_user_norm = users.select(F.avg("reach")).first()[0] or 1.0

    books = model.of_kind("book").withColumn("length", _l2_norm("book_factors"))
    books = books.withColumn(
        "promise", F.col("book_bias") + F.col("length") * mean_user_norm
    )
    books = number_rows(books, [F.desc("promise"), "book_id"])
    books = books.withColumn("block", F.expr(f"(place - 1) div {books_per_block}"))
    rated_books = (
        lookup_join(
            ratings.select("user_id", "book_id"),
            books.select("book_id", "block"),
            "book_id",
            "inner",
        )
        .groupBy("user_id", "block")
        .agg(F.collect_list("book_id").alias("seen"))
    )

    first_block_users = users.selectExpr("*", "0L AS block", "double(NULL) AS bar")
    initial_top_k = materialize(
        _top_k_per_block(
            first_block_users, books.where("block = 0"), rated_books, k, users_per_shard
        )
    )
    thresholds = initial_top_k.groupBy("user_id").agg(
        F.expr(f"if(count(*) = {k}, min(gain), NULL) AS bar")
    )
    user_blocks = materialize(
        _find_candidate_blocks(
            users.join(thresholds, "user_id", "left"), books, mean_user_norm
        )
    )
    candidates = initial_top_k.union(
        _top_k_per_block(user_blocks, books, rated_books, k, users_per_shard)
    )
    scored = candidates.withColumn(
        "score", F.col("gain") + (F.col("user_bias") + model.global_mean)
    )
    top_k = top_per_group(scored, ["user_id"], [F.desc("score"), "book_id"], k)
    return top_k.select("user_id", "place", "book_id", "score")


def _l2_norm(factors_col: str) -> Column:
    return F.expr(
        f"sqrt(aggregate({factors_col}, 0D, (total, factor) -> total + factor * factor))"
    )


def _find_candidate_blocks(
    users: DataFrame, books: DataFrame, mean_user_norm: float
) -> DataFrame:
    """Pair each user with the blocks after the first that may contain a book meeting their threshold (``bar``).

    Blocks are pruned by tier first. Tier t covers blocks 2^t to 2^(t+1) - 1, so the tier list held by
    every task has at most 63 entries.
    """
    max_exprs = [F.max(name).alias(name) for name in ("book_bias", "promise", "length")]
    blocks = materialize_if_large(
        books.where("block > 0").groupBy("block").agg(*max_exprs)
    )
    tier = F.length(F.bin("block"))
    tiers = blocks.groupBy(tier).agg(
        F.min("block").alias("low"), F.max("block").alias("high"), *max_exprs
    )
    tier_list = tiers.select(
        F.collect_list(F.struct("low", "high", "book_bias", "promise", "length"))
    ).scalar()

    # The maximum gain is convex in the user's norm: below the chord up to the mean norm, with bounded slope beyond it.
    norm_ratio = F.col("reach") / mean_user_norm
    interpolated_bound = (
        F.col("book_bias") * (1 - norm_ratio) + F.col("promise") * norm_ratio
    )
    extrapolated_bound = F.col("promise") + F.col("length") * (
        F.col("reach") - mean_user_norm
    )
    upper_bound = (
        F.when(norm_ratio < 1, interpolated_bound).otherwise(extrapolated_bound)
        + _ROUNDING_MARGIN
    )
    is_candidate = F.col("bar").isNull() | (upper_bound >= F.col("bar"))

    user_tiers = (
        users.withColumn("tiers", tier_list)
        .select(*users.columns, F.inline("tiers"))
        .where(is_candidate)
    )
    user_blocks = user_tiers.select(
        *users.columns, F.explode(F.sequence("low", "high")).alias("block")
    )
    return (
        lookup_join(user_blocks, blocks, "block")
        .where(is_candidate)
        .select(*users.columns, "block")
    )


def _top_k_per_block(
    user_blocks: DataFrame,
    books: DataFrame,
    rated_books: DataFrame,
    k: int,
    users_per_shard: int,
) -> DataFrame:
    """Return the top ``k`` unrated books by ``gain`` for each user-block pair in ``user_blocks``."""
    tile_keys = ["block", "shard"]
    n_partitions = get_shuffle_partitions(user_blocks)
    # A block is replicated to each of its shards, so create only as many shards as its candidate users need.
    shard_counts = materialize(
        user_blocks.groupBy("block").agg(
            F.ceil(F.count("*") / users_per_shard).alias("n_shards")
        )
    )
    sharded_users = lookup_join(user_blocks, shard_counts, "block", "inner").join(
        rated_books, ["user_id", "block"], "left"
    )
    sharded_users = sharded_users.withColumn(
        "shard", F.expr("pmod(xxhash64(user_id), n_shards)")
    )
    replicated_books = lookup_join(
        books.select("block", "book_id", "book_bias", "book_factors"),
        shard_counts,
        "block",
        "inner",
    )
    replicated_books = replicated_books.withColumn(
        "shard", F.expr("explode(sequence(0L, n_shards - 1))")
    )
    # toDF assigns new attribute IDs, which cogroup needs when both sides share lineage.
    replicated_books = replicated_books.toDF(*replicated_books.columns)
    tiles = (
        sharded_users.repartition(n_partitions, *tile_keys)
        .groupBy(tile_keys)
        .cogroup(
            replicated_books.repartition(n_partitions, *tile_keys).groupBy(tile_keys)
        )
    )
    schema = "user_id bigint, user_bias double, book_id bigint, gain double"
    return tiles.applyInPandas(
        lambda users_pdf, books_pdf: _score_tile(users_pdf, books_pdf, k), schema
    )


def _score_tile(
    users_pdf: pd.DataFrame, books_pdf: pd.DataFrame, k: int
) -> pd.DataFrame:
    if users_pdf.empty or books_pdf.empty:
        return pd.DataFrame()
    books_pdf = books_pdf.sort_values("book_id")
    book_ids, biases, factors = (
        np.stack(books_pdf[name]) for name in ("book_id", "book_bias", "book_factors")
    )
    results = []
    for start in range(0, len(users_pdf), _USERS_PER_BATCH):
        batch = users_pdf.iloc[start : start + _USERS_PER_BATCH]
        gains = np.stack(batch["user_factors"]) @ factors.T + biases
        for row, rated_ids in enumerate(batch["seen"]):
            if rated_ids is not None:
                gains[row, np.searchsorted(book_ids, rated_ids)] = -np.inf
        rows, columns, top_gains = _top_k_per_row(
            gains, batch["bar"].fillna(np.finfo(float).min).to_numpy(), k
        )
        results.append(
            batch[["user_id", "user_bias"]]
            .iloc[rows]
            .assign(book_id=book_ids[columns], gain=top_gains)
        )
    return pd.concat(results)


def _top_k_per_row(
    values: np.ndarray, thresholds: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the row indices, column indices and values of each row's top ``k`` entries that meet its threshold.

    Ties are broken by the lowest column index.
    """
    rows, results = np.arange(len(values)), []
    for _ in range(k):
        columns = values.argmax(axis=1)
        max_values = values[np.arange(len(rows)), columns]
        values[np.arange(len(rows)), columns] = -np.inf
        meets_threshold = max_values >= thresholds[rows]
        results.append(
            (
                rows[meets_threshold],
                columns[meets_threshold],
                max_values[meets_threshold],
            )
        )
        if not meets_threshold.all():
            rows = rows[meets_threshold]
            values = values[meets_threshold]
    return [np.concatenate(parts) for parts in zip(*results, strict=True)]
