"""A biased matrix factorization that predicts a user's rating for a book (Koren, Bell and Volinsky, 2009).

It is fitted by alternating least squares (ALS) over the blocks from ``rating_blocks``, solving one small linear
system per member (user or book).
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.models.rating_blocks import RatingBlocks
from chatshelf.operators.joins import lookup_join
from chatshelf.operators.ratings import MIDDLE_RATING, USER_BOOK_KEY, clip_to_scale
from chatshelf.runtime.files import read_json, write_json
from chatshelf.runtime.partitioning import needs_shuffle
from chatshelf.runtime.scratch import (
    RollingTable,
    materialize,
    materialize_with_metrics,
)
from chatshelf.sources.versions import VersionedFolder

KINDS = ("user", "book")
MEMBERS_SCHEMA = "kind string, member_id bigint, n_ratings bigint, bias double, factors array<double>"

_MAX_INITIAL_FACTOR = 0.3
# Checkpointing the book factors periodically keeps query plans short and limits recomputation after executor loss.
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters.

    Each member's loss is its sum of squared errors, plus ``bias_damping * bias^2``, plus
    ``penalty * (n_ratings + prior_ratings) * ||factors||^2``. ``prior_ratings`` strengthens the regularization
    of members with very few ratings.
    """

    n_factors: int = 8
    penalty: float = 0.1
    iterations: int = 5
    seed: int = 42
    bias_damping: float = 2.0
    prior_ratings: int = 30

    def solve(self, sums: np.ndarray) -> np.ndarray:
        """Solve for each member's bias and factors from its summed outer products of ``(1, *other_factors, target)``."""
        matrices = sums[:, :-1, :-1].copy()
        factor_indices = range(1, self.n_factors + 1)
        matrices[:, 0, 0] += self.bias_damping
        matrices[:, factor_indices, factor_indices] += self.penalty * (
            sums[:, 0, :1] + self.prior_ratings
        )
        return np.linalg.solve(matrices, sums[:, :-1, -1:])[..., 0]


@dataclass(frozen=True)
class UserRatingModel:
    """A fitted factorization: the global mean, plus the bias and factors of every user and book seen in training."""

    global_mean: float
    members: DataFrame
    settings: FactorSettings

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: FactorSettings = FactorSettings()
    ) -> "UserRatingModel":
        """Learn from ``(user_id, book_id, rating)`` rows with distinct pairs, which should be a stored table."""
        return FactorTrainer(ratings).fit(settings)

    def of_kind(self, kind: str) -> DataFrame:
        """Return the user or book rows as ``(<kind>_id, <kind>_bias, <kind>_factors)``."""
        return _with_kind_prefix(self.members.filter(F.col("kind") == kind), kind)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, ``user_known`` and ``book_known``. Unknown users and books have zero bias and factors."""
        joined = pairs
        for kind in KINDS:
            joined = lookup_join(joined, self.of_kind(kind), f"{kind}_id")
        dot_product = "aggregate(zip_with(user_factors, book_factors, (u, b) -> u * b), 0D, (total, term) -> total + term)"
        offset = F.expr(
            f"coalesce(user_bias, 0) + coalesce(book_bias, 0) + coalesce({dot_product}, 0)"
        )
        known_flags = [
            F.expr(f"{kind}_bias IS NOT NULL AS {kind}_known") for kind in KINDS
        ]
        return joined.select(
            *pairs.columns,
            clip_to_scale(offset + self.global_mean).alias("prediction"),
            *known_flags,
        )

    def with_new_users(self, ratings: DataFrame) -> "UserRatingModel":
        """Fold in new users by fitting each to their own ratings. Existing biases and factors are unchanged."""
        new_user_ratings = lookup_join(
            ratings, self.of_kind("user").select("user_id"), "user_id", "left_anti"
        )
        new_user_ratings, metrics = materialize_with_metrics(
            new_user_ratings.select(*USER_BOOK_KEY, "rating"), rows=F.count("*")
        )
        blocks = RatingBlocks(new_user_ratings, metrics["rows"], self.global_mean)
        with blocks.alternation(
            self.settings.n_factors + 1, self.settings.solve
        ) as run_als:
            users = materialize(run_als(self.members.filter("kind = 'book'"), 1))
        return UserRatingModel(
            self.global_mean, self.members.unionByName(users), self.settings
        )

    def save(self, path: str, test_mae: float | None = None, batch: str = "") -> None:
        """Publish the model as a new version under ``path``, with its test MAE if available."""
        spark = self.members.sparkSession
        with VersionedFolder(spark, path).publish(batch) as version:
            self.members.write.parquet(f"{version.path}/members")
            metadata = {
                "global_mean": self.global_mean,
                "settings": asdict(self.settings),
                "test_mae": test_mae,
            }
            write_json(spark, f"{version.path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UserRatingModel":
        """Load the latest model version from ``path``."""
        version = VersionedFolder(spark, path).latest()
        metadata = read_json(spark, f"{version}/model.json")
        members = spark.read.schema(MEMBERS_SCHEMA).parquet(f"{version}/members")
        return cls(
            metadata["global_mean"], members, FactorSettings(**metadata["settings"])
        )


class FactorTrainer:
    """ALS trainer that reuses the global mean and rating blocks across hyperparameter settings."""

    def __init__(self, ratings: DataFrame):
        ratings = ratings.select(*USER_BOOK_KEY, "rating")
        self._ratings = materialize(ratings) if needs_shuffle(ratings) else ratings
        mean = F.coalesce(F.avg("rating"), F.lit(MIDDLE_RATING))
        n_ratings, self.global_mean = self._ratings.select(F.count("*"), mean).first()
        self._blocks = RatingBlocks(self._ratings, n_ratings, self.global_mean)

    def fit(self, settings: FactorSettings) -> UserRatingModel:
        """Alternately solve for users and books, ending with users. Only the latest book checkpoint is kept on disk."""
        books = self._first_members("book", settings)
        checkpoint = RollingTable(self._ratings.sparkSession)
        with self._blocks.alternation(
            settings.n_factors + 1, settings.solve
        ) as run_als:
            for remaining_iterations in range(
                settings.iterations, 0, -_CHECKPOINT_INTERVAL
            ):
                books = checkpoint.replace(
                    run_als(books, 2 * min(remaining_iterations, _CHECKPOINT_INTERVAL))
                )
            users = materialize(run_als(books, 1))
        return UserRatingModel(self.global_mean, users.union(books), settings)

    def _first_members(self, kind: str, settings: FactorSettings) -> DataFrame:
        """Initialize biases to damped means and factors to small values determined only by the ID and seed."""
        hash_exprs = (
            f"xxhash64({kind}_id, {settings.seed}, {index})"
            for index in range(settings.n_factors)
        )
        factors = ", ".join(
            f"{hash_expr} * {_MAX_INITIAL_FACTOR / 2**63}D" for hash_expr in hash_exprs
        )
        member_stats = self._ratings.groupBy(f"{kind}_id").agg(
            F.expr("count(*) AS n_ratings"),
            F.expr(
                f"sum(rating - {self.global_mean}D) / (count(*) + {settings.bias_damping}D) AS bias"
            ),
        )
        key_exprs = [f"'{kind}' AS kind", f"{kind}_id AS member_id"]
        return member_stats.selectExpr(
            *key_exprs, "n_ratings", "bias", f"array({factors}) AS factors"
        )


def _with_kind_prefix(members: DataFrame, kind: str) -> DataFrame:
    return members.selectExpr(
        f"member_id AS {kind}_id", f"bias AS {kind}_bias", f"factors AS {kind}_factors"
    )
