"""Mean book ratings and rating predictions over a stream of ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.models.user_rating import UserRatingModel
from chatshelf.operators.ratings import USER_BOOK_KEY, filter_valid_ratings
from chatshelf.runtime.scratch import materialize
from chatshelf.sources.tables import SCHEMAS
from chatshelf.streaming.job import IncrementalJob

# Use fixed-point arithmetic so subtracting a user's previous mean from a book's total leaves no rounding error.
_EXACT_DECIMAL_TYPE = "decimal(28, 15)"


class BookMeans(IncrementalJob):
    """Maintain each book's mean of per-user mean ratings, recomputing only the changed user-book pairs."""

    source = "ratings"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pairs = self._table(
            "pairs",
            "user_id bigint, book_id bigint, total bigint, n bigint",
            USER_BOOK_KEY,
        )
        self.books = self._table(
            "books",
            f"book_id bigint, total {_EXACT_DECIMAL_TYPE}, rating_count bigint",
            ["book_id"],
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_valid_ratings(df)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        aggregates = [F.sum("rating").alias("new_total"), F.count("*").alias("new_n")]
        incoming = materialize(batch_df.groupBy(USER_BOOK_KEY).agg(*aggregates))
        updated_pairs = incoming.join(
            self.pairs.read(incoming.select(USER_BOOK_KEY)), USER_BOOK_KEY, "left"
        ).selectExpr(
            *USER_BOOK_KEY,
            f"cast(total / n AS {_EXACT_DECIMAL_TYPE}) AS old_mean",
            "coalesce(total, 0) + new_total AS total",
            "coalesce(n, 0) + new_n AS n",
        )
        updated_pairs = materialize(updated_pairs)
        deltas = updated_pairs.groupBy("book_id").agg(
            F.expr(
                f"sum(cast(total / n AS {_EXACT_DECIMAL_TYPE}) - coalesce(old_mean, 0)) AS total"
            ),
            F.expr("count_if(old_mean IS NULL) AS rating_count"),
        )
        # Commit books first: after a failure between commits, a retry derives the same deltas from the unchanged pairs.
        self.books.add_totals(batch_id, deltas)
        self.pairs.commit(batch_id, updated_pairs)

    def result(self) -> DataFrame:
        return self.books.read().selectExpr(
            "book_id", "double(total) / rating_count AS mean_rating", "rating_count"
        )


class RatingPredictions(IncrementalJob):
    """Score each incoming user-book pair with a saved matrix factorization model."""

    source = "ratings"

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model = UserRatingModel.load(spark, model_path)
        self.predictions = self._table(
            "predictions", f"{SCHEMAS['ratings']}, prediction double"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.dropna(subset=USER_BOOK_KEY)

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        self.predictions.commit(batch_id, self.model.predict(batch_df))

    def result(self) -> DataFrame:
        return self.predictions.read()
