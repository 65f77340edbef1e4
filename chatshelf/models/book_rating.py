"""Ridge regression model that predicts a book's mean rating from its title and attributes."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.functions.arrays import literal_array, vector_entries
from chatshelf.models.book_features import BookFeatures
from chatshelf.operators.ratings import MIDDLE_RATING
from chatshelf.runtime.files import read_json, write_json
from chatshelf.runtime.scratch import materialize_with_metrics
from chatshelf.sources.versions import VersionedFolder

# L2 regularization strength. Training minimizes MSE + penalty * sum(weights ** 2).
DEFAULT_PENALTY = 0.0001


@dataclass(frozen=True)
class BookRatingModel:
    """A fitted ridge model: the feature pipeline, one weight per feature, and the intercept."""

    features: BookFeatures
    weights: list[float]
    intercept: float
    penalty: float
    training_mean: float

    @classmethod
    def fit(
        cls,
        books: DataFrame,
        stop_words: DataFrame,
        penalty: float = DEFAULT_PENALTY,
        use_rating_count: bool = True,
    ) -> "BookRatingModel":
        """Fit on cleaned books with ``mean_rating`` and ``rating_count`` columns. ``books`` should be materialized."""
        return RidgeTrainer(books, stop_words, use_rating_count).fit(penalty)

    def predict(self, books: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to cleaned books."""
        return self.predict_from_features(self.features.transform(books)).drop(
            "features"
        )

    def predict_from_features(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a DataFrame that already has the ``features`` vector."""
        weights = literal_array(self.weights, "double")
        prediction = F.aggregate(
            vector_entries(F.col("features")),
            F.lit(self.intercept),
            lambda acc, entry: acc + entry["value"] * weights[entry["index"]],
        )
        return df.withColumn("prediction", prediction)

    def save(self, path: str, test_mae: float | None = None, batch: str = "") -> None:
        """Publish the model, its feature pipeline and its test MAE as a new version under ``path``."""
        spark = self.features.categories.codes.sparkSession
        model_params = {
            name: value for name, value in vars(self).items() if name != "features"
        }
        with VersionedFolder(spark, path).publish(batch) as version:
            self.features.save(version.path)
            write_json(
                spark,
                f"{version.path}/model.json",
                {"model": model_params, "test_mae": test_mae},
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BookRatingModel":
        """Load the latest model version from ``path``."""
        version = VersionedFolder(spark, path).latest()
        return cls(
            BookFeatures.load(spark, version),
            **read_json(spark, f"{version}/model.json")["model"],
        )


class RidgeTrainer:
    """Trainer that fits the feature pipeline and materializes the training vectors once, for reuse across penalties."""

    def __init__(
        self, books: DataFrame, stop_words: DataFrame, use_rating_count: bool = True
    ):
        self._features = BookFeatures.fit(books, stop_words, use_rating_count)
        self._vectors, self._target = materialize_with_metrics(
            self._features.transform(books).select("features", "mean_rating"),
            mean=F.coalesce(F.avg("mean_rating"), F.lit(MIDDLE_RATING)),
            deviation=F.stddev_pop("mean_rating"),
        )

    def fit(self, penalty: float) -> BookRatingModel:
        """Fit a model for ``penalty`` by solving the normal equations, which gives the exact optimum in one pass."""
        active_indices = self._features.used_positions
        weights = np.zeros(len(self._features.names))
        intercept = self._target["mean"]
        if active_indices and self._target["deviation"]:
            # Drop all-zero features, which would make Spark fall back from the exact solver to an iterative one.
            vectors = VectorSlicer(
                inputCol="features", outputCol="used", indices=active_indices
            ).transform(self._vectors)
            # Spark divides regParam by the label's standard deviation, so scale the penalty to compensate.
            lr_model = LinearRegression(
                featuresCol="used",
                labelCol="mean_rating",
                regParam=penalty * self._target["deviation"],
                standardization=False,
                solver="normal",
            ).fit(vectors)
            weights[active_indices], intercept = (
                lr_model.coefficients.toArray(),
                lr_model.intercept,
            )
        return BookRatingModel(
            self._features, weights.tolist(), intercept, penalty, self._target["mean"]
        )
