"""Ridge regression on a book's mean rating, with one coefficient per author and per publisher.

Spark ML jointly fits the title, the year and the frequent ("joint") categories. Its coefficient vector is sent to
the driver on every iteration, so categories with few books relative to the penalty are excluded. With everything
else fixed, the effects of these "residual" categories are damped means, so the two parts are solved alternately.
Damping is strong, so a few iterations converge to the unique minimum.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chatshelf.functions.arrays import literal_array, vector_entries
from chatshelf.models.book_features import Scaling, TitleVocabulary
from chatshelf.models.book_rating import DEFAULT_PENALTY
from chatshelf.operators.joins import lookup_join
from chatshelf.operators.ranking import top_rows
from chatshelf.operators.ratings import MIDDLE_RATING
from chatshelf.runtime.files import read_json, write_json
from chatshelf.runtime.scratch import (
    RollingTable,
    materialize,
    materialize_with_metrics,
)
from chatshelf.sources.versions import VersionedFolder

# Maps each category kind to its source column.
CATEGORIES = {"author": "book_author", "publisher": "publisher"}
MAX_JOINT_CATEGORIES = 100_000

_CATEGORY_KEY_COLUMNS = ["kind", "name"]
# Minimum book count of a joint category, as a fraction of the damping. Both scale with the table size,
# so the number of joint categories does not.
_JOINT_SHARE = 0.25
_EFFECT_TOLERANCE = 1e-4
_LOSS_TOLERANCE = 1e-9
_MAX_ITERATIONS = 5000


@dataclass(frozen=True)
class CategoryModel:
    """Ridge model with ``weights`` for the title terms followed by the year, and an ``effect`` per category."""

    vocabulary: TitleVocabulary
    scaling: Scaling
    weights: list[float]
    intercept: float
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        books: DataFrame,
        stop_words: DataFrame,
        penalty: float = DEFAULT_PENALTY,
        max_joint: int = MAX_JOINT_CATEGORIES,
    ) -> "CategoryModel":
        """Fit the model on cleaned books with a ``mean_rating`` column. ``books`` should be materialized."""
        vocabulary = TitleVocabulary.fit(books, stop_words)
        n_books = books.count()
        categories = books.select(
            *(F.col(column).alias(kind) for kind, column in CATEGORIES.items())
        )
        book_counts = (
            categories.unpivot([], None, *_CATEGORY_KEY_COLUMNS)
            .groupBy(_CATEGORY_KEY_COLUMNS)
            .agg(F.count("*").alias("n_books"))
        )
        frequent_categories = book_counts.filter(
            F.col("n_books") >= _JOINT_SHARE * penalty * n_books
        )
        joint_categories = top_rows(
            frequent_categories, [F.desc("n_books"), *_CATEGORY_KEY_COLUMNS], max_joint
        ).drop("n_books")
        effects, metrics = materialize_with_metrics(
            book_counts.join(
                joint_categories, _CATEGORY_KEY_COLUMNS, "left"
            ).withColumn("effect", F.lit(0.0)),
            n_joint=F.count("place"),
            n_further=F.count_if(F.col("place").isNull()),
        )
        zero_weights = [0.0] * (vocabulary.dimensions + 1)
        model = cls(
            vocabulary,
            Scaling.fit(books, {"year_z": "pub_year"}),
            zero_weights,
            MIDDLE_RATING,
            effects,
        )
        if n_books:
            model = model._at_minimum(books, penalty, penalty * n_books, **metrics)
        return replace(model, effects=model.effects.drop("place"))

    def predict(self, books: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to cleaned books. Unseen authors and publishers have zero effect."""
        offset = (
            self.intercept
            + F.col("year_z") * self.weights[-1]
            + _category_effect("author")
            + _category_effect("publisher")
        )
        prediction = _weighted_sum(F.col("title_vector"), self.weights, offset)
        return self._described(books).select(
            *books.columns, prediction.alias("prediction")
        )

    def save(self, path: str, test_mae: float | None = None) -> None:
        """Publish the model with its vocabulary, categories, scaling and test MAE as a new version under ``path``."""
        spark = self.effects.sparkSession
        features = {
            "vocabulary": asdict(self.vocabulary),
            "scaling": self.scaling.statistics,
        }
        with VersionedFolder(spark, path).publish() as version:
            self.effects.write.parquet(f"{version.path}/effects")
            fit_results = {
                "weights": self.weights,
                "intercept": self.intercept,
                "test_mae": test_mae,
            }
            write_json(spark, f"{version.path}/model.json", features | fit_results)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryModel":
        """Load the latest model version from ``path``."""
        version = VersionedFolder(spark, path).latest()
        state = read_json(spark, f"{version}/model.json")
        effects = spark.read.parquet(f"{version}/effects")
        features = TitleVocabulary(**state["vocabulary"]), Scaling(state["scaling"])
        return cls(*features, state["weights"], state["intercept"], effects)

    def _described(self, books: DataFrame) -> DataFrame:
        """Add ``title_vector``, ``year_z`` and a ``<kind>_row`` struct with the matching effects row for each kind."""
        for kind, column in CATEGORIES.items():
            kind_effects = self.effects.filter(F.col("kind") == kind)
            effect_struct = F.struct(
                kind_effects.drop(*_CATEGORY_KEY_COLUMNS).columns
            ).alias(f"{kind}_row")
            books = lookup_join(
                books,
                kind_effects.select(F.col("name").alias(column), effect_struct),
                column,
            )
        return self.vocabulary.transform(self.scaling.transform(books))

    def _at_minimum(
        self,
        books: DataFrame,
        penalty: float,
        damping: float,
        n_joint: int,
        n_further: int,
    ) -> "CategoryModel":
        """Alternate between fitting the joint model and updating the residual effects until convergence.

        The residual effects are stored on the training rows, so no iteration needs a join or broadcast.
        """
        checkpoint = RollingTable(books.sparkSession)
        year_index = self.vocabulary.dimensions
        metric_exprs = {
            "mean": F.avg("label"),
            "deviation": F.stddev_samp("label"),
            "change": F.max("change"),
        }
        train_df, metrics = checkpoint.replace_with_totals(
            self._training_rows(books, n_joint), **metric_exprs
        )
        while True:
            weights, intercept = _fit_joint_model(
                train_df, penalty, metrics, year_index + 1 + n_joint
            )
            if n_further:
                updated_df = _update_residual_effects(
                    train_df,
                    _weighted_sum(F.col("features"), weights, intercept),
                    damping,
                )
                train_df, metrics = checkpoint.replace_with_totals(
                    updated_df, **metric_exprs
                )
            if metrics["change"] <= _EFFECT_TOLERANCE:
                break

        stack_args = ", ".join(
            f"'{kind}', {kind}_name, {kind}_effect" for kind in CATEGORIES
        )
        residual_effects = train_df.selectExpr(
            f"stack({len(CATEGORIES)}, {stack_args}) AS (kind, name, further)"
        ).dropna()
        residual_effects = residual_effects.groupBy(_CATEGORY_KEY_COLUMNS).agg(
            F.max("further").alias("further")
        )
        effects = self.effects.join(
            residual_effects.hint("merge"), _CATEGORY_KEY_COLUMNS, "left"
        )
        effect = F.coalesce(
            literal_array(weights, "double")[F.col("place") + year_index],
            "further",
            "effect",
        )
        effects = materialize(effects.withColumn("effect", effect).drop("further"))
        return replace(
            self,
            weights=weights[: year_index + 1],
            intercept=intercept,
            effects=effects,
        )

    def _training_rows(self, books: DataFrame, n_joint: int) -> DataFrame:
        """Build training rows with the joint ``features`` and each residual category's name and effect.

        ``label`` is the rating minus the residual effects.
        """
        year_index = self.vocabulary.dimensions
        title_entries = vector_entries(F.col("title_vector"))
        category_indices = F.sort_array(
            F.array_compact(
                F.array(*(_category_index(kind) + year_index for kind in CATEGORIES))
            )
        )
        features = _sparse_vector(
            year_index + 1 + n_joint,
            F.concat(
                title_entries["index"], F.array(F.lit(year_index)), category_indices
            ),
            F.concat(
                title_entries["value"],
                F.array("year_z"),
                F.array_repeat(F.lit(1.0), F.size(category_indices)),
            ),
        )
        joint_model = replace(
            self, effects=materialize(self.effects.filter("place IS NOT NULL"))
        )
        return joint_model._described(books).select(
            F.monotonically_increasing_id().alias("row_id"),
            features.alias("features"),
            F.col("mean_rating").alias("label"),
            F.lit(0.0).alias("change"),
            *(
                F.when(_category_index(kind).isNull(), F.col(column)).alias(
                    f"{kind}_name"
                )
                for kind, column in CATEGORIES.items()
            ),
            *(F.lit(0.0).alias(f"{kind}_effect") for kind in CATEGORIES),
        )


def _fit_joint_model(
    train_df: DataFrame, penalty: float, label_stats: dict, n_features: int
) -> tuple[list[float], float]:
    """Return the ridge weights and intercept for ``label``, whose ``mean`` and ``deviation`` are in ``label_stats``."""
    if not label_stats["deviation"]:
        return [0.0] * n_features, label_stats["mean"]
    # Spark divides the penalty by the label's standard deviation.
    estimator = LinearRegression(
        standardization=False,
        solver="l-bfgs",
        tol=_LOSS_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    model = estimator.setRegParam(penalty * label_stats["deviation"]).fit(train_df)
    return model.coefficients.toArray().tolist(), model.intercept


def _update_residual_effects(
    train_df: DataFrame, joint_prediction: Column, damping: float
) -> DataFrame:
    """Refit the residual effects one kind at a time, recording each row's largest absolute update in ``change``."""
    train_df = train_df.withColumns(
        {"joint_part": joint_prediction, "change": F.lit(0.0)}
    )
    for kind in CATEGORIES:
        name = F.col(f"{kind}_name")
        effect = F.col(f"{kind}_effect")
        # Residual categories are small. Rows in joint categories have a null name, so split them by row to avoid skew.
        category_window = Window.partitionBy(
            name, F.when(name.isNull(), F.col("row_id"))
        )
        residual_sum = F.sum(F.col("label") + effect - F.col("joint_part")).over(
            category_window
        )
        step = F.when(name.isNull(), 0.0).otherwise(
            residual_sum / (F.count("*").over(category_window) + damping) - effect
        )
        updates = {
            f"{kind}_effect": effect + F.col("step"),
            "label": F.expr("label - step"),
            "change": F.expr("greatest(change, abs(step))"),
        }
        train_df = train_df.withColumn("step", step).withColumns(updates)
    return train_df.drop("joint_part", "step")


def _weighted_sum(
    vector: Column, weights: list[float], offset: Column | float
) -> Column:
    weight_array = literal_array(weights, "double")
    return F.aggregate(
        vector_entries(vector),
        F.lit(offset),
        lambda acc, entry: acc + entry["value"] * weight_array[entry["index"]],
    )


def _category_index(kind: str) -> Column:
    return F.col(f"{kind}_row.place")


def _category_effect(kind: str) -> Column:
    return F.coalesce(F.col(f"{kind}_row.effect"), F.lit(0.0))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column through a JSON round trip, since Spark ML has no column function for it."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType([StructField("vector", VectorUDT())])
    )["vector"]
