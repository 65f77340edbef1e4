"""Book feature transformers for the linear model. Each is fitted on training books and can transform any book."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.functions.arrays import literal_array, vector_entries
from chatshelf.functions.text import extract_normalized_words
from chatshelf.operators.joins import lookup_join
from chatshelf.operators.ranking import number_rows
from chatshelf.operators.vocabulary import MIN_TERM_LENGTH
from chatshelf.operators.words import count_words
from chatshelf.runtime.concurrency import run_concurrently
from chatshelf.runtime.files import read_json, write_json

TITLE_DIMENSIONS = 1000

# Maps each output column to its input column.
ENCODED_COLUMNS = {"author_code": "book_author", "publisher_code": "publisher"}
SCALED_COLUMNS = {
    "author_z": "author_code",
    "publisher_z": "publisher_code",
    "year_z": "pub_year",
    "count_z": "rating_count",
}

_CODES_SCHEMA = "category string, value string, code bigint"


def _with_vector_size(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Set vector size metadata, so Spark ML neither runs a job to infer it nor builds per-element attributes."""
    return df.withMetadata(vector_col, {"ml_attr": {"num_attrs": size}})


@dataclass(frozen=True)
class TitleVocabulary:
    """The most frequent title terms in code point order, with their smoothed inverse document frequencies."""

    terms: list[str]
    idf: list[float]
    dimensions: int

    @classmethod
    def fit(
        cls, books: DataFrame, stop_words: DataFrame, dimensions: int = TITLE_DIMENSIONS
    ) -> "TitleVocabulary":
        """Fit the vocabulary on training books, breaking frequency ties by code point order."""
        counts = count_words(
            books, extract_normalized_words(F.col("book_title"))
        ).filter(F.length("word") >= MIN_TERM_LENGTH)
        candidates = counts.join(stop_words, "word", "left_anti").withColumn(
            "n_books", books.groupBy().count().scalar()
        )
        top_terms = sorted(
            candidates.orderBy(F.desc("occurrences"), "word")
            .limit(dimensions)
            .collect()
        )
        idf = [math.log((1 + row.n_books) / (1 + row.texts)) + 1 for row in top_terms]
        return cls([row.word for row in top_terms], idf, dimensions)

    @cached_property
    def _stages(self) -> list[Transformer]:
        # Pad the vocabulary to a fixed vector size. Padding terms contain a space, so they never match a word.
        padding = [
            f"unused {index}" for index in range(len(self.terms), self.dimensions)
        ]
        idf = Vectors.dense(self.idf + [0.0] * len(padding))
        return [
            CountVectorizerModel.from_vocabulary(
                self.terms + padding, inputCol="_words", outputCol="_counts"
            ),
            ElementwiseProduct(
                scalingVec=idf, inputCol="_counts", outputCol="_weights"
            ),
            Normalizer(inputCol="_weights", outputCol="title_vector"),
        ]

    def transform(self, books: DataFrame) -> DataFrame:
        """Add ``title_vector``: a sparse, L2-normalized TF-IDF vector, all zeros if no term is in the vocabulary."""
        books = books.withColumn(
            "_words", extract_normalized_words(F.coalesce("book_title", F.lit("")))
        )
        for stage in self._stages:
            books = _with_vector_size(
                stage.transform(books), stage.getOutputCol(), self.dimensions
            )
        return books.drop("_words", "_counts", "_weights")


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoding of authors and publishers, with zero-based codes assigned in code point order.

    The mapping stays in a DataFrame because ``StringIndexer`` would hold every author name in one process's memory.
    """

    codes: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, books: DataFrame) -> "CategoryCodes":
        """Fit the encoding on training books, indexing both categories in a single sort."""
        categories = sorted(ENCODED_COLUMNS.values())
        indexed = number_rows(
            books.unpivot([], categories, "category", "value").distinct(),
            ["category", "value"],
        )
        counts = indexed.select(
            [F.count_if(F.col("category") == name).alias(name) for name in categories]
        )
        sizes = counts.first().asDict()
        offset = sum(
            F.when(F.col("category") > name, size).otherwise(0)
            for name, size in sizes.items()
        )
        return cls(
            indexed.select(
                "category", "value", (F.col("place") - offset - 1).alias("code")
            ),
            sizes,
        )

    def transform(self, books: DataFrame) -> DataFrame:
        """Add ``author_code`` and ``publisher_code``. Unseen values map to the first unused code."""
        encoded = books
        for code_col, category in ENCODED_COLUMNS.items():
            codes = (
                self.codes.filter(F.col("category") == category)
                .select("value", "code")
                .toDF(category, code_col)
            )
            encoded = lookup_join(encoded, codes, category).withColumn(
                code_col, F.coalesce(code_col, F.lit(self.sizes[category]))
            )
        return encoded.select(*books.columns, *ENCODED_COLUMNS)


@dataclass(frozen=True)
class Scaling:
    """Standard scaler that maps each output column to ``(input column, mean, population standard deviation)``."""

    statistics: dict[str, tuple[str, float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Mapping[str, str]) -> "Scaling":
        """Compute scaling statistics from training data, ignoring nulls. ``columns`` maps output to input columns."""
        stats = df.selectExpr(
            [f"struct(avg({name}), stddev_pop({name}))" for name in columns.values()]
        ).first()
        return cls(
            {
                output_col: (name, *pair)
                for (output_col, name), pair in zip(columns.items(), stats, strict=True)
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add z-score columns. Nulls and values of zero-variance columns map to 0."""
        z_scores = {
            output_col: (
                F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))
                if stddev
                else F.lit(0.0)
            )
            for output_col, (name, mean, stddev) in self.statistics.items()
        }
        return df.withColumns(z_scores)


@dataclass(frozen=True)
class BookFeatures:
    """Feature pipeline that builds one vector per book: title TF-IDF weights followed by the scaled attributes."""

    vocabulary: TitleVocabulary
    categories: CategoryCodes
    scaling: Scaling

    @classmethod
    def fit(
        cls, books: DataFrame, stop_words: DataFrame, use_rating_count: bool = True
    ) -> "BookFeatures":
        """Fit the pipeline on training books. Set ``use_rating_count=False`` if unrated books will be scored."""
        scaled_cols = {
            name: source
            for name, source in SCALED_COLUMNS.items()
            if use_rating_count or source != "rating_count"
        }

        def fit_attributes() -> tuple[CategoryCodes, Scaling]:
            categories = CategoryCodes.fit(books)
            return categories, Scaling.fit(categories.transform(books), scaled_cols)

        vocabulary, attributes = run_concurrently(
            books.sparkSession,
            lambda: TitleVocabulary.fit(books, stop_words),
            fit_attributes,
        )
        return cls(vocabulary, *attributes)

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [f"title_{index}" for index in range(self.vocabulary.dimensions)] + list(
            self.scaling.statistics
        )

    @property
    def used_positions(self) -> list[int]:
        """The indices of features that can be non-zero."""
        attributes = enumerate(
            self.scaling.statistics.values(), self.vocabulary.dimensions
        )
        return [
            *range(len(self.vocabulary.terms)),
            *(index for index, (_, _, stddev) in attributes if stddev),
        ]

    def entries(self, vector: Column) -> Column:
        """Convert a vector to an ``(index, value)`` array: non-zero title terms, then all attributes, even if zero."""
        n_terms = self.vocabulary.dimensions
        stored_entries = vector_entries(vector)

        def get_attribute_entry(index: Column) -> Column:
            value = F.coalesce(F.map_from_entries(stored_entries)[index], F.lit(0.0))
            return F.struct(index.alias("index"), value.alias("value"))

        terms = F.filter(
            stored_entries,
            lambda entry: (entry["index"] < n_terms) & (entry["value"] != 0),
        )
        return F.concat(
            terms,
            F.transform(
                literal_array(range(n_terms, len(self.names)), "int"),
                get_attribute_entry,
            ),
        )

    def transform(self, books: DataFrame) -> DataFrame:
        """Add the ``features`` vector column."""
        featurized = self.vocabulary.transform(
            self.scaling.transform(self.categories.transform(books))
        )
        assembler = VectorAssembler(
            inputCols=["title_vector", *self.scaling.statistics], outputCol="features"
        )
        return _with_vector_size(
            assembler.transform(featurized), "features", len(self.names)
        ).select(*books.columns, "features")

    def save(self, model_dir: str) -> None:
        """Save the fitted pipeline to a model directory."""
        self.categories.codes.write.parquet(f"{model_dir}/codes")
        state = {
            "vocabulary": asdict(self.vocabulary),
            "sizes": self.categories.sizes,
            "scaling": self.scaling.statistics,
        }
        write_json(
            self.categories.codes.sparkSession, f"{model_dir}/features.json", state
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "BookFeatures":
        """Load a fitted pipeline from a model directory."""
        state = read_json(spark, f"{model_dir}/features.json")
        categories = CategoryCodes(
            spark.read.schema(_CODES_SCHEMA).parquet(f"{model_dir}/codes"),
            state["sizes"],
        )
        return cls(
            TitleVocabulary(**state["vocabulary"]),
            categories,
            Scaling(state["scaling"]),
        )
