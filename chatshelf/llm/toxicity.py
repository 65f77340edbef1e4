"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

Spark runs chi-squared feature selection on a bounded labelled sample. FTRL-proximal then leaves most of the
selected features with zero weight, so the model is small enough to broadcast.
Features are binary and not normalized by text length: a slur has the same weight in a long text as in a short one.
Word stems are also features, so the model generalizes across inflected forms of a slur.
Scores depend only on the text, so every row is scored regardless of its ID. Null text is treated as empty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.llm.arrays import sizes_to_offsets, mix64, sorted_unique_pairs
from chatshelf.llm.ftrl import Ftrl
from chatshelf.llm.labelled import SCORE_THRESHOLD, sample_labelled_docs
from chatshelf.llm.texts import (
    NON_ALPHANUMERIC,
    Words,
    block_udf,
    hash_byte_strings,
    text_or_empty,
)
from chatshelf.runtime.files import read_json, write_json

MAX_LABELLED_ROWS = 20_000
MAX_CANDIDATES = 1 << 18
MAX_FEATURES = 4096
# Critical value for p = 0.0001: a feature independent of the label reaches it once in 10,000 times.
MIN_CHI_SQUARED = 15.14
LEARNER = Ftrl(dropout=0.2)

# Distances between the words of a pair feature: bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
_STEM_BYTES = (4, 6, 8)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier that stores the non-zero weights, their 64-bit feature hashes, and the intercept."""

    features: list[int]
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_LABELLED_ROWS,
        max_features: int = MAX_FEATURES,
        min_chi_squared: float = MIN_CHI_SQUARED,
        learner: Ftrl = LEARNER,
    ) -> "ToxicityModel":
        """Fit on at most ``max_rows`` documents drawn by :func:`~chatshelf.llm.labelled.sample_labelled_docs`.

        The learner receives no raw text, only each document's indices into at most ``max_features`` selected features.
        """
        sample = sample_labelled_docs(docs, labels, max_rows)
        features = _select_features(sample, max_features, min_chi_squared)
        feature_indices = _feature_indices(sample, features).alias("numbers")
        examples = (
            sample.select("order", "label", feature_indices).toArrow().sort_by("order")
        )
        weights, intercept = learner.fit(
            examples["numbers"].to_numpy(), examples["label"].to_pylist(), len(features)
        )
        return cls(
            features[weights != 0].tolist(), weights[weights != 0].tolist(), intercept
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model."""
        return cls(**read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file."""
        write_json(spark, path, vars(self))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the toxicity probability.

        Empty texts are scored by the intercept alone. A model fitted without labels scores every row 0.5.
        """
        return docs.withColumn("score", self._scores(docs.sparkSession))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = SCORE_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        return docs.filter(self._scores(docs.sparkSession) < threshold)

    def _scores(self, spark: SparkSession) -> Column:
        features = pa.array(self.features, pa.int64())
        weights = np.array(self.weights)
        broadcast_model = spark.sparkContext.broadcast(
            (features, weights, self.intercept)
        )
        return block_udf(
            lambda: partial(_score_block, *broadcast_model.value), "double"
        )(text_or_empty())


def extract_hashed_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text indices, feature hashes)`` for words, word pairs, stems, and stems with several forms in a text."""
    words = Words(texts, NON_ALPHANUMERIC)
    yield words.text_of, words.hashes.view(np.int64)
    for distance in _PAIR_DISTANCES:
        in_same_text = words.text_of[:-distance] == words.text_of[distance:]
        pair_hashes = (
            words.hashes[:-distance] * np.uint64(2 * distance + 1)
            + words.hashes[distance:]
        )
        yield words.text_of[distance:][in_same_text], pair_hashes[in_same_text].view(
            np.int64
        )

    text_indices, word_ids = sorted_unique_pairs(
        words.text_of, words.coded.indices.to_numpy()
    )
    for length in _STEM_BYTES:
        stems = mix64(
            hash_byte_strings(pc.binary_slice(words.coded.dictionary, 0, length))
            + np.uint64(length)
        )[word_ids]
        yield text_indices, stems
        order = np.argsort(text_stem_keys := stems + text_indices)
        duplicate_indices = order[1:][
            text_stem_keys[order[1:]] == text_stem_keys[order[:-1]]
        ]
        yield text_indices[duplicate_indices], ~stems[duplicate_indices]


def _select_features(
    sample: DataFrame, max_features: int, min_chi_squared: float
) -> np.ndarray:
    """Select the top features by chi-squared against the label, among those found in more than one toxic text."""
    features_udf = block_udf(lambda: _feature_lists, "array<bigint>")
    toxic = sample.filter(F.col("label") == 1).select(
        F.explode_outer(features_udf(sample["text"])).alias("feature")
    )
    recurring = (
        toxic.groupBy("feature")
        .count()
        .filter(F.col("feature").isNotNull() & (F.col("count") > 1))
    )
    candidates = (
        recurring.orderBy(F.desc("count"), "feature")
        .limit(MAX_CANDIDATES)
        .toArrow()["feature"]
        .to_numpy()
    )

    occurrences = sample.select(
        "label", F.explode_outer(_feature_indices(sample, candidates)).alias("number")
    ).dropna()
    counts = occurrences.groupBy("number").agg(
        F.count("*").alias("n"), F.sum("label").alias("n_toxic")
    )
    n_texts, toxic_rate = sample.agg(F.count("*"), F.zeroifnull(F.avg("label"))).first()
    n = F.col("n")
    residual = F.col("n_toxic") - F.col("n") * toxic_rate
    chi_squared = F.try_divide(
        n_texts * residual * residual, n * (n_texts - n) * toxic_rate * (1 - toxic_rate)
    )
    selected = (
        counts.filter(chi_squared >= min_chi_squared)
        .orderBy(chi_squared.desc(), "number")
        .limit(max_features)
    )
    return candidates[selected.toArrow()["number"].to_numpy()]


def _feature_indices(sample: DataFrame, features: np.ndarray) -> Column:
    """Return an array column that lists each text's features as indices into ``features``."""

    def index_features(vocabulary: Broadcast, texts: pa.Array) -> pa.Array:
        return _to_list_array(len(texts), *_lookup_features(vocabulary.value, texts))

    vocabulary = sample.sparkSession.sparkContext.broadcast(pa.array(features))
    return block_udf(lambda: partial(index_features, vocabulary), "array<int>")(
        sample["text"]
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    return _to_list_array(
        len(texts),
        *sorted_unique_pairs(
            *np.concatenate(list(extract_hashed_features(texts)), axis=1)
        ),
    )


def _lookup_features(
    vocabulary: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(text index, feature index)`` pairs for features found in ``vocabulary``."""
    all_text_indices, all_feature_indices = [], []
    for text_indices, features in extract_hashed_features(texts):
        feature_indices = pc.index_in(features, vocabulary)
        all_text_indices.append(
            text_indices[feature_indices.is_valid().to_numpy(zero_copy_only=False)]
        )
        all_feature_indices.append(feature_indices.drop_null().to_numpy())
    return sorted_unique_pairs(
        np.concatenate(all_text_indices), np.concatenate(all_feature_indices)
    )


def _to_list_array(
    n_texts: int, text_indices: np.ndarray, values: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_indices, minlength=n_texts)).astype(np.int32),
        values,
    )


def _score_block(
    features: pa.Array, weights: np.ndarray, intercept: float, texts: pa.Array
) -> pa.Array:
    text_indices, feature_indices = _lookup_features(features, texts)
    margins = intercept + np.bincount(
        text_indices, weights[feature_indices], len(texts)
    )
    return pa.array((1 + np.tanh(margins / 2)) / 2)
