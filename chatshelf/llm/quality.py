"""Score document quality with k-nearest neighbours (k-NN) over labelled documents in a latent semantic space.

The terms (features) of a text are its hashed words, character-class trigrams, word repeat distances and length.
A truncated SVD of the labelled sample defines the latent space. The sample's vectors are broadcast, each block of
documents is compared with all of them by exact cosine similarity, and neighbour labels are weighted by similarity.
Scores depend only on the text, so every row is scored regardless of its id. Null text is treated as empty.
"""

from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chatshelf.llm.arrays import sizes_to_parent_indices
from chatshelf.llm.labelled import sample_labelled_docs
from chatshelf.llm.texts import NON_ALPHANUMERIC, Words, block_udf, text_or_empty

MAX_LABELLED_ROWS = 10_000
DIMENSIONS = 64
NEIGHBOURS = 10

_WORD_TERMS = 512
_SIZE_TERMS = 32
# Bytes outside these classes are treated as lowercase letters.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:",
    b"!?\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 1
_N_TERMS = _WORD_TERMS + _N_CLASSES**3 + 2 * _SIZE_TERMS
# Length is a weak signal on its own, so it is weighted lower than the other feature groups.
_LENGTH_WEIGHT = 0.2
# Weight of the prior (the positive label rate), which only matters when no neighbour has positive similarity.
_PRIOR_WEIGHT = 1e-6
_PRODUCTS_PER_BLOCK = 1 << 22


@dataclass(frozen=True)
class QualityModel:
    """k-NN model holding the latent space and each labelled document's unit vector and label. At most 3 MB by default."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_LABELLED_ROWS,
        dimensions: int = DIMENSIONS,
    ) -> "QualityModel":
        """Fit on at most ``max_rows`` documents drawn by :func:`~chatshelf.llm.labelled.sample_labelled_docs`."""
        sample = sample_labelled_docs(docs, labels, max_rows)
        packed_terms = block_udf(lambda: _pack_term_weights, "binary")(sample["text"])
        sample = (
            sample.select("order", "label", packed_terms.alias("terms"))
            .toArrow()
            .sort_by("order")
        )
        term_weights = np.frombuffer(
            b"".join(sample["terms"].to_pylist()), np.float32
        ).reshape(-1, _N_TERMS)

        centre = term_weights.sum(axis=0) / max(len(term_weights), 1)
        _, eigenvectors = np.linalg.eigh(
            term_weights.T @ term_weights - len(term_weights) * np.outer(centre, centre)
        )
        axes = eigenvectors[:, -max(1, min(dimensions, len(term_weights) - 1)) :].copy()
        return cls(
            centre,
            axes,
            project_to_unit_vectors(term_weights, centre, axes),
            sample["label"].to_numpy().astype(np.float32),
        )

    def score(self, docs: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
        """Add ``score``: the mean label of the nearest neighbours, weighted by cosine similarity clipped at 0.

        All neighbours tied for k-th place are included. A text without words scores 0. If the model has no
        labelled documents, all other texts score 0.5.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(self))
        score_udf = block_udf(
            lambda: partial(_predict_knn_scores, *broadcast_model.value, neighbours),
            "double",
        )
        return docs.withColumn("score", score_udf(text_or_empty()))


def project_to_unit_vectors(
    term_weights: np.ndarray, centre: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    """Project rows of term weights into the latent space and L2-normalise them."""
    vectors = (term_weights - centre) @ axes
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return each text's square-rooted relative term frequencies, giving each feature group unit norm before weighting."""
    words = Words(texts, NON_ALPHANUMERIC)

    def build_feature_group(
        text_indices: np.ndarray, terms: np.ndarray, n_terms: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_indices * n_terms + terms, minlength=len(texts) * n_terms
        ).reshape(-1, n_terms)
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    return np.hstack(
        [
            build_feature_group(
                words.text_of,
                (words.hashes % _WORD_TERMS).astype(np.int64),
                _WORD_TERMS,
            ),
            build_feature_group(*_class_trigrams(texts), _N_CLASSES**3),
            build_feature_group(
                words.text_of, _bit_lengths(_word_repeat_distances(words)), _SIZE_TERMS
            ),
            build_feature_group(
                np.arange(len(texts)), _bit_lengths(np.diff(words.bounds)), _SIZE_TERMS
            )
            * _LENGTH_WEIGHT,
        ]
    )


def _pack_term_weights(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in compute_term_weights(texts)])


def _predict_knn_scores(
    centre: np.ndarray,
    axes: np.ndarray,
    labelled: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
    texts: pa.Array,
) -> pa.Array:
    scores = np.full(len(texts), 0.5)
    if len(labels):
        vectors = project_to_unit_vectors(compute_term_weights(texts), centre, axes)
        kth_index = max(len(labels) - neighbours, 0)
        labels_and_ones = np.stack([labels, np.ones_like(labels)], axis=1)
        for rows in np.array_split(
            np.arange(len(texts)), len(texts) * len(labels) // _PRODUCTS_PER_BLOCK + 1
        ):
            similarities = vectors[rows] @ labelled.T
            similarities *= similarities >= np.maximum(
                np.partition(similarities, kth_index)[:, [kth_index]], 0
            )
            positive_weight, total_weight = (
                (similarities @ labels_and_ones).astype(float).T
            )
            scores[rows] = (positive_weight + _PRIOR_WEIGHT * labels.mean()) / (
                total_weight + _PRIOR_WEIGHT
            )
    has_words = pc.match_substring_regex(
        texts, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    )
    return pc.if_else(has_words, np.clip(scores, 0, 1), 0.0)


def _class_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and character-class trigram at each byte, padding texts with two newlines on each side."""
    class_by_byte = {
        byte: class_id
        for class_id, members in enumerate(_CHARACTER_CLASSES, 1)
        for byte in members
    }
    padded = b"\n\n".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
    codes = np.frombuffer(
        padded.translate(bytes(class_by_byte.get(byte, 0) for byte in range(256))),
        np.uint8,
    )
    trigrams = (
        codes[:-2].astype(np.int16) * _N_CLASSES + codes[1:-1]
    ) * _N_CLASSES + codes[2:]
    return sizes_to_parent_indices(pc.binary_length(texts).to_numpy() + 2), trigrams


def _word_repeat_distances(words: Words) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in the same text, or 0 if there is none."""
    word_ids = words.coded.indices.to_numpy().astype(np.int64)
    order = np.sort(word_ids << 32 | np.arange(len(word_ids))) & 0xFFFFFFFF
    previous, current = order[:-1], order[1:]
    is_repeat = (word_ids[previous] == word_ids[current]) & (
        words.text_of[previous] == words.text_of[current]
    )
    distances = np.zeros(len(word_ids), np.int64)
    distances[current] = (current - previous) * is_repeat
    return distances


def _bit_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each count."""
    return np.frexp(counts)[1]
