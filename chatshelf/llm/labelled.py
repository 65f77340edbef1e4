"""Holdout splitting and sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.llm.texts import text_or_empty
from chatshelf.runtime.scratch import materialize

# Scores at or above this threshold map to label 1.
SCORE_THRESHOLD = 0.7


@dataclass(frozen=True)
class HoldoutSplit:
    """Holds out documents where the CRC-32 of the id string, modulo ``modulus``, equals ``remainder``."""

    modulus: int
    remainder: int

    def contains(self, id_col: str = "doc_id") -> Column:
        """Return whether a document is held out. Documents with a null id have no label and are never held out."""
        return (F.crc32(F.col(id_col).cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the rows outside the holdout set."""
        return labels.filter(~self.contains()).select(
            "doc_id", F.col(label_col).alias("label")
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Materialize a deterministic sample of up to ``max_rows`` rows with ``text``, ``label`` and a hashed ``order``.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate ids use their maximum
    label and text. Rows are deduplicated by text and label so that repeated texts are not overweighted.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduped = (
        texts.groupBy("doc_id", "label")
        .agg(F.max(text_or_empty()).alias("text"))
        .drop("doc_id")
        .distinct()
    )
    return materialize(deduped.withColumn("order", F.xxhash64("text", "label")))
