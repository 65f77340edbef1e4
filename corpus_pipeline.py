"""Corpus pipeline: toxicity filtering, exact and near-duplicate removal, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output, and the data folder containing the ``labels`` and
``benchmark`` tables. Filter stages return the retained rows with all columns unchanged. Null texts are treated as
empty: they are exact duplicates of each other, but never near duplicates. Deduplication keeps one row per group,
preferring rows with a non-null ID. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from chatshelf.llm.decontamination import drop_contaminated
from chatshelf.llm.exact_dedup import drop_exact_duplicates
from chatshelf.llm.jaccard_join import drop_near_duplicates
from chatshelf.llm.queries import tokenize_documents, train_toxicity_model
from chatshelf.llm.tables import read_table
from chatshelf.runtime.scratch import (
    RollingTable,
    short_lived_scratch,
    short_lived_shuffles,
)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text match, keeping the first document in each group."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the first document in each connected component of similar texts."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs, with a digest of the decoded text to verify a lossless round trip."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each output as Parquet to the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    staging_table = RollingTable(spark)
    for _, stage in STAGES:
        with short_lived_scratch(spark), short_lived_shuffles(spark):
            docs = staging_table.replace(stage(spark, docs, sf_dir))
    return docs
