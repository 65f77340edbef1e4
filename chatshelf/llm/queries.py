"""Jobs that run each corpus operator on a data directory with default settings, returning one flat row per document."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.llm.bpe import BytePairCodec, count_ids
from chatshelf.llm.decontamination import find_contamination
from chatshelf.llm.exact_dedup import find_exact_duplicates
from chatshelf.llm.jaccard_join import find_near_duplicates
from chatshelf.llm.labelled import SCORE_THRESHOLD, HoldoutSplit
from chatshelf.llm.license_scan import find_licenses
from chatshelf.llm.passage_dedup import remove_duplicate_passages
from chatshelf.llm.personal_data import find_personal_data
from chatshelf.llm.quality import QualityModel
from chatshelf.llm.secret_scan import GENERIC_RULES, find_secrets
from chatshelf.llm.tables import read_table
from chatshelf.llm.toxicity import ToxicityModel

QUALITY_HOLDOUT = HoldoutSplit(modulus=4, remainder=2)
TOXICITY_HOLDOUT = HoldoutSplit(modulus=3, remainder=1)
TOKENIZER_FILE = "byte_bpe_50k.json"


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    duplicates = find_exact_duplicates(_read_documents(spark, data_dir))
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination: overlap size, matched items and match positions."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    match_lengths = F.transform("matches", lambda match: match["end"] - match["start"])
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(match_lengths), F.lit(0)).alias("longest_match"),
        _format_spans(F.col("matches"), ["item_id", "start", "end"]).alias("matches"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and its connected component of near-duplicates."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest for the generic rules."""
    return _build_span_report(
        find_secrets(_read_documents(spark, data_dir)),
        "secrets",
        [rule.kind for rule in GENERIC_RULES],
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personal data spans in each document, with counts and a digest for the four most common kinds."""
    scanned_docs = find_personal_data(_read_documents(spark, data_dir))
    return _build_span_report(
        scanned_docs, "personal_data", ["email", "ip", "card", "phone"]
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize_documents(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's packed ``ids``, token count and digests. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    codec = BytePairCodec(docs.sparkSession, f"{resolved_dir}/{TOKENIZER_FILE}")
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        count_ids("coded.ids").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and return the remaining text and the removed spans."""
    return remove_duplicate_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.col("n_removed_words") > 0).alias("has_repeats"),
        "n_removed_words",
        _format_spans(F.col("removed"), ["start", "end"]).alias("removed_spans"),
        "text",
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and whether it contains only licence text."""
    return find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "is_license",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the holdout set."""
    docs = _read_documents(spark, data_dir)
    model = QualityModel.fit(
        docs,
        QUALITY_HOLDOUT.training_labels(
            read_table(spark, data_dir, "labels"), "quality"
        ),
    )
    return _build_score_report(model.score(docs), QUALITY_HOLDOUT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the holdout set."""
    return _build_score_report(
        train_toxicity_model(spark, data_dir).score(_read_documents(spark, data_dir)),
        TOXICITY_HOLDOUT,
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents and training labels in ``data_dir``."""
    labels = TOXICITY_HOLDOUT.training_labels(
        read_table(spark, data_dir, "labels"), "toxic"
    )
    return ToxicityModel.fit(_read_documents(spark, data_dir), labels)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_spans(spans: Column, fields: Sequence[str]) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )


def _build_span_report(
    scanned_docs: DataFrame, spans_col: str, counted_kinds: list[str]
) -> DataFrame:
    def filter_spans(kinds: list[str]) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(kinds))

    fields = ["kind", "start", "end"]
    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_spans([kind])).cast("bigint").alias(f"n_{kind}")
            for kind in counted_kinds
        ),
        F.sha2(_format_spans(filter_spans(counted_kinds), fields), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col(spans_col), fields).alias("spans"),
    )


def _build_score_report(scored_docs: DataFrame, holdout: HoldoutSplit) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id",
        holdout.contains().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
