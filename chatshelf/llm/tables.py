"""Corpus table schemas and I/O, plus helpers for working safely alongside a caller's columns."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet``, which is expected to include those listed in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def temp_column_names(*prefixes: str) -> list[str]:
    """Return temporary column names with a random suffix to avoid collisions with the caller's columns."""
    suffix = uuid.uuid4().hex[:8]
    return [f"{prefix}_{suffix}" for prefix in prefixes]


def document_key() -> Column:
    """Return a join key that matches results to rows even with duplicate or null ids. Sorts by ``doc_id``, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("has_no_id"),
        "doc_id",
        F.xxhash64("text").alias("version"),
    )
