"""Incremental skewness and kurtosis over a stream of sample values."""

from pyspark.sql import DataFrame, SparkSession

from chatshelf.operators.moments import (
    SUMMARY_SCHEMA,
    merge_moment_summaries,
    compute_shape_statistics,
    summarize_moments,
)
from chatshelf.streaming.job import IncrementalJob


class SampleMoments(IncrementalJob):
    """Maintain seven summary statistics per sample to derive skewness and kurtosis without storing raw values."""

    source = "sample_values"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.summaries = self._table(
            "summaries", f"sample_id bigint, {SUMMARY_SCHEMA}", ["sample_id"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select("sample_id", "x")

    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        batch_summaries = summarize_moments(batch_df, "sample_id", "x")
        self.summaries.merge(
            batch_id,
            batch_summaries,
            lambda partials: merge_moment_summaries(partials, "sample_id"),
        )

    def result(self) -> DataFrame:
        return compute_shape_statistics(self.summaries.read(), "sample_id")
