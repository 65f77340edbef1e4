"""Jobs for matrix operations and sample statistics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from chatshelf.operators import matrices, moments
from chatshelf.runtime.scratch import output_path
from chatshelf.sources.tables import read_table
from chatshelf.sources.versions import publish_table

log = logging.getLogger(__name__)


def matrix_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each matrix pair in ``matrix_cells`` has compatible shapes, and report the multiplication cost."""
    return matrices.check_shapes(read_table(spark, data_dir, "matrix_cells"))


def matrix_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multiply each matrix pair in ``matrix_cells``. Write incompatible pairs and their shapes to ``refused_pairs``."""
    products, incompatible_pairs = matrices.multiply_pairs(
        read_table(spark, data_dir, "matrix_cells")
    )
    report_path = output_path(spark, output_dir, "refused_pairs")
    publish_table(incompatible_pairs, report_path)
    log.info("Any pairs that cannot be multiplied are listed in %s", report_path)
    return products


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix ``A^T A``, where ``A`` is the tall matrix whose rows are the ``embeddings``."""
    return matrices.gram_matrix(read_table(spark, data_dir, "embeddings"), "embedding")


def sample_skewness_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of each sample in ``sample_values``, rounded to two decimals."""
    summaries = moments.summarize_moments(
        read_table(spark, data_dir, "sample_values"), "sample_id", "x"
    )
    return moments.compute_shape_statistics(summaries, "sample_id")
