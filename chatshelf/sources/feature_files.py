"""Feature vectors as wide numeric CSV: one column per feature, then the target ``y``."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.sources.versions import VersionedFolder


def _header(feature_names: Sequence[str]) -> str:
    return ",".join([*feature_names, "y"])


def publish_feature_file(df: DataFrame, feature_names: Sequence[str], path: str) -> str:
    """Publish ``(features, y)`` rows as a new CSV version of a versioned folder and return the version's path.

    Numbers need no quoting, so each line is built as a single string. This avoids a plan with a thousand columns.
    """
    values = F.array_append(vector_to_array(F.col("features")), F.col("y"))
    lines_df = df.select(
        F.array_join(values.cast("array<string>"), ",").alias(_header(feature_names))
    )
    with VersionedFolder(df.sparkSession, path).publish() as version:
        lines_df.write.csv(version.path, header=True, sep="\t")
    return version.path


def read_feature_file(
    spark: SparkSession, path: str, feature_names: Sequence[str]
) -> DataFrame:
    """Read CSV files as ``(features, y)``. A mismatched header or a malformed line fails the job."""
    lines_df = spark.read.text(path).filter(F.col("value") != _header(feature_names))
    parsed_df = lines_df.select(
        "value", F.split("value", ",").try_cast("array<double>").alias("numbers")
    )
    is_valid = F.expr(
        f"size(numbers) = {len(feature_names) + 1} AND forall(numbers, number -> number IS NOT NULL)"
    )
    error_message = F.concat(F.lit("Not a line of this model's features: "), "value")
    validated_df = parsed_df.select(
        F.when(is_valid, F.col("numbers"))
        .otherwise(F.raise_error(error_message))
        .alias("numbers")
    )
    features = array_to_vector(F.slice("numbers", 1, len(feature_names)))
    return validated_df.select(
        features.alias("features"), F.element_at("numbers", -1).alias("y")
    )
