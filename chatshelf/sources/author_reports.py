"""Ranked reports, partitioned by author hash so that one author's report can be read without a full scan."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatshelf.runtime.files import list_names, read_json, write_json
from chatshelf.runtime.partitioning import get_shuffle_partitions
from chatshelf.sources.versions import VersionedFolder

# Number of hex digits in the partition key: 1 gives 16 shared folders; 32 gives one folder per author.
SHARED_FOLDER_DIGITS = 1
PER_AUTHOR_FOLDER_DIGITS = 32


def publish_author_reports(
    reports_df: DataFrame,
    path: str,
    folder_digits: int = SHARED_FOLDER_DIGITS,
    batch: str = "",
) -> None:
    """Overwrite the reports in a versioned folder, clustered by author and sorted by ``place``.

    The partition key is a prefix of the SHA-256 hash of the author name, and the name itself stays in the data.
    Names can therefore contain slashes or emoji, be empty, or differ only in case.
    """
    spark = reports_df.sparkSession
    keyed_df = reports_df.withColumn(
        "author_key", F.substring(F.sha2("author", 256), 1, folder_digits)
    )
    partitioned_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(reports_df), "author_key", "author"
    )
    sorted_df = partitioned_df.sortWithinPartitions("author_key", "author", "place")
    with VersionedFolder(spark, path).publish(batch) as version:
        sorted_df.write.partitionBy("author_key").parquet(version.path)
        write_json(
            spark,
            f"{version.path}/_layout.json",
            {"digits": folder_digits, "schema": reports_df.schema.toDDL()},
        )


def update_author_reports(
    reports_df: DataFrame, path: str, authors: Sequence[str]
) -> None:
    """Replace the reports of ``authors`` and keep the rest. A listed author's report is deleted if it has no new rows."""
    spark = reports_df.sparkSession
    if VersionedFolder(spark, path).newest():
        reports_df = reports_df.unionByName(
            read_author_reports(spark, path).filter(
                ~F.col("author").isin(list(authors))
            )
        )
    publish_author_reports(reports_df, path, PER_AUTHOR_FOLDER_DIGITS)


def read_author_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest reports for all authors."""
    version_path = VersionedFolder(spark, path).latest()
    schema = read_json(spark, f"{version_path}/_layout.json")["schema"]
    return spark.read.schema(schema).parquet(version_path, recursiveFileLookup=True)


def read_author_report(spark: SparkSession, path: str, author: str) -> DataFrame:
    """Read one author's report, sorted by ``place``, scanning only that author's partition."""
    version_path = VersionedFolder(spark, path).latest()
    layout = read_json(spark, f"{version_path}/_layout.json")
    partition_path = f"{version_path}/author_key={hashlib.sha256(author.encode()).hexdigest()[: layout['digits']]}"
    if not list_names(spark, partition_path):
        return spark.createDataFrame([], layout["schema"])
    return (
        spark.read.schema(layout["schema"])
        .parquet(partition_path)
        .filter(F.col("author") == author)
        .orderBy("place")
    )
