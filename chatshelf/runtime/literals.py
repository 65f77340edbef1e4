"""Small DataFrames built from literals. Unlike ``createDataFrame`` they need no Python worker and have a known size."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatshelf.functions.arrays import literal_array


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows of JSON-serializable values."""
    struct_type = StructType.fromDDL(schema)
    records = literal_array(
        (dict(zip(struct_type.names, row, strict=True)) for row in rows),
        struct_type.simpleString(),
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def distinct_values_table(
    spark: SparkSession, values: Iterable, column_ddl: str
) -> DataFrame:
    """Build a DataFrame of distinct values. ``column_ddl`` is the column's name and type, such as ``word string``."""
    return literal_table(spark, zip(dict.fromkeys(values)), column_ddl)
