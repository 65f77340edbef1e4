"""Column expressions that build arrays."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike ``lit(list)``, this sends all values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once, even if it is reused inside loops and branches."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def collect_in_order(value: Column, *order_by: Column | str) -> Column:
    """Aggregate the non-null values of a group into an array sorted by ``order_by``."""
    entry = F.when(value.isNotNull(), F.struct(*order_by, value.alias("value")))
    return F.sort_array(F.collect_list(entry))["value"]


def vector_entries(vector: Column) -> Column:
    """Return the stored entries of a sparse or dense Spark ML vector as an array of ``(index, value)`` structs."""
    vector_struct = F.unwrap_udt(vector)

    def build_entry(value: Column, position: Column) -> Column:
        return F.struct(
            F.coalesce(vector_struct["indices"][position], position).alias("index"),
            value.alias("value"),
        )

    return F.transform(vector_struct["values"], build_entry)
