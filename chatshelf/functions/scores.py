"""Column expressions that turn a model's raw scores into classes, probabilities and labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score. Ties resolve to the first occurrence."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def top_probability(scores: Column) -> Column:
    """Return the highest softmax probability. The maximum score is subtracted first to avoid overflow in ``exp``."""
    return 1 / F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - F.array_max(scores))
    )


def softmax(scores: Column) -> Column:
    """Convert an array of scores to class probabilities."""
    return F.transform(
        scores,
        lambda score: F.exp(score - F.array_max(scores)) * top_probability(scores),
    )


def map_labels(class_index: Column, labels: Mapping[int, str]) -> Column:
    """Map a class index to its label, or to null if it has none."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for pair in labels.items() for part in pair)),
        class_index,
    )


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``, preserving nulls."""
    return (
        F.when(value < lower, float(lower))
        .when(value > upper, float(upper))
        .otherwise(value)
    )
