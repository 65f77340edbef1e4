"""Population skewness and excess kurtosis of grouped values, numerically stable at any offset and scale.

A sample's *summary* holds its size ``n``, its range ``low`` to ``high``, and the ``mean`` and central
moments ``m2``, ``m3`` and ``m4`` of its values after min-max scaling to [0, 1]. Scaling changes neither
statistic, but prevents precision loss from large offsets and overflow in the fourth powers.
"""

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatshelf.operators.joins import lookup_join, materialize_if_large

SUMMARY_SCHEMA = (
    "n bigint, low double, high double, mean double, m2 double, m3 double, m4 double"
)


def _fraction_of_range(start: str, end: str, low: str, high: str) -> str:
    """Build SQL for ``(end - start) / (high - low)``, 0 for a zero-width range. Halve huge values to avoid overflow."""
    halved = f"({end} / 2 - {start} / 2) / ({high} / 2 - {low} / 2)"
    return f"""CASE {high} - {low}
        WHEN 0 THEN {end} - {start} WHEN double('inf') THEN {halved} ELSE ({end} - {start}) / ({high} - {low}) END"""


def summarize_moments(df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute one summary per key, even for keys with no valid values. Null, NaN and infinite values are ignored."""
    finite = df.selectExpr(
        key, f"if(abs(double({value})) < double('inf'), double({value}), NULL) AS x"
    )
    ranges = materialize_if_large(
        finite.groupBy(key).agg(F.min("x").alias("low"), F.max("x").alias("high"))
    )
    scaled = lookup_join(finite, ranges, key).withColumn(
        "u", F.expr(_fraction_of_range("low", "x", "low", "high"))
    )
    return scaled.groupBy(key).agg(
        F.count("x").alias("n"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.avg("u").alias("mean"),
        F.var_pop("u").alias("m2"),
        F.expr("coalesce(skewness(u), 0) * pow(var_pop(u), 1.5) AS m3"),
        F.expr("coalesce(kurtosis(u) + 3, 0) * pow(var_pop(u), 2) AS m4"),
    )


def merge_moment_summaries(partials: DataFrame, key: str) -> DataFrame:
    """Merge a small number of partial summaries per key into a single summary (Pébay, 2008)."""
    window = f"OVER (PARTITION BY {key})"
    rescaled = partials.selectExpr(
        "*", f"min(low) {window} AS all_low", f"max(high) {window} AS all_high"
    ).selectExpr(
        "*",
        f"{_fraction_of_range('low', 'high', 'all_low', 'all_high')} AS scale",
        f"{_fraction_of_range('all_low', 'low', 'all_low', 'all_high')} + scale * mean AS centre",
    )
    shifted = rescaled.selectExpr(
        "*", f"centre - try_divide(sum(n * centre) {window}, sum(n) {window}) AS shift"
    )

    def merge_moment(order: int) -> Column:
        terms = [
            f"{comb(order, k)} * m{k} * pow(scale, {k}) * pow(shift, {order - k})"
            for k in range(2, order + 1)
        ]
        return F.expr(
            f"try_divide(sum(n * (pow(shift, {order}) + {' + '.join(terms)})), sum(n)) AS m{order}"
        )

    return shifted.groupBy(key).agg(
        F.sum("n").alias("n"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.expr("try_divide(sum(n * centre), sum(n)) AS mean"),
        *(merge_moment(order) for order in (2, 3, 4)),
    )


def _round_statistic(statistic: str, has_variance: str, decimals: int) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return F.expr(f"if({has_variance}, bround({statistic}, {decimals}) + 0D, NULL)")


def compute_shape_statistics(
    summaries: DataFrame, key: str, decimals: int = 2
) -> DataFrame:
    """Return ``(key, n, skewness, kurtosis)``. Both statistics are null with fewer than two distinct values."""
    return summaries.select(
        key,
        "n",
        _round_statistic("m3 / pow(m2, 1.5)", "low < high", decimals).alias("skewness"),
        _round_statistic("m4 / pow(m2, 2) - 3", "low < high", decimals).alias(
            "kurtosis"
        ),
    )


def shape_aggregates(value: str, decimals: int) -> list[Column]:
    """Build single-pass ``skewness`` and ``kurtosis`` aggregates for moderate values such as counts and ratings."""
    has_variance = f"min({value}) < max({value})"
    return [
        _round_statistic(f"{name}({value})", has_variance, decimals).alias(name)
        for name in ("skewness", "kurtosis")
    ]
