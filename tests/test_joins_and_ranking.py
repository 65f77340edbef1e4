import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatshelf.operators.joins import _salt_counts, lookup_join
from chatshelf.operators.ranking import (
    number_rows,
    number_rows_per_group,
    sort_balanced,
    top_per_group,
)
from chatshelf.runtime.partitioning import fits_broadcast, with_row_id
from tests.helpers import assert_same_rows, make_df, collect_rows, settings_of


@pytest.fixture
def facts(spark):
    rng = random.Random(3)
    rows = [(rng.choice([7, 7, None, i % 40]), i % 5) for i in range(600)]
    return make_df(spark, rows, "key int, n int")


def get_largest_partition_fraction(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, as_if_large, how):
    lookup_df = make_df(
        spark, [(7, "a"), (7, "b"), (None, "c"), (8, "d")], "key int, value string"
    )
    assert_same_rows(
        lookup_join(facts, lookup_df, "key", how), facts.join(lookup_df, "key", how)
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, as_if_large):
    skewed_df = spark.range(64_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    assert (
        get_largest_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 0.5
    )
    assert (
        get_largest_partition_fraction(lookup_join(skewed_df, lookup_df, "key")) < 0.25
    )


def test_all_hot_keys_are_salted_with_many_shuffle_partitions(spark):
    key_counts_df = spark.range(9000).selectExpr(
        "id AS key", "if(id < 3000, 1000000, 1) AS count"
    )
    with settings_of(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert len(_salt_counts(key_counts_df, ["key"])) == 3000


def test_sort_spreads_tied_rows_across_partitions(spark, as_if_large):
    skewed_df = spark.range(64_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )
    assert get_largest_partition_fraction(sort_balanced(skewed_df, ["key"])) < 0.25


def test_row_ids_are_independent_of_input_order(facts):
    first_df, retry_df = (
        with_row_id(facts.coalesce(1).sortWithinPartitions(F.rand(seed)))
        for seed in (1, 2)
    )
    assert_same_rows(first_df, retry_df)


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_row_numbers_are_consecutive_across_partitions(spark, facts, as_if_large):
    order_by = [F.desc_nulls_last("key"), "n"]
    assert_same_rows(
        number_rows(facts, order_by),
        facts.withColumn("place", F.row_number().over(Window.orderBy(*order_by))),
    )


def test_row_numbers_restart_in_each_group(spark, facts, as_if_large):
    expected_df = facts.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("n")))
    )
    assert_same_rows(number_rows_per_group(facts, ["key"], [F.desc("n")]), expected_df)


def test_top_per_group_breaks_cutoff_ties_by_smaller_key(spark):
    df = make_df(
        spark,
        [("ann", "c", 1), ("ann", "b", 1), ("ann", "z", 2)],
        "author string, item string, n int",
    )
    top_df = top_per_group(df, ["author"], [F.desc("n"), "item"], 2)
    assert_same_rows(top_df.select("item", "place"), [("z", 1), ("b", 2)])
