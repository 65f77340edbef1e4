"""Exact Jaccard verification of candidate set pairs, and clustering without enumerating every edge.

Two sets share an edge if ``100 * intersection >= percent * union``. The functions use two materialized tables:

- ``sets``: ``set_id``, ``group_id``, ``size``, ``reach`` (the number of its elements that also occur in other sets)
  and ``weights`` (a map from each shared part to its weight). Sets with the same size and prefix form a group.
- ``postings``: an inverted index on the join key ``token``, with the ``group_id``, a representative set as
  ``leader``, the set ``size``, and ``reach`` (the maximum overlap with a set whose first shared token is this one).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatshelf.llm.components import connected_components
from chatshelf.operators.joins import lookup_join
from chatshelf.runtime.scratch import materialize, materialize_with_metrics

SIMILARITY_PERCENT = 75
# A component with at least this many sets under one token is a large cluster, and is compared at cluster level first.
MIN_CLUSTER_SIZE = 32

_COMPONENT_COLUMNS = ["component", "other_component"]


def group_by_prefix(
    parts: DataFrame, sizes: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Build the candidate sets and their prefix postings from the shared parts and each set's ``size``.

    With elements ordered by ascending frequency, the first one shared by two similar sets lies in a short prefix of
    both. Elements unique to a set sort first, so a set with enough of them has no shared part in its prefix and is
    pruned.
    """
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("set_id").orderBy(F.desc("frequency"), F.desc("part"))
    )
    parts_by_set = parts.withColumn("reach", cumulative_weight).groupBy("set_id")
    set_parts = parts_by_set.agg(
        F.max("reach").alias("reach"),
        F.expr("collect_list(struct(reach, part, weight)) AS parts"),
    )

    def is_in_prefix(max_overlap: Column) -> Column:
        return 100 * max_overlap >= percent * F.col("size")

    prefix = F.sort_array(F.filter("parts", lambda part: is_in_prefix(part["reach"])))
    candidates = set_parts.join(sizes.select("set_id", "size"), "set_id").filter(
        is_in_prefix(F.col("reach"))
    )
    candidates = candidates.withColumns(
        {"weights": F.map_from_arrays("parts.part", "parts.weight"), "prefix": prefix}
    )
    sets = materialize(
        candidates.drop("parts").withColumn("group_id", F.xxhash64("size", "prefix"))
    )
    groups = sets.groupBy("group_id", "size", "prefix").agg(
        F.min("set_id").alias("leader")
    )
    postings = groups.selectExpr(
        "group_id", "leader", "size", "inline(prefix) AS (reach, token, weight)"
    )
    return sets.drop("prefix"), materialize(postings.drop("weight"))


def find_pivot_edges(sets: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Find edges by comparing each group with one pivot per token, the set with the highest ``reach / size``.

    This connects a near-duplicate cluster of any size in linear time.
    """
    pivot = F.max_by(
        F.struct("leader", "size", "reach"),
        F.struct(F.col("reach") / F.col("size"), "leader"),
    )
    pivots = materialize(
        postings.groupBy("token").agg(pivot.alias("pivot")).select("token", "pivot.*")
    )
    candidates = postings.join(_with_other_prefix(pivots), "token").filter(
        _passes_positional_filter(percent)
    )
    pivot_pairs = candidates.select(
        "group_id", F.col("other_leader").alias("other_set_id")
    ).distinct()
    return _verified(
        pivot_pairs.join(sets, "group_id").join(
            _with_other_prefix(sets), "other_set_id"
        ),
        percent,
    )


def complete_components(
    seed_edges: DataFrame, sets: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Return ``set_id`` and ``component`` (the smallest id in its connected component) for each non-root set.

    Starting from the components of ``seed_edges``, compare every pair that could still merge two components, so no
    connection is missed.
    """
    seed_components = connected_components(seed_edges.drop("similarity"))
    assigned = sets.join(
        seed_components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    assigned = materialize(
        assigned.withColumn("component", F.coalesce("component", "set_id"))
    )
    cross_edges = _find_cross_component_edges(assigned, postings, percent).drop(
        "similarity"
    )
    return connected_components(seed_components.union(cross_edges)).withColumnRenamed(
        "node", "set_id"
    )


def find_all_edges(sets: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Return one row per similar pair, with ``set_id``, ``other_set_id`` and ``similarity``."""
    return _find_cross_component_edges(
        sets.withColumn("component", F.col("set_id")), postings, percent
    )


def _find_cross_component_edges(
    sets: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Find edges between sets whose ``component`` differs. Between two large clusters, one edge may represent all.

    Pairs within a component are never generated.
    """
    subgroup_keys = ["group_id", "component"]
    other_subgroup_keys = [f"other_{name}" for name in subgroup_keys]
    posting_cols = ["token", *subgroup_keys, "size", "reach"]
    subgroups = sets.groupBy(subgroup_keys).agg(
        F.min("set_id").alias("leader"), F.count("*").alias("n_sets")
    )
    probes = materialize(postings.drop("leader").join(subgroups, "group_id"))
    # The smaller set in a pair must share a larger fraction of its elements, so fewer of its tokens are indexed.
    index = probes.filter(
        (100 + percent) * F.col("reach") >= 2 * percent * F.col("size")
    )
    # Check each probe against the other components' best-case bounds, and expand to their groups only if it passes.
    component_bounds = materialize(_aggregate_component_bounds(index))
    is_larger = F.struct("size", "component") > F.struct(
        "other_size", "other_component"
    )
    candidates = _join_candidates(probes, component_bounds, percent).filter(is_larger)

    def expand_and_verify(remaining: DataFrame) -> DataFrame:
        expanded = remaining.select(*posting_cols, "other_component").join(
            _with_other_prefix(index), ["token", "other_component"]
        )
        pairs = (
            expanded.filter(is_larger & _passes_positional_filter(percent))
            .select(*subgroup_keys, *other_subgroup_keys)
            .distinct()
        )
        return _verified(
            pairs.join(sets, subgroup_keys).join(
                _with_other_prefix(sets), other_subgroup_keys
            ),
            percent,
        )

    is_large_cluster = F.col("n_sets") >= MIN_CLUSTER_SIZE
    leader_pairs = _join_candidates(
        _aggregate_component_bounds(probes).filter(is_large_cluster),
        component_bounds.filter(is_large_cluster),
        percent,
    )
    leader_pairs = leader_pairs.selectExpr(
        *_COMPONENT_COLUMNS, "leader AS set_id", "other_leader AS other_set_id"
    ).distinct()
    leader_pairs, metrics = materialize_with_metrics(leader_pairs, n_pairs=F.count("*"))
    if not metrics["n_pairs"]:
        return expand_and_verify(candidates)
    cluster_edges, overlap_bounds = _compare_clusters(leader_pairs, sets, percent)
    bounded = lookup_join(candidates, overlap_bounds, _COMPONENT_COLUMNS).withColumn(
        "reach", F.least("reach", "limit")
    )
    return expand_and_verify(bounded.filter(_passes_positional_filter(percent))).union(
        cluster_edges
    )


def _aggregate_component_bounds(probes: DataFrame) -> DataFrame:
    """Return the minimum size, maximum reach, most promising leader and ``n_sets`` per token and component."""
    return probes.groupBy("token", "component").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.max_by("leader", F.struct(F.col("reach") / F.col("size"), "leader")).alias(
            "leader"
        ),
        F.sum("n_sets").alias("n_sets"),
    )


def _join_candidates(
    probes: DataFrame, component_bounds: DataFrame, percent: int
) -> DataFrame:
    is_cross_component = F.col("component") != F.col("other_component")
    return probes.join(_with_other_prefix(component_bounds), "token").filter(
        is_cross_component & _passes_positional_filter(percent)
    )


def _compare_clusters(
    leader_pairs: DataFrame, sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges between cluster leaders, and an upper bound (``limit``) on the overlap for each cluster pair.

    Two members can only share parts that occur in both clusters. If the leaders match, the limit is 0 so that no
    further pairs are compared.
    """
    member_keys = ["set_id", "component"]
    pairs = leader_pairs.join(sets, member_keys).join(
        _with_other_prefix(sets), [f"other_{name}" for name in member_keys]
    )
    edges = materialize(_verified(pairs, percent))
    matched = leader_pairs.join(edges, ["set_id", "other_set_id"], "left_semi")
    connected = (
        matched.select(_COMPONENT_COLUMNS)
        .union(matched.select(_COMPONENT_COLUMNS[::-1]))
        .withColumn("limit", F.lit(0))
    )

    clusters = leader_pairs.select(
        F.explode(F.array(*_COMPONENT_COLUMNS)).alias("component")
    ).distinct()
    set_parts = sets.select("component", F.map_entries("weights").alias("parts"))
    members = lookup_join(set_parts, clusters, "component", "left_semi")
    parts = materialize(
        members.selectExpr("component", "inline(parts) AS (token, weight)").distinct()
    )
    pair_parts = (
        leader_pairs.select(_COMPONENT_COLUMNS).distinct().join(parts, "component")
    )
    common_parts = pair_parts.join(
        _with_other_prefix(parts), ["other_component", "token"], "left_semi"
    )
    overlap_bounds = (
        common_parts.groupBy(_COMPONENT_COLUMNS)
        .agg(F.sum("weight").alias("limit"))
        .union(connected)
    )
    return edges, materialize(
        overlap_bounds.groupBy(_COMPONENT_COLUMNS).agg(F.min("limit").alias("limit"))
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != "token"}
    )


def _meets_threshold(overlap: Column, percent: int) -> Column:
    return (100 + percent) * overlap >= percent * (F.col("size") + F.col("other_size"))


def _passes_positional_filter(percent: int) -> Column:
    """Return whether a pair passes the positional filter, which subsumes the length filter."""
    return _meets_threshold(F.least("reach", "other_reach"), percent)


def _verified(pairs: DataFrame, percent: int) -> DataFrame:
    common_weights = F.map_zip_with(
        "weights",
        "other_weights",
        lambda _, left, right: F.when(left == right, left).otherwise(0),
    )
    overlap = F.aggregate(
        F.map_values(common_weights),
        F.lit(0).cast("bigint"),
        lambda acc, weight: acc + weight,
    )
    with_overlap = pairs.filter(F.col("set_id") != F.col("other_set_id")).withColumn(
        "overlap", overlap
    )
    similarity = F.col("overlap") / (
        F.col("size") + F.col("other_size") - F.col("overlap")
    )
    edges = with_overlap.filter(_meets_threshold(F.col("overlap"), percent))
    return edges.select("set_id", "other_set_id", similarity.alias("similarity"))
