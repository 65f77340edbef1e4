"""Co-occurrence counts, computed as the tiled product of a sparse membership matrix and its transpose."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.operators.joins import lookup_join
from chatshelf.operators.ranking import top_per_group
from chatshelf.runtime.partitioning import get_shuffle_partitions
from chatshelf.runtime.scratch import materialize, materialize_with_metrics

# Target maximum number of members from one set or group along each tile dimension.
TILE_SIZE = 1024

_TILES_PER_TASK = 8


def count_cooccurrences(sets: DataFrame, tile_side: int = TILE_SIZE) -> DataFrame:
    """Return ``(a, b, together)`` with ``a < b``: the total ``weight`` of sets whose sorted ``members`` contain both.

    Each set is split into tiles, which are repartitioned and partially aggregated within each task, so
    that large sets do not cause skew and only partial sums are shuffled.
    """
    starts = f"sequence(1, greatest(size(members), 1), {tile_side})"
    chunks = sets.filter("size(members) > 1").selectExpr(
        "weight",
        f"transform({starts}, start -> slice(members, start, {tile_side})) AS strips",
    )
    rows = chunks.selectExpr(
        "weight", "strips", "posexplode(strips) AS (strip_no, left)"
    )
    tiles = rows.selectExpr(
        "weight", "left", "explode(slice(strips, strip_no + 1, size(strips))) AS right"
    )
    pairs = _explode_tile_pairs(
        tiles.repartition(get_shuffle_partitions(sets), "left", "right")
    )
    return (
        pairs.filter("a < b").groupBy("a", "b").agg(F.sum("weight").alias("together"))
    )


def top_cooccurring_members(
    memberships: DataFrame, k: int, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return ``(a, place, b, shared)``: the exact top ``k`` neighbors ``b`` of each member ``a`` by shared groups.

    ``memberships`` must have distinct ``(group, member)`` rows. Ties go to the smaller ``b``. The product is split
    into a grid of tiles, each fully aggregated by one task, so only its top ``k`` rows per member are shuffled.

    A group is *large* if its size exceeds both ``tile_side`` and the square root of the membership count; there may
    be any number of these. A member's *signature* lists its large groups. A neighbor that shares only large groups
    with ``a`` can qualify only if it is in the top ``k`` by that overlap alone, which is computed once per distinct
    signature. The cost of a large group is thus quadratic in its signature count, which never exceeds its size.
    """
    memberships, totals = materialize_with_metrics(memberships, n=F.count("*"))
    large = (
        memberships.groupBy("group")
        .count()
        .filter(F.col("count") > max(tile_side, math.isqrt(totals["n"])))
    )
    large_groups, large_group_metrics = materialize_with_metrics(
        large.select("group"), n=F.count("*")
    )
    if not large_group_metrics["n"]:
        return _top_k_neighbors(_count_shared_groups(memberships, tile_side), k)

    by_member = lookup_join(memberships, large_groups, "group", "left_semi").groupBy(
        "member"
    )
    signatures = materialize(
        by_member.agg(F.sort_array(F.collect_list("group")).alias("signature"))
    )
    small_groups = lookup_join(
        lookup_join(memberships, large_groups, "group", "left_anti"),
        signatures,
        "member",
    ).selectExpr(
        "group",
        "struct(member AS id, coalesce(signature, array()) AS signature) AS member",
    )
    small_group_pairs = _count_shared_groups(
        materialize(small_groups), tile_side
    ).selectExpr(
        "a.id AS a",
        "b.id AS b",
        "shared + size(array_intersect(a.signature, b.signature)) AS shared",
    )
    candidates = (
        _top_k_neighbors(small_group_pairs, k)
        .drop("place")
        .union(_top_neighbors_from_large_groups(signatures, k, tile_side))
    )
    return _top_k_neighbors(
        candidates.groupBy("a", "b").agg(F.max("shared").alias("shared")), k
    )


def _top_k_neighbors(counts: DataFrame, k: int) -> DataFrame:
    return top_per_group(counts, ["a"], [F.desc("shared"), "b"], k).select(
        "a", "place", "b", "shared"
    )


def _explode_tile_pairs(tiles: DataFrame) -> DataFrame:
    return tiles.withColumn("a", F.explode("left")).withColumn("b", F.explode("right"))


def _count_shared_groups(memberships: DataFrame, grid_size: int) -> DataFrame:
    """Return ``(a, b, shared)`` for ``a != b`` by computing the upper triangle of the tile grid and mirroring it."""
    buckets = memberships.groupBy("group", F.pmod(F.xxhash64("member"), grid_size)).agg(
        F.collect_list("member")
    )
    rows = buckets.toDF("group", "i", "left")
    columns = buckets.toDF("group", "j", "right")
    tiles = (
        rows.join(columns, "group")
        .filter("i <= j")
        .repartition(get_shuffle_partitions(memberships), "i", "j")
    )
    triangle = (
        _explode_tile_pairs(tiles)
        .filter("i < j OR a < b")
        .groupBy("i", "j", "a", "b")
        .agg(F.count("*").alias("shared"))
    )
    return triangle.selectExpr("stack(2, a, b, b, a) AS (a, b)", "shared")


def _top_neighbors_from_large_groups(
    signatures: DataFrame, k: int, tile_side: int
) -> DataFrame:
    """Return ``(a, b, shared)`` for each member's top neighbors, counting only large groups."""
    # Each signature class is identified by its smallest member. Keep k + 1 members to allow for the self-match.
    top_members = top_per_group(signatures, ["signature"], ["member"], k + 1).groupBy(
        "signature"
    )
    classes = materialize(
        top_members.agg(
            F.min("member").alias("kind"), F.collect_list("member").alias("members")
        )
    )
    class_pairs = _count_shared_groups(
        classes.selectExpr("explode(signature) AS group", "kind AS member"), tile_side
    )
    # Classes rank in the same order as their smallest members, so the top classes contain the top neighbors.
    overlaps = (
        _top_k_neighbors(class_pairs, k)
        .drop("place")
        .union(classes.selectExpr("kind", "kind", "size(signature)"))
    )
    candidates = lookup_join(overlaps, classes.selectExpr("kind AS b", "members"), "b")
    neighbors = _top_k_neighbors(
        candidates.selectExpr("a", "explode(members) AS b", "shared"), k + 1
    )
    by_signature = materialize(
        neighbors.join(classes.selectExpr("kind AS a", "signature"), "a").drop(
            "a", "place"
        )
    )
    return (
        lookup_join(signatures, by_signature, "signature")
        .selectExpr("member AS a", "b", "shared")
        .filter("a != b")
    )
