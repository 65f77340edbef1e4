"""Distributed connected components for graphs of any size and topology.

Alternates small-star and large-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
The small-star step contracts all edges local to a task. Each step is materialized as a table.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.operators.joins import lookup_join
from chatshelf.runtime.scratch import RollingTable

EDGES_PER_TASK = 500_000

_EDGE_SCHEMA = "node bigint, component bigint"


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest node ID connected to it.

    Component roots (the smallest nodes) are omitted from the output. Edges with a null endpoint are ignored.
    """
    edge_table = RollingTable(links.sparkSession)
    parent_table = RollingTable(links.sparkSession)
    # Contract each batch before the shuffle, so a high-degree node keeps at most one outgoing edge per batch.
    links = (
        links.toDF("node", "component")
        .dropna()
        .mapInArrow(lambda batches: map(_contract_edges, batches), _EDGE_SCHEMA)
    )
    links, edge_counts = edge_table.replace_with_totals(links, n_links=F.count("*"))
    while edge_counts["n_links"]:
        n_buckets = math.ceil(edge_counts["n_links"] / links_per_task)
        buckets = links.groupBy(F.pmod(F.xxhash64("node"), F.lit(n_buckets)))
        links = edge_table.replace(
            buckets.applyInArrow(
                lambda bucket: pa.table(_contract_edges(bucket)), _EDGE_SCHEMA
            )
        )
        if n_buckets == 1:
            break

        parents_df = (
            links.groupBy("node").agg(F.min("component")).toDF("component", "parent")
        )
        parents_df, node_counts = parent_table.replace_with_totals(
            parents_df, n=F.count("*")
        )
        relabeled_df = lookup_join(links, parents_df, "component").withColumn(
            "component", F.coalesce("parent", "component")
        )
        links, edge_counts = edge_table.replace_with_totals(
            relabeled_df, n_links=F.count("*"), n_jumps=F.count("parent")
        )
        links = links.select("node", "component")
        if edge_counts["n_jumps"] == 0 and edge_counts["n_links"] == node_counts["n"]:
            break
    return links


def _contract_edges(links: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """Contract a batch of edges to one edge from each non-root node to the smallest node in its local component."""
    endpoints = np.concatenate(
        [links["node"].to_numpy(), links["component"].to_numpy()]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "component": nodes[root[is_child]]}
    )
