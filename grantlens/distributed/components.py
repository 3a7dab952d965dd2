"""Connected components of a graph represented as an edge list."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.distributed.joins import lookup
from grantlens.distributed.staging import materialize

# Pickle the task functions below by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` that is connected to another with its `component`, the smallest reachable node ID.

    `edges_df` has the bigint columns `node` and `neighbour`. Each component is contracted to a star
    rooted at its smallest node by alternating the two steps of Kiveris et al. (2014): connect a node's
    smaller neighbours to the smallest of them, then repoint each edge to its grandparent. This converges
    in a polylogarithmic number of iterations regardless of path length. Edges are partitioned by their
    larger endpoint and merged before the shuffle, so no task receives all edges of a high-degree node.
    """
    edges = edges_df.select("node", F.col("neighbour").alias("parent")).mapInArrow(
        _contract_to_stars, _EDGE_SCHEMA
    )
    while True:
        edges_by_node = edges.repartition("node").sortWithinPartitions("node")
        contracted = edges_by_node.mapInArrow(
            _contract_to_stars, _EDGE_SCHEMA
        ).distinct()
        edges = materialize(contracted)
        node_stats = materialize(
            edges.groupBy("node").agg(
                F.min("parent").alias("least"), F.count("*").alias("links")
            )
        )
        grandparents = node_stats.select(
            F.col("node").alias("parent"), F.col("least").alias("grandparent")
        )
        with_grandparents = lookup(edges, grandparents, "parent", "left")
        multi_parent_nodes = node_stats.filter(F.col("links") > 1).select("node")
        multi_hop_nodes = with_grandparents.filter(
            F.col("grandparent").isNotNull()
        ).select("node")
        if multi_parent_nodes.union(multi_hop_nodes).count() == 0:
            roots = edges.select("parent").distinct().select("parent", "parent")
            return edges.union(roots).toDF("node", "component")
        edges = with_grandparents.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = nodes != nodes[root]
    return nodes[non_root_mask], nodes[root[non_root_mask]]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch's edges to stars. The last edge is carried over because its node may span batches."""
    last_edge = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack(
            [last_edge, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
        last_edge = edges[:, -1:]
        yield pa.record_batch(
            list(compute_star_edges(*edges)), names=["node", "parent"]
        )
