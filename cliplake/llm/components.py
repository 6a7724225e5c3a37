"""Distributed connected components for an edge list of any size and topology.

Every node is hashed to one of ``homes`` partitions. Two steps alternate, like the large-star and small-star operations
of Kiveris et al. (2014). Each runs union-find over all edges in its partition, so shallow components converge in one
or two iterations. Nodes point to the smallest node of their component in the same partition, and only these local hubs
point to the component's root (Park et al., 2016). This avoids skew: even a component with a third of all nodes is
never collected in a single task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    greatest,
    least,
)

from cliplake.llm.tasks import Batches, map_batches, compute_num_partitions
from cliplake.session import materialize

EDGES_PER_TASK = 2**19

# A prime modulus and a multiplier whose product fits in a long, so that Spark and NumPy compute the same hash.
_MODULUS, _MULTIPLIER = 2**31 - 1, 1583458089


def _assign_partition(nodes: np.ndarray | Column, homes: int) -> np.ndarray | Column:
    return (nodes % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % homes


def find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_local_graph(
    batches: Batches,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a partition's sorted nodes, both endpoints of its distinct edges, and each node's root.

    Endpoints and roots are indices into the sorted nodes.
    """
    edge_arrays = [
        np.column_stack([batch["node"], batch["parent"]]) for batch in batches
    ]
    nodes, endpoints = np.unique(
        np.concatenate([np.zeros((0, 2), np.int64), *edge_arrays]).ravel(),
        return_inverse=True,
    )
    larger, smaller = np.divmod(
        np.unique(endpoints[::2] * len(nodes) + endpoints[1::2]), max(len(nodes), 1)
    )
    return nodes, larger, smaller, find_local_roots(larger, smaller, len(nodes))


def _propose_roots(batches: Batches, homes: int) -> Batches:
    """Propose local roots for the nodes that this partition owns and for their larger neighbours.

    The partition must contain every edge of the nodes it owns.
    """
    batches = list(batches)
    if not batches:
        return
    nodes, larger, smaller, roots = _build_local_graph(iter(batches))
    is_owned = _assign_partition(nodes, homes) == batches[0]["home"][0].as_py()
    owned_non_roots = np.flatnonzero(is_owned & (roots != np.arange(len(nodes))))
    targets = np.union1d(owned_non_roots, larger[is_owned[smaller]])
    yield pa.record_batch({"node": nodes[targets], "parent": nodes[roots[targets]]})


def _merge_root_proposals(batches: Batches, homes: int) -> Batches:
    """Merge the roots proposed for a partition's nodes. It has converged if no node got two different proposals."""
    nodes, targets, _, roots = _build_local_graph(batches)
    _, hubs, group_ids = np.unique(
        roots * homes + _assign_partition(nodes, homes),
        return_index=True,
        return_inverse=True,
    )
    indices = np.arange(len(nodes))
    parents = np.where(hubs[group_ids] == indices, roots, hubs[group_ids])
    non_roots = indices[roots != indices]
    has_conflicts = np.full(len(non_roots), (np.diff(targets) == 0).any())
    columns = (
        nodes[non_roots],
        nodes[parents[non_roots]],
        nodes[roots[non_roots]],
        has_conflicts,
    )
    yield pa.record_batch(list(columns), names=["node", "parent", "root", "unsettled"])


def connected_components(
    edges: DataFrame, estimated_edges: int | None = None
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``). The roots themselves get no row.

    ``edges`` must have two long columns. It is counted to choose the number of partitions; pass ``estimated_edges`` to
    skip the count, so that it is evaluated only once.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .select(greatest("a", "b"), least("a", "b"))
    )
    num_partitions = compute_num_partitions(
        edges.sparkSession,
        edges.count() if estimated_edges is None else estimated_edges,
        EDGES_PER_TASK,
    )

    def partition_id(column: str) -> Column:
        return _assign_partition(col(column), num_partitions).cast("int")

    def merge_proposals(proposals: DataFrame) -> DataFrame:
        partitioned = proposals.repartitionById(num_partitions, partition_id("node"))
        schema = "node long, parent long, root long, unsettled boolean"
        return map_batches(
            partitioned, partial(_merge_root_proposals, homes=num_partitions), schema
        )

    # Deduplicate: all partitions of a large component emit the same hub edges, which would skew the root's partition.
    forest = (
        merge_proposals(oriented_edges.toDF("node", "parent"))
        .select("node", "parent")
        .distinct()
    )
    while True:
        endpoint_partitions = explode(
            array_distinct(array(partition_id("node"), partition_id("parent")))
        )
        partitioned = forest.select(
            "node", "parent", endpoint_partitions.alias("home")
        ).repartitionById(num_partitions, "home")
        proposals = map_batches(
            partitioned,
            partial(_propose_roots, homes=num_partitions),
            "node long, parent long",
        )
        forest = materialize(merge_proposals(proposals), "forest")
        if not forest.agg(bool_or("unsettled")).first()[0]:
            return forest.select("node", "root")
