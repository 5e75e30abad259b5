"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.hashing import random_long
from corpusmill.workspace import materialize, materialize_and_count

# Contract the graph until at most this many edges (8 MB) remain, then finish in a single task.
LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` holds the endpoints ``a`` and ``b``. In each iteration, every node merges into the
    node with the lowest random priority among itself and its neighbours. This shrinks any graph by
    a constant fraction, so even a long chain needs few iterations. Each iteration is materialized
    to shared storage, and the edges of high-degree nodes are pre-aggregated before the shuffle.
    """
    edges, n_edges = _materialize_edges(edges)
    leader_mappings = []
    while n_edges > LINKS_PER_TASK:
        leader_mappings.append(
            materialize(_choose_leaders(edges, len(leader_mappings)), "leaders")
        )
        edges, n_edges = _materialize_edges(_contract_edges(edges, leader_mappings[-1]))
    components = edges.coalesce(1).mapInArrow(
        _find_local_components, "node bigint, component bigint"
    )
    for leaders in reversed(leader_mappings):
        joined = leaders.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    components = materialize(components, "components")
    return _relabel_by_min_node(components) if leader_mappings else components


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    return materialize_and_count(
        edges.filter("a != b").select("a", "b"), F.lit(True), "links"
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    priority_a, priority_b = (
        random_long(iteration, "contraction", endpoint) for endpoint in "ab"
    )
    edge_leader = F.when(priority_a < priority_b, F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        edge_leader.alias("leader"),
        F.least(priority_a, priority_b).alias("lot"),
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "lot").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(leaders.toDF(endpoint, f"new_{endpoint}"), endpoint)
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return edges.select(*endpoints).distinct()


def _relabel_by_min_node(components: DataFrame) -> DataFrame:
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("name")), "names"
    )
    relabelled = components.join(min_nodes, "component").select(
        "node", F.col("name").alias("component")
    )
    return materialize(relabelled, "components")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    a, b = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
