"""Strongly connected components (SCCs) by divide and conquer.

Edges that trivially lie on no cycle are trimmed, and the rest are split into weakly connected subgraphs that tasks
solve independently. To split a subgraph that is too large for one task, its nodes get random IDs and each is labeled
with the minimum ID found upstream and the minimum found downstream. This allows two safe reductions:

- A node whose two labels refer to the same node lies on a cycle with it, and is contracted into it.
- Once label propagation converges, all nodes on a cycle have the same labels, so edges between differently
  labeled nodes can be dropped.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.frames import union_all
from ledgerloom.operators.graph.components import connected_components, label_components
from ledgerloom.operators.graph.in_task import EDGES_PER_TASK, find_cycles
from ledgerloom.operators.materialize import LoopState, broadcast_if_small, materialize

EXACT_STEPS = 24
TRIM_PASSES = 2
_COMPONENT_KEYS = ["scope", "piece"]


def strong_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK, exact_steps: int = EXACT_STEPS
) -> DataFrame:
    """Return one row per `scope` and `node` on a cycle, with its `component` (the minimum node ID) and `size`.

    Edges must be distinct, and each scope is an independent graph. Subgraphs of up to `task_edges` edges are solved
    in a single task; larger ones are split across the cluster until they fit. Each iteration may search `exact_steps`
    further than the previous one, which guarantees progress. Neither parameter affects the result.
    """
    subgraphs = materialize(_trim_and_label_components(edges))
    state = LoopState(edges.sparkSession)
    local_sccs, root_maps = [], []
    for iteration in itertools.count(1):
        oversized = broadcast_if_small(
            subgraphs.groupBy(*_COMPONENT_KEYS)
            .count()
            .filter(F.col("count") > task_edges)
        )
        small_subgraphs = subgraphs.join(
            oversized, _COMPONENT_KEYS, "left_anti"
        ).groupBy(*_COMPONENT_KEYS)
        local_sccs.append(
            materialize(
                small_subgraphs.applyInArrow(
                    find_cycles, "scope binary, node binary, root binary"
                )
            )
        )
        if oversized.isEmpty():
            break
        root_map, remaining_edges = _contract_graph(
            subgraphs.join(oversized, _COMPONENT_KEYS, "left_semi"),
            seed=iteration,
            steps=iteration * exact_steps,
        )
        root_maps.append(root_map)
        subgraphs, _ = state.store(remaining_edges, edges=F.count("*"))

    members = union_all(local_sccs)
    for root_map in reversed(root_maps):
        root_lookup = broadcast_if_small(
            members.selectExpr("scope", "node AS root", "root AS final")
        )
        resolved = root_map.join(root_lookup, ["scope", "root"], "left").selectExpr(
            "scope", "node", "nvl(final, root) AS root"
        )
        members = members.unionByName(resolved).distinct()
    return (
        label_components(members, ["scope", "root"])
        .filter("size > 1")
        .select("scope", "node", "component", "size")
    )


def _trim_and_label_components(edges: DataFrame) -> DataFrame:
    """Trim edges at source and sink nodes, and label the rest with their weakly connected component as `piece`.

    Nodes are keyed by hash. A collision can only retain an extra edge or merge two subgraphs; neither changes the SCCs.
    """
    state = LoopState(edges.sparkSession)
    edges = edges.withColumns(
        {
            f"{endpoint}_key": F.xxhash64("scope", endpoint)
            for endpoint in ("src", "dst")
        }
    )
    for _ in range(TRIM_PASSES):
        endpoints = edges.selectExpr("stack(2, src_key, 1, dst_key, 2) AS (key, role)")
        internal_nodes = broadcast_if_small(
            endpoints.groupBy("key")
            .agg(F.bit_or("role").alias("roles"))
            .filter("roles = 3")
            .select("key")
        )
        for key in ("src_key", "dst_key"):
            edges = edges.join(internal_nodes.toDF(key), key, "left_semi")
        edges, _ = state.store(edges, edges=F.count("*"))
    components = connected_components(
        edges.selectExpr("src_key AS src", "dst_key AS dst")
    )
    labeled_edges = edges.join(
        broadcast_if_small(components.selectExpr("node AS src_key", "component")),
        "src_key",
        "left",
    )
    return labeled_edges.selectExpr(
        "scope", "src", "dst", "nvl(component, src_key) AS piece"
    )


def _contract_graph(
    edges: DataFrame, seed: int, steps: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes contracted into a `root` and the edges of the contracted graph, each with its `piece`."""
    nodes = materialize(
        edges.selectExpr("scope", "explode(array(src, dst)) AS node")
        .distinct()
        .sortWithinPartitions(F.xxhash64(F.lit(seed), "node"))
        .withColumn("number", F.monotonically_increasing_id() + 1)
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            nodes.toDF("scope", endpoint, f"{endpoint}_number"), ["scope", endpoint]
        )
    edges = materialize(edges.select("scope", "src_number", "dst_number"))

    # Negative IDs represent the same nodes in the reversed graph, so one loop handles both directions.
    signed_edges = edges.selectExpr(
        "stack(2, src_number, dst_number, -dst_number, -src_number) AS (giver, taker)"
    )
    initial_labels = nodes.selectExpr(
        "stack(2, number, -number) AS taker", "number AS mark", "true AS is_new"
    )
    exact_labels = _propagate_labels(
        initial_labels, signed_edges, steps, whole_groups=False
    )
    converged_labels = _propagate_labels(
        exact_labels, signed_edges, math.inf, whole_groups=True
    )

    cycle_nodes = _aggregate_labels_by_node(exact_labels).filter(
        "upstream = downstream"
    )
    roots = cycle_nodes.join(
        nodes.selectExpr("number AS upstream", "node AS root"), "upstream"
    ).select("number", "root")
    subgraph_ids = _aggregate_labels_by_node(converged_labels).select(
        "number", F.xxhash64("upstream", "downstream").alias("piece")
    )
    assignments = materialize(
        nodes.join(roots, "number", "left").join(subgraph_ids, "number")
    )
    sources, targets = (
        assignments.selectExpr(
            f"number AS {endpoint}_number", f"nvl(root, node) AS {endpoint}", "piece"
        )
        for endpoint in ("src", "dst")
    )
    remaining_edges = (
        edges.join(sources, "src_number")
        .join(targets, ["dst_number", "piece"])
        .filter("src != dst")
    )
    return (
        assignments.filter("root IS NOT NULL"),
        remaining_edges.select(*_COMPONENT_KEYS, "src", "dst").distinct(),
    )


def _aggregate_labels_by_node(labels: DataFrame) -> DataFrame:
    return labels.groupBy(F.abs("taker").alias("number")).agg(
        F.expr("min(mark) FILTER (WHERE taker > 0) AS upstream"),
        F.expr("min(mark) FILTER (WHERE taker < 0) AS downstream"),
    )


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, steps: float, whole_groups: bool
) -> DataFrame:
    """Propagate minimum labels along edges, with pointer jumping, for `steps` iterations or until convergence.

    A label that enters a long chain midway advances only one hop per step. With `whole_groups`, a node also forwards
    it to the node its old label refers to, so all nodes sharing that label update together. Labels then converge in
    a few steps, but no longer imply reachability.
    """
    state = LoopState(edges.sparkSession)
    labels, metrics = state.store(labels, changes=F.count_if("is_new"))
    while metrics["changes"] and steps > 0:
        pointers = labels.selectExpr(
            "taker", "mark", "IF(taker > 0, mark, -mark) AS owner"
        )
        pointer_messages = pointers.join(
            labels.selectExpr("taker AS owner", "mark AS offer"), "owner"
        )
        edge_messages = edges.join(
            labels.filter("is_new").selectExpr("taker AS giver", "mark AS offer"),
            "giver",
        )
        if whole_groups:
            edge_messages = edge_messages.join(pointers, "taker").selectExpr(
                "stack(2, taker, owner) AS taker", "offer"
            )
        updated_labels = (
            union_all([pointer_messages, edge_messages])
            .groupBy("taker")
            .agg(
                F.min("offer").alias("mark"), F.expr("min(offer) < min(mark) AS is_new")
            )
        )
        labels, metrics = state.store(updated_labels, changes=F.count_if("is_new"))
        steps -= 1
    return labels
