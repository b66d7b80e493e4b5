"""Connected components by iterative graph contraction."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph.in_task import EDGES_PER_TASK, in_shares, link_to_roots
from ledgerloom.operators.materialize import (
    LoopState,
    broadcast_if_small,
    materialize_with_metrics,
    estimate_partition_count,
)


def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` with its `component` (the minimum node ID) and the component's `size`, ignoring self-loops.

    Each iteration merges every node into the lowest-ranked node connected to it within its task, producing a smaller
    graph. Ranks are re-randomized each time, so every iteration eliminates a constant fraction of the nodes regardless
    of graph topology (Bögeholz, Brand and Todor, 2020). Once the remaining edges fit in one chunk of `task_edges`,
    a single task finishes them in one more pass, since redistributing them would only halve them.
    """
    spark = edges.sparkSession
    remaining_edges = edges.filter("src != dst")
    state = LoopState(spark)
    parent_maps = []
    num_partitions = 1
    for seed in itertools.count():
        rebalanced = (
            _symmetrize_edges(remaining_edges)
            .hint("rebalance", "src")
            .sortWithinPartitions("src")
        )
        roots, metrics = materialize_with_metrics(
            _find_local_roots(rebalanced, seed, task_edges), roots=F.count("*")
        )
        num_partitions = max(
            num_partitions, estimate_partition_count(spark, metrics["roots"])
        )
        roots = roots.coalesce(num_partitions)
        # Take a node's parent from the task that saw its outgoing edges; its roots from other tasks become new edges.
        parents = roots.groupBy("node").agg(
            F.max_by("root", F.struct("is_source", "root")).alias("parent")
        )
        parents = broadcast_if_small(parents.coalesce(num_partitions))
        parent_maps.append(parents)
        unmerged = (
            roots.join(parents, "node")
            .filter("root != parent")
            .selectExpr("root AS src", "parent AS dst")
        )
        remaining_edges, metrics = state.store(
            unmerged.distinct().coalesce(num_partitions), links=F.count("*")
        )
        if metrics["links"] == 0:
            break
        if 2 * metrics["links"] <= task_edges:
            final_roots = _find_local_roots(
                _symmetrize_edges(remaining_edges).coalesce(1), seed + 1, task_edges
            )
            parent_maps.append(
                broadcast_if_small(final_roots.selectExpr("node", "root AS parent"))
            )
            break

    labels = parent_maps.pop()
    for parents in reversed(parent_maps):
        root_lookup = broadcast_if_small(
            labels.selectExpr("node AS parent", "parent AS final")
        )
        labels = parents.join(root_lookup, "parent", "left").selectExpr(
            "node", "nvl(final, parent) AS parent"
        )
    return label_components(
        labels.withColumnRenamed("parent", "root"), ["root"]
    ).select("node", "component", "size")


def label_components(members: DataFrame, keys: list[str]) -> DataFrame:
    """Add each group's minimum `node` as `component` and its row count as `size`."""
    labels = broadcast_if_small(
        members.groupBy(*keys).agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    return members.join(labels, keys, "left")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def _find_local_roots(edges: DataFrame, seed: int, task_edges: int) -> DataFrame:
    node_type = edges.schema["src"].dataType.simpleString()
    rank_exprs = [
        f"xxhash64({seed}, {endpoint}) AS {endpoint}_rank"
        for endpoint in ("src", "dst")
    ]
    ranked = edges.selectExpr("src", "dst", *rank_exprs)
    return ranked.mapInArrow(
        in_shares(link_to_roots, task_edges),
        f"node {node_type}, root {node_type}, is_source boolean",
    )
