"""Temporal reachability, where edges must be traversed in time order."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.frames import union_all
from ledgerloom.operators.graph.in_task import (
    UNREACHED,
    EDGES_PER_TASK,
    follow_in_time,
    in_shares,
)
from ledgerloom.operators.materialize import (
    LoopState,
    broadcast_if_small,
    materialize_with_metrics,
    write_scratch_table,
)

MIN_SLICES = 4
TASKS_PER_SLICE = 256


def earliest_arrivals(
    edges: DataFrame, sources: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the earliest `arrival` at each `node` reachable from the distinct nodes in `sources`.

    Source nodes get a sentinel arrival earlier than any edge time. An edge can be traversed if its integer `time` is
    at or after the arrival at its `src`. Edges are split into time slices of roughly equal row count, each processed
    once in order: a slice's arrivals are final, and later slices never read its edges. The slice and task counts
    depend on the edge count, not on the session's partition settings.
    """
    sorted_edges = write_scratch_table(edges.sort("time", "src", "dst"), "timeline")
    num_tasks = math.ceil(sorted_edges.count() / task_edges)
    num_slices = max(MIN_SLICES, math.ceil(num_tasks / TASKS_PER_SLICE))
    fractions = [i / num_slices for i in range(1, num_slices + 1)]
    (boundaries,) = sorted_edges.agg(
        F.percentile_approx("time", fractions, 100 * num_slices)
    ).first()

    state = LoopState(edges.sparkSession)
    reached = sources.select("node", F.lit(-int(UNREACHED)).alias("arrival"))
    for lower_bound, upper_bound in itertools.pairwise(
        [-int(UNREACHED), *sorted(set(boundaries or []))]
    ):
        slice_edges = sorted_edges.filter(
            (F.col("time") > lower_bound) & (F.col("time") <= upper_bound)
        )
        newly_reached = _traverse_slice(
            slice_edges,
            broadcast_if_small(reached),
            math.ceil(num_tasks / num_slices),
            task_edges,
        )
        reached, _ = state.store(reached.unionByName(newly_reached), nodes=F.count("*"))
    return reached


def _traverse_slice(
    edges: DataFrame, reached: DataFrame, num_tasks: int, task_edges: int
) -> DataFrame:
    """Return the nodes first reached in one time slice, repeating task-local traversals until no arrival improves."""
    candidate_edges, metrics = materialize_with_metrics(
        edges.join(reached.selectExpr("node AS dst"), "dst", "left_anti")
        .join(reached.withColumnRenamed("node", "src"), "src", "left")
        .repartitionByRange(num_tasks, "time", "src", "dst")
        .sortWithinPartitions("time"),
        edges=F.count("*"),
    )
    is_single_chunk = num_tasks == 1 and metrics["edges"] <= task_edges
    seeded_edges = candidate_edges
    arrivals = reached.limit(0)
    while True:
        local_arrivals = seeded_edges.mapInArrow(
            in_shares(follow_in_time, task_edges), "node binary, arrival bigint"
        )
        if is_single_chunk:
            return local_arrivals
        updated_arrivals = (
            union_all(
                [
                    arrivals.selectExpr("node", "arrival", "arrival AS known"),
                    local_arrivals,
                ]
            )
            .groupBy("node")
            .agg(
                F.min("arrival").alias("arrival"),
                F.expr("min(arrival) IS DISTINCT FROM min(known) AS is_new"),
            )
        )
        arrivals, metrics = materialize_with_metrics(
            updated_arrivals, start=F.expr("min(IF(is_new, arrival, NULL))")
        )
        if metrics["start"] is None:
            return arrivals.drop("is_new")
        frontier = broadcast_if_small(
            arrivals.filter("is_new").selectExpr("node AS src", "arrival")
        )
        seeded_edges = (
            candidate_edges.drop("arrival")
            .filter(F.col("time") >= metrics["start"])
            .join(frontier, "src", "left")
        )
