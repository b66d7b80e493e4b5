"""PageRank with a fixed number of iterations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.frames import union_all
from ledgerloom.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

DAMPING = 0.85
ITERATIONS = 20
EDGES_PER_BUNDLE = 50_000
BUNDLES_PER_TASK = 4


def page_rank(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    bundle_edges: int = EDGES_PER_BUNDLE,
) -> DataFrame:
    """Return each `node` with its degrees and PageRank `score`. Edges must be distinct. Scores sum to 1.

    Dangling nodes (those without outgoing edges) distribute their score across all nodes. Edges are partitioned once
    and cached, with high-degree sources salted into several bundles, so iterations shuffle scores rather than edges.
    """
    edges = materialize(edges)
    nodes, counts = materialize_with_metrics(
        edges.selectExpr("stack(2, src, 0, 1, dst, 1, 0) AS (node, incoming, outgoing)")
        .groupBy("node")
        .agg(
            F.sum("incoming").alias("in_degree"), F.sum("outgoing").alias("out_degree")
        ),
        nodes=F.count("*"),
        edges=F.sum("out_degree"),
        dead_ends=F.expr("count_if(out_degree = 0)"),
    )
    if counts["nodes"] == 0:
        return nodes.withColumn("score", F.lit(0.0))

    num_bundles_expr = f"ceil(out_degree / {bundle_edges})"
    hubs = broadcast_if_small(
        nodes.selectExpr("node AS src", f"{num_bundles_expr} AS bundles").filter(
            "bundles > 1"
        )
    )
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_edges = (
        edges.join(hubs, "src", "left")
        .selectExpr("src", "pmod(xxhash64(dst), nvl(bundles, 1)) AS bundle", "dst")
        .repartition(
            min(
                max_partitions,
                math.ceil(counts["edges"] / (bundle_edges * BUNDLES_PER_TASK)),
            ),
            "src",
            "bundle",
        )
        .sortWithinPartitions("src", "bundle")
        .persist()
    )
    scores = nodes.withColumn("score", F.lit(1 / counts["nodes"]))
    dangling_mass = counts["dead_ends"] / counts["nodes"]
    try:
        for _ in range(iterations):
            outgoing = scores.filter("out_degree > 0").selectExpr(
                "node AS src",
                f"explode(sequence(0, {num_bundles_expr} - 1)) AS bundle",
                "score / out_degree AS share",
            )
            contributions = salted_edges.join(outgoing, ["src", "bundle"]).selectExpr(
                "dst AS node", "share"
            )
            base_score = (1 - damping + damping * dangling_mass) / counts["nodes"]
            scores, dangling_mass = _update_scores(
                nodes, contributions, base_score, damping
            )
    finally:
        salted_edges.unpersist()
    return scores


def _update_scores(
    nodes: DataFrame, contributions: DataFrame, base_score: float, damping: float
) -> tuple[DataFrame, float]:
    """Return the next iteration's scores and the total score of the dangling nodes."""
    scores, metrics = materialize_with_metrics(
        union_all([nodes, contributions])
        .groupBy("node")
        .agg(
            F.max("in_degree").alias("in_degree"),
            F.max("out_degree").alias("out_degree"),
            F.expr(f"{base_score!r}D + {damping!r}D * nvl(sum(share), 0) AS score"),
        ),
        stranded=F.expr("sum(IF(out_degree = 0, score, 0))"),
    )
    return scores, metrics["stranded"]
