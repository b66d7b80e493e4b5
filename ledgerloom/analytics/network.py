"""Transfer graph analytics: wallet clustering, PageRank, circular flows and fund tracing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.analytics.transfers import ZERO_ADDRESS, is_wallet_payment
from ledgerloom.functions.times import epoch_seconds
from ledgerloom.operators import graph
from ledgerloom.operators.materialize import broadcast_if_small, materialize

_EDGE_COLUMN_RENAMES = {"from_address": "src", "to_address": "dst"}


def _drop_contract_edges(
    edges: DataFrame, contracts: DataFrame, *ends: str
) -> DataFrame:
    """Drop edges with a protocol contract in any `ends` column, since those contracts pool unrelated users' funds."""
    for endpoint in ends:
        edges = edges.join(
            contracts.select(F.col("contract_address").alias(endpoint)),
            endpoint,
            "left_anti",
        )
    return edges


def _build_payment_edges(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    return _drop_contract_edges(
        transfers.filter(is_wallet_payment()).withColumnsRenamed(_EDGE_COLUMN_RENAMES),
        contracts,
        "src",
        "dst",
    )


def cluster_wallets(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Cluster wallets into the connected components of the undirected wallet-to-wallet payment graph."""
    edges = _build_payment_edges(transfers, contracts).selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return graph.connected_components(edges.distinct()).toDF(
        "address", "cluster_id", "cluster_size"
    )


def compute_address_pagerank(transfers: DataFrame) -> DataFrame:
    """Compute each address's PageRank in the directed payment graph."""
    payments = transfers.filter(
        "raw_amount > 0 AND from_address != to_address"
    ).withColumnsRenamed(_EDGE_COLUMN_RENAMES)
    return graph.page_rank(payments.select("src", "dst").distinct()).withColumnRenamed(
        "node", "address"
    )


def find_circular_flow_groups(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Find strongly connected components of wallets per token, marked closed if the token never enters or leaves."""
    payments = _build_payment_edges(transfers, contracts).selectExpr(
        "contract_address AS scope", "src", "dst"
    )
    edges = materialize(payments.filter("scope IS NOT NULL").distinct())
    components = broadcast_if_small(graph.strong_components(edges))
    for endpoint in ("src", "dst"):
        endpoint_components = components.selectExpr(
            "scope", f"node AS {endpoint}", f"component AS {endpoint}_group"
        )
        edges = edges.join(endpoint_components, ["scope", endpoint], "left")
    open_components = (
        edges.filter("src_group IS DISTINCT FROM dst_group")
        .selectExpr(
            "scope",
            "explode(array(src_group, dst_group)) AS component",
            "true AS leaks",
        )
        .distinct()
    )
    return components.join(
        broadcast_if_small(open_components), ["scope", "component"], "left"
    ).selectExpr(
        "scope AS token",
        "node AS address",
        "component AS group_id",
        "size AS group_size",
        "leaks IS NULL AS is_closed",
    )


def trace_funds(
    transfers: DataFrame, contracts: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Find every address that funds from `watchlist` could have reached, with the earliest arrival time and its sender.

    Tracing stops at protocol contracts and at the zero address.
    """
    payments = (
        transfers.filter(
            "raw_amount > 0 AND from_address != to_address AND evt_block_time IS NOT NULL"
        )
        .filter(F.col("from_address") != ZERO_ADDRESS)
        .withColumnsRenamed(_EDGE_COLUMN_RENAMES)
        .transform(_drop_contract_edges, contracts, "src")
        .withColumn(
            "time", (epoch_seconds("evt_block_time") * 1_000_000).cast("bigint")
        )
    )
    arrivals = graph.earliest_arrivals(
        payments.select("src", "dst", "time").distinct(), watchlist.toDF("node")
    )
    return (
        payments.join(
            broadcast_if_small(arrivals.withColumnRenamed("node", "src")), "src"
        )
        .filter("time >= arrival")
        .groupBy(F.col("dst").alias("address"))
        .agg(F.min(F.struct("evt_block_time", "src")).alias("earliest"))
        .join(watchlist, "address", "left_anti")
        .selectExpr(
            "address",
            "earliest.evt_block_time AS reached_at",
            "earliest.src AS reached_from",
        )
    )
