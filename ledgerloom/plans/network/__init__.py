"""Graph analyses of token transfers."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import network, uploaded_lists
from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.sources.inputs import Inputs


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets into connected components of the payment graph."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        network.cluster_wallets(inputs.transfers, inputs.contracts)
    )


def address_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every address in the payment graph."""
    return hex_encode_binary(
        network.compute_address_pagerank(Inputs(spark, data_dir).transfers)
    )


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of wallets whose transfers of a token form cycles."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        network.find_circular_flow_groups(inputs.transfers, inputs.contracts)
    )


def watched_funds_trace(
    spark: SparkSession, data_dir: str, watch_file: str = "watch_list.csv"
) -> DataFrame:
    """Trace funds from an uploaded watch list to each reachable address, with the earliest possible arrival time."""
    inputs = Inputs(spark, data_dir)
    watched_addresses = uploaded_lists.parse_watched_addresses(
        uploaded_lists.get_file_lines(inputs.upload_lines, watch_file)
    )
    return hex_encode_binary(
        network.trace_funds(inputs.transfers, inputs.contracts, watched_addresses)
    )
