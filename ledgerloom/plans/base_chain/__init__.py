"""Analytics jobs for base chain transfers, protocols and blocks."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import blocks, protocols, transfers
from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.sources.inputs import Inputs


def daily_transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily transfers, participants, volume, mints and burns per token."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        transfers.compute_daily_volume(inputs.transfers, inputs.prices)
    )


def token_holder_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflows and outflows per address and token."""
    return hex_encode_binary(
        transfers.compute_holder_net_flows(Inputs(spark, data_dir).transfers)
    )


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers followed by a reverse transfer of the same token within a day, which suggests wash trading."""
    return hex_encode_binary(
        transfers.find_round_trips(Inputs(spark, data_dir).transfers)
    )


def daily_protocol_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily calls, users, value and fees per protocol."""
    inputs = Inputs(spark, data_dir)
    return protocols.compute_daily_metrics(inputs.calls, inputs.contracts)


def protocol_token_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token flows between each protocol and its callers."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        protocols.compute_token_flows(inputs.calls, inputs.contracts, inputs.transfers)
    )


def protocol_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user overlap between pairs of protocols."""
    inputs = Inputs(spark, data_dir)
    return protocols.compute_user_overlap(inputs.calls, inputs.contracts)


def hourly_block_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and trailing-day gas utilization, with the top miner."""
    return hex_encode_binary(
        blocks.compute_hourly_gas_stats(Inputs(spark, data_dir).blocks)
    )
