"""Approximate aggregation jobs with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import estimates
from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse


def approx_active_senders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save daily sender sketches and use them to estimate daily, monthly and all-time distinct senders."""
    sketches = estimates.build_sender_sketches(Inputs(spark, data_dir).transactions)
    return estimates.estimate_active_senders(
        Warehouse(spark, warehouse_dir).save("daily_sender_sketches", sketches)
    )


def approx_transfer_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transfer size quantiles per token."""
    return hex_encode_binary(
        estimates.estimate_transfer_size_quantiles(Inputs(spark, data_dir).transfers)
    )


def approx_busiest_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts, pools and tokens with at least 0.1% of all identifier occurrences in the log."""
    return hex_encode_binary(
        estimates.find_frequent_identifiers(Inputs(spark, data_dir).log)
    )


def approx_token_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the recipient overlap between pairs of priced tokens."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        estimates.estimate_token_recipient_overlap(inputs.transfers, inputs.prices)
    )
