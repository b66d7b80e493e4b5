"""Pricing, valuation and interest rate jobs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import rates, uploaded_lists, valuation
from ledgerloom.ledger import prices
from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.plans.common import (
    load_rate_accumulators,
    load_lending_events,
    flows_of,
)
from ledgerloom.sources.inputs import Inputs


def latest_token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price record for each token."""
    return hex_encode_binary(
        prices.get_latest_token_prices(Inputs(spark, data_dir).prices)
    )


def token_day_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled daily quotes per token, shared by the valuation jobs."""
    return hex_encode_binary(prices.build_daily_quotes(Inputs(spark, data_dir).prices))


def token_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each token's symbol or decimals, which split or rescale its balances."""
    return hex_encode_binary(
        valuation.build_token_metadata_history(Inputs(spark, data_dir).prices)
    )


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each token's lending events with a same-day price, a fallback price or no price."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        valuation.compute_price_coverage(load_lending_events(inputs), inputs.prices)
    )


def point_in_time_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value lending events at the latest price as of the event date, avoiding look-ahead bias."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        valuation.value_events_point_in_time(flows_of(inputs), inputs.prices)
    )


def daily_pool_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monetary value of each pool's daily deposits, withdrawals, borrows and repayments."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        valuation.compute_daily_pool_volume(
            flows_of(inputs), inputs.prices, inputs.pools
        )
    )


def liquidator_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank liquidators by monthly activity and report the value of their liquidations."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        valuation.rank_liquidators(flows_of(inputs), inputs.prices)
    )


def accumulator_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each debt change to the interest accumulator as of that event."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        rates.join_accumulator_as_of_event(
            flows_of(inputs), load_rate_accumulators(inputs)
        )
    )


def daily_borrow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily closing accumulators and the annualized borrow rate implied by their growth."""
    return hex_encode_binary(
        rates.compute_daily_borrow_rates(
            load_rate_accumulators(Inputs(spark, data_dir))
        )
    )


def borrow_rate_spread(
    spark: SparkSession, data_dir: str, benchmark_file: str = "Policy Rate.csv"
) -> DataFrame:
    """Compute the spread between borrow rates and an uploaded benchmark rate."""
    inputs = Inputs(spark, data_dir)
    benchmark = uploaded_lists.parse_benchmark_rates(
        uploaded_lists.get_file_lines(inputs.upload_lines, benchmark_file)
    )
    return hex_encode_binary(
        rates.compute_rate_spread(
            rates.compute_daily_borrow_rates(load_rate_accumulators(inputs)), benchmark
        )
    )
