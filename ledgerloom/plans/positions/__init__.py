"""Position and loan analytics jobs built on the signed position flows."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import loans, positions, stress
from ledgerloom.analytics.rates import get_daily_closes
from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.plans.common import (
    load_rate_accumulators,
    load_lending_events,
    flows_of,
)
from ledgerloom.sources.inputs import Inputs


def running_position_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's exact running balances after every event."""
    return hex_encode_binary(
        positions.compute_running_balances(flows_of(Inputs(spark, data_dir)))
    )


def daily_position_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day balances with interest for every open position, including days with no activity."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        positions.build_daily_snapshots(
            flows_of(inputs), get_daily_closes(load_rate_accumulators(inputs))
        )
    )


def pool_value_locked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily collateral, debt, utilization and value locked per pool and token."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        positions.compute_pool_value_locked(flows_of(inputs), inputs.prices)
    )


def position_loan_to_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan-to-value (LTV) ratio of every open loan."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        positions.compute_loan_to_value(
            flows_of(inputs),
            get_daily_closes(load_rate_accumulators(inputs)),
            inputs.prices,
        )
    )


def pool_stress_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress test open loans against historical daily price moves and report each pool's collateral shortfall."""
    inputs = Inputs(spark, data_dir)
    open_loans = positions.compute_loan_to_value(
        flows_of(inputs),
        get_daily_closes(load_rate_accumulators(inputs)),
        inputs.prices,
    )
    return hex_encode_binary(
        stress.compute_pool_stress_losses(open_loans, inputs.prices)
    )


def time_weighted_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's monthly time-weighted balance and share of the total per token, for reward allocation."""
    return hex_encode_binary(
        positions.compute_time_weighted_supply(flows_of(Inputs(spark, data_dir)))
    )


def supply_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supplier concentration per pool and token."""
    return hex_encode_binary(
        positions.compute_supply_concentration(flows_of(Inputs(spark, data_dir)))
    )


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users per token by supply net of withdrawals."""
    return hex_encode_binary(
        positions.get_top_suppliers(flows_of(Inputs(spark, data_dir)))
    )


def accrued_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's outstanding debt and total interest, exact to the raw unit."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        loans.compute_accrued_interest(flows_of(inputs), load_rate_accumulators(inputs))
    )


def loan_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each position into individual loans, with their peak debt and outcome."""
    return hex_encode_binary(
        loans.build_loan_episodes(flows_of(Inputs(spark, data_dir)))
    )


def repayment_lot_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match repayments to borrow lots in FIFO order and compute their holding periods."""
    return hex_encode_binary(loans.match_repayments(flows_of(Inputs(spark, data_dir))))


def bad_debt_by_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative debt written off in liquidations per pool and token."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        loans.compute_bad_debt_by_pool(load_lending_events(inputs), inputs.prices)
    )
