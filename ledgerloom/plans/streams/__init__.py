"""Streaming jobs that replay the input tables and run until all available data is processed.

Rerunning a job with the same warehouse resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.sources.feeds import replay
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import balances, events, monitoring
from ledgerloom.streaming.sinks import BUCKET_COLUMN, PERIOD_COLUMN, run_available_now


def _read_stream_result(warehouse: Warehouse, name: str) -> DataFrame:
    return hex_encode_binary(
        warehouse.read_saved_result(name).drop(PERIOD_COLUMN, BUCKET_COLUMN)
    )


def stream_position_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode incoming lending events and append each to a table exactly once."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        events.build_position_events_writer(
            replay(inputs, "chain_events", warehouse), inputs.spec, warehouse
        )
    )
    return _read_stream_result(warehouse, events.POSITION_EVENTS)


def stream_sender_attribution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each incoming lending event to its transaction, if published within one day of the event."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    log_df, transactions_df = (
        replay(inputs, table, warehouse)
        for table in ("chain_events", "chain_transactions")
    )
    run_available_now(
        events.build_sender_attribution_writer(
            log_df, transactions_df, inputs.spec, warehouse
        )
    )
    return _read_stream_result(warehouse, events.ATTRIBUTED_EVENTS).select(
        *events.ATTRIBUTED_COLUMNS
    )


def stream_daily_user_balances(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain daily balances from the event and transaction streams, recomputing dates affected by late data."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    log_df, transactions_df = (
        replay(inputs, table, warehouse)
        for table in ("chain_events", "chain_transactions")
    )
    run_available_now(
        balances.daily_user_balances(
            log_df, transactions_df, inputs.prices, inputs.pools, inputs.spec, warehouse
        )
    )
    return _read_stream_result(warehouse, balances.DAILY_BALANCES)


def stream_position_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the current balances and latest event for each position."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    log_df = replay(inputs, "chain_events", warehouse)
    run_available_now(
        balances.build_position_state_writer(
            log_df, inputs.transactions, inputs.spec, warehouse
        )
    )
    return hex_encode_binary(balances.read_current_positions(warehouse))


def stream_latest_accumulators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the latest interest accumulator for each pool and asset."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        balances.build_latest_accumulators_writer(
            replay(inputs, "chain_events", warehouse), inputs.spec, warehouse
        )
    )
    return _read_stream_result(warehouse, balances.LATEST_ACCUMULATORS)


def stream_liquidation_windows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count liquidations per pool in one-hour sliding windows to detect spikes."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        monitoring.build_liquidation_windows_writer(
            replay(inputs, "chain_events", warehouse), inputs.spec, warehouse
        )
    )
    return _read_stream_result(warehouse, monitoring.LIQUIDATION_WINDOWS)


def stream_sender_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each sender's transactions with a 30-minute inactivity gap."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        monitoring.build_sender_sessions_writer(
            replay(inputs, "chain_transactions", warehouse), warehouse
        )
    )
    return _read_stream_result(warehouse, monitoring.SENDER_SESSIONS)


def stream_large_transfer_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record one alert for every transfer worth 10,000 or more."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        monitoring.build_transfer_alerts_writer(
            replay(inputs, "token_transfers", warehouse), inputs.prices, warehouse
        )
    )
    return _read_stream_result(warehouse, monitoring.TRANSFER_ALERTS)
