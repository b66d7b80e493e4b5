"""Jobs that transform the raw event log into the daily balances and the mart."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_ntz_literal, utc_now
from ledgerloom.ledger import decode, enrich, mart
from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.plans.common import (
    DECLARED_TESTS,
    FIRST_PUBLICATION,
    load_rate_accumulators,
    build_daily_balances,
    flows_of,
)
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.landing import LANDED_TABLE, read_landed_events
from ledgerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SECOND_PUBLICATION = dt.datetime(2024, 12, 31)
MERGE_LOOKBACK_DAYS = 7
EARLIER_RUNS = (
    dt.datetime(2024, 9, 15),
    dt.datetime(2024, 9, 18),
    dt.datetime(2024, 10, 20),
)


def position_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode position and liquidation events into typed rows with leverage flags."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(decode.decode_position_events(inputs.log, inputs.spec))


def rate_accumulator_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all interest accumulator updates for each pool and asset."""
    return hex_encode_binary(
        load_rate_accumulators(Inputs(spark, data_dir)).drop("accumulator_units")
    )


def leverage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that increase or decrease leverage."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(decode.find_leverage_transactions(inputs.log, inputs.spec))


def transaction_liquidators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct liquidators of each transaction."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        decode.get_transaction_liquidators(inputs.log, inputs.spec)
    )


def enriched_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich lending events with their user, prices, pool, liquidator and bad debt."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        enrich.build_enriched_ledger(
            inputs.log, inputs.transactions, inputs.prices, inputs.pools, inputs.spec
        )
    )


def position_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lending event, with its user and signed deltas."""
    return hex_encode_binary(flows_of(Inputs(spark, data_dir)))


def daily_user_balances(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    from_landed_log: bool = False,
) -> DataFrame:
    """Aggregate supply and borrowing per user, day and token pair, and save the result as `daily_user_balances`.

    If `from_landed_log` is set, read events from the warehouse's landing table, where redeliveries are deduplicated.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if from_landed_log and LANDED_TABLE not in warehouse.names():
        raise FileNotFoundError(
            f"no log has been landed in {warehouse.root}; run event_log_landing first"
        )
    overrides = (
        {"chain_events": read_landed_events(spark, warehouse.path(LANDED_TABLE))}
        if from_landed_log
        else None
    )
    return hex_encode_binary(
        warehouse.save(
            "daily_user_balances",
            build_daily_balances(Inputs(spark, data_dir, overrides)),
        )
    )


def balances_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a full refresh of the staging model and the fixed-point mart, and test the mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    required_columns = DECLARED_TESTS["balances_mart"].not_null
    for column, null_count in mart.rebuild_mart(
        build_daily_balances(Inputs(spark, data_dir)),
        warehouse,
        required=required_columns,
    ).items():
        log.info(
            "data test: column_name=%s, test=not_null, failures=%d, passed=%s",
            column,
            null_count,
            not null_count,
        )
    return _format_output(warehouse.read_saved_result(mart.MART_TABLE))


def balances_mart_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    previous_run: dt.datetime = FIRST_PUBLICATION,
    this_run: dt.datetime = SECOND_PUBLICATION,
    lookback_days: int | None = MERGE_LOOKBACK_DAYS,
) -> DataFrame:
    """Incrementally merge balances into the mart, starting `lookback_days` before the previous run.

    If `lookback_days` is None, merge all dates. If the mart does not exist, first load it as of `previous_run`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(mart.MERGED_TABLE).exists():
        mart.merge_into_mart(
            build_daily_balances(inputs, known_at=previous_run), warehouse, previous_run
        )
    mart.merge_into_mart(
        build_daily_balances(
            inputs, dates=_build_merge_date_filter(previous_run, lookback_days)
        ),
        warehouse,
        this_run,
    )
    return _format_output(warehouse.read_saved_result(mart.MERGED_TABLE))


def scheduled_mart_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    earlier_runs: Sequence[dt.datetime] | None = EARLIER_RUNS,
    lookback_days: int | None = MERGE_LOOKBACK_DAYS,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """Run the daily incremental merge from the mart's last recorded run, stamping merged rows with the run time.

    Each run reads only data ingested before its run time, so `earlier_runs` can replay past runs first; pass None
    for a regular daily run. A run at or before the last recorded run is a no-op. `last_run` is the 1-based run number.
    """
    inputs, warehouse, earlier_runs = (
        Inputs(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        earlier_runs or (),
    )
    for run_time in (*earlier_runs, clock or utc_now()):
        previous_run = mart.get_last_run_time(warehouse, mart.SCHEDULED_TABLE)
        if previous_run is None or previous_run < run_time:
            balances = build_daily_balances(
                inputs,
                known_at=run_time,
                dates=_build_merge_date_filter(previous_run, lookback_days),
            )
            mart.merge_into_mart(balances, warehouse, run_time, mart.SCHEDULED_TABLE)
    run_number_exprs = (
        F.when(F.col("_extracted_at") <= timestamp_ntz_literal(run_time), number)
        for number, run_time in enumerate(earlier_runs, 1)
    )
    stored = _format_output(warehouse.read_saved_result(mart.SCHEDULED_TABLE))
    return stored.withColumn(
        "last_run", F.coalesce(*run_number_exprs, F.lit(len(earlier_runs) + 1))
    )


def _build_merge_date_filter(
    previous_run: dt.datetime | None, lookback_days: int | None
) -> Column | None:
    if previous_run is None or lookback_days is None:
        return None
    return F.col("date") >= previous_run.date() - dt.timedelta(lookback_days)


def _format_output(stored: DataFrame) -> DataFrame:
    measures = [*mart.FIXED_POINT_MEASURES.values(), "net_position"]
    return hex_encode_binary(
        stored.withColumns({name: F.col(name).cast("double") for name in measures})
    )
