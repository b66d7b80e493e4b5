"""Individual pipeline steps, run in isolation on full tables to debug dropped rows and trace computed values."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.analytics import extracts
from ledgerloom.functions.times import period_start
from ledgerloom.ledger import balances, decode, enrich, mart, prices
from ledgerloom.ledger.protocol import (
    EVENT_ID,
    LAUNCH_DATE,
    LIQUIDATION_LAYOUT,
    POSITION_LAYOUT,
)
from ledgerloom.operators import checks, keys, profile
from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.plans.common import (
    EXTRACT_AS_OF,
    FIRST_PUBLICATION,
    load_rate_accumulators,
    build_daily_balances,
    load_lending_events,
    weighted_ledger_of,
)
from ledgerloom.sources import merge, uploads
from ledgerloom.sources.inputs import Inputs, filter_ingested_before
from ledgerloom.sources.warehouse import Warehouse


def _format_raw_events(log: DataFrame) -> DataFrame:
    """Format the array columns of raw events as comma-separated hex, rendering null elements as 'null'."""
    exprs = {
        name: f"array_join(transform({name}, word -> lower(hex(word))), ',', 'null')"
        for name in ("keys", "data")
    }
    return hex_encode_binary(
        log.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
    )


def _select_event_columns(events_df: DataFrame, *columns: str) -> DataFrame:
    return hex_encode_binary(events_df.select(*EVENT_ID, *columns))


def _quote_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{name}" for name in prices.QUOTE_FIELDS]


def scan_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log with its declared schema."""
    return _format_raw_events(Inputs(spark, data_dir).log)


def scan_transactions(
    spark: SparkSession, data_dir: str, start: dt.date = LAUNCH_DATE
) -> DataFrame:
    """Return the hash and sender of each transaction on or after `start`."""
    transactions_df = decode.filter_from_date(
        Inputs(spark, data_dir).transactions, start
    )
    return hex_encode_binary(
        transactions_df.select("transaction_hash", "sender_address")
    )


def materialize_result(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize decoded lending events as `lending_events` so downstream queries avoid rescanning the log."""
    return hex_encode_binary(
        Warehouse(spark, warehouse_dir).save(
            "lending_events", load_lending_events(Inputs(spark, data_dir))
        )
    )


def read_saved_result(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct users and rows per date and asset in the saved daily balances, building the table if missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table("daily_user_balances").exists():
        warehouse.materialize_result(
            "daily_user_balances", build_daily_balances(Inputs(spark, data_dir))
        )
    grouped = warehouse.read_saved_result("daily_user_balances").groupBy(
        "date", "asset"
    )
    return hex_encode_binary(
        grouped.agg(
            F.count_distinct("user").alias("users"), F.count("*").alias("balance_rows")
        )
    )


def ingest_csv_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the uploaded CSV files and return each table's name, source file and row count."""
    upload_dir = uploads.export_upload_files(Inputs(spark, data_dir).upload_lines)
    columns_df = uploads.ingest_csv_tables(
        spark, upload_dir, Warehouse(spark, warehouse_dir)
    )
    return columns_df.filter("column_position = 1").select(
        "table_name", "file_name", "row_count"
    )


def merge_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert monthly transaction counts per sender, first as of the initial publication and then from the full feed."""
    transactions_df = Inputs(spark, data_dir).transactions
    warehouse = Warehouse(spark, warehouse_dir)
    merge_keys = ["month", "sender_address"]
    for snapshot_df in (
        filter_ingested_before(transactions_df, FIRST_PUBLICATION),
        transactions_df,
    ):
        with_month_df = snapshot_df.withColumn(
            "month", period_start("block_time", "month")
        )
        counts_df = with_month_df.groupBy(*merge_keys).agg(
            F.count("*").alias("transactions")
        )
        merge.merge_upsert(
            warehouse.table("sender_months", "month"), counts_df, merge_keys
        )
    return hex_encode_binary(warehouse.read_saved_result("sender_months"))


def filter_by_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw events with a lending selector, from any contract."""
    inputs = Inputs(spark, data_dir)
    return _format_raw_events(
        decode.filter_by_selector(inputs.log, inputs.spec.lending)
    )


def filter_by_emitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw events of any type emitted by the protocol's contracts."""
    inputs = Inputs(spark, data_dir)
    return _format_raw_events(decode.filter_by_emitter(inputs.log, inputs.spec.emitter))


def filter_from_date(
    spark: SparkSession, data_dir: str, start: dt.date = LAUNCH_DATE
) -> DataFrame:
    """Return events dated on or after `start`."""
    return _select_event_columns(
        decode.filter_from_date(Inputs(spark, data_dir).log, start), "block_time"
    )


def filter_known_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lending events that belong to a named pool."""
    inputs = Inputs(spark, data_dir)
    filtered_df = balances.filter_known_pool(
        enrich.join_pool(load_lending_events(inputs), inputs.pools)
    )
    return _select_event_columns(filtered_df, "pool_address", "pool")


def filter_valid_liquidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lending events, excluding liquidations whose collateral sign cannot be decoded."""
    valid_df = balances.filter_valid_liquidation(
        load_lending_events(Inputs(spark, data_dir))
    )
    return _select_event_columns(valid_df, "is_liquidate", "collateral_is_negative")


def filter_any_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance groups that have a supplied or borrowed total."""
    totals_df = balances.compute_accrual_weighted_totals(
        weighted_ledger_of(Inputs(spark, data_dir))
    )
    return hex_encode_binary(
        balances.filter_any_measure(totals_df, balances.ACCRUED_TOTALS)
    )


def extract_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lending event keys into named columns."""
    inputs = Inputs(spark, data_dir)
    keys_df = decode.extract_event_keys(
        decode.filter_lending_log(inputs.log, inputs.spec), LIQUIDATION_LAYOUT
    )
    return _select_event_columns(keys_df, *LIQUIDATION_LAYOUT.keys)


def decode_event_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payload words of lending events as exact unsigned integers."""
    inputs = Inputs(spark, data_dir)
    decoded_df = decode.decode_event_amounts(
        decode.filter_lending_log(inputs.log, inputs.spec), POSITION_LAYOUT
    )
    return _select_event_columns(decoded_df, *POSITION_LAYOUT.words)


def decode_signed_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the signed bad debt amount of each lending event."""
    inputs = Inputs(spark, data_dir)
    words = LIQUIDATION_LAYOUT.words
    log_df = decode.filter_lending_log(inputs.log, inputs.spec)
    decoded_df = decode.decode_signed_amount(
        log_df, "bad_debt", words["bad_debt"], words["bad_debt_is_negative"]
    )
    return _select_event_columns(decoded_df, "bad_debt")


def decode_rate_accumulators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accumulator updates with both the exact raw integer and the decoded factor."""
    return hex_encode_binary(load_rate_accumulators(Inputs(spark, data_dir)))


def flag_liquidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and liquidation flag of each lending event."""
    inputs = Inputs(spark, data_dir)
    flagged_df = decode.flag_liquidations(
        decode.filter_lending_log(inputs.log, inputs.spec), inputs.spec
    )
    return _select_event_columns(flagged_df, "date", "is_liquidate")


def flag_leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lending events that belong to a leverage transaction."""
    inputs = Inputs(spark, data_dir)
    flagged_df = decode.flag_leverage(
        load_lending_events(inputs),
        decode.find_leverage_transactions(inputs.log, inputs.spec),
    )
    return _select_event_columns(flagged_df, "is_multiply")


def join_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lending events to their transaction's sender, dropping unmatched events."""
    inputs = Inputs(spark, data_dir)
    return _select_event_columns(
        enrich.join_sender(load_lending_events(inputs), inputs.transactions),
        "sender_address",
    )


def attribute_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each lending event with a matching transaction to a user account."""
    inputs = Inputs(spark, data_dir)
    attributed_df = enrich.attribute_user(
        enrich.join_sender(load_lending_events(inputs), inputs.transactions)
    )
    return _select_event_columns(attributed_df, "is_liquidate", "user")


def semi_join_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that contain a lending event."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        enrich.semi_join_transactions(inputs.transactions, load_lending_events(inputs))
    )


def join_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lending events to their pool's name and owner, producing one row per matching pool record."""
    inputs = Inputs(spark, data_dir)
    return _select_event_columns(
        enrich.join_pool(load_lending_events(inputs), inputs.pools),
        "pool_address",
        "pool",
        "pool_owner",
    )


def join_liquidators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lending events to the liquidators in their transaction, producing one row per match."""
    inputs = Inputs(spark, data_dir)
    liquidators_df = decode.get_transaction_liquidators(inputs.log, inputs.spec)
    return _select_event_columns(
        enrich.join_liquidators(
            load_lending_events(inputs).drop("liquidator"), liquidators_df
        ),
        "liquidator",
    )


def join_accumulators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lending events to the count, sum and maximum of their collateral's same-day accumulators."""
    inputs = Inputs(spark, data_dir)
    joined_df = enrich.join_accumulators(
        load_lending_events(inputs),
        balances.aggregate_daily_accumulators(load_rate_accumulators(inputs)),
    )
    return _select_event_columns(
        joined_df, "accumulator_rows", "accumulator_sum", "accumulator_max"
    )


def join_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lending events to their collateral's same-day prices, producing one row per match."""
    inputs = Inputs(spark, data_dir)
    joined_df = prices.join_daily_price(
        load_lending_events(inputs), inputs.prices, "collateral_token"
    )
    return _select_event_columns(joined_df, *_quote_columns("collateral_token"))


def join_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lending events to their collateral's latest price record."""
    inputs = Inputs(spark, data_dir)
    joined_df = prices.join_latest_price(
        load_lending_events(inputs), inputs.prices, "collateral_token"
    )
    return _select_event_columns(joined_df, *_quote_columns("collateral_token_latest"))


def price_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lending events to their collateral's same-day quote, filling nulls from the latest quote."""
    inputs = Inputs(spark, data_dir)
    priced_df = prices.price_with_fallback(
        load_lending_events(inputs), inputs.prices, "collateral_token"
    )
    return _select_event_columns(priced_df, *_quote_columns("collateral_token"))


def scale_token_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each lending event's collateral amount to whole tokens using the token's latest decimals."""
    inputs = Inputs(spark, data_dir)
    priced_df = prices.join_latest_price(
        load_lending_events(inputs), inputs.prices, "collateral_token"
    )
    scaled_df = enrich.scale_token_amounts(
        priced_df,
        "whole_tokens",
        "amount_deposited",
        "collateral_token_latest_decimals",
    )
    return _select_event_columns(scaled_df, "amount_deposited", "whole_tokens")


def daily_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the raw and scaled deposit and borrow amounts per balance group."""
    return hex_encode_binary(
        balances.compute_daily_amount_totals(
            weighted_ledger_of(Inputs(spark, data_dir))
        )
    )


def accrual_weighted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum shares and nominal debt per balance group, weighted by the accumulator."""
    return hex_encode_binary(
        balances.compute_accrual_weighted_totals(
            weighted_ledger_of(Inputs(spark, data_dir))
        )
    )


def max_accumulator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum accumulator per balance group."""
    return hex_encode_binary(
        balances.compute_max_accumulator(weighted_ledger_of(Inputs(spark, data_dir)))
    )


def cast_fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the balance measures to decimals with scale 18, returning null on overflow."""
    decimal_df = mart.cast_fixed_point(
        build_daily_balances(Inputs(spark, data_dir)),
        mart.FIXED_POINT_MEASURES,
        strict=False,
    )
    return hex_encode_binary(
        decimal_df.select(*balances.BALANCE_KEY, *mart.FIXED_POINT_MEASURES.values())
    )


def net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supplied minus borrowed for each balance row within the mart's decimal range."""
    in_range_df = build_daily_balances(Inputs(spark, data_dir)).filter(
        mart.fits_fixed_point()
    )
    net_df = mart.net_position(
        mart.cast_fixed_point(in_range_df, mart.FIXED_POINT_MEASURES)
    )
    return hex_encode_binary(net_df.select(*balances.BALANCE_KEY, "net_position"))


def stamp_extracted_at(
    spark: SparkSession, data_dir: str, at: dt.datetime = FIRST_PUBLICATION
) -> DataFrame:
    """Return the balance keys with a load timestamp."""
    return hex_encode_binary(
        mart.stamp_extracted_at(
            build_daily_balances(Inputs(spark, data_dir)).select(*balances.BALANCE_KEY),
            at,
        )
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction for each sender."""
    return hex_encode_binary(
        keys.get_latest_per_key(
            Inputs(spark, data_dir).transactions, ["sender_address"], ["block_time"]
        )
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 20 daily balances in key order."""
    return hex_encode_binary(
        profile.preview_rows(
            build_daily_balances(Inputs(spark, data_dir)), order_by=balances.BALANCE_KEY
        )
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the decoded lending event amounts."""
    return profile.profile_numeric(
        load_lending_events(Inputs(spark, data_dir)).select(*POSITION_LAYOUT.words)
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each decoded lending event column."""
    return profile.profile_columns(load_lending_events(Inputs(spark, data_dir)))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required key column of the lending events."""
    return checks.check_not_null(
        load_lending_events(Inputs(spark, data_dir)), list(POSITION_LAYOUT.keys)
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events in the raw log."""
    return hex_encode_binary(checks.check_unique(Inputs(spark, data_dir).log, EVENT_ID))


def protocol_transactions(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = EXTRACT_AS_OF,
    lookback_days: int = 14,
) -> DataFrame:
    """Return calls to known protocols within the lookback window, without saving them."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        extracts.get_recent_protocol_transactions(
            inputs.calls, inputs.contracts, as_of, lookback_days
        )
    )
