"""Extracts of recent base chain activity. Duplicate and incomplete rows are kept for data quality tests to detect."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.analytics.protocols import join_protocol
from ledgerloom.functions.amounts import call_fee, call_value, to_whole_tokens
from ledgerloom.functions.times import timestamp_ntz_literal
from ledgerloom.ledger.prices import join_latest_price

BLOCK_LOOKBACK_DAYS = 7
ACTIVITY_LOOKBACK_DAYS = 1


def is_date_in_lookback(as_of: dt.datetime, days: int) -> Column:
    """Return a predicate that is true when `date` overlaps the lookback window."""
    return F.col("date").between(
        (as_of - dt.timedelta(days)).date(), (as_of - dt.timedelta.resolution).date()
    )


def filter_by_lookback(
    df: DataFrame, time_col: str, as_of: dt.datetime, days: int
) -> DataFrame:
    """Filter to rows from `days` days before `as_of` (inclusive) up to `as_of` (exclusive)."""
    return df.filter(
        (F.col(time_col) >= timestamp_ntz_literal(as_of - dt.timedelta(days)))
        & (F.col(time_col) < timestamp_ntz_literal(as_of))
    )


def recent_blocks(
    blocks: DataFrame, as_of: dt.datetime, days: int = BLOCK_LOOKBACK_DAYS
) -> DataFrame:
    """Return the blocks in the lookback window."""
    return filter_by_lookback(blocks, "block_timestamp", as_of, days)


def recent_token_transfers(
    transfers: DataFrame,
    prices: DataFrame,
    as_of: dt.datetime,
    days: int = ACTIVITY_LOOKBACK_DAYS,
) -> DataFrame:
    """Return transfers in the lookback window, with `amount` scaled to whole tokens by the token's latest decimals."""
    recent_transfers = filter_by_lookback(transfers, "evt_block_time", as_of, days)
    return join_latest_price(recent_transfers, prices, "contract_address").select(
        "evt_block_time",
        "evt_tx_hash",
        "contract_address",
        "from_address",
        "to_address",
        "raw_amount",
        to_whole_tokens("raw_amount", "contract_address_latest_decimals").alias(
            "amount"
        ),
    )


def get_recent_protocol_transactions(
    calls: DataFrame,
    contracts: DataFrame,
    as_of: dt.datetime,
    days: int = ACTIVITY_LOOKBACK_DAYS,
) -> DataFrame:
    """Return calls to known protocols in the lookback window, with value and fee in ETH."""
    return join_protocol(
        filter_by_lookback(calls, "block_time", as_of, days), contracts
    ).select(
        "block_time",
        "tx_hash",
        "user_address",
        "contract_address",
        "protocol",
        call_value().alias("eth_value"),
        call_fee().alias("tx_fee_eth"),
    )
