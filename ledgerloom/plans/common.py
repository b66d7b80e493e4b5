"""DataFrame builders and reporting helpers shared across job modules."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.ledger import balances, decode, flows
from ledgerloom.operators.checks import Expectations, run_checks
from ledgerloom.sources.inputs import Inputs, filter_ingested_before

log = logging.getLogger(__name__)

# When the balances were first published; the default starting point of the incremental jobs.
FIRST_PUBLICATION = dt.datetime(2024, 9, 15, 12)
# Default as-of time for the extract lookback windows.
EXTRACT_AS_OF = dt.datetime(2024, 10, 31)

DECLARED_TESTS = {
    "raw_blocks": Expectations(
        not_null=["block_number", "block_timestamp", "block_hash"],
        unique=["block_number", "block_hash"],
    ),
    "token_transfers": Expectations(
        not_null=["evt_block_time", "evt_tx_hash", "contract_address"]
    ),
    "contract_calls": Expectations(not_null=["block_time", "tx_hash"]),
    "daily_user_balances": Expectations(not_null=["date", "user", "asset"]),
    "balances_mart": Expectations(not_null=["date", "user", "asset", "asset_symbol"]),
}


def load_lending_events(inputs: Inputs) -> DataFrame:
    return decode.lending_events(inputs.log, inputs.spec)


def load_rate_accumulators(inputs: Inputs) -> DataFrame:
    return decode.decode_rate_accumulators(inputs.log, inputs.spec)


def flows_of(inputs: Inputs) -> DataFrame:
    return flows.position_flows(inputs.log, inputs.transactions, inputs.spec)


def weighted_ledger_of(inputs: Inputs) -> DataFrame:
    return balances.build_weighted_ledger(
        inputs.log, inputs.transactions, inputs.prices, inputs.pools, inputs.spec
    )


def build_daily_balances(
    inputs: Inputs, known_at: dt.datetime | None = None, dates: Column | None = None
) -> DataFrame:
    """Build the daily balances, optionally limited to data ingested before `known_at` and filtered by `dates`."""
    since_launch = F.col("date") >= inputs.spec.start_date
    feeds = [
        inputs.log,
        inputs.read("chain_transactions", since_launch),
        inputs.read(
            "chain_events", since_launch if dates is None else since_launch & dates
        ),
    ]
    full_log, transactions, filtered_log = (
        feeds
        if known_at is None
        else (filter_ingested_before(feed, known_at) for feed in feeds)
    )
    return balances.daily_user_balances(
        full_log,
        transactions,
        inputs.prices,
        inputs.pools,
        inputs.spec,
        dates,
        filtered_log,
    )


def log_summary(title: str, summary: DataFrame) -> None:
    """Log a summary that has one row per column or test."""
    for row in summary.collect():
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )


def run_and_log_tests(table_name: str, df: DataFrame) -> None:
    """Run the data tests declared for `table_name` on `df` and log the results."""
    log_summary("data test", run_checks({table_name: df}, DECLARED_TESTS))
