"""The event-level ledger: lending events enriched with senders, prices, pools and liquidators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import to_whole_tokens
from ledgerloom.ledger.decode import (
    filter_from_date,
    decode_position_events,
    get_transaction_liquidators,
)
from ledgerloom.ledger.prices import price_with_fallback
from ledgerloom.ledger.protocol import ProtocolSpec
from ledgerloom.operators.materialize import broadcast_if_small

# Output columns of the ledger, in order.
LEDGER_COLUMNS = [
    "date",
    "block_time",
    "transaction_hash",
    "collateral_token",
    "collateral_token_symbol",
    "collateral_token_price",
    "collateral_token_decimals",
    "debt_token",
    "debt_token_symbol",
    "debt_token_price",
    "debt_token_decimals",
    "amount_deposited",
    "amount_deposited_adjusted",
    "collateral_shares_delta",
    "amount_borrowed",
    "amount_borrowed_adjusted",
    "nominal_debt_delta",
    "bad_debt",
    "user",
    "pool_address",
    "pool",
    "pool_owner",
    "is_multiply",
    "is_liquidate",
    "collateral_is_negative",
    "liquidator",
]


def semi_join_transactions(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Keep the rows of `transactions` whose hash appears in `events`."""
    return transactions.join(
        broadcast_if_small(events.select("transaction_hash").distinct()),
        "transaction_hash",
        "left_semi",
    )


def join_sender(
    events: DataFrame, transactions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `sender_address`. By default, events without a matching transaction are dropped."""
    return events.join(
        transactions.select("transaction_hash", "sender_address"),
        "transaction_hash",
        how,
    )


def attribute_user(events: DataFrame) -> DataFrame:
    """Add `user`: the liquidated account for liquidations (which the liquidator sends), otherwise the sender."""
    return events.withColumn(
        "user", F.expr("IF(is_liquidate = 1, user_if_liquidate, sender_address)")
    )


def join_pool(events: DataFrame, pools: DataFrame) -> DataFrame:
    """Add `pool` (the name) and `pool_owner`, null for unknown pools. Duplicate pool rows fan out their events."""
    pool_lookup = pools.withColumnsRenamed(
        {"contract_address": "pool_address", "name": "pool", "owner": "pool_owner"}
    )
    return events.join(pool_lookup, "pool_address", "left")


def join_liquidators(events: DataFrame, liquidators: DataFrame) -> DataFrame:
    """Left join `liquidators` on transaction hash. Events of every type fan out to one row per match."""
    return events.join(broadcast_if_small(liquidators), "transaction_hash", "left")


def join_accumulators(events: DataFrame, accumulators: DataFrame) -> DataFrame:
    """Left join `accumulators` on date, pool and collateral token (`asset`). Events fan out to one row per match."""
    accumulator_lookup = broadcast_if_small(
        accumulators.withColumnRenamed("asset", "collateral_token")
    )
    return events.join(
        accumulator_lookup, ["date", "pool_address", "collateral_token"], "left"
    )


def scale_token_amounts(
    rows: DataFrame,
    name: str,
    amount: str,
    decimals: str,
    default_decimals: int | None = None,
) -> DataFrame:
    """Convert a raw amount to whole tokens as column `name`. Unknown decimals give null unless a default is set."""
    return rows.withColumn(
        name, to_whole_tokens(amount, F.coalesce(decimals, F.lit(default_decimals)))
    )


def build_enriched_ledger(
    log: DataFrame,
    transactions: DataFrame,
    prices: DataFrame,
    pools: DataFrame,
    spec: ProtocolSpec,
) -> DataFrame:
    """Return one row per lending event and combination of its same-day prices, pool rows and liquidators.

    Joins that may shuffle run first, while the rows are still narrow and have not fanned out.
    """
    return (
        decode_position_events(log, spec)
        .transform(join_sender, filter_from_date(transactions, spec.start_date))
        .transform(attribute_user)
        .transform(join_liquidators, get_transaction_liquidators(log, spec))
        .transform(join_pool, pools)
        .transform(price_with_fallback, prices, "collateral_token")
        .transform(price_with_fallback, prices, "debt_token")
        .transform(
            scale_token_amounts,
            "amount_deposited_adjusted",
            "amount_deposited",
            "collateral_token_decimals",
        )
        .transform(
            scale_token_amounts,
            "amount_borrowed_adjusted",
            "amount_borrowed",
            "debt_token_decimals",
        )
        .selectExpr(*LEDGER_COLUMNS)
    )
