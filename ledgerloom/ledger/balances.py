"""Daily balances: the amounts each user supplied and borrowed per day and token pair.

These are gross flows by definition. Signs are not applied, nothing carries over between days, and an
event counts once for every price row, pool row, liquidator and accumulator update that matches it.
`ledger.flows` is the signed ledger, and `ledger.audits` measures the difference.

Joining those lookups directly would fan out a busy pool's events by its updates, which is
quadratic. Instead, each lookup is pre-aggregated to one row and a count per key, and the counts are
used as weights in the sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import weighted_sum, to_whole_tokens
from ledgerloom.ledger import decode
from ledgerloom.ledger.enrich import (
    attribute_user,
    join_accumulators,
    join_liquidators,
    join_pool,
    join_sender,
)
from ledgerloom.ledger.prices import price_with_fallback
from ledgerloom.ledger.protocol import ProtocolSpec
from ledgerloom.operators.keys import build_key_filter
from ledgerloom.operators.materialize import materialize

_BALANCE_COLUMN_RENAMES = {
    "collateral_token": "asset",
    "collateral_token_symbol": "asset_symbol",
    "collateral_token_decimals": "asset_decimals",
    "debt_token": "debt_asset",
    "debt_token_symbol": "debt_asset_symbol",
    "debt_token_decimals": "debt_decimals",
}
BALANCE_KEY = ["date", "user", *_BALANCE_COLUMN_RENAMES.values()]
ACCRUED_TOTALS = ["total_supplied_adjusted", "total_borrowed_adjusted"]
# Output columns of the daily balances, in order.
BALANCE_COLUMNS = [
    "date",
    "user",
    "asset",
    "asset_symbol",
    "asset_decimals",
    "total_supplied_adjusted",
    "raw_amount_deposit",
    "adjusted_amount_deposit",
    "latest_accumulator",
    "debt_asset",
    "debt_asset_symbol",
    "debt_decimals",
    "total_borrowed_adjusted",
    "raw_amount_borrowed",
    "adjusted_amount_borrowed",
]


def filter_known_pool(ledger: DataFrame) -> DataFrame:
    """Drop rows whose pool is unknown or has no name."""
    return ledger.filter("pool IS NOT NULL")


def filter_valid_liquidation(events: DataFrame) -> DataFrame:
    """Drop decoded liquidation events whose collateral sign is neither 0 nor 1."""
    return events.filter("is_liquidate = 0 OR has_valid_sign")


def filter_any_measure(totals: DataFrame, measures: list[str]) -> DataFrame:
    """Drop rows in which all of `measures` are null."""
    return totals.filter(F.coalesce(*measures).isNotNull())


def aggregate_daily_accumulators(accumulators: DataFrame) -> DataFrame:
    """Compute the count, sum and max of accumulator updates per date, pool and asset. The sum treats null as 1."""
    return accumulators.groupBy("date", "pool_address", "asset").agg(
        F.count("*").alias("accumulator_rows"),
        F.expr("sum(nvl(last_rate_accumulator, 1)) AS accumulator_sum"),
        F.max("last_rate_accumulator").alias("accumulator_max"),
    )


def add_event_weights(
    events: DataFrame,
    transactions: DataFrame,
    liquidators: DataFrame,
    accumulators: DataFrame,
    prices: DataFrame,
    pools: DataFrame,
) -> DataFrame:
    """Filter decoded events to those that count toward balances, and add their user, token metadata and weights.

    `ledger_rows` is the number of enriched-ledger rows that a row represents, and `weight` is that count after
    the fan-out from accumulator updates. `accrual_weight` is the sum of the accumulators over the fanned-out rows.
    """
    pool_counts = pools.groupBy("contract_address").agg(
        F.min("name").alias("name"), F.count("name").alias("pool_rows")
    )
    price_counts = prices.groupBy("contract_address", "day", "symbol", "decimals").agg(
        F.max("price").alias("price"), F.count("*").alias("rows")
    )
    # Zero or one liquidator both give a weight of 1, so the lookup only needs the few transactions with more.
    liquidator_counts = (
        liquidators.groupBy("transaction_hash")
        .agg(F.count("*").alias("liquidators"))
        .filter("liquidators > 1")
    )
    ledger_rows_sql = "pool_rows * nvl(liquidators, 1) * nvl(collateral_token_rows, 1) * nvl(debt_token_rows, 1)"
    return (
        events.transform(filter_valid_liquidation)
        .transform(join_pool, pool_counts)
        .transform(filter_known_pool)
        .transform(join_liquidators, liquidator_counts)
        .transform(join_sender, transactions)
        .transform(attribute_user)
        .transform(join_accumulators, aggregate_daily_accumulators(accumulators))
        .transform(price_with_fallback, prices, "collateral_token", price_counts)
        .transform(price_with_fallback, prices, "debt_token", price_counts)
        .withColumn("ledger_rows", F.expr(ledger_rows_sql))
        .selectExpr(
            "*",
            "ledger_rows * nvl(accumulator_rows, 1) AS weight",
            "ledger_rows * nvl(accumulator_sum, 1) AS accrual_weight",
        )
    )


def build_weighted_ledger(
    log: DataFrame,
    transactions: DataFrame,
    prices: DataFrame,
    pools: DataFrame,
    spec: ProtocolSpec,
    date_filter: Column | None = None,
    log_subset: DataFrame | None = None,
) -> DataFrame:
    """Decode the raw log and apply `add_event_weights`, for all dates or those matching `date_filter`.

    `log_subset` is a subset of the log that covers those dates and is cheaper to read. Transactions and liquidators
    may have different dates than their events, so they are filtered by hash instead, before the shuffle.

    Hashes, liquidators and accumulators share one scan of the log. Liquidators need a separate scan only if
    `log_subset` excludes part of the log.
    """
    source_log = log if log_subset is None else log_subset
    date_or_liquidation = (
        None
        if date_filter is None
        else date_filter | decode.has_selector(spec.liquidation)
    )
    pruned_log = materialize(
        decode.prune_log(_filter_by_dates(source_log, date_or_liquidation), spec)
    )
    filter_by_hash = build_key_filter(
        decode.filter_lending_log(_filter_by_dates(pruned_log, date_filter), spec),
        "transaction_hash",
    )
    senders = filter_by_hash(decode.filter_from_date(transactions, spec.start_date))
    all_liquidators = decode.extract_liquidators(
        pruned_log if source_log.sameSemantics(log) else log, spec
    )
    liquidators = filter_by_hash(all_liquidators).drop("date").distinct()
    events = decode.lending_events(_filter_by_dates(source_log, date_filter), spec)
    accumulators = decode.decode_rate_accumulators(
        _filter_by_dates(pruned_log, date_filter), spec
    )
    return add_event_weights(events, senders, liquidators, accumulators, prices, pools)


def _filter_by_dates(log: DataFrame, date_filter: Column | None) -> DataFrame:
    return (
        log
        if date_filter is None
        else log.withColumn("date", F.to_date("block_time"))
        .filter(date_filter)
        .drop("date")
    )


def _amount_total_aggs() -> list[Column]:
    # Also sum as doubles, so whole-token amounts are available even when the raw total overflows.
    deposited = F.expr("sum(double(amount_deposited) * weight)")
    borrowed = F.expr("sum(double(amount_borrowed) * weight)")
    return [
        weighted_sum("amount_deposited", "weight").alias("raw_amount_deposit"),
        to_whole_tokens(deposited, "asset_decimals").alias("adjusted_amount_deposit"),
        weighted_sum("amount_borrowed", "weight").alias("raw_amount_borrowed"),
        to_whole_tokens(borrowed, "debt_decimals").alias("adjusted_amount_borrowed"),
    ]


def _accrual_total_aggs() -> list[Column]:
    return [
        F.expr(
            "sum(collateral_shares_delta * accrual_weight) AS total_supplied_adjusted"
        ),
        F.expr("sum(nominal_debt_delta * accrual_weight) AS total_borrowed_adjusted"),
    ]


def _max_accumulator_agg() -> Column:
    return F.max("accumulator_max").alias("latest_accumulator")


def _aggregate_by_balance_key(
    weighted_ledger: DataFrame, *aggregates: Column
) -> DataFrame:
    return (
        weighted_ledger.withColumnsRenamed(_BALANCE_COLUMN_RENAMES)
        .groupBy(*BALANCE_KEY)
        .agg(*aggregates)
    )


def compute_daily_amount_totals(weighted_ledger: DataFrame) -> DataFrame:
    """Sum deposited and borrowed amounts per balance key, in raw units and in whole tokens."""
    return _aggregate_by_balance_key(weighted_ledger, *_amount_total_aggs())


def compute_accrual_weighted_totals(weighted_ledger: DataFrame) -> DataFrame:
    """Sum shares and nominal debt per balance key, both scaled by the collateral token's accumulator."""
    return _aggregate_by_balance_key(weighted_ledger, *_accrual_total_aggs())


def compute_max_accumulator(weighted_ledger: DataFrame) -> DataFrame:
    """Return the maximum accumulator per balance key, across pools."""
    return _aggregate_by_balance_key(weighted_ledger, _max_accumulator_agg())


def aggregate_balances(weighted_ledger: DataFrame) -> DataFrame:
    """Compute all daily balance measures in a single aggregation."""
    totals = _aggregate_by_balance_key(
        weighted_ledger,
        *_amount_total_aggs(),
        *_accrual_total_aggs(),
        _max_accumulator_agg()
    )
    return filter_any_measure(totals, ACCRUED_TOTALS).selectExpr(*BALANCE_COLUMNS)


def daily_user_balances(
    log: DataFrame,
    transactions: DataFrame,
    prices: DataFrame,
    pools: DataFrame,
    spec: ProtocolSpec,
    date_filter: Column | None = None,
    log_subset: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the raw log by date, user, token pair and token metadata. See `build_weighted_ledger` for options."""
    return aggregate_balances(
        build_weighted_ledger(
            log, transactions, prices, pools, spec, date_filter, log_subset
        )
    )
