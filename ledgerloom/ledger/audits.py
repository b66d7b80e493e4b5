"""Data quality audits that profile the event log and report what the balance job drops or overcounts."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import uint256
from ledgerloom.functions.words import (
    DECIMAL_LIMIT,
    WORD_BYTES,
    event_key,
    padded_word,
    raw_word,
    word_literal,
)
from ledgerloom.ledger import decode
from ledgerloom.ledger.balances import BALANCE_KEY
from ledgerloom.ledger.protocol import (
    ACCUMULATOR_LAYOUT,
    EVENT_ID,
    LIQUIDATION_LAYOUT,
    POSITION_LAYOUT,
    SELECTOR_KEY,
    EventLayout,
    ProtocolSpec,
)
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.keys import join_null_safe

_LAYOUTS = {
    "position": POSITION_LAYOUT,
    "liquidation": LIQUIDATION_LAYOUT,
    "accumulator": ACCUMULATOR_LAYOUT,
}
_RESTATED_MEASURES = {
    "deposit": "raw_amount_deposit",
    "borrowed": "raw_amount_borrowed",
    "accumulator": "latest_accumulator",
}


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _validation_errors(layout: EventLayout) -> Column:
    """Return an array of the reasons an event fails validation against `layout`, with a null for each passing check."""
    word_positions = layout.words.values()
    checks = {
        "missing_key": _any(
            F.isnull(event_key(position)) for position in layout.keys.values()
        ),
        "missing_word": _any(
            F.isnull(raw_word(position)) for position in word_positions
        ),
        "long_word": F.array_max(
            F.array(*(F.length(raw_word(position)) for position in word_positions))
        )
        > WORD_BYTES,
        "overflow": F.array_max(F.array(*map(padded_word, word_positions)))
        >= word_literal(DECIMAL_LIMIT),
        "bad_sign": _any(
            padded_word(position) > word_literal(1)
            for position in layout.sign_positions
        ),
    }
    return F.array(*(F.when(failed, reason) for reason, failed in checks.items()))


def validate_events(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Return each distinct raw protocol event with its `kind` and validation errors (`reasons`, empty if valid)."""
    selectors = {kind: getattr(spec, kind) for kind in _LAYOUTS}
    kind = F.coalesce(
        *(F.when(decode.has_selector(words), kind) for kind, words in selectors.items())
    )
    errors = F.coalesce(
        *(
            F.when(F.col("kind") == kind, _validation_errors(layout))
            for kind, layout in _LAYOUTS.items()
        )
    )
    return (
        decode.filter_protocol_events(log, spec, spec.lending + spec.accumulator)
        .distinct()
        .withColumn("kind", kind)
        .withColumn("reasons", F.array_compact(errors))
    )


def profile_event_types(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Profile event volume, time range and shapes (key and word counts) per emitting contract and selector."""
    event_type_cols = ["from_address", "selector"]
    shape_cols = ["key_count", "word_count"]
    events = log.select(
        *EVENT_ID,
        "block_time",
        "from_address",
        event_key(SELECTOR_KEY).alias("selector"),
        F.expr("nvl(array_size(keys), 0) AS key_count"),
        F.expr("nvl(array_size(data), 0) AS word_count"),
    ).distinct()
    # Aggregate by shape and by transaction in one pass. Only the per-transaction rows have a non-null hash.
    grouped_counts = events.groupingSets(
        [[*event_type_cols, *shape_cols], [*event_type_cols, "transaction_hash"]],
        *event_type_cols,
        *shape_cols,
        "transaction_hash",
    ).agg(
        F.count("*").alias("events"),
        F.min("block_time").alias("first_seen"),
        F.max("block_time").alias("last_seen"),
    )
    profiles = grouped_counts.groupBy(*event_type_cols).agg(
        F.expr("sum(events) FILTER (WHERE transaction_hash IS NULL) AS events"),
        F.count("transaction_hash").alias("transactions"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("key_count").alias("shapes"),
        F.expr(
            "min(struct(-events, key_count, word_count)) FILTER (WHERE transaction_hash IS NULL) AS usual"
        ),
    )
    emitters = registry.filter("kind = 'emitter'").selectExpr(
        "word AS from_address", "true AS is_emitter"
    )
    return (
        profiles.join(
            registry.selectExpr("word AS selector", "kind"), "selector", "left"
        )
        .join(emitters, "from_address", "left")
        .selectExpr(
            *event_type_cols,
            "kind",
            "is_emitter IS NOT NULL AS is_emitter",
            "events",
            "transactions",
            "first_seen",
            "last_seen",
            "shapes",
            "usual.key_count AS usual_keys",
            "usual.word_count AS usual_words",
        )
    )


def compute_wide_amount_totals(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Compute exact daily unsigned totals per token pair over the full 256-bit range, as decimal strings."""
    group_cols = ["date", "collateral_token", "debt_token"]
    amounts = decode.extract_event_keys(
        decode.filter_lending_log(log, spec), POSITION_LAYOUT
    ).withColumns(
        {
            "date": F.to_date("block_time"),
            "deposit": padded_word(POSITION_LAYOUT.words["amount_deposited"]),
            "borrowing": padded_word(POSITION_LAYOUT.words["amount_borrowed"]),
        }
    )
    deposit_sums = uint256.sum_limbs("deposit")
    borrowing_sums = uint256.sum_limbs("borrowing")
    totals = amounts.groupBy(*group_cols).agg(
        F.count("*").alias("events"),
        *alias_columns(deposit_sums | borrowing_sums),
        F.max("deposit").alias("largest"),
    )
    return totals.select(
        *group_cols,
        "events",
        uint256.limbs_to_decimal_string(list(deposit_sums)).alias("deposited"),
        uint256.limbs_to_decimal_string(list(borrowing_sums)).alias("borrowed"),
        uint256.limbs_to_decimal_string(uint256.split_into_limbs("largest")).alias(
            "largest_deposit"
        ),
    )


def compute_drop_funnel(
    log: DataFrame, transactions: DataFrame, pools: DataFrame, spec: ProtocolSpec
) -> DataFrame:
    """Count lending events from all emitters by date and outcome: 'kept', or the first balance filter they fail."""
    events = (
        decode.flag_liquidations(decode.filter_by_selector(log, spec.lending), spec)
        .groupBy(
            *EVENT_ID,
            "date",
            "is_liquidate",
            F.col("from_address").isin(list(spec.emitter)).alias("is_emitter"),
            event_key(POSITION_LAYOUT.keys["pool_address"]).alias("pool_address"),
            decode.has_valid_sign().alias("has_valid_sign"),
        )
        .agg(F.count("*").alias("copies"))
    )
    known_transactions = decode.filter_from_date(
        transactions, spec.start_date
    ).selectExpr("transaction_hash", "true AS is_sent")
    known_pools = pools.filter("name IS NOT NULL").selectExpr(
        "contract_address AS pool_address", "true AS is_known"
    )
    outcome_sql = f"""CASE WHEN NOT is_emitter THEN 'foreign_emitter'
                       WHEN date < DATE '{spec.start_date}' THEN 'before_start'
                       WHEN is_sent IS NULL THEN 'no_transaction'
                       WHEN is_known IS NULL THEN 'unknown_pool'
                       WHEN is_liquidate = 1 AND NOT has_valid_sign THEN 'invalid_liquidation'
                       ELSE 'kept' END"""
    return (
        events.join(known_pools.distinct(), "pool_address", "left")
        .join(known_transactions, "transaction_hash", "left")
        .groupBy("date", F.expr(outcome_sql).alias("outcome"))
        .agg(F.sum("copies").alias("log_rows"), F.count("*").alias("events"))
    )


def audit_overcounting(weighted_events: DataFrame) -> DataFrame:
    """Compute the average number of times the balances count an event, per date, pool and collateral token."""
    return (
        weighted_events.groupBy("date", "pool_address", "collateral_token")
        .agg(
            F.count_distinct(*EVENT_ID).alias("events"),
            F.sum("ledger_rows").alias("ledger_rows"),
            F.expr("nvl(max(accumulator_rows), 0) AS accumulator_rows"),
            F.sum("weight").alias("counted_rows"),
        )
        .withColumn("overcount", F.expr("counted_rows / events"))
    )


def find_restated_balances(published: DataFrame, current: DataFrame) -> DataFrame:
    """Return current balance rows that are missing from `published` ('added') or differ from it ('changed')."""

    def pack_measures(balances: DataFrame, label: str) -> DataFrame:
        measures = F.struct(
            *(F.col(source).alias(name) for name, source in _RESTATED_MEASURES.items())
        )
        return balances.select(*BALANCE_KEY, measures.alias(label))

    return (
        join_null_safe(
            pack_measures(current, "new"),
            pack_measures(published, "old"),
            BALANCE_KEY,
            "left",
        )
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *BALANCE_KEY,
            "IF(old IS NULL, 'added', 'changed') AS change",
            *(
                f"{label}.{name} AS {label}_{name}"
                for name in _RESTATED_MEASURES
                for label in ("old", "new")
            ),
        )
    )
