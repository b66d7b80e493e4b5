"""Filter the protocol's events from the raw log and decode them into typed columns."""

import datetime as dt
from collections.abc import Collection
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import negate_sql
from ledgerloom.functions.times import timestamp_ntz_literal
from ledgerloom.functions.words import (
    event_key,
    padded_word,
    raw_word,
    word_literal,
    word_number,
)
from ledgerloom.ledger.protocol import (
    ACCUMULATOR_LAYOUT,
    ACCUMULATOR_SCALE,
    EVENT_ID,
    EVENT_ORDER,
    LIQUIDATION_LAYOUT,
    MARKET_KEY,
    POSITION_LAYOUT,
    SELECTOR_KEY,
    EventLayout,
    ProtocolSpec,
)
from ledgerloom.operators.materialize import broadcast_if_small

EVENT_FIELDS = [*MARKET_KEY, *POSITION_LAYOUT.words, "bad_debt", "user_if_liquidate"]


def has_selector(selectors: Collection[bytes]) -> Column:
    """Check whether a raw event's first key is one of `selectors`."""
    return event_key(SELECTOR_KEY).isin(list(selectors))


def has_valid_sign() -> Column:
    """Check whether a raw lending event's collateral sign is 0 or 1, without decoding the payload."""
    return (
        padded_word(POSITION_LAYOUT.words["collateral_is_negative"]) <= word_literal(1)
    ).eqNullSafe(True)


def filter_by_selector(log: DataFrame, selectors: Collection[bytes]) -> DataFrame:
    """Keep events whose first key is one of `selectors`. Events without keys never match."""
    return log.filter(has_selector(selectors))


def filter_by_emitter(log: DataFrame, emitters: Collection[bytes]) -> DataFrame:
    """Keep events emitted by the given contracts. Unlike the selector filter, this is pushed down to Parquet."""
    return log.filter(F.col("from_address").isin(list(emitters)))


def filter_from_date(df: DataFrame, start_date: dt.date) -> DataFrame:
    """Keep rows whose `block_time` is on or after `start_date`."""
    return df.filter(F.col("block_time") >= timestamp_ntz_literal(start_date))


def filter_protocol_events(
    log: DataFrame, spec: ProtocolSpec, selectors: Collection[bytes]
) -> DataFrame:
    """Filter raw events by selector and protocol emitter, since any contract can emit the same selectors."""
    return filter_by_selector(filter_by_emitter(log, spec.emitter), selectors)


def filter_lending_log(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Keep raw position and liquidation events from `spec.start_date` onward, including duplicates."""
    return filter_from_date(
        filter_protocol_events(log, spec, spec.lending), spec.start_date
    )


def prune_log(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Prune raw lending and accumulator events to the fields for transaction, liquidator and accumulator lookups.

    The payload of lending events is set to null, and position events keep only their selector key.
    """
    keys = F.when(has_selector(spec.liquidation + spec.accumulator), F.col("keys"))
    return filter_protocol_events(log, spec, spec.lending + spec.accumulator).select(
        *EVENT_ORDER,
        "from_address",
        keys.otherwise(F.slice("keys", 1, SELECTOR_KEY)).alias("keys"),
        F.when(has_selector(spec.accumulator), F.col("data")).alias("data"),
    )


def extract_event_keys(log: DataFrame, layout: EventLayout) -> DataFrame:
    """Add the layout's keys as columns, null where the array is too short."""
    return log.withColumns(
        {name: event_key(position) for name, position in layout.keys.items()}
    )


def decode_event_amounts(
    log: DataFrame, layout: EventLayout, on_overflow: Literal["null", "raise"] = "null"
) -> DataFrame:
    """Add the layout's data words as exact decimals, null where missing.

    A word longer than 32 bytes, or with a value of 10^38 or more, becomes null or fails the job. It never wraps around.
    """
    if on_overflow not in ("null", "raise"):
        raise ValueError(f"on_overflow must be 'null' or 'raise', not {on_overflow!r}")

    def decode_word(name: str) -> Column:
        if on_overflow == "null":
            return word_number(name)
        overflow_error = F.raise_error(F.lit(f"{name} does not fit decimal(38,0)"))
        return F.coalesce(
            word_number(name),
            F.when(raw_word(layout.words[name]).isNotNull(), overflow_error),
        )

    padded = log.withColumns(
        {name: padded_word(position) for name, position in layout.words.items()}
    )
    return padded.withColumns({name: decode_word(name) for name in layout.words})


def decode_signed_amount(
    log: DataFrame, name: str, value_position: int, sign_position: int
) -> DataFrame:
    """Add a word as `name`, negated when its sign word is exactly 1; null if the payload ends before the sign."""
    magnitudes = decode_event_amounts(
        log, EventLayout(keys={}, words={name: value_position})
    )
    signed = F.when(
        padded_word(sign_position) == word_literal(1), F.expr(negate_sql(name))
    ).otherwise(F.col(name))
    return magnitudes.withColumn(
        name, F.when(F.array_size("data") >= sign_position, signed)
    )


def flag_liquidations(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Add `date` and `is_liquidate`, which is 1 if the event itself has a liquidation selector, else 0."""
    is_liquidate = F.when(has_selector(spec.liquidation), 1).otherwise(0)
    return log.withColumns(
        {"date": F.to_date("block_time"), "is_liquidate": is_liquidate}
    )


def lending_events(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Decode position and liquidation events, one per log row. Stateless, so it supports streaming input."""
    word_positions = LIQUIDATION_LAYOUT.words
    return (
        filter_lending_log(log, spec)
        .transform(extract_event_keys, LIQUIDATION_LAYOUT)
        .transform(decode_event_amounts, POSITION_LAYOUT)
        .transform(
            decode_signed_amount,
            "bad_debt",
            word_positions["bad_debt"],
            word_positions["bad_debt_is_negative"],
        )
        .transform(flag_liquidations, spec)
        .withColumn("has_valid_sign", has_valid_sign())
        .selectExpr(
            *EVENT_ID,
            "date",
            "block_time",
            *EVENT_FIELDS,
            "is_liquidate",
            "IF(is_liquidate = 1, liquidator, NULL) AS liquidator",
            "has_valid_sign",
        )
    )


def decode_rate_accumulators(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Decode accumulator updates, one row each, without date filtering or deduplication.

    `accumulator_units` is the exact logged integer, and `last_rate_accumulator` is the factor it represents.
    """
    return (
        filter_protocol_events(log, spec, spec.accumulator)
        .transform(extract_event_keys, ACCUMULATOR_LAYOUT)
        .transform(decode_event_amounts, ACCUMULATOR_LAYOUT)
        .selectExpr(
            "to_date(block_time) AS date",
            *EVENT_ORDER,
            *ACCUMULATOR_LAYOUT.keys,
            f"accumulator_units / {ACCUMULATOR_SCALE}D AS last_rate_accumulator",
            "accumulator_units",
        )
    )


def find_leverage_transactions(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Return hashes of transactions that change leverage. Helper contracts emit these events, so any emitter counts."""
    return (
        filter_by_selector(log, spec.lever_up + spec.lever_down)
        .select("transaction_hash")
        .distinct()
    )


def extract_liquidators(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Return each liquidation's date, transaction and liquidator, including duplicates and pre-launch events."""
    liquidator = event_key(LIQUIDATION_LAYOUT.keys["liquidator"]).alias("liquidator")
    liquidations = filter_protocol_events(log, spec, spec.liquidation)
    return liquidations.select(
        F.to_date("block_time").alias("date"), "transaction_hash", liquidator
    )


def get_transaction_liquidators(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Return the distinct liquidators of each transaction. A missing (null) liquidator counts as a distinct value."""
    return extract_liquidators(log, spec).drop("date").distinct()


def flag_leverage(events: DataFrame, leverage_txs: DataFrame) -> DataFrame:
    """Add `is_multiply`: 1 if the event's transaction is in `leverage_txs`, else 0. Preserves the row count."""
    flags = broadcast_if_small(
        leverage_txs.select("transaction_hash").distinct()
    ).withColumn("is_multiply", F.lit(1))
    return events.join(flags, "transaction_hash", "left").fillna(0, "is_multiply")


def decode_position_events(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Decode position and liquidation events and add the leverage flag. Duplicates are kept."""
    flagged = flag_leverage(
        lending_events(log, spec), find_leverage_transactions(log, spec)
    )
    return flagged.selectExpr(
        "date",
        "block_time",
        "transaction_hash",
        *EVENT_FIELDS,
        "is_multiply",
        "is_liquidate",
    )
