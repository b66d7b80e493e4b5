"""The signed ledger shared by position and user analyses: deduplicated lending events attributed to users."""

from pyspark.sql import DataFrame

from ledgerloom.functions.amounts import negate_sql
from ledgerloom.functions.words import padded_word, word_literal
from ledgerloom.ledger import decode
from ledgerloom.ledger.enrich import attribute_user, join_sender
from ledgerloom.ledger.protocol import (
    EVENT_ID,
    EVENT_ORDER,
    LIQUIDATION_LAYOUT,
    MARKET_KEY,
    POSITION_KEY,
    POSITION_LAYOUT,
    ProtocolSpec,
)

# Maps each signed delta column to its (magnitude, sign) data words.
_DELTA_SOURCES = {
    "collateral_delta": ("amount_deposited", "collateral_is_negative"),
    "shares_delta": ("collateral_shares_delta", "collateral_is_negative"),
    "debt_delta": ("amount_borrowed", "debt_is_negative"),
    "nominal_delta": ("nominal_debt_delta", "debt_is_negative"),
}


def decode_signed_events(log: DataFrame, spec: ProtocolSpec) -> DataFrame:
    """Decode signed deltas for lending events that have a pool and both tokens. Undecodable words default to 0.

    Stateless, so it supports streaming input.
    """
    sign_cols = {sign for _, sign in _DELTA_SOURCES.values()}
    return (
        decode.filter_lending_log(log, spec)
        .transform(decode.extract_event_keys, LIQUIDATION_LAYOUT)
        .dropna(subset=MARKET_KEY)
        .transform(decode.decode_event_amounts, POSITION_LAYOUT)
        .withColumns(
            {
                sign: padded_word(POSITION_LAYOUT.words[sign]) == word_literal(1)
                for sign in sign_cols
            }
        )
        .transform(decode.flag_liquidations, spec)
        .selectExpr(
            *EVENT_ORDER,
            *MARKET_KEY,
            *(
                f"nvl(IF({sign}, {negate_sql(amount)}, {amount}), 0) AS {name}"
                for name, (amount, sign) in _DELTA_SOURCES.items()
            ),
            "is_liquidate",
            *(
                f"IF(is_liquidate = 1, {name}, NULL) AS {name}"
                for name in ("user_if_liquidate", "liquidator")
            ),
        )
    )


def attribute_flows(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Attribute signed events to users and drop events with no user."""
    attributed = attribute_user(join_sender(events, transactions, "left")).filter(
        "user IS NOT NULL"
    )
    return attributed.selectExpr(
        *EVENT_ID,
        "block_time",
        "to_date(block_time) AS date",
        *POSITION_KEY,
        *_DELTA_SOURCES,
        "is_liquidate",
        "liquidator",
    )


def position_flows(
    log: DataFrame, transactions: DataFrame, spec: ProtocolSpec
) -> DataFrame:
    """Return one row per distinct lending event.

    The transaction join co-locates duplicates, so deduplicating after it needs no second shuffle. Amounts are
    excluded from the deduplication key, which lets Spark prune the payload for analyses that do not use them.
    """
    flows = attribute_flows(decode_signed_events(log, spec), transactions)
    return flows.dropDuplicates(
        [name for name in flows.columns if name not in _DELTA_SOURCES]
    )
