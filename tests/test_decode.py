import datetime as dt

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from ledgerloom.ledger import decode
from ledgerloom.ledger.protocol import LIQUIDATION_LAYOUT, EventLayout, ProtocolSpec
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    LEVER_DOWN,
    LEVER_UP,
    LIQUIDATION,
    POSITION,
    REGISTRY,
    SPEC,
    STRANGER,
    make_timestamp,
    make_event,
    frame,
    word,
)

FIRST_WORD_LAYOUT = EventLayout(keys={}, words={"number": 1})


def make_event_log(spark, keys=None, payloads=None):
    pairs = (
        [(event_keys, []) for event_keys in keys]
        if keys
        else [([POSITION], payload) for payload in payloads]
    )
    return frame(
        spark,
        "chain_events",
        [
            make_event(1, index, make_timestamp("07-01"), *pair)
            for index, pair in enumerate(pairs)
        ],
    )


def collect_column(df, column_name):
    return [row[column_name] for row in df.orderBy("event_index").collect()]


@given(st.lists(st.binary(max_size=34) | st.integers(0, 2**130).map(word), min_size=50))
@example(
    [
        word(n)
        for n in (
            0,
            2**63 - 1,
            2**63,
            2**64 - 1,
            2**64,
            10**38 - 1,
            10**38,
            2**128,
            2**256 - 1,
        )
    ]
)
@example([b"", b"\x01", bytes(33)])
def test_words_decode_as_big_endian_integers(spark, words):
    numbers = [
        int.from_bytes(raw_word) if len(raw_word) <= 32 else None for raw_word in words
    ]
    decoded_df = decode.decode_event_amounts(
        make_event_log(spark, payloads=[[raw_word] for raw_word in words]),
        FIRST_WORD_LAYOUT,
    )
    assert collect_column(decoded_df, "number") == [
        n if n is not None and n < 10**38 else None for n in numbers
    ]


@pytest.mark.parametrize("oversized", [word(10**38), bytes(33)])
def test_overflow_fails_in_raise_mode(spark, oversized):
    with pytest.raises(PySparkException, match="number does not fit"):
        decode.decode_event_amounts(
            make_event_log(spark, payloads=[[oversized]]), FIRST_WORD_LAYOUT, "raise"
        ).collect()


def test_missing_words_are_not_treated_as_overflow(spark):
    decoded_df = decode.decode_event_amounts(
        make_event_log(spark, payloads=[None, [], [None], [word(7)]]),
        FIRST_WORD_LAYOUT,
        "raise",
    )
    assert collect_column(decoded_df, "number") == [None, None, None, 7]


def test_signed_amount_negates_only_when_sign_is_one_and_preserves_precision(spark):
    magnitude = 10**38 - 1
    payloads = [
        [word(magnitude), sign]
        for sign in (word(0), word(1), b"\x01", word(2), None, b"\0" + word(1))
    ]
    signed_df = decode.decode_signed_amount(
        make_event_log(spark, payloads=[*payloads, [word(magnitude)]]), "amount", 1, 2
    )
    assert collect_column(signed_df, "amount") == [
        magnitude,
        -magnitude,
        -magnitude,
        magnitude,
        magnitude,
        magnitude,
        None,
    ]


def test_selector_filter_matches_only_first_key(spark):
    events_df = make_event_log(
        spark,
        keys=[
            None,
            [],
            [None, POSITION],
            [word(1), POSITION],
            [POSITION.lstrip(b"\0")],
            [POSITION],
        ],
    )
    assert collect_column(
        decode.filter_by_selector(events_df, [POSITION]), "event_index"
    ) == [5]
    assert decode.filter_by_selector(events_df, []).isEmpty()


def test_out_of_bounds_keys_are_null(spark):
    keys = [word(i) for i in range(1, 7)]
    extracted_df = decode.extract_event_keys(
        make_event_log(spark, keys=[keys[:n] for n in range(1, 7)]), LIQUIDATION_LAYOUT
    )
    assert_same_rows(
        extracted_df.select(*LIQUIDATION_LAYOUT.keys),
        [keys[1:n] + [None] * (6 - n) for n in range(1, 7)],
    )


def test_start_date_begins_at_midnight_utc(spark):
    timestamps_df = frame(
        spark,
        "block_time timestamp_ntz",
        [(make_timestamp("06-30 23:59:59.999999"),), (make_timestamp("07-01"),)],
    )
    assert_same_rows(
        decode.filter_from_date(timestamps_df, dt.date(2024, 7, 1)),
        [(make_timestamp("07-01"),)],
    )


def test_leverage_flag_accepts_any_emitter_without_duplicating_rows(spark):
    events = [
        make_event(1, 0, make_timestamp("07-01"), [POSITION], []),
        make_event(1, 1, make_timestamp("06-01"), [LEVER_UP], [], STRANGER),
        make_event(1, 2, make_timestamp("07-01"), [LEVER_DOWN], []),
        make_event(2, 0, make_timestamp("07-01"), [POSITION], []),
    ]
    positions_df = decode.decode_position_events(
        frame(spark, "chain_events", events), SPEC
    )
    assert_same_rows(
        positions_df.select("transaction_hash", "is_multiply"),
        [(word(1), 1), (word(2), 0)],
    )


def test_null_liquidator_counts_as_distinct_value(spark):
    full_keys = [LIQUIDATION, *[word(9)] * 5]
    liquidators_df = decode.get_transaction_liquidators(
        make_event_log(
            spark, keys=[full_keys, full_keys, full_keys[:5], full_keys[:2]]
        ),
        SPEC,
    )
    assert_same_rows(liquidators_df, [(word(1), word(9)), (word(1), None)])


def test_protocol_spec_loads_from_registry(spark):
    assert ProtocolSpec.from_registry(frame(spark, "event_registry", REGISTRY)) == SPEC
