"""Test that each estimate is within its stated error bound of the exact result."""

import bisect
import datetime as dt
import itertools

import pytest

from ledgerloom.analytics import estimates as sketches
from ledgerloom.plans import estimates
from tests.support.compare import query


@pytest.fixture(autouse=True)
def small_merges(monkeypatch):
    """Lower the batch sizes so that small inputs exercise both merge levels and multiple token blocks."""
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    monkeypatch.setattr(sketches, "TOKENS_PER_BLOCK", 4)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_active_senders(spark, data_dir):
    transactions = query(
        data_dir, "SELECT block_time::DATE, sender_address FROM chain_transactions"
    )
    actual_rows = estimates.approx_active_senders(spark, data_dir).collect()
    dates = {date for date, _ in transactions}
    assert (
        len(actual_rows)
        == len({row.date for row in actual_rows})
        == ((max(dates) - min(dates)).days + 1 if dates else 0)
    )
    for row in actual_rows:
        assert row.transactions == sum(date == row.date for date, _ in transactions)
        for estimate, window_days in (
            (row.senders_1d, 1),
            (row.senders_30d, 30),
            (row.senders_to_date, 10_000),
        ):
            senders = {
                sender
                for date, sender in transactions
                if row.date - dt.timedelta(window_days) < date <= row.date
            }
            assert is_close(estimate, len(senders - {None}))


def test_sender_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    transactions_df = spark.range(600_000).selectExpr(
        "binary(string(id % 400000)) AS sender_address",
        "TIMESTAMP_NTZ '2024-07-01' + make_dt_interval(int(id / 200000)) AS block_time",
    )
    daily_sketches_df = sketches.build_sender_sketches(transactions_df)
    assert all(len(row.senders) < 20_000 for row in daily_sketches_df.collect())
    latest_row = max(sketches.estimate_active_senders(daily_sketches_df).collect())
    assert is_close(latest_row.senders_1d, 200_000) and is_close(
        latest_row.senders_to_date, 400_000
    )


def test_transfer_size_quantiles(spark, data_dir):
    amounts_sql = """SELECT lower(hex(contract_address)), list(raw_amount::TEXT::DOUBLE ORDER BY raw_amount)
        FROM token_transfers WHERE contract_address NOTNULL AND raw_amount NOTNULL GROUP BY 1"""
    amounts_by_token = dict(query(data_dir, amounts_sql))
    actual_rows = estimates.approx_transfer_size_quantiles(spark, data_dir).collect()
    assert sorted(row.token for row in actual_rows) == sorted(amounts_by_token)
    for row in actual_rows:
        amounts = amounts_by_token[row.token]
        assert (row.transfers, row.smallest, row.largest) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in sketches.SIZE_QUANTILES.items():
            assert row[name] in amounts
            assert (
                bisect.bisect_left(amounts, row[name])
                <= (quantile + 0.002) * len(amounts) + 1
            )
            assert (
                bisect.bisect_right(amounts, row[name])
                >= (quantile - 0.002) * len(amounts) - 1
            )


def test_frequent_identifiers(spark, data_dir):
    counts_sql = """SELECT lower(hex(key)), count(*) FROM (SELECT unnest(keys[2:]) AS key FROM chain_events)
        WHERE key NOTNULL GROUP BY 1 QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()"""
    assert sorted(
        estimates.approx_busiest_identifiers(spark, data_dir).collect()
    ) == sorted(query(data_dir, counts_sql))


def test_finds_identifier_at_frequency_threshold_in_long_tail(spark):
    events_df = spark.range(300_000).selectExpr(
        "array(NULL, binary(IF(id % 1000 = 0, 'busy', string(id)))) AS keys"
    )
    assert sketches.find_frequent_identifiers(events_df).collect() == [(b"busy", 300)]


def test_token_recipient_overlap(spark, data_dir):
    recipients_sql = """SELECT lower(hex(contract_address)), list(to_address) FROM token_transfers
        WHERE hex(to_address) != repeat('0', 40) AND contract_address IN (SELECT contract_address FROM token_prices)
        GROUP BY 1"""
    recipients_by_token = {
        token: set(addresses) for token, addresses in query(data_dir, recipients_sql)
    }
    actual_rows = sorted(
        estimates.approx_token_audience_overlap(spark, data_dir).collect()
    )
    assert [row[:2] for row in actual_rows] == list(
        itertools.combinations(sorted(recipients_by_token), 2)
    )
    for row in actual_rows:
        recipients_a = recipients_by_token[row.token_a]
        recipients_b = recipients_by_token[row.token_b]
        assert is_close(row.audience_a, len(recipients_a)) and is_close(
            row.audience_b, len(recipients_b)
        )
        assert row.jaccard == pytest.approx(
            len(recipients_a & recipients_b) / len(recipients_a | recipients_b),
            abs=0.05,
        )


def test_overlap_when_recipients_exceed_sketch_capacity(spark):
    transfers_df = spark.range(400_000).selectExpr(
        "binary(string(id < 200000)) AS contract_address",
        "binary(string(id % 300000)) AS to_address",
    )
    (pair,) = sketches.estimate_token_recipient_overlap(
        transfers_df, transfers_df.select("contract_address")
    ).collect()
    assert is_close(pair.audience_a, 200_000) and pair.jaccard == pytest.approx(
        1 / 3, abs=0.05
    )
