from collections import defaultdict

from ledgerloom.plans import positions
from ledgerloom.plans.statements import load_statement
from tests.support import tables
from tests.support.compare import assert_same_rows, query
from tests.support.tables import make_timestamp, make_event, make_payload, word


def test_accrued_interest_matches_integer_arithmetic(spark, data_dir):
    rates_sql = f"SELECT pool_address, asset, accumulator_units FROM ({load_statement('usable_updates')}) ORDER BY turn"
    accumulators = {
        (pool, asset): int(units) for pool, asset, units in query(data_dir, rates_sql)
    }
    deltas_sql = f"""SELECT "user", pool_address, collateral_token, debt_token, debt_delta, nominal_delta
        FROM ({load_statement("position_flows")}) WHERE debt_delta != 0 OR nominal_delta != 0"""
    histories, expected = defaultdict(list), []
    for *position, debt, nominal in query(data_dir, deltas_sql):
        histories[tuple(position)].append((int(debt), int(nominal)))
    for position, history in histories.items():
        borrowed, repaid = (
            sum(max(sign * debt, 0) for debt, _ in history) for sign in (1, -1)
        )
        balance = sum(nominal for _, nominal in history)
        owed = (
            max(balance, 0)
            * accumulators.get((position[1], position[3]), 10**18)
            // 10**18
        )
        amounts = (borrowed, repaid, balance, owed, repaid + owed - borrowed)
        expected.append(
            (
                *position,
                *(amount if abs(amount) < 10**38 else None for amount in amounts),
            )
        )
    assert_same_rows(positions.accrued_interest(spark, data_dir), expected)


def write_single_position_inputs(
    target_dir, nominal_deltas: list[int], liquidated_at: int | None = None
) -> str:
    """Write input tables for a single position whose nominal debt changes once an hour."""
    events = [
        make_event(
            1,
            hour,
            make_timestamp(f"07-01 {hour:02}:00"),
            [
                tables.LIQUIDATION if hour == liquidated_at else tables.POSITION,
                word(2),
                word(3),
                word(4),
                word(5),
            ],
            make_payload(debt_sign=int(delta < 0), nominal=abs(delta)),
        )
        for hour, delta in enumerate(nominal_deltas)
    ]
    transaction = (word(1), word(5), make_timestamp("07-01"), make_timestamp("07-01"))
    return tables.write_inputs(
        target_dir, chain_events=events, chain_transactions=[transaction]
    )


def test_repayments_match_lots_fifo_and_overpayment_carries_forward(spark, tmp_path):
    matches_df = positions.repayment_lot_matching(
        spark, write_single_position_inputs(tmp_path, [10, 5, -12, -7, 6])
    )
    assert_same_rows(
        matches_df.select(
            "borrow_index", "repay_index", "matched_nominal", "held_seconds"
        ),
        [(0, 2, 10, 7200), (1, 2, 2, 3600), (1, 3, 3, 7200), (4, 3, 4, -3600)],
    )


def test_episodes_are_classified_as_repaid_liquidated_or_open(spark, tmp_path):
    input_dir = write_single_position_inputs(
        tmp_path, [10, 5, -20, 3, 4, -2, 1], liquidated_at=5
    )
    episodes_df = positions.loan_episodes(spark, input_dir).select(
        "episode", "events", "peak_nominal", "outcome"
    )
    assert_same_rows(
        episodes_df, [(1, 3, 15, "repaid"), (2, 2, 2, "liquidated"), (3, 1, 1, "open")]
    )
