"""Test the daily balances and the mart against a hand-calculated example."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.functions.times import utc_now
from ledgerloom.ledger import mart
from ledgerloom.ledger.balances import BALANCE_COLUMNS
from ledgerloom.plans import audits, ledger
from ledgerloom.plans.common import build_daily_balances
from ledgerloom.plans.statements import load_statement
from ledgerloom.sources.inputs import Inputs
from tests.support import tables
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.failures import fail_before_commit
from tests.support.tables import (
    make_accumulator_payload,
    make_timestamp,
    make_event,
    frame,
    make_payload,
    word,
)

POOL, LOST_POOL, A, B, Z, U1, U2, U3, U9, L1, L2 = map(word, range(101, 112))
JULY_1, JULY_2, JULY_9 = (dt.date(2024, 7, day) for day in (1, 2, 9))


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    def make_position_event(
        tx_id, day, payload, pool=POOL, debt_asset=B, emitter=tables.EMITTER
    ):
        return make_event(
            tx_id,
            0,
            make_timestamp(day),
            [tables.POSITION, pool, A, debt_asset, U9],
            payload,
            emitter,
        )

    def make_update_event(tx_id, time, asset, hundredths):
        payload = make_accumulator_payload(hundredths * 10**16)
        return make_event(
            tx_id, 0, make_timestamp(time), [tables.ACCUMULATOR, POOL, asset], payload
        )

    dummy_payload = make_payload(9, 0, 9, 9, 0, 9)
    events = [
        make_position_event(1, "07-01", make_payload(100, 0, 80, 50, 0, 40)),
        make_position_event(2, "07-01", make_payload(50, 1, 40)),
        make_event(
            3,
            0,
            make_timestamp("07-02"),
            [tables.LIQUIDATION, POOL, A, B, U1, L1],
            make_payload(25, 1, 20, 10, 0, 8),
        ),
        make_event(
            3,
            1,
            make_timestamp("07-02"),
            [tables.LIQUIDATION, POOL, A, B, U2, L2],
            make_payload(9, 2, 9, 9, 0, 9),
        ),
        make_position_event(
            4, "07-02", make_payload(200, 0, 160, 30, 0, 24), debt_asset=Z
        ),
        make_position_event(5, "06-30", dummy_payload),
        make_position_event(6, "07-01", dummy_payload, pool=LOST_POOL),
        make_position_event(7, "07-01", dummy_payload),
        make_position_event(8, "07-01", dummy_payload[:3]),
        make_position_event(9, "07-01", dummy_payload, emitter=tables.STRANGER),
    ]
    accumulator_updates = [
        make_update_event(20, "07-01", A, 150),
        make_update_event(21, "07-01 09:00", A, 125),
        make_update_event(22, "07-02", B, 200),
    ]
    senders = {word(3): U9, word(8): U3}
    return tables.write_inputs(
        tmp_path_factory.mktemp("example"),
        chain_events=events + accumulator_updates,
        chain_transactions={
            (row[0], senders.get(row[0], U1), row[2], row[2])
            for row in events
            if row[0] != word(7)
        },
        token_prices=[
            (A, JULY_1, "AAA", 2.0, 2),
            (A, JULY_9, "AAA", 3.0, 2),
            (B, JULY_9, "BBB", 1.0, 1),
        ],
        lending_pools=[(POOL, "Main", "alpha")],
    )


def test_daily_balances_match_expected_values(spark, example):
    user_asset_fields = (U1.hex(), A.hex(), "AAA", 2)
    expected = [
        # Both events fan out across two accumulators (1.5 and 1.25), and the withdrawal is added like the deposit.
        (
            JULY_1,
            *user_asset_fields,
            330.0,
            300,
            3.0,
            1.5,
            B.hex(),
            "BBB",
            1,
            110.0,
            100,
            10.0,
        ),
        # The valid liquidation fans out across two liquidators, and the debt token's accumulator is ignored.
        (
            JULY_2,
            *user_asset_fields,
            40.0,
            50,
            0.5,
            None,
            B.hex(),
            "BBB",
            1,
            16.0,
            20,
            2.0,
        ),
        (
            JULY_2,
            *user_asset_fields,
            160.0,
            200,
            2.0,
            None,
            Z.hex(),
            None,
            None,
            24.0,
            30,
            None,
        ),
    ]
    assert_same_rows(ledger.daily_user_balances(spark, example), expected)
    assert spark.sql("SELECT count(*) FROM daily_user_balances").first() == (3,)


@pytest.mark.parametrize("by_date", [False, True])
def test_lookback_counts_duplicates_and_liquidators_from_any_date(
    spark, tmp_path, by_date
):
    position_event = make_event(
        1,
        0,
        make_timestamp("07-09"),
        [tables.POSITION, POOL, A, B, U9],
        make_payload(100, 0, 80),
    )
    update_event = make_event(
        2,
        0,
        make_timestamp("07-09"),
        [tables.ACCUMULATOR, POOL, A],
        make_accumulator_payload(150 * 10**16),
    )
    liquidation_keys = [tables.LIQUIDATION, POOL, A, B, U2]
    # Synthetic events, most of them deliberately incomplete.
    other_events = [
        make_event(
            1,
            1,
            make_timestamp("06-30"),
            [*liquidation_keys, L1],
            make_payload(9, 0, 9),
        ),
        make_event(
            1, 2, make_timestamp("07-02"), liquidation_keys, make_payload(9, 0, 9)
        ),
        make_event(1, 3, None, [*liquidation_keys, L2], None),
        make_event(1, 4, make_timestamp("07-09"), None, None),
        make_event(1, 5, make_timestamp("07-09"), [], []),
        make_event(2, 1, make_timestamp("07-09"), [tables.ACCUMULATOR, POOL, A], None),
    ]
    data_dir = tables.write_inputs(
        tmp_path,
        chain_events=[
            position_event,
            position_event,
            update_event,
            update_event,
            *other_events,
        ],
        chain_transactions=[
            (word(1), U1, make_timestamp("07-09"), make_timestamp("07-09"))
        ],
        lending_pools=[(POOL, "Main", "alpha")],
    )
    overrides = {
        "chain_events": Inputs(spark, data_dir).log.withColumn(
            "date", F.to_date("block_time")
        )
    }
    balances_df = build_daily_balances(
        Inputs(spark, data_dir, overrides if by_date else None),
        dates=F.col("date") >= JULY_9,
    )
    # Join fan-out: two duplicate events, three liquidators, and three accumulator updates totaling 1.5 + 1.5 + 1.
    expected = [(JULY_9, U1, 2 * 3 * 3 * 100, 2 * 3 * 4 * 80.0)]
    assert_same_rows(
        balances_df.select(
            "date", "user", "raw_amount_deposit", "total_supplied_adjusted"
        ),
        expected,
    )


def test_mart_matches_expected_values(spark, example):
    mart_df = ledger.balances_mart(spark, example).select(
        "amount_deposited", "amount_borrowed", "net_position"
    )
    assert_same_rows(
        mart_df, [(3.0, 10.0, 220.0), (0.5, 2.0, 24.0), (2.0, 3e-17, 136.0)]
    )


def test_drop_funnel_reports_reason_for_each_dropped_event(spark, example):
    outcomes_df = (
        audits.ledger_drop_funnel(spark, example).groupBy("outcome").sum("events")
    )
    drop_reasons = (
        "foreign_emitter",
        "before_start",
        "no_transaction",
        "unknown_pool",
        "invalid_liquidation",
    )
    assert dict(outcomes_df.collect()) == {"kept": 5, **dict.fromkeys(drop_reasons, 1)}


def test_mart_rebuild_writes_all_layers(spark, data_dir, warehouse):
    start_time = utc_now()
    result_df = ledger.balances_mart(spark, data_dir, warehouse.root)
    expected_sql = f"WITH staged AS ({load_statement('daily_user_balances')}) {load_statement('mart_rows')}"
    assert_matches_sql(result_df.drop("_extracted_at"), expected_sql, data_dir)
    timestamps = [
        ts for (ts,) in result_df.select("_extracted_at").distinct().collect()
    ]
    assert len(timestamps) <= 1 and all(
        start_time <= ts <= utc_now() for ts in timestamps
    )
    table_names = (
        mart.STAGING_TABLE,
        mart.MART_TABLE,
        mart.get_rejects_table_name(mart.MART_TABLE),
    )
    staging_df, mart_df, rejects_df = map(warehouse.read_saved_result, table_names)
    assert staging_df.count() == mart_df.count() + rejects_df.count()
    assert [dtype for _, dtype in mart_df.dtypes].count("decimal(38,18)") == 4


def make_balances_df(spark, *rows):
    """Create a balances DataFrame from (date, user, symbol, supplied) rows. Debt asset and other columns are null."""
    partial_df = frame(
        spark,
        "date date, user binary, asset_symbol string, total_supplied_adjusted double",
        rows,
    )
    column_types = {
        "asset": "binary",
        "debt_asset": "binary",
        "debt_asset_symbol": "string",
    }
    missing_columns = [
        name for name in BALANCE_COLUMNS if name not in partial_df.columns
    ]
    return partial_df.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {column_types.get(name, 'double')}) AS {name}"
            for name in missing_columns
        ),
    )


def test_merge_upserts_valid_rows_and_rejects_invalid_rows(spark, warehouse):
    initial_df = make_balances_df(
        spark,
        (JULY_1, U1, "A", 1),
        (JULY_2, U1, "A", 2),
        (JULY_2, U2, "A", 3),
        (JULY_2, U3, "A", 4),
    )
    updates_df = make_balances_df(
        spark,
        (JULY_2, U1, "A", 20),
        (JULY_2, U2, "A", 30),
        (JULY_2, U2, "a", 31),
        (JULY_2, U3, "A", 1e20),
        (JULY_9, None, "A", 5),
    )
    mart.merge_into_mart(initial_df, warehouse, make_timestamp("08-01"))
    for batch_df, day in (
        (updates_df, "08-02"),
        (updates_df, "08-02"),
        (updates_df.limit(0), "08-03"),
    ):
        mart.merge_into_mart(batch_df, warehouse, make_timestamp(day))
    assert_same_rows(
        warehouse.read_saved_result(mart.MERGED_TABLE).select(
            "date", "user", "total_supplied", "_extracted_at"
        ),
        [
            (JULY_1, U1, 1.0, make_timestamp("08-01")),
            (JULY_2, U1, 20.0, make_timestamp("08-02")),
            (JULY_2, U2, 3.0, make_timestamp("08-01")),
            (JULY_2, U3, 4.0, make_timestamp("08-01")),
            (JULY_9, None, 5.0, make_timestamp("08-02")),
        ],
    )
    rejects_df = warehouse.read_saved_result(
        mart.get_rejects_table_name(mart.MERGED_TABLE)
    ).select("user", "reason")
    assert_same_rows(
        rejects_df, [(U2, "repeated_key"), (U2, "repeated_key"), (U3, "oversized")]
    )


def test_merge_without_lookback_covers_all_dates(spark, example, warehouse):
    def merge_and_get_timestamps(**options):
        merged_df = ledger.balances_mart_merge(
            spark, example, warehouse.root, **options
        )
        return {row["_extracted_at"] for row in merged_df.collect()}

    assert merge_and_get_timestamps() == {make_timestamp("09-15 12:00")}
    assert merge_and_get_timestamps(lookback_days=None) == {make_timestamp("12-31")}


def test_merge_after_rebuild_has_one_row_per_key(spark, data_dirs, warehouse):
    data_dir = data_dirs["hostile"]
    rebuilt_df = ledger.balances_mart(spark, data_dir, warehouse.root)
    assert rebuilt_df.count() > rebuilt_df.dropDuplicates(mart.MERGE_KEY).count()
    assert_matches_sql(
        ledger.balances_mart_merge(spark, data_dir, warehouse.root),
        load_statement("balances_mart_merge"),
        data_dir,
    )


def test_scheduled_runs_resume_from_stored_mart_after_failure(
    spark, data_dirs, warehouse
):
    data_dir = data_dirs["sample"]
    start_time = utc_now()
    with fail_before_commit(mart.SCHEDULED_TABLE, 2):
        ledger.scheduled_mart_run(spark, data_dir, warehouse.root)
    mart_df = ledger.scheduled_mart_run(spark, data_dir, warehouse.root)
    assert_matches_sql(
        mart_df.drop("_extracted_at"), load_statement("scheduled_mart_rows"), data_dir
    )
    last_run_time = mart.get_last_run_time(warehouse, mart.SCHEDULED_TABLE)
    paths = warehouse.table(mart.SCHEDULED_TABLE).paths()
    assert start_time <= last_run_time <= utc_now()
    ledger.scheduled_mart_run(
        spark, data_dir, warehouse.root, earlier_runs=None, clock=last_run_time
    )
    assert warehouse.table(mart.SCHEDULED_TABLE).paths() == paths


def test_fixed_point_overflow_raises_or_returns_null(spark):
    values_df = frame(spark, "raw double", [(9.999999999999998e19,), (1e20,), (None,)])
    assert_same_rows(
        mart.cast_fixed_point(values_df, {"raw": "fixed"}, strict=False),
        [(1e20,), (None,), (None,)],
    )
    with pytest.raises(PySparkException, match="raw does not fit"):
        mart.cast_fixed_point(values_df, {"raw": "fixed"}).collect()


def test_net_position_preserves_decimal_precision(spark):
    small_amount = Decimal("3e-18")
    large_amount = Decimal(9 * 10**19)
    schema = "total_supplied decimal(38,18), total_borrowed decimal(38,18)"
    result_df = mart.net_position(
        frame(spark, schema, [(small_amount, None), (None, large_amount), (None, None)])
    )
    assert sorted(row.net_position for row in result_df.collect()) == [
        -large_amount,
        0,
        small_amount,
    ]
