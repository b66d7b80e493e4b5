import logging

from ledgerloom.plans import ingest, ledger
from ledgerloom.plans.statements import load_statement
from ledgerloom.sources import landing
from ledgerloom.sources.inputs import Inputs
from tests.support.compare import assert_matches_sql, assert_same_rows, query
from tests.support.failures import fail_before_commit
from tests.support.tables import make_timestamp, word, write_inputs


def test_landing_completes_partial_load_and_preserves_all_columns(
    spark, data_dirs, tmp_path
):
    events_df = Inputs(spark, data_dirs["hostile"]).log
    path = tmp_path / "log"
    for batch_df in (events_df.filter("event_index = 1"), events_df, events_df):
        landing.append_new_events(batch_df, str(path))
    expected = query(
        data_dirs["hostile"], "SELECT DISTINCT *, block_time::DATE FROM chain_events"
    )
    assert_same_rows(landing.read_landed_events(spark, str(path)), expected)
    assert {entry.name for entry in path.iterdir() if entry.is_dir()} == {
        f"date={row[-1]}" for row in expected
    }


def test_landing_ignores_uncommitted_files_from_interrupted_load(
    spark, data_dirs, tmp_path
):
    events_df = Inputs(spark, data_dirs["hostile"]).log
    path = tmp_path / "log"
    # Spark stages a completed task's output at this path until the whole job commits.
    landing.append_new_events(
        events_df, str(path / "_temporary" / "0" / "task_202401010000_0001_m_000000")
    )
    landing.append_new_events(events_df, str(path))
    assert (
        landing.read_landed_events(spark, str(path)).count()
        == events_df.distinct().count()
    )


def test_block_history_upsert_handles_out_of_order_repeated_and_interrupted_runs(
    spark, data_dirs, warehouse
):
    data_dir = data_dirs["hostile"]
    reversed_runs = ingest.HISTORY_RUNS[::-1]
    with fail_before_commit("block_history", 2):
        ingest.block_history_upsert(spark, data_dir, warehouse.root, reversed_runs)
    history_df = ingest.block_history_upsert(
        spark, data_dir, warehouse.root, reversed_runs
    )
    assert_matches_sql(history_df, load_statement("block_history_upsert"), data_dir)


def test_extract_uses_half_open_interval_and_logs_data_test_results(
    spark, tmp_path, warehouse, caplog
):
    times = ["03-07 23:59:59.999999", "03-08", "03-09 23:59:59.999999", "03-10"]
    data_dir = write_inputs(
        tmp_path,
        raw_blocks=[
            (7, make_timestamp(time), word(n), 1, 2, None)
            for n, time in enumerate(times)
        ],
    )
    ingest.recent_blocks(spark, data_dir, warehouse.root, as_of=make_timestamp("03-11"))
    with caplog.at_level(logging.INFO, "ledgerloom"):
        extract_df = ingest.recent_blocks(
            spark,
            data_dir,
            warehouse.root,
            as_of=make_timestamp("03-10"),
            lookback_days=2,
        )
    assert_same_rows(
        extract_df.select("block_timestamp"),
        [(make_timestamp(time),) for time in times[1:3]],
    )
    assert "stored 2 rows as recent_blocks" in caplog.text
    assert (
        "column_name=block_number, test=unique, checked_rows=2, failures=1, passed=False"
        in caplog.text
    )


def test_daily_balances_can_be_computed_from_landed_events(spark, data_dirs, warehouse):
    data_dir = data_dirs["hostile"]
    ingest.event_log_landing(spark, data_dir, warehouse.root)
    expected_sql = f"""WITH landed AS (SELECT DISTINCT * FROM chain_events)
        FROM (WITH chain_events AS (FROM landed) FROM ({load_statement("daily_user_balances")}))"""
    assert_matches_sql(
        ledger.daily_user_balances(
            spark, data_dir, warehouse.root, from_landed_log=True
        ),
        expected_sql,
        data_dir,
    )
