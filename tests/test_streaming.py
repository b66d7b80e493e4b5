"""Stops, restarts and late arrivals. That the streams end up equal to the batch results is in test_statements."""

import datetime as dt
import os
import shutil
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.plans import streams
from ledgerloom.plans.statements import load_statement
from ledgerloom.session import run_concurrently
from ledgerloom.sources.feeds import ChangedFeedError, read_feed, replay
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import balances, events, monitoring
from ledgerloom.streaming.sinks import run_available_now
from tests.support import tables
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.failures import fail_after_commit, fail_before_commit
from tests.support.tables import (
    SPEC,
    make_accumulator_payload,
    make_timestamp,
    make_event,
    frame,
    make_payload,
    word,
)

POOL, TOKEN, USER = word(1), word(2), word(3)
POSITION_KEYS = [tables.POSITION, POOL, TOKEN, TOKEN, USER]
# Each job with the table that it writes last in a batch.
JOBS = {
    streams.stream_position_events: events.POSITION_EVENTS,
    streams.stream_sender_attribution: events.ATTRIBUTED_EVENTS,
    streams.stream_daily_user_balances: balances.DAILY_BALANCES,
    streams.stream_position_state: f"{balances.POSITION_STATE}_seen",
    streams.stream_latest_accumulators: balances.LATEST_ACCUMULATORS,
    streams.stream_liquidation_windows: monitoring.LIQUIDATION_WINDOWS,
    streams.stream_sender_sessions: monitoring.SENDER_SESSIONS,
    streams.stream_large_transfer_alerts: monitoring.TRANSFER_ALERTS,
}


@pytest.mark.parametrize(("job", "table"), JOBS.items())
def test_a_stream_resumes_after_stops_within_and_after_a_batch(
    spark, data_dirs, warehouse, job, table
):
    data = data_dirs["hostile"]
    with fail_before_commit(table, 2):
        job(spark, data, warehouse.root)
    with fail_after_commit(table, 2):
        job(spark, data, warehouse.root)
    assert_matches_sql(
        job(spark, data, warehouse.root), load_statement(job.__name__), data
    )


def test_every_stream_follows_an_input_that_grows_file_by_file(
    spark, data_dirs, tmp_path
):
    def follow(job) -> None:
        source = Path(data_dirs["hostile"])
        data = tmp_path / job.__name__
        feeds = ["chain_events.parquet", "token_transfers.parquet"]
        # To the position state, the transactions are a static table and not a feed.
        feeds += ["chain_transactions.parquet"] * (
            job is not streams.stream_position_state
        )
        shutil.copytree(source, data, ignore=shutil.ignore_patterns(*feeds))
        for number in range(3):
            for feed in feeds:
                (data / feed).mkdir(exist_ok=True)
                pq.write_table(
                    pq.read_table(source / feed)[number::3],
                    data / feed / f"{number}.parquet",
                )
                # Each file looks a month older than the one before, as one that is moved into place can.
                os.utime(
                    data / feed / f"{number}.parquet", (0, 10**9 - number * 30 * 86_400)
                )
            assert_matches_sql(
                job(spark, str(data), str(data / "warehouse")),
                load_statement(job.__name__),
                str(data),
            )

    run_concurrently(spark, follow, JOBS, len(JOBS))


def test_a_lone_file_that_has_changed_is_refused(spark, tmp_path, warehouse):
    data = tables.write_inputs(
        tmp_path / "data", chain_transactions=[make_transaction(1, "07-01")]
    )
    replay(Inputs(spark, data), "chain_transactions", warehouse)
    tables.write_inputs(
        tmp_path / "data",
        chain_transactions=[make_transaction(1, "07-01"), make_transaction(2, "07-02")],
    )
    with pytest.raises(ChangedFeedError, match="further files of one folder"):
        replay(Inputs(spark, data), "chain_transactions", warehouse)


class FileSource:
    """A folder that files of one input table arrive in."""

    def __init__(self, spark, parent: Path, table: str):
        self.table, self.folder = table, parent / table
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), table, files_per_batch=1)

    def deliver(self, *rows) -> None:
        tables.write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )


@pytest.fixture
def log(spark, tmp_path):
    return FileSource(spark, tmp_path, "chain_events")


@pytest.fixture
def transactions(spark, tmp_path):
    return FileSource(spark, tmp_path, "chain_transactions")


def make_transaction(number: int, time: str, published: str | None = None) -> tuple:
    return word(number), USER, make_timestamp(time), make_timestamp(published or time)


def test_late_rows_restate_their_dates_and_no_others(
    spark, log, transactions, warehouse
):
    prices = frame(spark, "token_prices", [])
    pools = frame(spark, "lending_pools", [(POOL, "Main", None)])
    table = warehouse.table(balances.DAILY_BALANCES)

    def supplied_by_day() -> dict:
        run_available_now(
            balances.daily_user_balances(
                log.stream, transactions.stream, prices, pools, SPEC, warehouse
            )
        )
        return {
            row.date.day: row.total_supplied_adjusted for row in table.read().collect()
        }

    log.deliver(
        *(
            make_event(
                day,
                0,
                make_timestamp(f"07-0{day}"),
                POSITION_KEYS,
                make_payload(shares=10),
            )
            for day in (1, 2, 3, 4)
        )
    )
    transactions.deliver(
        make_transaction(1, "07-01"),
        make_transaction(2, "07-02"),
        make_transaction(3, "07-03"),
    )
    assert supplied_by_day() == {1: 10, 2: 10, 3: 10}
    before = set(table.paths())

    liquidations = (
        make_event(
            3, n, make_timestamp("08-20"), [tables.LIQUIDATION, *[word(n)] * 5], []
        )
        for n in (8, 9)
    )
    update = make_event(
        9,
        0,
        make_timestamp("07-02"),
        [tables.ACCUMULATOR, POOL, TOKEN],
        make_accumulator_payload(3 * 10**18),
    )
    log.deliver(update, *liquidations)
    transactions.deliver(make_transaction(4, "09-30"))
    assert supplied_by_day() == {1: 10, 2: 30, 3: 20, 4: 10}
    assert [path.rsplit("=", 1)[1] for path in before & set(table.paths())] == [
        "2024-07-01"
    ]


def count_shuffled_and_written_rows(spark, writer) -> tuple[int, int]:
    """Let a stream catch up, and count the rows that its jobs shuffled and those that they wrote."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # A long session forgets skipped stages first, and those moved no rows.
        with suppress(Py4JJavaError):
            stages.append(context.statusStore().lastStageAttempt(stage_id))
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def test_a_small_late_batch_moves_few_rows_however_long_the_history(spark, tmp_path):
    history = 3000
    times = [
        make_timestamp("07-01") + dt.timedelta(minutes=20 * number)
        for number in range(history)
    ]
    logged = [
        make_event(number, 0, time, POSITION_KEYS, make_payload(shares=1))
        for number, time in enumerate(times)
    ]
    known = [
        (word(number), word(number), time, time) for number, time in enumerate(times)
    ]
    prices = frame(spark, "token_prices", [])
    pools = frame(spark, "lending_pools", [(POOL, "Main", None)])
    static = Inputs(
        spark, tables.write_inputs(tmp_path / "static", chain_transactions=known)
    ).transactions
    log, transactions = (
        FileSource(spark, tmp_path, table)
        for table in ("chain_events", "chain_transactions")
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    writers = [
        balances.daily_user_balances(
            log.stream, transactions.stream, prices, pools, SPEC, warehouse
        ),
        balances.build_position_state_writer(log.stream, static, SPEC, warehouse),
        events.build_sender_attribution_writer(
            log.stream, transactions.stream, SPEC, warehouse
        ),
        monitoring.build_sender_sessions_writer(transactions.stream, warehouse),
    ]
    for rows in (slice(1, None), slice(1)):
        log.deliver(*logged[rows])
        transactions.deliver(*known[rows])
        moved = run_concurrently(
            spark,
            lambda writer: count_shuffled_and_written_rows(spark, writer),
            writers,
            len(writers),
        )
        assert rows.start is None or all(written >= history - 1 for _, written in moved)
    # The balances restate the late event's whole day, which has 72 events. The others touch only the event.
    assert max(moved[0]) < 10 * 72 and moved[0][1] < 80
    assert all(shuffled < 30 and written <= 3 for shuffled, written in moved[1:]), moved


def test_feeds_that_agree_on_dates_need_no_search_of_the_history(
    spark, data_dirs, warehouse
):
    inputs = Inputs(spark, data_dirs["sample"])
    feeds = (
        replay(inputs, table, warehouse)
        for table in ("chain_events", "chain_transactions")
    )
    run_available_now(
        balances.daily_user_balances(
            *feeds, inputs.prices, inputs.pools, inputs.spec, warehouse, same_date=True
        )
    )
    stored = hex_encode_binary(warehouse.read_saved_result(balances.DAILY_BALANCES))
    assert_matches_sql(
        stored, load_statement("daily_user_balances"), data_dirs["sample"]
    )


@pytest.mark.parametrize("grain", ["day", "week"])
def test_an_unmatched_event_is_matched_when_its_transaction_follows(
    log, transactions, warehouse, grain
):
    def users() -> dict:
        run_available_now(
            events.build_sender_attribution_writer(
                log.stream, transactions.stream, SPEC, warehouse, grain
            )
        )
        return dict(
            warehouse.table(events.ATTRIBUTED_EVENTS)
            .read()
            .select("transaction_hash", "user")
            .collect()
        )

    log.deliver(
        *(
            make_event(number, 0, make_timestamp("07-07 12:00"), POSITION_KEYS, [])
            for number in (1, 2)
        )
    )
    assert users() == {word(1): None, word(2): None}
    transactions.deliver(
        make_transaction(1, "07-07", "07-08 12:00"),
        make_transaction(2, "07-07", "07-08 12:00:00.000001"),
    )
    assert users() == {word(1): USER, word(2): None}


def test_a_late_transaction_joins_two_sessions_across_partitions(
    transactions, warehouse
):
    def sessions():
        run_available_now(
            monitoring.build_sender_sessions_writer(
                transactions.stream, warehouse, grain="day"
            )
        )
        return (
            warehouse.table(monitoring.SENDER_SESSIONS)
            .read()
            .select("session_start", "session_end", "transactions")
        )

    transactions.deliver(
        make_transaction(1, "07-07 23:30"), make_transaction(2, "07-08 00:30")
    )
    assert sessions().count() == 2
    transactions.deliver(make_transaction(3, "07-08 00:00"))
    assert_same_rows(
        sessions(), [(make_timestamp("07-07 23:30"), make_timestamp("07-08 00:30"), 3)]
    )


def test_liquidations_over_a_day_late_go_to_the_side_table_once(log, warehouse):
    keys = [tables.LIQUIDATION, POOL]
    time = make_timestamp("07-01 10:00")
    day = dt.timedelta(days=1)
    late = make_event(
        2, 0, time, keys, [], ingested=time + day + dt.timedelta(microseconds=1)
    )
    log.deliver(make_event(1, 0, time, keys, [], ingested=time + day), late)
    log.deliver(late)
    run_available_now(
        monitoring.build_liquidation_windows_writer(log.stream, SPEC, warehouse)
    )
    assert_same_rows(
        warehouse.table(monitoring.LATE_LIQUIDATIONS).read().drop("period"), [late]
    )
    windows = (
        warehouse.table(monitoring.LIQUIDATION_WINDOWS)
        .read()
        .select("window_start", "liquidations")
    )
    assert_same_rows(
        windows,
        [
            (make_timestamp(f"07-01 {start}"), 1)
            for start in ("09:15", "09:30", "09:45", "10:00")
        ],
    )
