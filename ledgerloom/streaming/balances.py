"""Streaming jobs that incrementally update balances from the live feeds."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.analytics import rates
from ledgerloom.functions import wide
from ledgerloom.functions.times import timestamp_ntz_literal, period_start
from ledgerloom.ledger import decode
from ledgerloom.ledger.balances import aggregate_balances, add_event_weights
from ledgerloom.ledger.enrich import semi_join_transactions
from ledgerloom.ledger.flows import attribute_flows, decode_signed_events
from ledgerloom.ledger.protocol import EVENT_ID, EVENT_ORDER, POSITION_KEY, ProtocolSpec
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from ledgerloom.sources.merge import merge_upsert
from ledgerloom.sources.warehouse import Table, Warehouse
from ledgerloom.streaming.sinks import (
    BUCKET_COLUMN,
    DEFAULT_BUCKETS,
    DEFAULT_GRAIN,
    PERIOD_COLUMN,
    build_foreach_batch_writer,
    get_new_rows,
)

DAILY_BALANCES = "live_daily_user_balances"
POSITION_STATE = "live_position_state"
LATEST_ACCUMULATORS = "live_latest_accumulators"
_HASH_LOOKUP_FILTER = "kind IN ('transaction', 'liquidator')"
_UNUSED_FIELDS = [
    "event_index",
    "block_time",
    "collateral_is_negative",
    "debt_is_negative",
    "bad_debt",
    "liquidator",
]


def daily_user_balances(
    event_log_df: DataFrame,
    transactions_df: DataFrame,
    prices_df: DataFrame,
    pools_df: DataFrame,
    spec: ProtocolSpec,
    warehouse: Warehouse,
    grain: str = DEFAULT_GRAIN,
    same_date: bool = False,
    num_buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Build a writer that keeps `DAILY_BALANCES` equal to the batch job's result over all data received so far.

    A late accumulator changes every total for its date, so decoded inputs are stored and each affected date is
    fully recomputed. Unrelated dates are neither read nor rewritten. A transaction or liquidator may have a different
    date from its events, so a narrow hash-to-date index tracks cross-date dependencies. Set `same_date` to skip
    the index if a transaction and all its events always share one date.
    """
    feeds = {
        "event": decode.lending_events(event_log_df, spec).drop(*_UNUSED_FIELDS),
        "accumulator": decode.decode_rate_accumulators(event_log_df, spec).select(
            "date", *rates.POOL_ASSET_KEY, "last_rate_accumulator"
        ),
        "liquidator": decode.extract_liquidators(event_log_df, spec),
        "transaction": decode.filter_from_date(
            transactions_df, spec.start_date
        ).selectExpr("date(block_time) AS date", "transaction_hash", "sender_address"),
    }
    history_table = warehouse.table(f"{DAILY_BALANCES}_history", PERIOD_COLUMN)
    balances_table = warehouse.table(DAILY_BALANCES, "date")
    index_table = warehouse.table(f"{DAILY_BALANCES}_index", BUCKET_COLUMN)

    def read_history(date_periods: Collection[tuple[dt.date, dt.date]]) -> DataFrame:
        df = history_table.read({str(period) for _, period in date_periods})
        return df.filter(F.col("date").isin([date for date, _ in date_periods]))

    def collect_date_periods(
        df: DataFrame, date_col: str
    ) -> set[tuple[dt.date, dt.date]]:
        return set(
            map(
                tuple,
                df.select(date_col, period_start(date_col, grain)).distinct().collect(),
            )
        )

    def recompute_balances(date_periods: set[tuple[dt.date, dt.date]]) -> DataFrame:
        history_df = read_history(date_periods)
        events_df = history_df.filter("kind = 'event'").select(*feeds["event"].columns)
        extended_history_df = read_history(
            date_periods
            | collect_date_periods(history_df.filter("kind = 'pointer'"), "other_date")
        )
        lookup_df = extended_history_df.filter(_HASH_LOOKUP_FILTER).select(
            "kind", "transaction_hash", "sender_address", "liquidator"
        )
        matched_df = materialize(semi_join_transactions(lookup_df, events_df))
        senders_df = matched_df.filter("kind = 'transaction'")
        liquidators_df = matched_df.filter("kind = 'liquidator'").distinct()
        accumulators_df = history_df.filter("kind = 'accumulator'")
        return aggregate_balances(
            add_event_weights(
                events_df,
                senders_df,
                liquidators_df,
                accumulators_df,
                prices_df,
                pools_df,
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(
            batch_df.withColumn("other_date", F.lit(None).cast("date"))
        )
        if not same_date:
            batch_df = union_all(
                [
                    batch_df,
                    materialize(
                        _index_cross_date_dependencies(
                            batch_df, batch_id, index_table, num_buckets
                        )
                    ),
                ]
            )
        history_table.append(
            batch_df.withColumn(PERIOD_COLUMN, period_start("date", grain)), batch_id
        )
        date_periods = collect_date_periods(
            batch_df if same_date else batch_df.filter(f"NOT {_HASH_LOOKUP_FILTER}"),
            "date",
        )
        if date_periods or not balances_table.exists():
            balances_table.replace_partitions(
                recompute_balances(date_periods),
                {str(date) for date, _ in date_periods},
            )

    stream_df = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in feeds.items()
    )
    return build_foreach_batch_writer(
        stream_df, warehouse, DAILY_BALANCES, process_batch
    )


def _index_cross_date_dependencies(
    batch_df: DataFrame, batch_id: int, index_table: Table, num_buckets: int
) -> DataFrame:
    """Index the batch's transaction hashes and return pointer rows linking each event `date` to every
    `other_date` with a matching transaction or liquidator.

    The index uses 64-bit hash keys. A collision only causes an unnecessary read or recomputation of a date.
    """
    entries_df = batch_df.filter("kind != 'accumulator'")
    entries_df = entries_df.selectExpr(
        "xxhash64(transaction_hash) AS key", "kind = 'event' AS is_event", "date"
    )
    affected_partitions = index_table.append(
        _add_bucket_column(entries_df.distinct(), ["key"], num_buckets), batch_id
    )
    return (
        index_table.read(affected_partitions)
        .join(broadcast_if_small(entries_df.select("key")), "key", "left_semi")
        .groupBy("key")
        .agg(
            *(
                F.expr(f"collect_set(date) FILTER (WHERE {condition})")
                for condition in ("is_event", "NOT is_event")
            )
        )
        .toDF("key", "dates", "other_dates")
        .selectExpr("explode(dates) AS date", "other_dates")
        .selectExpr("'pointer' AS kind", "date", "explode(other_dates) AS other_date")
        .distinct()
    )


def _add_bucket_column(df: DataFrame, keys: list[str], num_buckets: int) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(*keys), F.lit(num_buckets)))


def build_position_state_writer(
    event_log_df: DataFrame,
    transactions_df: DataFrame,
    spec: ProtocolSpec,
    warehouse: Warehouse,
    grain: str = DEFAULT_GRAIN,
    num_buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Build a writer that adds each new event to its position's totals in `POSITION_STATE`.

    Each batch appends one delta row per affected position without rewriting existing rows. Deltas are summed
    on read by `read_current_positions` and merged permanently during compaction. `transactions_df` is static:
    an event whose sender cannot be found in it is dropped and never retried.
    """
    state_table = warehouse.table(POSITION_STATE, BUCKET_COLUMN)
    seen_table = warehouse.table(f"{POSITION_STATE}_seen", PERIOD_COLUMN)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = materialize(get_new_rows(seen_table, batch_df, EVENT_ID))
        changes_df = attribute_flows(
            new_events_df,
            _lookup_transactions(
                new_events_df.filter("is_liquidate = 0"), transactions_df
            ),
        ).select(
            *POSITION_KEY,
            F.lit(1).alias("events"),
            F.col("is_liquidate").alias("liquidations"),
            wide.of("shares_delta").alias("shares"),
            wide.of("nominal_delta").alias("nominal"),
            F.col("block_time").alias("opened_at"),
            F.struct(*EVENT_ORDER).alias("last_event"),
        )
        # Write state before marking events as seen. If the job fails between the two writes, the replay finds
        # the same new events and the state table skips the already committed batch.
        state_table.append(
            _aggregate_position_changes(
                _add_bucket_column(changes_df, POSITION_KEY, num_buckets)
            ),
            batch_id,
            fold=_aggregate_position_changes,
        )
        seen_table.append(new_events_df.select(*EVENT_ID, PERIOD_COLUMN), batch_id)

    events_df = decode_signed_events(event_log_df, spec).withColumn(
        PERIOD_COLUMN, period_start("block_time", grain)
    )
    return build_foreach_batch_writer(
        events_df, warehouse, POSITION_STATE, process_batch
    )


def _lookup_transactions(events_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Look up transactions on the events' dates first, scanning other dates only for unmatched events."""
    dates = [
        date
        for (date,) in events_df.select(F.to_date("block_time")).distinct().collect()
    ]
    is_event_date = F.to_date("block_time").isin(dates) & (
        F.col("block_time") >= timestamp_ntz_literal(min(dates, default=dt.date.max))
    )
    matched_df = materialize(
        semi_join_transactions(transactions_df.filter(is_event_date), events_df)
    )
    unmatched_df = events_df.select("transaction_hash").join(
        matched_df, "transaction_hash", "left_anti"
    )
    unmatched_df, metrics = materialize_with_metrics(unmatched_df, misses=F.count("*"))
    return (
        matched_df.union(
            semi_join_transactions(transactions_df.filter(~is_event_date), unmatched_df)
        )
        if metrics["misses"]
        else matched_df
    )


def _aggregate_position_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*POSITION_KEY, BUCKET_COLUMN).agg(
        *(F.sum(name).alias(name) for name in ("events", "liquidations")),
        *(wide.sum_totals(name).alias(name) for name in ("shares", "nominal")),
        F.min("opened_at").alias("opened_at"),
        F.max("last_event").alias("last_event"),
    )


def read_current_positions(warehouse: Warehouse) -> DataFrame:
    """Return each position's current balances and latest event.

    Totals are stored in extended precision because they may temporarily exceed 38 digits.
    """
    return _aggregate_position_changes(
        warehouse.read_saved_result(POSITION_STATE)
    ).select(
        *POSITION_KEY,
        "events",
        "liquidations",
        wide.to_decimal("shares").alias("shares_balance"),
        wide.to_decimal("nominal").alias("nominal_balance"),
        "opened_at",
        F.col("last_event.block_time").alias("last_event_at"),
        F.col("last_event.transaction_hash").alias("last_transaction"),
    )


def build_latest_accumulators_writer(
    event_log_df: DataFrame,
    spec: ProtocolSpec,
    warehouse: Warehouse,
    num_buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Build a writer that upserts the latest accumulator per pool and asset into `LATEST_ACCUMULATORS`.

    Spark's state store holds one row per key.
    """
    table = warehouse.table(LATEST_ACCUMULATORS, BUCKET_COLUMN)
    latest_df = rates.get_latest_accumulators(
        decode.decode_rate_accumulators(event_log_df, spec)
    )
    bucketed_df = _add_bucket_column(
        latest_df.select(*rates.POOL_ASSET_KEY, "last_rate_accumulator", *EVENT_ORDER),
        rates.POOL_ASSET_KEY,
        num_buckets,
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        merge_upsert(
            table, updates_df, [*rates.POOL_ASSET_KEY, BUCKET_COLUMN], batch_id
        )

    return build_foreach_batch_writer(
        bucketed_df, warehouse, LATEST_ACCUMULATORS, process_batch
    ).outputMode("update")
