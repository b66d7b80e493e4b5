"""Streaming monitors for liquidation bursts, sender sessions and large transfers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.analytics.transfers import filter_large_transfers
from ledgerloom.functions.times import (
    epoch_seconds,
    timestamp_ntz_literal,
    period_start,
)
from ledgerloom.ledger import decode
from ledgerloom.ledger.prices import get_unit_values
from ledgerloom.ledger.protocol import EVENT_ID, LIQUIDATION_LAYOUT, ProtocolSpec
from ledgerloom.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from ledgerloom.sources.landing import IS_LATE
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.sinks import (
    DEFAULT_GRAIN,
    PERIOD_COLUMN,
    append_new_rows,
    build_foreach_batch_writer,
    append_and_recompute,
)

LIQUIDATION_WINDOWS = "live_liquidation_windows"
LATE_LIQUIDATIONS = "late_liquidations"
SENDER_SESSIONS = "live_sender_sessions"
TRANSFER_ALERTS = "live_large_transfer_alerts"

WINDOW_LENGTH = "60 minutes"
WINDOW_STEP = "15 minutes"
SESSION_GAP_SECONDS = 30 * 60
ALERT_THRESHOLD = 10_000.0


def build_liquidation_windows_writer(
    log: DataFrame, spec: ProtocolSpec, warehouse: Warehouse, grain: str = DEFAULT_GRAIN
) -> DataStreamWriter:
    """Build a writer that counts liquidations per pool in sliding windows.

    Events that arrive over a day late go to `LATE_LIQUIDATIONS`. Lateness compares event time with ingestion time
    instead of using a watermark, so it does not depend on micro-batch boundaries.
    """
    history_table, windows_table, late_table = (
        warehouse.table(name, PERIOD_COLUMN)
        for name in (
            f"{LIQUIDATION_WINDOWS}_history",
            LIQUIDATION_WINDOWS,
            LATE_LIQUIDATIONS,
        )
    )

    def aggregate_windows(windowed_events: DataFrame) -> DataFrame:
        return windowed_events.groupBy(
            "window_start", "window_end", "pool_address", PERIOD_COLUMN
        ).agg(
            F.count_distinct(*EVENT_ID).alias("liquidations"),
            F.count_distinct("user_if_liquidate").alias("accounts"),
            F.count_distinct("liquidator").alias("liquidators"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        late_events = batch_df.filter(IS_LATE).withColumn(
            PERIOD_COLUMN, period_start("block_time", grain)
        )
        append_new_rows(late_table, late_events, EVENT_ID, batch_id)
        windowed_events = (
            decode.extract_event_keys(
                batch_df.filter(f"NOT ({IS_LATE})"), LIQUIDATION_LAYOUT
            )
            .withColumn("span", F.window("block_time", WINDOW_LENGTH, WINDOW_STEP))
            .selectExpr(
                "span.start AS window_start",
                "span.end AS window_end",
                "pool_address",
                *EVENT_ID,
                "user_if_liquidate",
                "liquidator",
            )
            .withColumn(PERIOD_COLUMN, period_start("window_start", grain))
        )
        append_and_recompute(
            history_table, windows_table, windowed_events, batch_id, aggregate_windows
        )

    return build_foreach_batch_writer(
        decode.filter_protocol_events(log, spec, spec.liquidation),
        warehouse,
        LIQUIDATION_WINDOWS,
        process_batch,
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each sender's sessions that overlap or are at most `gap_seconds` apart."""
    sender_window = Window.partitionBy("sender_address").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("session_start") <= max_previous_end + F.expr(
        f"INTERVAL {gap_seconds} SECONDS"
    )
    return (
        sessions.withColumn("opens", F.when(is_within_gap, 0).otherwise(1))
        .withColumn("session", F.sum("opens").over(sender_window))
        .groupBy("sender_address", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("transactions").alias("transactions"),
        )
        .drop("session")
    )


def build_sender_sessions_writer(
    transactions: DataFrame,
    warehouse: Warehouse,
    gap_seconds: int = SESSION_GAP_SECONDS,
    grain: str = DEFAULT_GRAIN,
) -> DataStreamWriter:
    """Build a writer that sessionizes transactions by sender into `SENDER_SESSIONS`.

    A late transaction can extend a session or merge two. Transactions in the same `gap_seconds` time bucket always
    share a session, so they are pre-aggregated before sorting. This bounds the row count by the time range, even
    for the busiest sender. Sessions are partitioned by end time. Only sessions near the batch's time range for the
    same sender are merged again, and a partition is rewritten only if one of its sessions is replaced.
    """
    table = warehouse.table(SENDER_SESSIONS, PERIOD_COLUMN)
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")

    def merge_and_add_period(sessions: DataFrame) -> DataFrame:
        return merge_sessions(sessions, gap_seconds).withColumn(
            PERIOD_COLUMN, period_start("session_end", grain)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        time_buckets = batch_df.groupBy(
            "sender_address",
            F.floor(epoch_seconds("block_time") / gap_seconds).alias("slot"),
        ).agg(
            F.min("block_time").alias("session_start"),
            F.max("block_time").alias("session_end"),
            F.count("*").alias("transactions"),
        )
        min_period = period_start(F.min("session_start") - gap, grain).cast("string")
        batch_sessions, metrics = materialize_with_metrics(
            time_buckets.drop("slot"), reach=min_period, last=F.max("session_end")
        )
        candidate_periods = {
            period
            for period in table.partitions()
            if metrics["reach"] and period >= metrics["reach"]
        }
        if not candidate_periods:
            table.replace_partitions(merge_and_add_period(batch_sessions), [], batch_id)
            return
        existing = table.read(candidate_periods).filter(
            F.col("session_start") <= timestamp_ntz_literal(metrics["last"]) + gap
        )
        sender_bounds = batch_sessions.groupBy("sender_address").agg(
            F.min("session_start") - gap, F.max("session_end") + gap
        )
        overlapping = existing.join(
            broadcast_if_small(sender_bounds.toDF("sender_address", "first", "last")),
            "sender_address",
        )
        overlapping = materialize(
            overlapping.filter("session_end >= first AND session_start <= last").select(
                *existing.columns
            )
        )
        merged = materialize(
            merge_and_add_period(
                batch_sessions.unionByName(overlapping.drop(PERIOD_COLUMN))
            )
        )
        replaced, periods = table.stage(overlapping.exceptAll(merged))
        unchanged = table.read(periods).join(
            broadcast_if_small(replaced), existing.columns, "left_anti"
        )
        table.replace_partitions(
            unchanged.unionByName(merged.exceptAll(overlapping)), periods, batch_id
        )

    sender_activity = transactions.filter("sender_address IS NOT NULL").select(
        "sender_address", "block_time"
    )
    return build_foreach_batch_writer(
        sender_activity, warehouse, SENDER_SESSIONS, process_batch
    )


def build_transfer_alerts_writer(
    transfers: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
    threshold: float = ALERT_THRESHOLD,
    grain: str = DEFAULT_GRAIN,
) -> DataStreamWriter:
    """Build a writer that appends one row to `TRANSFER_ALERTS` per distinct transfer worth at least `threshold`."""
    table = warehouse.table(TRANSFER_ALERTS, PERIOD_COLUMN)
    alerts = filter_large_transfers(transfers, get_unit_values(prices), threshold)
    dedup_keys = [
        name for name in alerts.columns if name not in ("symbol", "transfer_value")
    ]
    return build_foreach_batch_writer(
        alerts.withColumn(PERIOD_COLUMN, period_start("evt_block_time", grain)),
        warehouse,
        TRANSFER_ALERTS,
        lambda batch_df, batch_id: append_new_rows(
            table, batch_df, dedup_keys, batch_id
        ),
    )
