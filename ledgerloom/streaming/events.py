"""Streaming writers that maintain the event-level tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.times import period_start
from ledgerloom.ledger import decode
from ledgerloom.ledger.enrich import attribute_user, semi_join_transactions
from ledgerloom.ledger.protocol import EVENT_ID, POSITION_LAYOUT, ProtocolSpec
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.materialize import materialize
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.sinks import (
    DEFAULT_GRAIN,
    PERIOD_COLUMN,
    append_new_rows,
    build_foreach_batch_writer,
)

POSITION_EVENTS = "live_position_events"
ATTRIBUTED_EVENTS = "live_attributed_events"
ATTRIBUTED_COLUMNS = [*EVENT_ID, "block_time", "matched", "sender_address", "user"]
MATCH_WINDOW = "INTERVAL 24 HOURS"


def build_position_events_writer(
    log: DataFrame, spec: ProtocolSpec, warehouse: Warehouse, grain: str = DEFAULT_GRAIN
) -> DataStreamWriter:
    """Build a writer that decodes lending events and appends each exactly once to `POSITION_EVENTS`."""
    table = warehouse.table(POSITION_EVENTS, PERIOD_COLUMN)
    events = decode.lending_events(log, spec).select(
        *EVENT_ID,
        "date",
        "block_time",
        *decode.EVENT_FIELDS,
        "is_liquidate",
        period_start("date", grain).alias(PERIOD_COLUMN),
    )
    return build_foreach_batch_writer(
        events,
        warehouse,
        POSITION_EVENTS,
        lambda batch_df, batch_id: append_new_rows(table, batch_df, EVENT_ID, batch_id),
    )


def build_sender_attribution_writer(
    log: DataFrame,
    transactions: DataFrame,
    spec: ProtocolSpec,
    warehouse: Warehouse,
    grain: str = DEFAULT_GRAIN,
) -> DataStreamWriter:
    """Build the `ATTRIBUTED_EVENTS` writer, which joins lending events to transactions ingested within 24 hours of them.

    Events are written immediately. Matched events are final and append-only. Unmatched events go to a separate
    partition per period and are retried with the new events whenever a batch touches that period. Each transaction
    is replicated to every period that its match window overlaps, so only the batch's periods need to be read.
    """
    events = (
        decode.filter_lending_log(log, spec)
        .transform(decode.extract_event_keys, POSITION_LAYOUT)
        .transform(decode.flag_liquidations, spec)
        .select(
            *EVENT_ID, "block_time", "ingested_at", "is_liquidate", "user_if_liquidate"
        )
        .withColumn(PERIOD_COLUMN, period_start("ingested_at", grain))
    )
    window_dates = F.expr(
        f"sequence(date(ingested_at - {MATCH_WINDOW}), date(ingested_at + {MATCH_WINDOW}))"
    )
    senders = transactions.select(
        "transaction_hash",
        "sender_address",
        F.col("ingested_at").alias("published_at"),
        F.explode(
            F.array_distinct(
                F.transform(window_dates, lambda date: period_start(date, grain))
            )
        ).alias(PERIOD_COLUMN),
    )

    senders_table = warehouse.table(f"{ATTRIBUTED_EVENTS}_senders", PERIOD_COLUMN)
    target_table = warehouse.table(ATTRIBUTED_EVENTS, "shelf")

    def attribute_events(pending: DataFrame, candidates: DataFrame) -> DataFrame:
        in_match_window = f"published_at BETWEEN ingested_at - {MATCH_WINDOW} AND ingested_at + {MATCH_WINDOW}"
        return (
            pending.join(candidates, [PERIOD_COLUMN, "transaction_hash"], "left")
            .withColumn("matched", F.expr(f"({in_match_window}) IS TRUE"))
            .withColumn("sender_address", F.expr("IF(matched, sender_address, NULL)"))
            .transform(attribute_user)
            .withColumn(
                "shelf",
                F.expr(f"concat(IF(matched, 'matched-', 'waiting-'), {PERIOD_COLUMN})"),
            )
            .drop("published_at")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if target_table.has_batch(batch_id):
            return
        batch_df, periods = senders_table.stage(batch_df)
        senders_table.append(
            batch_df.filter("event_index IS NULL").select(*senders.columns), batch_id
        )
        matched_partitions, unmatched_partitions = (
            {f"{status}-{period}" for period in periods}
            for status in ("matched", "waiting")
        )
        pending = batch_df.filter("event_index IS NOT NULL").select(*events.columns)
        if target_table.exists():
            pending = pending.join(
                semi_join_transactions(target_table.read(matched_partitions), pending),
                EVENT_ID,
                "left_anti",
            )
            pending = pending.unionByName(
                target_table.read(unmatched_partitions).select(*events.columns)
            )
        pending = materialize(pending.distinct())
        candidates = semi_join_transactions(senders_table.read(periods), pending)
        target_table.replace_partitions(
            attribute_events(pending, candidates), unmatched_partitions, batch_id
        )

    return build_foreach_batch_writer(
        union_all([events, senders]), warehouse, ATTRIBUTED_EVENTS, process_batch
    )
