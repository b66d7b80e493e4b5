"""Idempotent sink helpers that make it safe to replay a micro-batch after a restart."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.operators.keys import join_null_safe, anti_join
from ledgerloom.operators.materialize import broadcast_if_small
from ledgerloom.sources.warehouse import Table, Warehouse

# Partition column for streaming tables: the first date of a "day", "week" or "month". A finer grain rereads less
# data per batch, while a coarser one creates fewer small files when late rows span many dates.
PERIOD_COLUMN = "period"
DEFAULT_GRAIN = "week"
# Current-state tables have no time column to partition by, so they use a hash of their key.
BUCKET_COLUMN = "bucket"
DEFAULT_BUCKETS = 8


def build_foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that checkpoints alongside the tables, since both track the same batch IDs."""
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.path(f"{name}_progress")
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def get_new_rows(table: Table, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct batch rows whose key is not yet in `table`. Duplicates must share a partition.

    Stored keys are first semi-joined against the batch's keys (broadcast if small), so only the matches are shuffled.
    """
    if not table.exists():
        return batch_df.distinct()
    staged_df, partitions = table.stage(batch_df.distinct())
    existing_keys = join_null_safe(
        table.read(partitions).select(*keys),
        broadcast_if_small(staged_df.select(*keys)),
        keys,
        "left_semi",
    )
    return anti_join(staged_df, existing_keys, keys)


def append_new_rows(
    table: Table, batch_df: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Append the distinct batch rows whose key is not yet in `table`."""
    table.append(get_new_rows(table, batch_df, keys), batch_id)


def append_and_recompute(
    history_table: Table,
    target_table: Table,
    batch_df: DataFrame,
    batch_id: int,
    compute: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch to `history_table`, then recompute the affected partitions of `target_table`."""
    affected_partitions = history_table.append(batch_df, batch_id)
    if affected_partitions or not target_table.exists():
        target_table.replace_partitions(
            compute(history_table.read(affected_partitions)), affected_partitions
        )
