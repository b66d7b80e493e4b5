"""Key-based merges into stored tables that rewrite only the partitions affected by a batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.operators.keys import find_duplicate_keys, anti_join
from ledgerloom.sources.warehouse import Table

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def merge_partitions(
    table: Table, batch_df: DataFrame, combine: CombineFn, batch_id: int | None = None
) -> None:
    """Overwrite the affected partitions with `combine(existing_df, batch_df)`, creating the table if needed.

    An empty batch or an already merged micro-batch leaves an existing table unchanged.
    """
    batch_df, affected_partitions = table.stage(batch_df)
    if not table.exists():
        table.replace_partitions(
            combine(batch_df.limit(0), batch_df), affected_partitions, batch_id
        )
    elif affected_partitions and (batch_id is None or not table.has_batch(batch_id)):
        table.replace_partitions(
            combine(table.read(affected_partitions), batch_df),
            affected_partitions,
            batch_id,
        )


def merge_upsert(
    table: Table, batch_df: DataFrame, keys: Sequence[str], batch_id: int | None = None
) -> None:
    """Upsert the batch into the table, matching on `keys` with null-safe equality."""
    if table.partition_by not in keys:
        raise ValueError(
            f"the merge key {list(keys)} must include the table's partition column"
        )

    def upsert(existing_df: DataFrame, staged_df: DataFrame) -> DataFrame:
        if not find_duplicate_keys(staged_df, keys).isEmpty():
            raise ValueError(
                f"the batch holds several rows for one value of {list(keys)}"
            )
        return anti_join(existing_df, staged_df, keys).unionByName(staged_df)

    merge_partitions(table, batch_df, upsert, batch_id)
