"""Base chain block analytics: gap detection, duplicate keys, history upserts and gas utilization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import epoch_seconds, hour_start
from ledgerloom.operators.keys import get_latest_per_key
from ledgerloom.operators.ordered import prefix_scan
from ledgerloom.sources.merge import merge_partitions
from ledgerloom.sources.warehouse import Table

# Consecutive blocks share a partition, so an extract touches few partitions. The modulo caps the partition count.
HISTORY_PARTITION = "block_range"
BLOCKS_PER_RANGE = 2**20
HISTORY_RANGES = 1024
TRAILING_HOURS = 24


def find_duplicate_keys(blocks: DataFrame) -> DataFrame:
    """Find duplicate block numbers and hashes. One version indicates redelivery; more indicate a conflict."""
    return (
        blocks.groupBy(*blocks.columns)
        .count()
        .selectExpr(
            "count",
            "string(block_number) AS block_number",
            "lower(hex(block_hash)) AS block_hash",
        )
        .unpivot("count", None, "column_name", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
    )


def find_block_number_gaps(blocks: DataFrame) -> DataFrame:
    """Find the missing ranges between the minimum and maximum block number."""
    block_numbers = blocks.select("block_number").dropna().distinct()
    return (
        prefix_scan(
            block_numbers, [], ["block_number"], previous={"below": "block_number"}
        )
        .filter("below + 1 < block_number")
        .selectExpr(
            "below + 1 AS first_missing",
            "block_number - 1 AS last_missing",
            "try_subtract(block_number - 1, below) AS missing_blocks",
        )
    )


def upsert_history(history: Table, extract: DataFrame) -> None:
    """Upsert an extract into the history table, keeping the latest complete record per block number.

    Existing and incoming rows are ranked by the same ordering, so runs are idempotent and order-independent.
    """
    order_cols = ["block_timestamp", "block_hash", "gas_used", "gas_limit", "miner"]
    batch = extract.dropna(
        subset=["block_number", "block_timestamp", "block_hash"]
    ).withColumn(
        HISTORY_PARTITION,
        F.expr(f"pmod(block_number div {BLOCKS_PER_RANGE}, {HISTORY_RANGES})"),
    )

    def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return get_latest_per_key(
            existing.unionByName(incoming), ["block_number"], order_cols
        )

    merge_partitions(history, batch, keep_latest)


def compute_hourly_gas_stats(blocks: DataFrame) -> DataFrame:
    """Compute hourly and trailing 24-hour gas utilization, and each hour's top miner by block count."""
    hourly_stats = (
        blocks.filter(
            "block_timestamp IS NOT NULL AND gas_used IS NOT NULL AND gas_limit > 0"
        )
        .distinct()
        .groupBy(hour_start("block_timestamp").alias("hour_start"), "miner")
        .agg(
            F.count("*").alias("blocks"),
            *(
                F.sum(F.col(name).cast("decimal(19,0)")).alias(name)
                for name in ("gas_used", "gas_limit")
            ),
        )
        .groupBy("hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("blocks", "gas_used", "gas_limit")),
            F.expr(
                "min(struct(-blocks AS rank, miner)) FILTER (WHERE miner IS NOT NULL) AS leader"
            ),
        )
    )
    # The unpartitioned window is safe: there is only one row per hour, regardless of the block count.
    hour_epoch = epoch_seconds("hour_start").cast("bigint")
    trailing_window = Window.orderBy(hour_epoch).rangeBetween(
        -(TRAILING_HOURS - 1) * 3600, Window.currentRow
    )
    gas_used, gas_limit = (
        F.sum(name).over(trailing_window).cast("double")
        for name in ("gas_used", "gas_limit")
    )
    return hourly_stats.withColumn("utilization_24h", gas_used / gas_limit).selectExpr(
        "hour_start",
        "blocks",
        "try_cast(gas_used AS BIGINT) AS gas_used",
        "double(gas_used) / double(gas_limit) AS utilization",
        "utilization_24h",
        "leader.miner AS top_miner",
        "nvl(-leader.rank, 0) AS top_miner_blocks",
    )
