"""The balance mart: daily balances as fixed-point values, partitioned by date and updated with upserts."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_ntz_literal, utc_now
from ledgerloom.ledger.enrich import scale_token_amounts
from ledgerloom.operators.keys import anti_join
from ledgerloom.sources.warehouse import Warehouse

STAGING_TABLE = "stg_balances"
MART_TABLE = "balances_mart"
# A rebuilt mart may contain duplicate keys, so marts that are upserted by key use separate tables.
MERGED_TABLE = "balances_mart_merged"
SCHEDULED_TABLE = "balances_mart_scheduled"

DECLARED_KEY = ["date", "user", "asset"]
# A user can borrow several tokens against one asset on a day, so the merge key also needs the debt asset.
MERGE_KEY = [*DECLARED_KEY, "debt_asset"]

FIXED_POINT = "decimal(38,18)"
FIXED_POINT_LIMIT = 1e20
FIXED_POINT_MEASURES = {
    "total_supplied_adjusted": "total_supplied",
    "total_borrowed_adjusted": "total_borrowed",
    "latest_accumulator": "rate_accumulator",
}
DEFAULT_DECIMALS = 18


def fits_fixed_point() -> Column:
    """Check whether all measures of a daily balance row fit the mart's decimal type."""
    return F.greatest(*FIXED_POINT_MEASURES, F.lit(0.0)) < FIXED_POINT_LIMIT


def cast_fixed_point(
    rows: DataFrame, renames: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast columns to 18 decimal places and rename them. Overflow raises an error if `strict`, else gives null."""

    def cast_column(name: str) -> Column:
        value = F.col(name).try_cast(FIXED_POINT)
        overflow_error = F.when(
            F.col(name).isNotNull(),
            F.raise_error(F.lit(f"{name} does not fit {FIXED_POINT}")),
        )
        return F.coalesce(value, overflow_error) if strict else value

    return rows.withColumns(
        {name: cast_column(name) for name in renames}
    ).withColumnsRenamed(dict(renames))


def net_position(rows: DataFrame) -> DataFrame:
    """Add `net_position`: supplied minus borrowed, treating null as 0. The two are in different tokens' units."""
    supplied = "nvl(total_supplied, 0)"
    borrowed = "nvl(total_borrowed, 0)"
    # Spark reduces the scale to 17 to allow for a carry, unless the operands have a spare digit of precision.
    difference_sql = f"""IF(greatest(abs({supplied}), abs({borrowed})) < {10**19}BD,
        CAST({supplied} AS decimal(37,18)) - CAST({borrowed} AS decimal(37,18)),
        CAST({supplied} - {borrowed} AS {FIXED_POINT}))"""
    return rows.withColumn("net_position", F.expr(difference_sql))


def stamp_extracted_at(rows: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add the UTC load time as `_extracted_at`, constant across rows and retries."""
    return rows.withColumn("_extracted_at", timestamp_ntz_literal(at or utc_now()))


def build_balances_mart(
    balances: DataFrame, at: dt.datetime | None = None
) -> DataFrame:
    """Build mart rows from daily balances, dropping rows that overflow. Only debt tokens default to 18 decimals."""
    return (
        balances.filter(fits_fixed_point())
        .transform(cast_fixed_point, FIXED_POINT_MEASURES)
        .transform(
            scale_token_amounts,
            "amount_deposited",
            "raw_amount_deposit",
            "asset_decimals",
        )
        .transform(
            scale_token_amounts,
            "amount_borrowed",
            "raw_amount_borrowed",
            "debt_decimals",
            DEFAULT_DECIMALS,
        )
        .selectExpr(
            *DECLARED_KEY,
            "asset_symbol",
            *FIXED_POINT_MEASURES.values(),
            "debt_asset",
            "debt_asset_symbol",
            "amount_deposited",
            "amount_borrowed",
        )
        .transform(net_position)
        .transform(stamp_extracted_at, at)
    )


def find_key_collisions(balances: DataFrame) -> DataFrame:
    """Find duplicate declared keys, and flag those that still collide when the debt asset is added to the key."""
    return (
        balances.groupBy(*MERGE_KEY)
        .count()
        .groupBy(*DECLARED_KEY)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("debt_assets"))
        .filter("row_count > 1")
        .withColumn("still_collides", F.expr("row_count > debt_assets"))
    )


def get_rejects_table_name(table_name: str) -> str:
    """Return the name of the table that stores a mart's rejected rows."""
    return f"{table_name}_rejects"


def rebuild_mart(
    balances: DataFrame,
    warehouse: Warehouse,
    at: dt.datetime | None = None,
    required: Sequence[str] = tuple(MERGE_KEY),
) -> dict[str, int]:
    """Write the balances to staging, overwrite the mart from it, and send overflowing rows to the rejects table.

    Returns the null count of each `required` column of the mart, collected during the write.
    """
    at = at or utc_now()
    staged = warehouse.save(STAGING_TABLE, balances)
    oversized = staged.filter(~fits_fixed_point()).withColumn(
        "reason", F.lit("oversized")
    )
    _store_rejects(oversized, warehouse, MART_TABLE, at)
    null_counts = [F.count_if(F.isnull(name)).alias(name) for name in required]
    return warehouse.table(MART_TABLE, "date").replace(
        build_balances_mart(staged, at), measures=null_counts
    )


def merge_into_mart(
    balances: DataFrame,
    warehouse: Warehouse,
    at: dt.datetime | None = None,
    table_name: str = MERGED_TABLE,
) -> None:
    """Upsert a run's balances into a mart by key, creating it on the first run.

    Overflowing rows and all rows with a duplicate key go to the rejects table instead. Only the run's date
    partitions are rewritten, and rerunning is idempotent, even after a partial failure.
    """
    at = at or utc_now()
    target_table = warehouse.table(table_name, "date")
    # Rows with the same key differ only in that day's token metadata, so window partitions are very small.
    valid_row_count = F.count_if(fits_fixed_point()).over(
        Window.partitionBy(*MERGE_KEY)
    )
    reject_reason = F.when(~fits_fixed_point(), "oversized").when(
        valid_row_count > 1, "repeated_key"
    )
    staged, dates = target_table.stage(balances.withColumn("reason", reject_reason))
    _store_rejects(staged.filter("reason IS NOT NULL"), warehouse, table_name, at)
    batch = build_balances_mart(staged.filter("reason IS NULL"), at)
    if not target_table.exists():
        target_table.replace(batch)
    elif dates:
        target_table.replace_partitions(
            anti_join(target_table.read(dates), batch, MERGE_KEY).unionByName(batch),
            dates,
        )


def get_last_run_time(warehouse: Warehouse, table_name: str) -> dt.datetime | None:
    """Return the latest load time in a mart, or None if it is missing or empty."""
    table = warehouse.table(table_name)
    return (
        table.read().agg(F.max("_extracted_at")).first()[0] if table.exists() else None
    )


def _store_rejects(
    rejects: DataFrame, warehouse: Warehouse, table_name: str, at: dt.datetime
) -> None:
    """Write rejected rows partitioned by run, so that a rerun overwrites only its own partition."""
    run_id = at.strftime("%Y%m%d%H%M%S")
    warehouse.table(get_rejects_table_name(table_name), "run").replace_partitions(
        rejects.withColumn("run", F.lit(int(run_id))), [run_id]
    )
