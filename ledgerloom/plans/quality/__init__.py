"""Data quality tests and profiling jobs for the sources and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.analytics import blocks
from ledgerloom.ledger import mart
from ledgerloom.operators import checks, profile
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.materialize import materialize
from ledgerloom.plans.common import DECLARED_TESTS, build_daily_balances
from ledgerloom.sources import landing
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse

LARGE_TABLES = [
    "chain_events",
    "chain_transactions",
    "raw_blocks",
    "contract_calls",
    "token_transfers",
]

# Relationship name -> (child table, foreign key column, time column, parent table, parent key column).
FOREIGN_KEYS = {
    "event_transaction": (
        "chain_events",
        "transaction_hash",
        "block_time",
        "chain_transactions",
        "transaction_hash",
    ),
    "transfer_call": (
        "token_transfers",
        "evt_tx_hash",
        "evt_block_time",
        "contract_calls",
        "tx_hash",
    ),
    "call_block": (
        "contract_calls",
        "block_number",
        "block_time",
        "raw_blocks",
        "block_number",
    ),
}


def declared_data_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all declared not-null and uniqueness tests, and save the failing rows to `data_test_failures`."""
    inputs = Inputs(spark, data_dir)
    balances = materialize(build_daily_balances(inputs))
    models = {
        "daily_user_balances": balances,
        "balances_mart": mart.build_balances_mart(balances),
    }
    relations = {
        name: models[name] if name in models else inputs.read(name)
        for name in DECLARED_TESTS
    }
    failing_rows = checks.get_failing_rows(relations, DECLARED_TESTS)
    failures = Warehouse(spark, warehouse_dir).save("data_test_failures", failing_rows)
    return checks.count_failures(relations, DECLARED_TESTS, failures)


def profile_numeric_columns(
    spark: SparkSession, data_dir: str, table: str = "contract_calls"
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric column of a table."""
    return profile.profile_numeric(Inputs(spark, data_dir).as_stored(table))


def profile_column_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each column in the large tables."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        profile.profile_columns(inputs.as_stored(table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in LARGE_TABLES
    )


def duplicate_block_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate block numbers and hashes, and flag whether their rows conflict."""
    return blocks.find_duplicate_keys(Inputs(spark, data_dir).blocks)


def block_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block number ranges missing from the source."""
    return blocks.find_block_number_gaps(Inputs(spark, data_dir).blocks)


def source_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphans per date: events without a transaction, transfers without a call and calls without a block."""
    inputs = Inputs(spark, data_dir)
    reports = {
        name: checks.check_foreign_key(
            inputs.read(child),
            foreign_key,
            time_column,
            inputs.read(parent),
            parent_key,
        )
        for name, (
            child,
            foreign_key,
            time_column,
            parent,
            parent_key,
        ) in FOREIGN_KEYS.items()
    }
    return union_all(
        report.select(F.lit(name).alias("link"), "*")
        for name, report in reports.items()
    )


def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's ingestion lag in days, to size the lookback window for incremental merges."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        landing.profile_ingestion_lag(inputs.read(feed)).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed in ("chain_events", "chain_transactions")
    )
