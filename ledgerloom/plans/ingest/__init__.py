"""Warehouse ingestion jobs for uploads, the raw event log and base chain extracts."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.analytics import blocks, extracts
from ledgerloom.functions.times import timestamp_ntz_literal
from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.plans.common import EXTRACT_AS_OF, run_and_log_tests
from ledgerloom.sources import landing, uploads
from ledgerloom.sources.inputs import Inputs, filter_ingested_before
from ledgerloom.sources.warehouse import Warehouse

HISTORY_RUNS = (
    dt.datetime(2024, 10, 24),
    dt.datetime(2024, 10, 28),
    dt.datetime(2024, 11, 1),
)
FIRST_DELIVERY_END = dt.datetime(2024, 9, 15)
DELIVERY_OVERLAP_DAYS = 7


def csv_upload_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the uploaded files, load each CSV as a typed table and return one row per saved column."""
    upload_dir = uploads.export_upload_files(Inputs(spark, data_dir).upload_lines)
    return uploads.ingest_csv_tables(spark, upload_dir, Warehouse(spark, warehouse_dir))


def event_log_landing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_delivery_end: dt.datetime = FIRST_DELIVERY_END,
    overlap_days: int = DELIVERY_OVERLAP_DAYS,
) -> DataFrame:
    """Ingest the log in two overlapping batches, deduplicated and partitioned by date, and summarise the result."""
    event_log = Inputs(spark, data_dir).log
    path = Warehouse(spark, warehouse_dir).path(landing.LANDED_TABLE)
    second_delivery_start = timestamp_ntz_literal(
        first_delivery_end - dt.timedelta(overlap_days)
    )
    landing.append_new_events(
        filter_ingested_before(event_log, first_delivery_end), path
    )
    landing.append_new_events(
        event_log.filter(F.col("ingested_at") >= second_delivery_start), path
    )
    return landing.build_landing_report(landing.read_landed_events(spark, path))


def recent_blocks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.datetime = EXTRACT_AS_OF,
    lookback_days: int = extracts.BLOCK_LOOKBACK_DAYS,
) -> DataFrame:
    """Save and test the blocks in the lookback window (one week by default)."""
    source = Inputs(spark, data_dir).read(
        "raw_blocks", extracts.is_date_in_lookback(as_of, lookback_days)
    )
    extract = extracts.recent_blocks(source, as_of, lookback_days)
    return _store_and_test(extract, "recent_blocks", "raw_blocks", warehouse_dir)


def recent_token_transfers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.datetime = EXTRACT_AS_OF,
    lookback_days: int = extracts.ACTIVITY_LOOKBACK_DAYS,
) -> DataFrame:
    """Save and test recent token transfers (one day by default), with raw and decimal-adjusted amounts."""
    inputs = Inputs(spark, data_dir)
    source = inputs.read(
        "token_transfers", extracts.is_date_in_lookback(as_of, lookback_days)
    )
    extract = extracts.recent_token_transfers(
        source, inputs.prices, as_of, lookback_days
    )
    return _store_and_test(
        extract, "recent_token_transfers", "token_transfers", warehouse_dir
    )


def recent_protocol_transactions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.datetime = EXTRACT_AS_OF,
    lookback_days: int = extracts.ACTIVITY_LOOKBACK_DAYS,
) -> DataFrame:
    """Save and test recent calls to known protocols (one day by default), with their value and fee."""
    inputs = Inputs(spark, data_dir)
    source = inputs.read(
        "contract_calls", extracts.is_date_in_lookback(as_of, lookback_days)
    )
    extract = extracts.get_recent_protocol_transactions(
        source, inputs.contracts, as_of, lookback_days
    )
    return _store_and_test(
        extract, "recent_protocol_transactions", "contract_calls", warehouse_dir
    )


def block_history_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[dt.datetime] = HISTORY_RUNS,
) -> DataFrame:
    """Upsert a one-week block extract as of each time in `runs` into a history table keyed by block number."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.table("block_history", blocks.HISTORY_PARTITION)
    for as_of in runs:
        source = inputs.read(
            "raw_blocks",
            extracts.is_date_in_lookback(as_of, extracts.BLOCK_LOOKBACK_DAYS),
        )
        blocks.upsert_history(history, extracts.recent_blocks(source, as_of))
    return hex_encode_binary(
        warehouse.read_saved_result("block_history").drop(blocks.HISTORY_PARTITION)
    )


def _store_and_test(
    extract: DataFrame, name: str, source: str, warehouse_dir: str | None
) -> DataFrame:
    stored = Warehouse(extract.sparkSession, warehouse_dir).save(name, extract)
    run_and_log_tests(source, stored)
    return hex_encode_binary(stored)
