"""Audit jobs for the event log and the daily balances."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ledger import audits, mart
from ledgerloom.ledger.protocol import EVENT_ID
from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.operators.materialize import materialize
from ledgerloom.plans.common import (
    FIRST_PUBLICATION,
    build_daily_balances,
    weighted_ledger_of,
)
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse


def event_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split protocol events into `sound_events` and `quarantined_events`, and return one row per validation failure."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    validated = materialize(audits.validate_events(inputs.log, inputs.spec))
    warehouse.save(
        "sound_events", validated.filter("size(reasons) = 0").drop("reasons")
    )
    quarantined = warehouse.save(
        "quarantined_events", validated.filter("size(reasons) > 0")
    )
    return hex_encode_binary(
        quarantined.select(
            *EVENT_ID, F.explode("reasons").alias("reason"), "kind", "block_time"
        )
    )


def event_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the volume and structure of the event types emitted by each contract."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        audits.profile_event_types(inputs.log, inputs.read("event_registry"))
    )


def wide_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily totals per token pair, including amounts that overflow the decimal type."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(audits.compute_wide_amount_totals(inputs.log, inputs.spec))


def ledger_drop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lending events included in the balances and those dropped, by date and drop reason."""
    inputs = Inputs(spark, data_dir)
    return audits.compute_drop_funnel(
        inputs.log, inputs.transactions, inputs.pools, inputs.spec
    )


def balance_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the factor by which the balances overcount events per date, pool and token."""
    return hex_encode_binary(
        audits.audit_overcounting(weighted_ledger_of(Inputs(spark, data_dir)))
    )


def late_data_restatement(
    spark: SparkSession, data_dir: str, published_at: dt.datetime = FIRST_PUBLICATION
) -> DataFrame:
    """Find balance rows dated before the publication date that late-arriving data has added or changed."""
    inputs = Inputs(spark, data_dir)
    is_closed_date = F.col("date") < published_at.date()
    published = build_daily_balances(
        inputs, known_at=published_at, dates=is_closed_date
    )
    return hex_encode_binary(
        audits.find_restated_balances(
            published, build_daily_balances(inputs, dates=is_closed_date)
        )
    )


def mart_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, user, asset) keys in the daily balances."""
    return hex_encode_binary(
        mart.find_key_collisions(build_daily_balances(Inputs(spark, data_dir)))
    )
