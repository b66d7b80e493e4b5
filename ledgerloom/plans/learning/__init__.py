"""Scoring, clustering and prediction jobs. Jobs with a cutoff train on earlier data and log holdout metrics."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.analytics.protocols import join_protocol
from ledgerloom.functions.times import timestamp_ntz_literal
from ledgerloom.learning import (
    anomalies,
    call_gas,
    event_layouts,
    liquidation_risk,
    recommendations,
    segments,
    shared_control,
)
from ledgerloom.ledger.decode import has_selector
from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.operators.materialize import materialize
from ledgerloom.plans.common import flows_of, log_summary
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Warehouse

RISK_CUTOFF = dt.date(2024, 10, 1)
GAS_CUTOFF = dt.date(2024, 10, 29)
RECOMMENDATION_CUTOFF = dt.date(2024, 10, 28)


def liquidation_risk_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: dt.date = RISK_CUTOFF,
) -> DataFrame:
    """Predict each open loan's 30-day liquidation probability and save the model as `liquidation_risk_model`."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    examples = materialize(
        liquidation_risk.build_loan_examples(flows_of(inputs), inputs.prices, cutoff)
    )
    is_train = F.col("as_of") < cutoff
    model = warehouse.save(
        "liquidation_risk_model", liquidation_risk.fit(examples.filter(is_train))
    )
    scored = liquidation_risk.score(examples.filter(~is_train), model)
    log_summary(
        "liquidation risk, held-out month", liquidation_risk.compute_auc(scored)
    )
    return hex_encode_binary(scored)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lending users into five segments and return them with their activity counts."""
    return hex_encode_binary(
        segments.segment_users(
            segments.build_user_features(flows_of(Inputs(spark, data_dir)))
        )
    )


def expected_call_gas(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: dt.date = GAS_CUTOFF,
) -> DataFrame:
    """Predict gas usage for each call on or after the cutoff and save the model as `call_gas_model`."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    examples = materialize(call_gas.build_call_examples(inputs.calls, inputs.transfers))
    is_train = F.col("block_time") < timestamp_ntz_literal(cutoff)
    model = warehouse.save("call_gas_model", call_gas.fit(examples.filter(is_train)))
    predictions = call_gas.predict(examples.filter(~is_train), model)
    log_summary(
        "call gas, held-out calls",
        call_gas.evaluate_predictions(predictions, examples.filter(is_train)),
    )
    return hex_encode_binary(predictions)


def protocol_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend the three protocols that each wallet is most likely to try after the cutoff."""
    inputs = Inputs(spark, data_dir)
    is_train = (F.col("block_time") < timestamp_ntz_literal(cutoff)).alias("is_past")
    calls = join_protocol(inputs.calls, inputs.contracts)
    interactions = materialize(
        calls.select("user_address", "protocol", is_train).distinct()
    )
    train = interactions.filter("is_past")
    holdout = interactions.filter("NOT is_past")
    ranked = recommendations.rank_candidates(train)
    log_summary(
        "recommendations, held-out calls",
        recommendations.compute_hit_rates(ranked, train, holdout),
    )
    return hex_encode_binary(
        ranked.filter(F.col("place") <= recommendations.NUM_RECOMMENDATIONS).drop(
            "popular_place"
        )
    )


def transfer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transfer against its token and sender baselines, with a reason for each flagged anomaly."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        anomalies.score_transfer_anomalies(inputs.transfers, inputs.prices)
    )


def same_operator_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each active lending account to its likely operator, so that rewards count each operator once."""
    return hex_encode_binary(
        shared_control.group_accounts_by_operator(flows_of(Inputs(spark, data_dir)))
    )


def event_layout_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely role of each key and payload position for event types missing from the registry."""
    inputs = Inputs(spark, data_dir)
    spec = inputs.spec
    unknown_events = inputs.log.filter(
        ~has_selector(spec.lending + spec.accumulator + spec.lever_up + spec.lever_down)
    )
    return hex_encode_binary(
        event_layouts.infer_layouts(unknown_events, inputs.transactions)
    )
