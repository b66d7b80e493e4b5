"""Gas usage model for calls: a base cost per contract plus a cost per token transfer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.frames import union_all
from ledgerloom.operators.keys import join_null_safe
from ledgerloom.operators.materialize import (
    broadcast_if_small,
    materialize_with_metrics,
)

PLAIN_PAYMENT_GAS = 21_000
RARE_CONTRACT_CALLS = 3


def build_call_examples(calls: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return distinct calls with a non-null hash, time and gas usage, each with its count of distinct transfers."""
    transfer_counts = (
        transfers.distinct()
        .groupBy(F.col("evt_tx_hash").alias("tx_hash"))
        .agg(F.count("*").alias("transfers"))
    )
    return (
        calls.dropna(subset=["tx_hash", "block_time", "gas_used"])
        .distinct()
        .join(broadcast_if_small(transfer_counts), "tx_hash", "left")
        .selectExpr(
            "tx_hash",
            "block_time",
            "contract_address",
            "nvl(transfers, 0) AS transfers",
            "gas_used",
        )
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit the model and return it as a table of `base_gas` per contract and a shared `gas_per_transfer`.

    Deployments are grouped under a null contract address. The cost per transfer is the within-contract
    least-squares slope, and the base cost is the median residual, which minimises the absolute error. Rows with a
    non-null `moves_tokens` are fallbacks for unseen contracts, estimated from rarely called contracts.
    """
    regression_stats = examples.groupBy("contract_address").agg(
        F.regr_sxy("gas_used", "transfers").alias("joint"),
        F.regr_sxx("gas_used", "transfers").alias("own"),
        F.count("*").alias("calls"),
    )
    contracts, metrics = materialize_with_metrics(
        regression_stats, slope=F.expr("greatest(try_divide(sum(joint), sum(own)), 0D)")
    )
    base_gas = F.percentile_approx(
        F.col("gas_used") - metrics["slope"] * F.col("transfers"), 0.5
    ).alias("base_gas")
    rare_contracts = broadcast_if_small(
        contracts.filter(F.col("calls") <= RARE_CONTRACT_CALLS).select(
            "contract_address"
        )
    )
    fallback_groups = examples.join(
        rare_contracts, "contract_address", "left_semi"
    ).groupBy(F.expr("transfers > 0 AS moves_tokens"))
    model = union_all(
        [
            examples.groupBy("contract_address").agg(base_gas),
            fallback_groups.agg(base_gas),
        ]
    )
    return model.withColumn("gas_per_transfer", F.lit(metrics["slope"]))


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add `expected_gas` using a model from `fit`. Predictions are never null or negative."""
    costs = F.struct("base_gas", "gas_per_transfer")
    contract_costs = model.filter("moves_tokens IS NULL").select(
        "contract_address", costs.alias("known")
    )
    fallback_costs = model.filter("moves_tokens IS NOT NULL").select(
        "moves_tokens", costs.alias("unseen")
    )
    prediction_sql = (
        f"nvl(cost.base_gas + cost.gas_per_transfer * transfers, {PLAIN_PAYMENT_GAS})"
    )
    return (
        join_null_safe(examples, contract_costs, ["contract_address"], "left")
        # Safe to broadcast: the fallback table has at most two rows.
        .join(
            F.broadcast(fallback_costs),
            F.expr("moves_tokens = (transfers > 0)"),
            "left",
        )
        .withColumn("cost", F.coalesce("known", "unseen"))
        .selectExpr(*examples.columns, f"greatest({prediction_sql}, 0) AS expected_gas")
    )


def evaluate_predictions(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a baseline that predicts the training median."""
    median = training.agg(F.percentile_approx("gas_used", 0.5)).scalar()
    return predictions.withColumn("median", median.cast("double")).selectExpr(
        "count(*) AS calls",
        "avg(abs(gas_used - expected_gas)) AS error",
        "avg(abs(gas_used - median)) AS baseline_error",
    )
