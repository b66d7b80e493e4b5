"""Anomaly scores for token transfers, on a scale comparable to z-scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import hour_start
from ledgerloom.ledger.prices import join_unit_value, get_unit_values
from ledgerloom.operators.materialize import broadcast_if_small, materialize

ANOMALY_THRESHOLD = 4.0
NORMAL_IQR = (
    1.349  # The interquartile range of a normal distribution, in standard deviations.
)
MIN_SPREAD = 0.25  # In natural log units; avoids division by zero for tokens with constant amounts.
MIN_SENDER_VARIANCE = 0.25
PRIOR_TRANSFERS = (
    5  # Pseudo-count that shrinks senders with few transfers toward the average.
)
SIGNALS = ["token", "sender", "burst"]


def score_transfer_anomalies(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each distinct transfer with three signal scores, a combined `anomaly_score` and the main `reason`.

    `token_score` compares the amount with the token's typical amounts, `sender_score` compares that score with the
    sender's other transfers, and `burst_score` compares the sender's hourly activity with their other active hours.
    Negative scores are clipped to 0, and scores that cannot be computed because of null inputs default to 0.
    """
    rows = materialize(
        transfers.distinct()
        .withColumnRenamed("contract_address", "token")
        .withColumns(
            {"size": F.log("raw_amount"), "hour": hour_start("evt_block_time")}
        )
    )
    score_cols = [f"{signal}_score" for signal in SIGNALS]
    top_signal = F.coalesce(
        *(
            F.when(F.col(f"{signal}_score") == F.greatest(*score_cols), signal)
            for signal in SIGNALS
        )
    )
    return (
        rows.transform(_add_token_score)
        .transform(_add_sender_score)
        .join(
            broadcast_if_small(_detect_bursts(rows)), ["from_address", "hour"], "left"
        )
        .withColumns({name: F.greatest(name, F.lit(0.0)) for name in score_cols})
        .withColumn("anomaly_score", F.sqrt(sum(F.pow(name, 2) for name in score_cols)))
        .withColumn(
            "reason", F.when(F.col("anomaly_score") >= ANOMALY_THRESHOLD, top_signal)
        )
        .withColumn("date", F.to_date("evt_block_time"))
        .transform(join_unit_value, get_unit_values(prices), "token")
        .selectExpr(
            "evt_tx_hash",
            "evt_index",
            "evt_block_time",
            "token",
            "from_address",
            "to_address",
            "raw_amount",
            "raw_amount * unit_value AS transfer_value",
            *score_cols,
            "anomaly_score",
            "reason",
        )
    )


def _add_token_score(rows: DataFrame) -> DataFrame:
    """Add `token_score`, using the median and IQR of the token's log amounts for robustness to outliers."""
    quartiles = rows.groupBy("token").agg(
        F.percentile_approx("size", [0.25, 0.5, 0.75]).alias("quartiles")
    )
    token_stats = quartiles.selectExpr(
        "token",
        "quartiles[1] AS usual",
        f"greatest((quartiles[2] - quartiles[0]) / {NORMAL_IQR}, {MIN_SPREAD}) AS spread",
    )
    return rows.join(broadcast_if_small(token_stats), "token", "left").withColumn(
        "token_score", F.expr("(size - usual) / spread")
    )


def _add_sender_score(rows: DataFrame) -> DataFrame:
    """Add `sender_score`, using leave-one-out statistics so that a transfer cannot skew its own baseline."""
    sender_totals = rows.groupBy("from_address").agg(
        F.count("token_score").alias("sent"),
        F.sum("token_score").alias("total"),
        F.sum(F.pow("token_score", 2)).alias("squares"),
    )
    token_score = F.col("token_score")
    smoothed_count = F.col("sent") - 1 + PRIOR_TRANSFERS
    mean = (F.col("total") - token_score) / smoothed_count
    variance = (
        F.col("squares") - token_score * token_score + PRIOR_TRANSFERS
    ) / smoothed_count - mean * mean
    score = (token_score - mean) / F.sqrt(
        F.greatest(variance, F.lit(MIN_SENDER_VARIANCE))
    )
    return rows.join(
        broadcast_if_small(sender_totals), "from_address", "left"
    ).withColumn("sender_score", score)


def _detect_bursts(rows: DataFrame) -> DataFrame:
    """Score the hours in which a sender has more transactions than in their other active hours.

    Uses the variance-stabilising transform 2 * sqrt(count), which gives Poisson counts a variance of about 1.
    """
    sender_window = Window.partitionBy("from_address")
    baseline_count = (
        F.sum("count").over(sender_window) - F.col("count") + 1
    ) / F.count("*").over(sender_window)
    # Deduplicate so that a transaction with many recipients counts once.
    transactions = (
        rows.select("from_address", "hour", "evt_tx_hash")
        .dropna(subset=["from_address", "hour"])
        .distinct()
    )
    return (
        transactions.groupBy("from_address", "hour")
        .count()
        .select(
            "from_address",
            "hour",
            (2 * (F.sqrt("count") - F.sqrt(baseline_count))).alias("burst_score"),
        )
        .filter("burst_score > 0")
    )
