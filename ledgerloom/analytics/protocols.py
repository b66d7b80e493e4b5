"""Protocol usage on the base chain, attributed by the called contract's address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analytics.transfers import explode_transfer_legs
from ledgerloom.functions import wide
from ledgerloom.functions.amounts import call_fee, call_value
from ledgerloom.operators.materialize import broadcast_if_small, materialize
from ledgerloom.operators.ordered import exact_quantiles


def join_protocol(calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return one row per call and distinct `protocol` that lists its contract. Unmatched calls are dropped."""
    return calls.join(contracts.dropna().distinct(), "contract_address")


def filter_canonical_calls(calls: DataFrame) -> DataFrame:
    """Drop calls with a null hash or timestamp, and calls whose transaction was re-mined in a later block."""
    valid_calls = calls.dropna(subset=["tx_hash", "block_time"])
    reorged_txs = (
        valid_calls.groupBy("tx_hash")
        .agg(
            F.min("block_time").alias("first_time"),
            F.max("block_time").alias("final_time"),
        )
        .filter("first_time < final_time")
        .drop("first_time")
    )
    canonical_calls = valid_calls.join(
        broadcast_if_small(reorged_txs), "tx_hash", "left"
    ).filter("final_time IS NULL OR block_time = final_time")
    return canonical_calls.drop("final_time")


def compute_daily_metrics(calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute daily calls, users, new users, value, fees and the exact median fee per protocol."""
    keys = ["date", "protocol"]
    protocol_calls = materialize(
        join_protocol(filter_canonical_calls(calls), contracts)
        .distinct()
        .select(
            F.to_date("block_time").alias("date"),
            "protocol",
            "user_address",
            call_value().alias("value"),
            call_fee().alias("fee"),
        )
    )
    daily_totals = (
        protocol_calls.groupBy(*keys, "user_address")
        .agg(
            F.count("*").alias("calls"),
            F.sum("value").alias("value"),
            F.sum("fee").alias("fee"),
        )
        .withColumn(
            "first_date",
            F.min("date").over(Window.partitionBy("protocol", "user_address")),
        )
        .groupBy(*keys)
        .agg(
            F.sum("calls").alias("calls"),
            F.count("user_address").alias("users"),
            F.expr("count(user_address) FILTER (WHERE date = first_date) AS new_users"),
            F.expr("nvl(sum(value), 0) AS eth_value"),
            F.expr("nvl(sum(fee), 0) AS fee_eth"),
        )
    )
    return daily_totals.join(
        exact_quantiles(protocol_calls, keys, "fee", {"median_fee_eth": 0.5}),
        keys,
        "left",
    )


def compute_token_flows(
    calls: DataFrame, contracts: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Sum the amounts callers send and receive in the transfers triggered by their calls, per protocol and token."""
    callers = join_protocol(calls, contracts).selectExpr(
        "tx_hash AS evt_tx_hash", "user_address AS holder", "protocol"
    )
    return (
        explode_transfer_legs(transfers)
        .join(callers.distinct(), ["evt_tx_hash", "holder"])
        .groupBy("protocol", "token")
        .agg(
            F.count_distinct("evt_tx_hash").alias("transactions"),
            F.count_distinct("holder").alias("users"),
            wide.sum_amounts("raw_amount", where="NOT is_receipt").alias("paid_in"),
            wide.sum_amounts("raw_amount", where="is_receipt").alias("taken_out"),
        )
        .withColumns({name: wide.to_decimal(name) for name in ("paid_in", "taken_out")})
    )


def build_user_baskets(protocol_usage: DataFrame) -> DataFrame:
    """Collect each user's distinct protocols into a sorted `basket` array, bounded in size by the protocol count."""
    valid_usage = protocol_usage.filter("user_address IS NOT NULL")
    return valid_usage.groupBy("user_address").agg(
        F.sort_array(F.collect_set("protocol")).alias("basket")
    )


def count_shared_users(basket_counts: DataFrame) -> DataFrame:
    """Count the users shared by each protocol pair with `protocol_a` <= `protocol_b`, given (basket, count) rows.

    A self-pair holds the protocol's total user count. Pairs are generated once per distinct basket, not per user.
    """
    return (
        basket_counts.selectExpr(
            "count", "basket", "posexplode(basket) AS (place, protocol_a)"
        )
        .selectExpr(
            "count",
            "protocol_a",
            "explode(slice(basket, place + 1, size(basket))) AS protocol_b",
        )
        .groupBy("protocol_a", "protocol_b")
        .agg(F.sum("count").alias("shared_users"))
    )


def compute_user_overlap(calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute the shared user count and Jaccard index for each pair of protocols with overlapping user sets."""
    pairs = count_shared_users(
        build_user_baskets(join_protocol(calls, contracts)).groupBy("basket").count()
    )
    user_count = F.max(F.expr("IF(protocol_a = protocol_b, shared_users, NULL)"))
    return (
        pairs.withColumns(
            {
                f"users_{side}": user_count.over(Window.partitionBy(f"protocol_{side}"))
                for side in "ab"
            }
        )
        .filter("protocol_a != protocol_b")
        .selectExpr(
            "protocol_a",
            "protocol_b",
            "users_a",
            "users_b",
            "shared_users",
            "shared_users / (users_a + users_b - shared_users) AS jaccard",
        )
    )
