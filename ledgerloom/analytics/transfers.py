"""Token transfer analytics for the base chain. Identical rows are treated as duplicates of one transfer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import wide
from ledgerloom.functions.times import epoch_seconds
from ledgerloom.ledger.prices import join_unit_value, get_unit_values
from ledgerloom.operators.materialize import broadcast_if_small
from ledgerloom.operators.ordered import asof_join

# Mints come from this address and burns go to it.
ZERO_ADDRESS = bytes(20)
ROUND_TRIP_HOURS = 24


def is_wallet_payment() -> Column:
    """Check for a positive-amount transfer between two different addresses, excluding mints and burns."""
    zero_sql = f"X'{ZERO_ADDRESS.hex()}'"
    return F.expr(
        f"raw_amount > 0 AND from_address != to_address AND from_address != {zero_sql} AND to_address != {zero_sql}"
    )


def explode_transfer_legs(transfers: DataFrame) -> DataFrame:
    """Deduplicate transfers and explode each into a sender row and a recipient row.

    `holder` is the address and `is_receipt` flags the recipient. Transfers with a null token or amount are dropped.
    """
    return (
        transfers.dropna(subset=["contract_address", "raw_amount"])
        .distinct()
        .selectExpr(
            "evt_tx_hash",
            "contract_address AS token",
            "raw_amount",
            "stack(2, from_address, false, to_address, true) AS (holder, is_receipt)",
        )
    )


def compute_daily_volume(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute transfer and participant counts, exact volume, mints, burns and monetary value per date and token."""
    zero_sql = f"X'{ZERO_ADDRESS.hex()}'"
    volumes = (
        transfers.dropna(subset=["evt_block_time", "contract_address"])
        .distinct()
        .groupBy(
            F.to_date("evt_block_time").alias("date"),
            F.col("contract_address").alias("token"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("from_address").alias("senders"),
            F.count_distinct("to_address").alias("recipients"),
            wide.sum_amounts("raw_amount").alias("raw_volume"),
            wide.sum_amounts("raw_amount", where=f"from_address = {zero_sql}").alias(
                "minted"
            ),
            wide.sum_amounts("raw_amount", where=f"to_address = {zero_sql}").alias(
                "burned"
            ),
        )
        .withColumns(
            {name: wide.to_decimal(name) for name in ("raw_volume", "minted", "burned")}
        )
    )
    priced_volumes = join_unit_value(volumes, get_unit_values(prices), "token")
    return priced_volumes.selectExpr(
        *volumes.columns, "raw_volume * unit_value AS volume_value"
    )


def compute_holder_net_flows(transfers: DataFrame) -> DataFrame:
    """Compute exact inflows, outflows and net change per token and holder. A token's net changes sum to 0."""
    return (
        explode_transfer_legs(transfers.dropna(subset=["from_address", "to_address"]))
        .groupBy("token", "holder")
        .agg(
            F.expr("count_if(is_receipt) AS transfers_in"),
            F.expr("count_if(NOT is_receipt) AS transfers_out"),
            wide.sum_amounts("raw_amount", where="is_receipt").alias("received"),
            wide.sum_amounts("raw_amount", where="NOT is_receipt").alias("sent"),
        )
        .withColumn("net_change", wide.subtract("received", "sent"))
        .withColumns(
            {name: wide.to_decimal(name) for name in ("received", "sent", "net_change")}
        )
    )


def find_round_trips(transfers: DataFrame, hours: int = ROUND_TRIP_HOURS) -> DataFrame:
    """Find transfers with a reverse transfer of the same token within `hours`, each paired with its earliest match.

    Uses an as-of join on negated timestamps, so a high-volume address pair needs only a sort rather than
    a quadratic self-join.
    """
    join_keys = ["token", "from_address", "to_address"]
    # Prefilter to the few bidirectional address pairs. Hash collisions only pass extra rows to the exact join.
    pair_hash = F.expr(
        "xxhash64(contract_address, least(from_address, to_address), greatest(from_address, to_address))"
    )
    payments = (
        transfers.dropna().filter(is_wallet_payment()).withColumn("pair", pair_hash)
    )
    directions = payments.groupBy("pair").agg(
        F.expr("bit_or(IF(from_address < to_address, 1, 2)) = 3 AS has_both")
    )
    candidates = (
        payments.join(
            broadcast_if_small(directions.filter("has_both").select("pair")),
            "pair",
            "left_semi",
        )
        .drop("pair")
        .distinct()
        .withColumnsRenamed({"contract_address": "token", "evt_block_time": "sent_at"})
        .withColumn("backwards", -epoch_seconds("sent_at"))
    )
    reverse_transfers = candidates.selectExpr(
        "token",
        "to_address AS from_address",
        "from_address AS to_address",
        "backwards",
        "sent_at AS returned_at",
        "raw_amount AS returned_amount",
    )
    return (
        asof_join(candidates, reverse_transfers, join_keys, ["backwards"])
        .filter(f"returned_at <= sent_at + INTERVAL {hours} HOURS")
        .select(
            "evt_tx_hash",
            "evt_index",
            *join_keys,
            "sent_at",
            "raw_amount",
            "returned_at",
            "returned_amount",
        )
    )


def filter_large_transfers(
    transfers: DataFrame, unit_values: DataFrame, threshold: float
) -> DataFrame:
    """Return transfers worth at least `threshold`, using `unit_values` from `prices.get_unit_values`.

    The transformation is stateless, so `transfers` may be a streaming DataFrame.
    """
    return (
        transfers.withColumns(
            {"token": F.col("contract_address"), "date": F.to_date("evt_block_time")}
        )
        .join(unit_values, ["token", "date"])
        .selectExpr(
            "evt_tx_hash",
            "evt_index",
            "evt_block_time",
            "token",
            "symbol",
            "from_address",
            "to_address",
            "raw_amount",
            "raw_amount * unit_value AS transfer_value",
        )
        .filter(F.col("transfer_value") >= threshold)
    )
