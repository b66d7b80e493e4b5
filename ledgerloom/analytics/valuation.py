"""Monetary valuation of lending activity, and price coverage metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import to_whole_tokens
from ledgerloom.functions.times import period_start
from ledgerloom.ledger.prices import (
    deduplicate_daily_prices,
    join_pair_values,
    get_latest_token_prices,
)
from ledgerloom.ledger.protocol import EVENT_ID
from ledgerloom.operators import daily
from ledgerloom.operators.materialize import broadcast_if_small, materialize

_SIDES = ("collateral", "debt")


def _sum_absolute_value(side: str, where: str = "true") -> Column:
    """Sum the monetary value of one side's absolute deltas, ignoring unpriced rows."""
    return F.expr(
        f"nvl(sum(abs(double({side}_delta)) * {side}_unit_value) FILTER (WHERE {where}), 0)"
    )


def compute_price_coverage(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Count events with a same-day, stale, future or missing price, per token and side."""
    event_counts = (
        events.selectExpr("date", *(f"{side}_token AS {side}" for side in _SIDES))
        .unpivot("date", list(_SIDES), "side", "token")
        .filter("token IS NOT NULL")
        .groupBy("token", "side", "date")
        .count()
    )
    latest_prices = get_latest_token_prices(prices).selectExpr(
        "contract_address AS token", "day", "price AS latest_price"
    )
    coverage_sql = """CASE WHEN price IS NOT NULL THEN 'same_day'
                       WHEN latest_price IS NULL THEN 'unpriced'
                       WHEN day > date THEN 'future'
                       ELSE 'stale' END"""
    return (
        event_counts.join(deduplicate_daily_prices(prices), ["token", "date"], "left")
        .join(latest_prices, "token", "left")
        .groupBy("token", "side", F.expr(coverage_sql).alias("coverage"))
        .agg(
            F.sum("count").alias("events"),
            F.count("*").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def build_token_metadata_history(prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each token's symbol and decimals. Date gaps do not close a version."""
    metadata = F.struct("symbol", "decimals")
    return (
        deduplicate_daily_prices(prices.dropna(subset=["symbol", "decimals"]))
        .withColumn(
            "is_change",
            ~metadata.eqNullSafe(F.lag(metadata).over(daily.by_date(["token"]))),
        )
        .withColumn(
            "valid_from",
            F.max(F.when(F.col("is_change"), F.col("date"))).over(
                daily.cumulative_window(["token"])
            ),
        )
        .groupBy("token", "valid_from", "symbol", "decimals")
        .agg(F.count("*").alias("observed_days"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy("token").orderBy("valid_from")
            ),
        )
        .select(
            "token", "valid_from", "valid_to", "symbol", "decimals", "observed_days"
        )
    )


def get_valid_prices(prices: DataFrame) -> DataFrame:
    """Return one price per token and date, from rows with non-null price and decimals."""
    return deduplicate_daily_prices(
        prices.filter("price IS NOT NULL AND decimals IS NOT NULL")
    ).drop("symbol")


def value_events_point_in_time(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each event's signed deltas at the latest price as of its date. Later prices never change a row."""
    price_lookup = daily.prepare_as_of_lookup(get_valid_prices(prices), ["token"])
    for side in _SIDES:
        token_column = f"{side}_token"
        flows = (
            daily.join_as_of_date(
                flows,
                price_lookup.withColumnRenamed("token", token_column),
                [token_column],
            )
            .withColumn(
                f"{side}_value",
                to_whole_tokens(f"{side}_delta", "decimals") * F.col("price"),
            )
            .withColumnRenamed("since", f"{side}_price_day")
            .drop("price", "decimals")
        )
    columns = (
        f"{side}_{name}" for side in _SIDES for name in ("token", "price_day", "value")
    )
    return flows.select(*EVENT_ID, "date", *columns)


def compute_daily_pool_volume(
    flows: DataFrame, prices: DataFrame, pools: DataFrame
) -> DataFrame:
    """Compute the value deposited, withdrawn, borrowed and repaid per date and pool."""
    is_unpriced = " OR ".join(
        f"{side}_delta != 0 AND {side}_unit_value IS NULL" for side in _SIDES
    )
    volumes = (
        join_pair_values(flows, prices)
        .groupBy("date", "pool_address")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user").alias("users"),
            _sum_absolute_value("collateral", "collateral_delta > 0").alias(
                "deposited_value"
            ),
            _sum_absolute_value("collateral", "collateral_delta < 0").alias(
                "withdrawn_value"
            ),
            _sum_absolute_value("debt", "debt_delta > 0").alias("borrowed_value"),
            _sum_absolute_value("debt", "debt_delta < 0").alias("repaid_value"),
            F.expr(f"count_if({is_unpriced}) AS unpriced_events"),
        )
    )
    pool_names = pools.groupBy(F.col("contract_address").alias("pool_address")).agg(
        F.min("name").alias("pool")
    )
    return volumes.join(pool_names, "pool_address", "left").select(
        "date", "pool_address", "pool", *volumes.columns[2:]
    )


def rank_liquidators(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Rank liquidators by monthly liquidation count, and report the value they seized and repaid."""
    monthly_stats = materialize(
        join_pair_values(flows.filter("is_liquidate = 1"), prices)
        .groupBy(period_start("date", "month").alias("month"), "liquidator")
        .agg(
            F.count("*").alias("liquidations"),
            F.count_distinct("transaction_hash").alias("transactions"),
            F.count_distinct("user").alias("users"),
            _sum_absolute_value("collateral").alias("seized_value"),
            _sum_absolute_value("debt").alias("repaid_value"),
        )
    )
    # Rank the distinct counts to keep the window small: n liquidations yield fewer than sqrt(2n) distinct counts.
    rank_window = (
        Window.partitionBy("month")
        .orderBy(F.desc("liquidations"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        monthly_stats.groupBy("month", "liquidations")
        .count()
        .select(
            "month",
            "liquidations",
            (F.coalesce(F.sum("count").over(rank_window), F.lit(0)) + 1).alias("place"),
        )
    )
    ranked = monthly_stats.join(broadcast_if_small(ranks), ["month", "liquidations"])
    return ranked.select("month", "liquidator", "place", *monthly_stats.columns[2:])
