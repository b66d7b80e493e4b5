"""Balances over time, derived from the signed ledger. A position is a user's holding in one pool and token pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import wide
from ledgerloom.functions.times import period_start, seconds_between
from ledgerloom.ledger.prices import join_pair_values, join_unit_value, get_unit_values
from ledgerloom.ledger.protocol import EVENT_ID, EVENT_ORDER, POSITION_KEY
from ledgerloom.operators import daily
from ledgerloom.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from ledgerloom.operators.ordered import prefix_scan

TOP_SUPPLIERS = 20
TOP_HOLDERS = 10
_MEASURES = ["collateral", "shares", "debt", "nominal"]


def _materialize_with_max_date(
    df: DataFrame, time_col: str = "date"
) -> tuple[DataFrame, Column]:
    """Materialize `df` and compute its maximum date in the same pass, so the log is scanned only once."""
    materialized, metrics = materialize_with_metrics(
        df, last_date=F.to_date(F.max(time_col))
    )
    return materialized, F.lit(metrics["last_date"]).cast("date")


def compute_running_balances(flows: DataFrame) -> DataFrame:
    """Compute each position's exact running balances after every event."""
    deltas = flows.select(
        *EVENT_ID,
        "block_time",
        *POSITION_KEY,
        F.lit(1).alias("one"),
        *(wide.of(f"{measure}_delta").alias(measure) for measure in _MEASURES),
    )
    balance_cols = {f"{measure}_balance": measure for measure in _MEASURES}
    return prefix_scan(
        deltas, POSITION_KEY, EVENT_ORDER, sums={"step": "one", **balance_cols}
    ).select(
        *EVENT_ID,
        "block_time",
        *POSITION_KEY,
        "step",
        *(wide.to_decimal(name).alias(name) for name in balance_cols),
    )


def _with_interest(
    balances: DataFrame, daily_closes: DataFrame, last_date: Column
) -> DataFrame:
    """Add `supplied` and `borrowed`: each balance multiplied by its token's last closing accumulator (1 if none)."""
    keys = ["pool_address", "asset"]
    close_series = daily_closes.filter(F.col("date") <= last_date).select(
        *keys, "date", "closing_accumulator"
    )
    factors = broadcast_if_small(
        daily.fill_forward(close_series, keys, last_date).drop("since")
    )
    for output_col, balance_col, token_col in (
        ("supplied", "shares_balance", "collateral_token"),
        ("borrowed", "nominal_balance", "debt_token"),
    ):
        balances = (
            balances.join(
                factors.withColumnRenamed("asset", token_col),
                ["pool_address", token_col, "date"],
                "left",
            )
            .withColumn(
                output_col, F.expr(f"{balance_col} * nvl(closing_accumulator, 1)")
            )
            .drop("closing_accumulator")
        )
    return balances


def _share_total_aggs() -> list[Column]:
    return [
        wide.sum_amounts("shares_delta").alias("shares"),
        wide.sum_amounts("nominal_delta").alias("nominal"),
    ]


def _share_balance_columns() -> list[Column]:
    return [
        wide.to_decimal("shares").alias("shares_balance"),
        wide.to_decimal("nominal").alias("nominal_balance"),
    ]


def build_daily_snapshots(flows: DataFrame, daily_closes: DataFrame) -> DataFrame:
    """Build end-of-day balances, including interest, for every date on which a position is open or has events.

    `daily_closes` holds the daily closing accumulators from `rates.get_daily_closes`.
    """
    daily_deltas, last_date = _materialize_with_max_date(
        flows.groupBy(*POSITION_KEY, "date").agg(
            F.count("*").alias("events"), *_share_total_aggs()
        )
    )
    balances = daily_deltas.withColumns(
        {
            name: wide.sum_totals(name, over=daily.cumulative_window(POSITION_KEY))
            for name in ("shares", "nominal")
        }
    ).select(*POSITION_KEY, "date", "events", *_share_balance_columns())
    is_open = F.expr("NOT (shares_balance <=> 0 AND nominal_balance <=> 0)")
    snapshots = daily.fill_forward(balances, POSITION_KEY, last_date, carry_if=is_open)
    return _with_interest(snapshots, daily_closes, last_date).selectExpr(
        "date",
        *POSITION_KEY,
        "IF(date = since, events, 0) AS events",
        "shares_balance",
        "nominal_balance",
        "supplied",
        "borrowed",
    )


def compute_loan_to_value(
    flows: DataFrame, daily_closes: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute the loan-to-value ratio of every loan open on the ledger's last date. Unpriced loans are kept."""
    totals, last_date = _materialize_with_max_date(
        flows.groupBy(*POSITION_KEY).agg(
            F.max("date").alias("date"), *_share_total_aggs()
        )
    )
    loans = totals.select(
        *POSITION_KEY, last_date.alias("date"), *_share_balance_columns()
    ).filter("nominal_balance > 0")
    return (
        join_pair_values(_with_interest(loans, daily_closes, last_date), prices)
        .selectExpr(
            *POSITION_KEY,
            "date",
            "supplied * collateral_unit_value AS collateral_value",
            "borrowed * debt_unit_value AS debt_value",
        )
        .withColumn(
            "loan_to_value",
            F.expr("IF(collateral_value > 0, debt_value / collateral_value, NULL)"),
        )
    )


def compute_pool_value_locked(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute daily collateral, debt and value locked per pool and token, starting from the first nonzero flow."""
    keys = ["pool_address", "token"]
    sides = ["collateral", "debt"]
    token_flows = flows.selectExpr(
        "date",
        "pool_address",
        "stack(2, collateral_token, collateral_delta, NULL, debt_token, NULL, debt_delta) AS (token, collateral, debt)",
    )
    daily_deltas, last_date = _materialize_with_max_date(
        token_flows.groupBy(*keys, "date").agg(
            F.expr("any(collateral != 0 OR debt != 0) AS moved"),
            *(wide.sum_amounts(side).alias(side) for side in sides),
        )
    )
    totals = (
        daily_deltas.filter("moved")
        .withColumns(
            {
                side: wide.sum_totals(side, over=daily.cumulative_window(keys))
                for side in sides
            }
        )
        .withColumn("locked", wide.subtract(*sides))
        .withColumns(
            {
                "locked": wide.to_double("locked"),
                **{side: wide.to_decimal(side) for side in sides},
            }
        )
    )
    return join_unit_value(
        daily.fill_forward(totals, keys, last_date), get_unit_values(prices), "token"
    ).selectExpr(
        "date",
        *keys,
        *sides,
        "IF(collateral > 0, double(debt) / double(collateral), NULL) AS utilization",
        "IF(collateral IS NULL OR debt IS NULL, NULL, locked * unit_value) AS locked_value",
    )


def compute_time_weighted_supply(flows: DataFrame) -> DataFrame:
    """Compute each user's time-weighted average balance per token and calendar month, and their share of the total.

    Negative balances count as 0. The ledger's last month is treated as a full month.
    """
    keys = ["collateral_token", "user"]
    deltas, last_date = _materialize_with_max_date(
        flows.groupBy(*keys, "block_time").agg(
            wide.sum_amounts("collateral_delta").alias("change")
        ),
        "block_time",
    )
    end_time = F.add_months(period_start(last_date, "month"), 1).cast("timestamp_ntz")
    sentinel_rows = (
        deltas.select(*keys)
        .distinct()
        .withColumns({"block_time": end_time, "change": wide.of("0")})
    )
    timeline = deltas.unionByName(sentinel_rows)
    balances = prefix_scan(
        timeline,
        keys,
        ["block_time"],
        sums={"after": "change"},
        previous={"since": "block_time"},
    )
    # Each row ends an interval of constant balance, equal to the balance before that row's delta is applied.
    intervals = (
        balances.withColumn("before", wide.subtract("after", "change"))
        .select(*keys, "since", "block_time", wide.to_double("before").alias("balance"))
        .filter("balance > 0")
    )
    months = F.sequence(
        period_start("since", "month"),
        period_start("block_time", "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    month_start = F.col("month").cast("timestamp_ntz")
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    held_seconds = seconds_between(
        F.greatest("since", month_start), F.least("block_time", month_end)
    )
    averages = materialize(
        intervals.withColumn("month", F.explode(months))
        .groupBy("month", *keys)
        .agg(
            (
                F.sum(F.col("balance") * held_seconds)
                / seconds_between(month_start, month_end)
            ).alias("average_balance")
        )
        .filter("average_balance > 0")
    )
    totals = broadcast_if_small(
        averages.groupBy("month", "collateral_token").agg(
            F.sum("average_balance").alias("total")
        )
    )
    return averages.join(totals, ["month", "collateral_token"]).selectExpr(
        "month", *keys, "average_balance", "average_balance / total AS share"
    )


def compute_supply_concentration(flows: DataFrame) -> DataFrame:
    """Compute supply concentration per pool and token: top-ten holder share, HHI and Gini index.

    The Gini index avoids pairwise comparisons: holders are sorted by size, and each gap between adjacent holders is
    weighted by the number of holders above it times the number below.
    """
    market_keys = ["pool_address", "collateral_token"]
    holdings = (
        flows.groupBy(*market_keys, "user")
        .agg(wide.sum_amounts("shares_delta").alias("shares"))
        .filter(wide.is_positive("shares"))
        .withColumns({"one": F.lit(1), "descending": wide.negate("shares")})
        .withColumn("descending", wide.canonicalize("descending"))
    )
    ranked_holdings = (
        prefix_scan(
            holdings,
            market_keys,
            ["descending", "user"],
            sums={"place": "one"},
            previous={"larger": "shares"},
        )
        .withColumn("gap", wide.subtract("larger", "shares"))
        .withColumns(
            {
                "gap": wide.to_double("gap"),
                "size": wide.to_double("shares"),
                "above": F.expr("place - 1"),
            }
        )
    )
    metrics = ranked_holdings.groupBy(*market_keys).agg(
        F.count("*").alias("holders"),
        wide.sum_totals("shares").alias("total_shares"),
        F.expr("min(user) FILTER (WHERE place = 1) AS top_holder"),
        F.expr(
            f"sum(size) FILTER (WHERE place <= {TOP_HOLDERS}) / sum(size) AS top_ten_share"
        ),
        F.expr("sum(size * size) / (sum(size) * sum(size)) AS hhi"),
        F.expr(
            "nvl(sum(gap * above) - sum(gap * above * above) / count(*), 0) / sum(size) AS gini"
        ),
    )
    return metrics.withColumn("total_shares", wide.to_decimal("total_shares"))


def get_top_suppliers(flows: DataFrame, top_n: int = TOP_SUPPLIERS) -> DataFrame:
    """Return the `top_n` net suppliers per token. Spark applies the limit within each task before the final shuffle."""
    rank_window = Window.partitionBy("collateral_token").orderBy(
        F.desc("net_supplied"), "user"
    )
    return (
        flows.groupBy("collateral_token", "user")
        .agg(
            wide.sum_amounts("collateral_delta").alias("net_supplied"),
            F.count_distinct("pool_address").alias("pools"),
            F.max("block_time").alias("last_event_at"),
        )
        .withColumn("net_supplied", wide.to_decimal("net_supplied"))
        .filter("net_supplied > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "collateral_token",
            "place",
            "user",
            "net_supplied",
            "pools",
            "last_event_at",
        )
    )
