"""Loan lifecycle analytics: episodes, FIFO repayment matching, interest and write-offs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.analytics.rates import get_latest_accumulators
from ledgerloom.functions import wide
from ledgerloom.functions.amounts import abs_sql, negate_sql
from ledgerloom.functions.times import seconds_between
from ledgerloom.ledger.prices import join_unit_value, get_unit_values
from ledgerloom.ledger.protocol import EVENT_ID, EVENT_ORDER, POSITION_KEY
from ledgerloom.operators import daily
from ledgerloom.operators.materialize import broadcast_if_small
from ledgerloom.operators.ordered import prefix_scan


def build_loan_episodes(flows: DataFrame) -> DataFrame:
    """Split each position's history into loan episodes, from the event that opens a debt to the one that clears it."""
    deltas = flows.select(
        *POSITION_KEY,
        *EVENT_ORDER,
        "is_liquidate",
        wide.of("nominal_delta").alias("change"),
    )
    loan_events = (
        prefix_scan(deltas, POSITION_KEY, EVENT_ORDER, sums={"after": "change"})
        .withColumn("before", wide.subtract("after", "change"))
        .withColumns(
            {
                "was_open": wide.is_positive("before"),
                "is_open": wide.is_positive("after"),
            }
        )
        .filter("was_open OR is_open")
        .withColumn("debt", wide.to_decimal("after"))
        .selectExpr(
            *POSITION_KEY,
            *EVENT_ORDER,
            "is_liquidate",
            "is_open",
            "debt",
            "int(NOT was_open) AS opens",
        )
    )
    return (
        prefix_scan(loan_events, POSITION_KEY, EVENT_ORDER, sums={"episode": "opens"})
        .groupBy(*POSITION_KEY, "episode")
        .agg(
            F.min("block_time").alias("opened_at"),
            F.expr("max(block_time) FILTER (WHERE NOT is_open) AS closed_at"),
            F.count("*").alias("events"),
            F.sum("is_liquidate").alias("liquidations"),
            F.expr(
                "IF(any(is_open AND debt IS NULL), NULL, max(debt)) AS peak_nominal"
            ),
            F.expr(
                """CASE max(is_liquidate) FILTER (WHERE NOT is_open)
                   WHEN 1 THEN 'liquidated' WHEN 0 THEN 'repaid' ELSE 'open' END AS outcome"""
            ),
        )
    )


def match_repayments(flows: DataFrame) -> DataFrame:
    """Match repayments to the borrowings they settle in FIFO order.

    Each lot is an interval of cumulative units borrowed or repaid. In a single ordered scan, each lot's start offset
    begins one overlap between the current borrowing and the current repayment, which avoids a range join.
    """
    lots = flows.filter("nominal_delta != 0").select(
        *POSITION_KEY,
        *EVENT_ORDER,
        F.expr("nominal_delta > 0 AS is_borrowing"),
        wide.of(abs_sql("nominal_delta")).alias("units"),
    )
    lot = F.struct(*EVENT_ORDER, "stop")
    intervals = (
        prefix_scan(
            lots, [*POSITION_KEY, "is_borrowing"], EVENT_ORDER, sums={"stop": "units"}
        )
        .withColumn("start", wide.subtract("stop", "units"))
        .withColumns({name: wide.canonicalize(name) for name in ("start", "stop")})
        .select(
            *POSITION_KEY,
            "start",
            "is_borrowing",
            F.when(F.col("is_borrowing"), lot).alias("borrowing"),
            F.when(~F.col("is_borrowing"), lot).alias("repayment"),
        )
    )
    sides = ("borrowing", "repayment")
    return (
        prefix_scan(
            intervals,
            POSITION_KEY,
            ["start", "is_borrowing"],
            previous={f"last_{side}": side for side in sides},
        )
        .withColumns({side: F.coalesce(side, f"last_{side}") for side in sides})
        .filter("borrowing.stop > start AND repayment.stop > start")
        .withColumn("stop", F.least("borrowing.stop", "repayment.stop"))
        .withColumn("shared", wide.subtract("stop", "start"))
        .select(
            F.col("borrowing.transaction_hash").alias("borrow_hash"),
            F.col("borrowing.event_index").alias("borrow_index"),
            F.col("repayment.transaction_hash").alias("repay_hash"),
            F.col("repayment.event_index").alias("repay_index"),
            *POSITION_KEY,
            wide.to_decimal("shared").alias("matched_nominal"),
            seconds_between(
                F.col("borrowing.block_time"), F.col("repayment.block_time")
            )
            .cast("bigint")
            .alias("held_seconds"),
        )
    )


def compute_accrued_interest(flows: DataFrame, accumulators: DataFrame) -> DataFrame:
    """Compute each position's debt at the latest accumulator and its total accrued interest, exact to the raw unit."""
    totals = (
        flows.filter("debt_delta != 0 OR nominal_delta != 0")
        .groupBy(*POSITION_KEY)
        .agg(
            wide.sum_amounts("debt_delta", where="debt_delta > 0").alias("borrowed"),
            wide.sum_amounts(negate_sql("debt_delta"), where="debt_delta < 0").alias(
                "repaid"
            ),
            wide.sum_amounts("nominal_delta").alias("nominal_balance"),
        )
    )
    accrual_factors = (
        get_latest_accumulators(accumulators)
        .withColumn("factor", wide.of("accumulator_units"))
        .select(
            "pool_address",
            F.col("asset").alias("debt_token"),
            wide.canonicalize("factor").alias("factor"),
        )
    )
    amount_owed = (
        F.when(~wide.is_positive("nominal_balance"), wide.of("0"))
        .when(F.isnull("factor"), F.col("nominal_balance"))
        .otherwise(wide.multiply_fixed_point("nominal_balance", "factor"))
    )
    amount_cols = ("borrowed", "repaid", "nominal_balance", "owed", "interest")
    return (
        totals.withColumn("nominal_balance", wide.canonicalize("nominal_balance"))
        .join(
            broadcast_if_small(accrual_factors), ["pool_address", "debt_token"], "left"
        )
        .withColumn("owed", amount_owed)
        .withColumn("unreturned", wide.subtract("borrowed", "repaid"))
        .withColumn("interest", wide.subtract("owed", "unreturned"))
        .select(
            *POSITION_KEY, *(wide.to_decimal(name).alias(name) for name in amount_cols)
        )
    )


def compute_bad_debt_by_pool(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the daily and cumulative debt written off by liquidations per pool and token."""
    group_keys = ["pool_address", "debt_token"]
    daily_totals = (
        events.filter("is_liquidate = 1")
        .select(*EVENT_ID, *group_keys, "date", "bad_debt")
        .distinct()
        .groupBy(*group_keys, "date")
        .agg(
            F.count("*").alias("liquidations"),
            F.expr("count_if(bad_debt > 0) AS write_offs"),
            wide.sum_amounts("bad_debt").alias("today"),
        )
        .withColumn(
            "so_far", wide.sum_totals("today", over=daily.cumulative_window(group_keys))
        )
    )
    return join_unit_value(daily_totals, get_unit_values(prices), "debt_token").select(
        *group_keys,
        "date",
        "liquidations",
        "write_offs",
        wide.to_decimal("today").alias("bad_debt"),
        wide.to_decimal("so_far").alias("bad_debt_to_date"),
        (wide.to_decimal("today") * F.col("unit_value")).alias("bad_debt_value"),
    )
