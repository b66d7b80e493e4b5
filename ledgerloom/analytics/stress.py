"""Historical stress tests: apply each past day's price changes to current loans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.ledger.prices import build_daily_quotes
from ledgerloom.ledger.protocol import MARKET_KEY
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.materialize import broadcast_if_small, materialize
from ledgerloom.operators.ordered import prefix_scan


def compute_daily_price_ratios(prices: DataFrame) -> DataFrame:
    """Compute the day-over-day price ratio per `token` and `date`, excluding each token's first date.

    The ratio defaults to 1 unless both days have a valid same-day quote.
    """
    price = F.expr(
        "IF(price_source = 'same_day' AND price > 0 AND price < double('inf'), price, NULL)"
    )
    token_window = Window.partitionBy("token").orderBy("date")
    ratio = F.coalesce(price / F.lag(price).over(token_window), F.lit(1.0))
    ratios = build_daily_quotes(prices).withColumns(
        {"move": ratio, "day_before": F.lag("date").over(token_window)}
    )
    return ratios.filter("day_before IS NOT NULL").select("token", "date", "move")


def compute_pool_stress_losses(loans: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute stressed collateral, stressed debt and uncovered debt per pool and historical scenario date.

    Avoids a cross join of loans and dates. A loan becomes undercollateralized when the debt token's price ratio
    divided by the collateral token's exceeds the loan's collateral-to-debt ratio. Each market's loans and scenarios
    are therefore sorted together by that ratio, and a scenario's losses come from the cumulative sums of the
    preceding loans.
    """
    is_valued = "nvl(abs(collateral_value) < double('inf') AND abs(debt_value) < double('inf'), false)"
    loans = materialize(
        loans.withColumn("is_valued", F.expr(is_valued)).selectExpr(
            *MARKET_KEY,
            "is_valued",
            "IF(is_valued, greatest(collateral_value, 0), 0) AS collateral",
            "IF(is_valued, debt_value, 0) AS debt",
        )
    )
    price_ratios = broadcast_if_small(compute_daily_price_ratios(prices))
    scenarios = (
        loans.groupBy(*MARKET_KEY)
        .agg(
            F.expr("count_if(is_valued) AS valued_loans"),
            F.expr("count_if(NOT is_valued) AS unvalued_loans"),
            *(F.sum(side).alias(f"all_{side}") for side in ("collateral", "debt")),
        )
        .withColumn("dates", price_ratios.agg(F.collect_set("date")).scalar())
        .withColumn("date", F.explode("dates"))
        .drop("dates")
    )
    for side in ("collateral", "debt"):
        join_keys = [f"{side}_token", "date"]
        scenarios = scenarios.join(
            price_ratios.toDF(*join_keys, f"{side}_move"), join_keys, "left"
        )
    scenarios = scenarios.fillna(1.0, ["collateral_move", "debt_move"]).withColumns(
        {
            "cover": F.expr("debt_move / collateral_move"),
            "collateral": F.lit(0.0),
            "debt": F.lit(0.0),
        }
    )
    loans_with_debt = loans.filter("debt > 0").withColumn(
        "cover", F.expr("collateral / debt")
    )
    cumulative_sums = {"sunk_collateral": "collateral", "sunk_debt": "debt"}
    return (
        prefix_scan(
            union_all([scenarios, loans_with_debt]),
            MARKET_KEY,
            ["cover"],
            sums=cumulative_sums,
        )
        .filter("date IS NOT NULL")
        .groupBy("pool_address", F.col("date").alias("scenario_date"))
        .agg(
            *(F.sum(name).alias(name) for name in ("valued_loans", "unvalued_loans")),
            *(
                F.expr(f"sum(all_{side} * {side}_move) AS stressed_{side}")
                for side in ("collateral", "debt")
            ),
            F.expr(
                "sum(greatest(sunk_debt * debt_move - sunk_collateral * collateral_move, 0)) AS uncovered_debt"
            ),
        )
    )
