"""Liquidation risk model: the probability that an open loan is liquidated within a month.

The model is trained on earlier snapshots whose label window had closed by the cutoff. Features use only events
and prices from before their snapshot date, so data from the cutoff onward cannot leak into a score.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analytics.valuation import get_valid_prices
from ledgerloom.functions import wide
from ledgerloom.functions.amounts import to_whole_tokens
from ledgerloom.ledger.protocol import POSITION_KEY
from ledgerloom.operators import daily
from ledgerloom.operators.frames import literal_frame
from ledgerloom.operators.materialize import broadcast_if_small, materialize

HORIZON_DAYS = 30
TRAINING_LAGS = (30, 45, 60)
REGULARIZATION = 0.002
DEFAULT_LOAN_TO_VALUE = 0.45
MAX_DAILY_MOVE = 0.2  # Larger absolute log returns are mostly bad quotes.
RISK_LEVELS = 100_000

_FEATURES = {
    # A loan still open with debt above its collateral value is mispriced, so use the default ratio instead.
    "loan_to_value": f"IF(ratio <= 1, ratio, {DEFAULT_LOAN_TO_VALUE})",
    "is_unsecured": "(ratio <= 1) IS NOT TRUE",
    "is_unpriced": "collateral_unit_value IS NULL OR debt_unit_value IS NULL",
    "collateral_volatility": "nvl(collateral_volatility, 0)",
    "debt_volatility": "nvl(debt_volatility, 0)",
    "past_liquidations": "log1p(past_liquidations)",
    "idle_days": "log1p(datediff(as_of, last_date))",
}


def build_loan_examples(
    flows: DataFrame, prices: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Build features and labels for the loans open at the cutoff and at each training date (`as_of`)."""
    as_of = F.explode(
        F.lit([cutoff - dt.timedelta(lag) for lag in (0, *TRAINING_LAGS)])
    )
    loans = materialize(
        flows.withColumn("as_of", as_of)
        .groupBy("as_of", *POSITION_KEY)
        .agg(
            *(
                wide.sum_amounts(f"{name}_delta", where="date < as_of").alias(name)
                for name in ("shares", "nominal")
            ),
            F.expr("count_if(is_liquidate = 1 AND date < as_of) AS past_liquidations"),
            F.expr("max(date) FILTER (WHERE date < as_of) AS last_date"),
            F.expr(
                f"any(is_liquidate = 1 AND date >= as_of AND date < as_of + {HORIZON_DAYS}) AS liquidated"
            ),
        )
        .withColumns({name: wide.to_double(name) for name in ("shares", "nominal")})
        .filter("nominal > 0")
        .withColumn("raw_ratio", F.expr("IF(shares > 0, nominal / shares, NULL)"))
    )
    abs_log_return = F.abs(
        F.log(F.col("price") / F.lag("price").over(daily.by_date(["token"])))
    )
    token_stats = broadcast_if_small(
        get_valid_prices(prices.filter("price > 0 AND price < double('Infinity')"))
        .withColumn("move", abs_log_return)
        .withColumn("as_of", as_of)
        .filter("date < as_of")
        .groupBy("as_of", "token")
        .agg(
            F.max_by(to_whole_tokens("price", "decimals"), "date").alias("unit_value"),
            F.expr(f"avg(move) FILTER (WHERE move <= {MAX_DAILY_MOVE}) AS volatility"),
        )
    )
    pair_key = ["as_of", "collateral_token", "debt_token"]
    loans = loans.join(
        broadcast_if_small(
            loans.groupBy(*pair_key).agg(
                F.expr("exp(avg(ln(raw_ratio))) AS usual_raw_ratio")
            )
        ),
        pair_key,
    )
    for side in ("collateral", "debt"):
        side_stats = token_stats.toDF(
            "as_of", *(f"{side}_{name}" for name in token_stats.columns[1:])
        )
        loans = loans.join(side_stats, ["as_of", f"{side}_token"], "left")
    # If prices are missing, estimate loan-to-value relative to the geometric mean for the same token pair.
    ratio_sql = f"""nvl(try_divide(raw_ratio * debt_unit_value, collateral_unit_value),
                    {DEFAULT_LOAN_TO_VALUE} * raw_ratio / usual_raw_ratio)"""
    feature_exprs = (
        f"double({formula}) AS {name}" for name, formula in _FEATURES.items()
    )
    return loans.withColumn("ratio", F.expr(ratio_sql)).selectExpr(
        "as_of", *POSITION_KEY, "liquidated", *feature_exprs
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the output of `build_loan_examples`.

    Returns a (feature, weight) table that includes an 'intercept' row. One all-zero example per class acts as a
    prior, so the model can be fitted even with little or no history.
    """
    spark = examples.sparkSession
    observed = examples.select(
        F.col("liquidated").cast("double").alias("label"),
        F.array(*_FEATURES).alias("features"),
    )
    prior = spark.range(0, 2, numPartitions=1).select(
        F.col("id").cast("double"), F.lit([0.0] * len(_FEATURES))
    )
    training = observed.union(prior).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(training)
    weights = [
        ("intercept", model.intercept),
        *zip(_FEATURES, model.coefficients.toArray().tolist()),
    ]
    return literal_frame(spark, weights, "feature string, weight double")


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return each loan's label and predicted `risk` using a model from `fit`."""
    weights = dict(model.collect())
    margin = sum(
        (F.col(name) * weights[name] for name in _FEATURES), F.lit(weights["intercept"])
    )
    return examples.select(
        *POSITION_KEY, "liquidated", (1 / (1 + F.exp(-margin))).alias("risk")
    )


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the loan count, the liquidated loan count and the area under the ROC curve (`auc`).

    AUC is the probability that a liquidated loan has a higher risk than a non-liquidated one, with ties counting half.
    """
    # Bucket the scores to bound the number of rows that are sorted.
    risk_buckets = predictions.groupBy(
        F.floor(F.col("risk") * RISK_LEVELS).alias("level")
    ).agg(
        F.count_if("liquidated").alias("hit"),
        F.expr("count_if(NOT liquidated) AS spared"),
    )
    return risk_buckets.withColumn(
        "beaten", F.sum("spared").over(Window.orderBy("level")) - F.col("spared") / 2
    ).selectExpr(
        "sum(hit + spared) AS loans",
        "sum(hit) AS liquidated",
        "try_divide(sum(hit * beaten), double(sum(hit)) * sum(spared)) AS auc",
    )
