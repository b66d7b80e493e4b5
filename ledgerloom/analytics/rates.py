"""Interest accumulator history and implied borrow rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import SECONDS_PER_DAY, seconds_between
from ledgerloom.ledger.protocol import EVENT_ID, EVENT_ORDER
from ledgerloom.operators import daily
from ledgerloom.operators.keys import get_latest_per_key
from ledgerloom.operators.ordered import asof_join

POOL_ASSET_KEY = ["pool_address", "asset"]
SECONDS_PER_YEAR = 365 * SECONDS_PER_DAY


def usable_updates(accumulators: DataFrame) -> DataFrame:
    """Drop accumulator updates with a null pool, asset or value."""
    return accumulators.dropna(subset=[*POOL_ASSET_KEY, "accumulator_units"])


def get_latest_accumulators(accumulators: DataFrame) -> DataFrame:
    """Return the latest valid update per pool and asset in event order. Runs as a stateful aggregation on a stream."""
    return get_latest_per_key(usable_updates(accumulators), POOL_ASSET_KEY, EVENT_ORDER)


def get_daily_closes(accumulators: DataFrame) -> DataFrame:
    """Return the distinct update count and last (not necessarily largest) accumulator per pool, asset and date."""
    return (
        usable_updates(accumulators)
        .select(*POOL_ASSET_KEY, "date", *EVENT_ORDER, "last_rate_accumulator")
        .distinct()
        .groupBy(*POOL_ASSET_KEY, "date")
        .agg(
            F.count("*").alias("updates"),
            F.max(F.struct(*EVENT_ORDER, "last_rate_accumulator")).alias("closing"),
        )
        .selectExpr(
            *POOL_ASSET_KEY,
            "date",
            "updates",
            "closing.block_time AS closed_at",
            "closing.last_rate_accumulator AS closing_accumulator",
        )
    )


def compute_daily_borrow_rates(accumulators: DataFrame) -> DataFrame:
    """Return daily closes with `annual_rate`: the growth since the previous close, annualized without compounding."""
    previous_close = F.lag("closing_accumulator").over(daily.by_date(POOL_ASSET_KEY))
    previous_time = F.lag("closed_at").over(daily.by_date(POOL_ASSET_KEY))
    growth = F.try_divide("closing_accumulator", previous_close) - 1
    annual_rate = (
        growth * SECONDS_PER_YEAR / seconds_between(previous_time, F.col("closed_at"))
    )
    return get_daily_closes(accumulators).withColumn("annual_rate", annual_rate)


def compute_rate_spread(rates: DataFrame, benchmark: DataFrame) -> DataFrame:
    """As-of join each borrow rate to the (date, rate) benchmark in effect on its date and compute the spread."""
    valid_rates = rates.filter("annual_rate IS NOT NULL").select(
        *POOL_ASSET_KEY, "date", "annual_rate"
    )
    benchmark_rates = benchmark.selectExpr(
        "date", "date AS benchmark_date", "rate AS benchmark_rate"
    )
    joined = asof_join(valid_rates, benchmark_rates, [], ["date"], inclusive=True)
    return joined.withColumn("spread", F.expr("annual_rate - benchmark_rate"))


def join_accumulator_as_of_event(
    flows: DataFrame, accumulators: DataFrame
) -> DataFrame:
    """As-of join each debt delta to its token's latest prior accumulator and add their product as `accrued_delta`."""
    join_keys = ["pool_address", "debt_token"]
    debt_deltas = flows.filter("nominal_delta != 0").select(
        *join_keys, *EVENT_ORDER, "nominal_delta"
    )
    updates = (
        usable_updates(accumulators)
        .selectExpr(
            "pool_address",
            "asset AS debt_token",
            *EVENT_ORDER,
            "last_rate_accumulator AS accumulator",
        )
        .withColumn("accumulator_time", F.col("block_time"))
    )
    return asof_join(debt_deltas, updates, join_keys, EVENT_ORDER).selectExpr(
        *EVENT_ID,
        *join_keys,
        "nominal_delta",
        "accumulator",
        "accumulator_time",
        "nominal_delta * nvl(accumulator, 1) AS accrued_delta",
    )
