"""Token price lookups: use the same-day row, with each field falling back to the token's latest row.

The latest row may be dated after the event. This gives every priced token a symbol and decimals, but historical
results can change; `analytics.valuation.value_events_point_in_time` is the variant without look-ahead bias.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import to_whole_tokens
from ledgerloom.operators.keys import get_latest_per_key
from ledgerloom.operators.materialize import broadcast_if_small

QUOTE_FIELDS = ["symbol", "price", "decimals"]
TIEBREAK_COLUMNS = ["price", "decimals", "symbol"]


def get_latest_token_prices(prices: DataFrame) -> DataFrame:
    """Return the full latest row for each token. Ties are broken by highest price, then decimals, then symbol."""
    return get_latest_per_key(
        prices.filter("contract_address IS NOT NULL"),
        ["contract_address"],
        ["day", *TIEBREAK_COLUMNS],
    )


def deduplicate_daily_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate prices by `token` and `date`, breaking ties as in `get_latest_token_prices`."""
    daily_prices = prices.selectExpr(
        "contract_address AS token", "day AS date", *QUOTE_FIELDS
    )
    return get_latest_per_key(
        daily_prices.dropna(subset=["token", "date"]),
        ["token", "date"],
        TIEBREAK_COLUMNS,
    )


def join_daily_price(events: DataFrame, prices: DataFrame, token: str) -> DataFrame:
    """Add the non-key columns of same-day prices as `<token>_<column>`. Duplicate price rows fan out their events."""
    fields = (
        f"{name} AS {token}_{name}"
        for name in prices.columns
        if name not in ("contract_address", "day")
    )
    same_day = prices.selectExpr(f"contract_address AS {token}", "day AS date", *fields)
    return events.join(same_day, ["date", token], "left")


def join_latest_price(events: DataFrame, prices: DataFrame, token: str) -> DataFrame:
    """Add the fields of the token's latest price row as `<token>_latest_<field>`."""
    fields = (f"{name} AS {token}_latest_{name}" for name in QUOTE_FIELDS)
    return events.join(
        get_latest_token_prices(prices).selectExpr(
            f"contract_address AS {token}", *fields
        ),
        token,
        "left",
    )


def price_with_fallback(
    events: DataFrame, prices: DataFrame, token: str, same_day: DataFrame | None = None
) -> DataFrame:
    """Add `<token>_symbol`, `_price` and `_decimals` from the same-day row, each falling back to the latest row.

    `same_day` replaces `prices` in the daily join, for callers that have pre-aggregated duplicate price rows.
    """
    joined = join_latest_price(
        join_daily_price(events, prices if same_day is None else same_day, token),
        prices,
        token,
    )
    fallbacks = {f"{token}_{name}": f"{token}_latest_{name}" for name in QUOTE_FIELDS}
    filled = joined.withColumns(
        {name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )
    return filled.drop(*fallbacks.values())


def build_daily_quotes(prices: DataFrame) -> DataFrame:
    """Build one quote per token and date over the price table's date range. `unit_value` is the price per raw unit."""
    date_range = prices.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
    date_spine = (
        get_latest_token_prices(prices)
        .select(
            F.col("contract_address").alias("token"),
            F.struct(*QUOTE_FIELDS).alias("newest"),
            date_range.alias("span"),
        )
        .select("token", F.explode("span").alias("date"), "newest")
    )
    quotes = date_spine.join(
        deduplicate_daily_prices(prices), ["token", "date"], "left"
    ).selectExpr(
        "token",
        "date",
        *(f"coalesce({name}, newest.{name}) AS {name}" for name in QUOTE_FIELDS),
        """CASE WHEN price IS NOT NULL THEN 'same_day'
                WHEN newest.price IS NOT NULL THEN 'newest'
                ELSE 'none' END AS price_source""",
    )
    return quotes.withColumn("unit_value", to_whole_tokens("price", "decimals"))


def get_unit_values(prices: DataFrame) -> DataFrame:
    """Return the non-null unit values by token and date, as a lookup table for `join_unit_value`."""
    priced_quotes = build_daily_quotes(prices).filter("unit_value IS NOT NULL")
    return broadcast_if_small(
        priced_quotes.select("token", "date", "symbol", "unit_value")
    )


def join_unit_value(
    rows: DataFrame, values: DataFrame, token: str, name: str = "unit_value"
) -> DataFrame:
    """Add the price per raw unit of `token` on the row's date as `name`, null if unpriced. Preserves the row count."""
    return rows.join(
        values.selectExpr(f"token AS {token}", "date", f"unit_value AS {name}"),
        [token, "date"],
        "left",
    )


def join_pair_values(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `collateral_unit_value` and `debt_unit_value`."""
    unit_values = get_unit_values(prices)
    with_collateral = join_unit_value(
        rows, unit_values, "collateral_token", "collateral_unit_value"
    )
    return join_unit_value(
        with_collateral, unit_values, "debt_token", "debt_unit_value"
    )
