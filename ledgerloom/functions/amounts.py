"""Token amounts in raw and whole units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NATIVE_COIN_UNITS = 1e18


def to_whole_tokens(raw_amount: Column | str, decimals: Column | str) -> Column:
    """Return `raw_amount / 10^decimals` as a double. Decimal division would keep only six decimal places."""
    return F.try_divide(raw_amount, F.pow(F.lit(10.0), decimals))


def negate_sql(amount: str) -> str:
    """Build SQL for `-amount`. Spark's unary minus and `abs` keep only 34 digits of a decimal; subtraction is exact."""
    return f"(0 - {amount})"


def abs_sql(amount: str) -> str:
    """Build SQL for the absolute value without loss of precision."""
    return f"IF({amount} < 0, {negate_sql(amount)}, {amount})"


def call_value() -> Column:
    """Return the value sent by a contract call, in whole native coins."""
    return F.col("value_wei") / NATIVE_COIN_UNITS


def call_fee() -> Column:
    """Return a contract call's fee in whole coins. Uses doubles because gas times price can overflow 64 bits."""
    return F.col("gas_used").cast("double") * F.col("gas_price") / NATIVE_COIN_UNITS


def weighted_sum(amount: str, weight: str) -> Column:
    """Aggregate unsigned amounts into an exact weighted sum; null if there are no amounts or it exceeds 38 digits."""
    product = f"try_multiply({amount}, {weight})"
    return F.expr(f"IF(count({product}) = count({amount}), try_sum({product}), NULL)")
