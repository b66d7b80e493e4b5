"""Exact integer totals that outgrow decimal(38,0).

Raw token amounts use all 38 digits, so a plain sum can overflow on its way to a result that fits.
A *wide* number is a struct of two decimals worth `high * 10^18 + low`. Its fields are summed
independently, which keeps partial aggregation and window sums available and is exact for up to
10^13 rows. Everyday amounts sit in `low` alone and cost little more than a plain sum.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import negate_sql

_BASE = f"{10**18}BD"
_HALF_BASE = f"{10**18 // 2}BD"
_UNSPLIT_LIMIT = f"{10**24}BD"


def _make_wide_struct(high: str, low: str) -> Column:
    return F.expr(
        f"named_struct('high', CAST({high} AS DECIMAL(38,0)), 'low', CAST({low} AS DECIMAL(38,0)))"
    )


def _divmod(number: str) -> tuple[str, str]:
    """Build SQL for the quotient and remainder of division by the base, both with the sign of `number`."""
    remainder = f"(({number}) % {_BASE})"
    return f"CAST((({number}) - {remainder}) / {_BASE} AS DECIMAL(38,0))", remainder


def _split(amount: str) -> tuple[str, str]:
    quotient, remainder = _divmod(amount)
    is_large = f"{amount} >= {_UNSPLIT_LIMIT} OR {amount} <= -{_UNSPLIT_LIMIT}"
    return f"IF({is_large}, {quotient}, 0)", f"IF({is_large}, {remainder}, {amount})"


def _narrow(number: str) -> str:
    # `high * base` can overflow 38 digits even when the full value fits, so add it in two halves.
    half = f"try_multiply({number}.high, {_HALF_BASE})"
    return f"IF({number}.high = 0, {number}.low, try_add(try_add({half}, {number}.low), {half}))"


def of(amount: str) -> Column:
    """Convert a non-null integer amount to a wide number."""
    return _make_wide_struct(*_split(amount))


def sum_amounts(amount: str, where: str | None = None) -> Column:
    """Sum integer amounts into a wide number, ignoring nulls. Return 0 if there are no amounts."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return _make_wide_struct(
        *(f"coalesce(sum({part}){filter_clause}, 0)" for part in _split(amount))
    )


def sum_totals(number: str, over: WindowSpec | None = None) -> Column:
    """Sum wide numbers as an aggregate, or as a window function if `over` is given."""
    sums = {field: F.sum(f"{number}.{field}") for field in ("high", "low")}
    return F.struct(
        *(
            (total if over is None else total.over(over)).alias(field)
            for field, total in sums.items()
        )
    )


def subtract(left: str, right: str) -> Column:
    """Return `left - right` for two wide numbers."""
    return _make_wide_struct(
        f"try_subtract({left}.high, {right}.high)", f"{left}.low - {right}.low"
    )


def negate(number: str) -> Column:
    """Negate a wide number."""
    return _make_wide_struct(negate_sql(f"{number}.high"), negate_sql(f"{number}.low"))


def canonicalize(number: str) -> Column:
    """Normalize a wide number to its unique form with `0 <= low < base`. Canonical numbers sort in numeric order."""
    low = f"pmod({number}.low, {_BASE})"
    return _make_wide_struct(
        f"{number}.high + CAST(({number}.low - {low}) / {_BASE} AS DECIMAL(38,0))", low
    )


def multiply_fixed_point(number: str, factor: str) -> Column:
    """Compute `number * factor / 10^18`, truncated to an integer, for two non-negative canonical numbers.

    The factor may have up to 38 digits. The result's `high` is null for results of 10^56 or more.
    """
    factor_high = f"{factor}.high"
    factor_low = f"{factor}.low"
    top_limb, middle_limb = _divmod(f"{number}.high")
    first_carry, first_remainder = _divmod(f"{middle_limb} * {factor_low}")
    second_carry, second_remainder = _divmod(f"{number}.low * {factor_high}")
    low_carry, _ = _divmod(f"{number}.low * {factor_low}")
    high_carry = f"try_add({top_limb} * {factor_low}, {first_carry} + {second_carry})"
    return _make_wide_struct(
        f"try_add(try_multiply({number}.high, {factor_high}), {high_carry})",
        f"{first_remainder} + {second_remainder} + {low_carry}",
    )


def to_decimal(number: str) -> Column:
    """The exact value as decimal(38,0), or null if it has more digits."""
    return F.expr(_narrow(number))


def to_double(number: str) -> Column:
    """Convert a wide number to the nearest double, even if it exceeds 38 digits."""
    return F.expr(
        f"coalesce(CAST({_narrow(number)} AS DOUBLE), {number}.high * 1e18 + {number}.low)"
    )


def is_positive(number: str) -> Column:
    """Check whether a wide number is greater than 0. Values exceeding 38 digits use the sign of `high`."""
    return F.expr(f"coalesce({_narrow(number)}, {number}.high) > 0")
