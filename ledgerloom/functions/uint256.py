"""Exact sums of 256-bit words, formatted as decimal strings.

Each word is split into eight 32-bit limbs that are summed independently. Only the final totals
are converted to base ten, so the conversion cost scales with the number of groups rather than rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.words import WORD_BYTES

_LIMB_BYTES = 4
_GROUP_DIGITS = 9
_GROUP_BASE = 10**_GROUP_DIGITS
_NUM_GROUPS = 11  # 99 digits: enough for the sum of 10^21 maximum-value words.


def split_into_limbs(word: str) -> list[str]:
    """Build SQL for each limb of a column of padded words, least significant first."""
    chunks = (
        f"substring({word}, {start}, {_LIMB_BYTES})"
        for start in reversed(range(1, WORD_BYTES, _LIMB_BYTES))
    )
    return [
        f"IF({chunk} = X'00000000', 0, CAST(conv(hex({chunk}), 16, 10) AS BIGINT))"
        for chunk in chunks
    ]


def sum_limbs(word: str) -> dict[str, Column]:
    """Return a sum aggregate for each limb, keyed by column name, least significant first."""
    return {
        f"{word}_limb_{index}": F.expr(f"sum(CAST({limb} AS DECIMAL(18,0)))")
        for index, limb in enumerate(split_into_limbs(word))
    }


def limbs_to_decimal_string(limb_values: Sequence[str]) -> Column:
    """Convert limbs or limb totals to a decimal string without leading zeros; null if the limbs are null."""
    weights = [256 ** (_LIMB_BYTES * index) for index in range(len(limb_values))]
    groups_before_carry = (
        " + ".join(
            f"limb[{index}] * {weight // _GROUP_BASE**group % _GROUP_BASE}BD"
            for index, weight in enumerate(weights)
        )
        for group in range(_NUM_GROUPS)
    )
    total = "(so_far.carry + digits)"
    padded_sql = f"""aggregate(
        array({", ".join(groups_before_carry)}),
        named_struct('carry', CAST(0 AS DECIMAL(38,0)), 'text', ''),
        (so_far, digits) -> named_struct(
            'carry', CAST(({total} - {total} % {_GROUP_BASE}) / {_GROUP_BASE} AS DECIMAL(38,0)),
            'text', concat(lpad(CAST({total} % {_GROUP_BASE} AS STRING), {_GROUP_DIGITS}, '0'), so_far.text)),
        so_far -> so_far.text)"""
    padded_digits = F.expr(
        f"transform(array(array({', '.join(limb_values)})), limb -> {padded_sql})[0]"
    )
    return F.regexp_replace(padded_digits, "^0+(?=[0-9])", "")
