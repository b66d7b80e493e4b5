"""Test that arithmetic beyond 38 digits matches Python's arbitrary-precision integers."""

from decimal import Decimal

from hypothesis import example, given
from hypothesis import strategies as st

from ledgerloom.functions import uint256, wide
from ledgerloom.functions.amounts import abs_sql, negate_sql, weighted_sum
from ledgerloom.operators.frames import alias_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import frame, word

MAX_AMOUNT = 10**38 - 1
MAGNITUDES = st.integers(0, 38).flatmap(
    lambda digits: st.integers(0, 10**digits - 1)
) | st.just(MAX_AMOUNT)
AMOUNTS = st.tuples(MAGNITUDES, st.sampled_from([1, -1])).map(
    lambda pair: pair[0] * pair[1]
)
GROUPS = st.lists(st.lists(AMOUNTS, min_size=1, max_size=6), min_size=30, max_size=40)
EDGE_GROUPS = [
    [MAX_AMOUNT, MAX_AMOUNT, -MAX_AMOUNT],
    [MAX_AMOUNT, 1],
    [MAX_AMOUNT, 10**24, -(10**24 - 1), -1],
    [-MAX_AMOUNT],
    [5, -5],
]


def null_on_overflow(number: int) -> int | None:
    return number if abs(number) <= MAX_AMOUNT else None


def sum_by_group(spark, groups):
    rows = [
        (key, Decimal(amount)) for key, group in enumerate(groups) for amount in group
    ]
    amounts_df = frame(spark, "key int, amount decimal(38,0)", rows).repartition(3)
    return amounts_df.groupBy("key").agg(wide.sum_amounts("amount").alias("total"))


@given(GROUPS)
@example(EDGE_GROUPS)
def test_totals_are_exact_when_partial_sums_exceed_38_digits(spark, groups):
    converters = (wide.to_decimal, wide.to_double, wide.is_positive)
    result_df = sum_by_group(spark, groups).select(
        "key", *(convert("total") for convert in converters)
    )
    assert_same_rows(
        result_df,
        [
            (key, null_on_overflow(n), float(n), n > 0)
            for key, n in enumerate(map(sum, groups))
        ],
    )


@given(GROUPS)
@example(EDGE_GROUPS)
def test_canonical_totals_sort_by_value(spark, groups):
    sorted_df = sum_by_group(spark, groups).orderBy(wide.canonicalize("total"), "key")
    assert [row.key for row in sorted_df.collect()] == sorted(
        range(len(groups)), key=lambda key: sum(groups[key])
    )


@given(
    st.lists(st.tuples(st.integers(0, 10**45) | MAGNITUDES, MAGNITUDES), min_size=60)
)
@example(
    [
        (MAX_AMOUNT, MAX_AMOUNT),
        (MAX_AMOUNT, 10**18),
        (10**44, 1),
        (3, 10**18 - 1),
        (0, MAX_AMOUNT),
    ]
)
def test_fixed_point_multiplication_truncates_only_fractional_part(spark, pairs):
    def to_canonical(number: int) -> tuple:
        return tuple(map(Decimal, divmod(number, 10**18)))

    wide_type = "struct<high: decimal(38,0), low: decimal(38,0)>"
    rows = [(key, *map(to_canonical, pair)) for key, pair in enumerate(pairs)]
    products_df = (
        frame(spark, f"key int, number {wide_type}, factor {wide_type}", rows)
        .withColumn("product", wide.multiply_fixed_point("number", "factor"))
        .select("key", wide.to_decimal("product"))
    )
    assert_same_rows(
        products_df,
        enumerate(
            null_on_overflow(number * factor // 10**18) for number, factor in pairs
        ),
    )


def test_negate_and_abs_preserve_precision(spark):
    amounts_df = frame(
        spark,
        "amount decimal(38,0)",
        [(Decimal(-MAX_AMOUNT),), (Decimal(MAX_AMOUNT - 7),)],
    )
    result_df = amounts_df.selectExpr(negate_sql("amount"), abs_sql("amount"))
    assert_same_rows(
        result_df, [(MAX_AMOUNT, MAX_AMOUNT), (7 - MAX_AMOUNT, MAX_AMOUNT - 7)]
    )


def test_weighted_sum_is_null_on_product_or_sum_overflow(spark):
    large_amount = Decimal(6 * 10**37)
    rows = [
        ("product", large_amount, 2),
        ("product", 1, 1),
        ("sum", large_amount, 1),
        ("sum", large_amount, 1),
        ("none", None, 3),
    ]
    rows += [("fits", 4, 3), ("fits", None, 9)]
    amounts_df = frame(spark, "key string, amount decimal(38,0), weight bigint", rows)
    totals_df = amounts_df.groupBy("key").agg(weighted_sum("amount", "weight"))
    assert_same_rows(
        totals_df, [("product", None), ("sum", None), ("none", None), ("fits", 12)]
    )


@given(
    st.lists(
        st.lists(st.integers(0, 2**256 - 1), min_size=1, max_size=5),
        min_size=15,
        max_size=20,
    )
)
@example([[0], [10**9], [2**256 - 1] * 300])
def test_uint256_sums_convert_to_exact_decimal_strings(spark, groups):
    words_df = frame(
        spark,
        "key int, word binary",
        [(key, word(n)) for key, group in enumerate(groups) for n in group],
    )
    limb_sums = uint256.sum_limbs("word")
    totals_df = (
        words_df.groupBy("key")
        .agg(*alias_columns(limb_sums))
        .select("key", uint256.limbs_to_decimal_string(list(limb_sums)))
    )
    assert_same_rows(totals_df, enumerate(str(sum(group)) for group in groups))
