"""Key-based joins, filters and deduplication. Key comparisons are null-safe unless noted otherwise."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.materialize import materialize, materialize_with_size_check

BLOOM_FILTER_WORDS = 2**21
_KEY = "_key"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left equi-join by wrapping the keys in a struct, where null fields compare equal."""
    join_key = F.struct(*keys)
    return (
        left.withColumn(_KEY, join_key)
        .join(right.withColumn(_KEY, join_key).drop(*keys), _KEY, how)
        .drop(_KEY)
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not occur in `right`."""
    return join_null_safe(left, right.select(*keys), keys, "left_anti")


def build_key_filter(
    keys_df: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> Callable[[DataFrame], DataFrame]:
    """Return a shuffle-free filter function that drops most rows whose `key` is not in `keys_df` and keeps all matches.

    Uses a blocked Bloom filter of at most `num_words` 64-bit words, which bounds the broadcast size for any key count.
    At the default size, the false positive rate is 1% at 10 million keys, and the filter is ineffective past 100 million.
    """
    bloom_filter, might_contain = _build_bloom_filter(keys_df, key, num_words)
    return lambda df: df.join(bloom_filter, might_contain, "left_semi")


def sparse_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Join wide rows to a lookup that matches a minority of them (`inner`, `left`, `left_semi` or `left_anti`).

    The lookup is broadcast if small enough. Otherwise, only rows that pass a Bloom filter (see `build_key_filter`)
    are shuffled for the join. `key` must have the same type on both sides. Null keys never match.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot thin a {how} join")
    if df.schema[key].dataType != lookup.schema[key].dataType:
        raise TypeError(f"{key} has two types, which would hash differently")
    materialized, is_small = materialize_with_size_check(lookup)
    if is_small:
        return df.join(F.broadcast(materialized), key, how)
    bloom_filter, might_contain = _build_bloom_filter(materialized, key, num_words)
    joined = df.join(bloom_filter, might_contain, "left_semi").join(
        materialized.hint("merge"), key, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        df.join(bloom_filter, might_contain, "left_anti"), allowMissingColumns=True
    )


def _build_bloom_filter(
    keys_df: DataFrame, key: str, num_words: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's words as a broadcast DataFrame and the join condition that tests for membership."""
    word_index = F.expr(f"pmod(xxhash64({key}), {num_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = F.broadcast(
        materialize(
            keys_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bitmask).alias("_bits")
            )
        )
    )
    return bloom_filter, (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their `row_count`."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, with nulls ranking lowest. The remaining columns break ties.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest.select(
        *(column if column in keys else f"_latest.{column}" for column in df.columns)
    )
