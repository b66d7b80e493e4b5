"""Decode the `keys` and `data` arrays of an event log.

A word is an unsigned big-endian integer of up to 32 bytes. Once words are padded to full width,
bytewise comparison matches numeric comparison, so range checks need no decoding.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD_BYTES = 32
DECIMAL_LIMIT = 10**38


def word_literal(number: int) -> bytes:
    """Encode `number` as a 32-byte big-endian word."""
    return number.to_bytes(WORD_BYTES, "big")


def word_sql(number: int) -> str:
    """Return `word_literal(number)` as a SQL binary literal."""
    return f"X'{word_literal(number).hex()}'"


def event_key(position: int) -> Column:
    """Return the event key at a 1-based position, or null if it is missing."""
    return F.expr(f"get(keys, {position - 1})")


def raw_word(position: int) -> Column:
    """Return the unmodified data word at a 1-based position, or null if it is missing."""
    return F.expr(f"get(data, {position - 1})")


def padded_word(position: int) -> Column:
    """Return the data word at a 1-based position, left-padded to 32 bytes; null if it is missing or too long."""
    return F.expr(_pad_word_sql(f"get(data, {position - 1})"))


def word_number(word: str) -> Column:
    """The exact value of a column of padded words as decimal(38,0); null from 10^38 on."""
    # Repeating the expression triggers Spark's subexpression elimination, which compiles it once as a separate method.
    # Inlining all of an event's words makes one method too large for the JVM to JIT-compile, and decoding is 4x slower.
    return F.expr(
        f"greatest({_word_to_decimal_sql(word)}, {_word_to_decimal_sql(word)})"
    )


def register_sql_function(spark: SparkSession) -> None:
    """Register `word_number(word)` as a temporary SQL function that accepts raw, unpadded words."""
    signature = "word_number(word BINARY) RETURNS DECIMAL(38,0)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {_word_to_decimal_sql(_pad_word_sql('word'))}"
    )


def _pad_word_sql(word: str) -> str:
    return (
        f"IF(length({word}) <= {WORD_BYTES}, lpad({word}, {WORD_BYTES}, X'00'), NULL)"
    )


def _word_to_decimal_sql(word: str) -> str:
    """Build SQL to decode a padded word. `conv` is limited to 64 bits, so larger values combine two 64-bit halves."""
    high, low = (
        f"conv(hex(substring({word}, {start}, 8)), 16, 10)" for start in (17, 25)
    )
    return f"""CASE WHEN {word} = {word_sql(0)} THEN 0
        WHEN {word} < {word_sql(2**63)} THEN bigint({low})
        WHEN {word} < {word_sql(DECIMAL_LIMIT)} THEN bigint({high}) * {2**64}BD + CAST({low} AS DECIMAL(20,0)) END"""
