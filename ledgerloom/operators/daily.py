"""Operators for daily time series with at most one row per key and `date`.

The date range bounds the row count per key, so plain window functions are safe here even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.operators.materialize import broadcast_if_small


def by_date(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def cumulative_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each key's rows up to and including the current date."""
    return by_date(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def fill_forward(
    series: DataFrame,
    keys: Sequence[str],
    until: Column,
    carry_if: Column | None = None,
) -> DataFrame:
    """Forward-fill missing dates for each key, extending its last row through `until`.

    The added `since` column holds each row's original date. Rows that do not satisfy `carry_if` are not filled forward.
    """
    last_date = F.coalesce(F.date_sub(F.lead("date").over(by_date(keys)), 1), until)
    if carry_if is not None:
        last_date = F.when(carry_if, last_date)
    return (
        series.withColumns(
            {"since": F.col("date"), "_last_date": F.greatest(last_date, "date")}
        )
        .withColumn("date", F.explode(F.sequence("since", "_last_date")))
        .drop("_last_date")
    )


def prepare_as_of_lookup(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a lookup table for `join_as_of_date` by forward-filling date gaps and flagging each key's last row."""
    flagged = series.withColumn("_is_last", F.lead("date").over(by_date(keys)).isNull())
    return broadcast_if_small(fill_forward(flagged, keys, until=F.col("date")))


def join_as_of_date(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join each fact to the latest lookup row on or before its date, however old, using only equi-joins."""
    end_dates = lookup.filter("_is_last").select(*keys, F.col("date").alias("_end"))
    return (
        facts.join(end_dates, list(keys), "left")
        .withColumn("_in_force", F.least("date", "_end"))
        .join(
            lookup.withColumnRenamed("date", "_in_force"), [*keys, "_in_force"], "left"
        )
        .drop("_end", "_in_force", "_is_last")
    )
