"""Data profiling for any table: numeric summary statistics and column completeness."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerloom.operators.frames import literal_frame, alias_columns, quote_identifier
from ledgerloom.operators.ordered import exact_quantiles

PREVIEW_ROWS = 20
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_NUMERIC_PROFILE_SCHEMA = """column_name string, value_count bigint, mean double, std_dev double,
    minimum double, q25 double, q50 double, q75 double, maximum double"""
_ONE_PASS_QUANTILES = {"approximate": "percentile_approx", "in_memory": "percentile"}


def preview_rows(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first `num_rows` rows by `order_by`, or arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def profile_numeric(
    df: DataFrame, quartiles: Literal["exact", "approximate", "in_memory"] = "exact"
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles of each numeric column, ignoring nulls.

    "exact" quartiles use a distributed sort and "approximate" quartiles use a sketch. "in_memory" is also
    exact and is the cheapest, but only suits small inputs such as a preview.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_columns:
        return literal_frame(df.sparkSession, [], _NUMERIC_PROFILE_SCHEMA)
    numeric_df = df.selectExpr(
        *(
            f"double({quote_identifier(name)}) AS {quote_identifier(name)}"
            for name in numeric_columns
        )
    )
    statistics = {
        "value_count": "count({})",
        "mean": "avg({})",
        "std_dev": "stddev_samp({})",
        "minimum": "min({})",
        "maximum": "max({})",
    }
    if quartiles != "exact":
        statistics |= {
            name: f"{_ONE_PASS_QUANTILES[quartiles]}({{}}, {fraction})"
            for name, fraction in QUARTILES.items()
        }
    summaries = (
        F.struct(
            F.lit(name).alias("column_name"),
            *alias_columns(
                {
                    stat: F.expr(template.format(quote_identifier(name)))
                    for stat, template in statistics.items()
                }
            ),
        )
        for name in numeric_columns
    )
    profile = numeric_df.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )
    if quartiles == "exact":
        unpivoted = numeric_df.unpivot([], None, "column_name", "value")
        profile = profile.join(
            exact_quantiles(unpivoted, ["column_name"], "value", QUARTILES),
            "column_name",
            "left",
        )
    return profile.select(
        "column_name",
        "value_count",
        "mean",
        "std_dev",
        "minimum",
        *QUARTILES,
        "maximum",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each top-level column's position, type and non-null count, plus the total row count, in a single pass."""
    summaries = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.count(quote_identifier(field.name)).alias("non_null_rows"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    aggregated = df.agg(
        F.array(*summaries).alias("summaries"), F.count("*").alias("total_rows")
    )
    return aggregated.select(F.inline("summaries"), "total_rows")
