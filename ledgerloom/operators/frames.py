"""Helpers for building and formatting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so Spark can parse it even if it contains dots or spaces."""
    return f"`{name.replace('`', '``')}`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and avoids Python tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def hex_encode_binary(df: DataFrame) -> DataFrame:
    """Encode binary columns as unprefixed lowercase hex. Jobs use bytes until this step, as they take half the space."""
    select_exprs = (
        (
            f"lower(hex({quote_identifier(field.name)})) AS {quote_identifier(field.name)}"
            if isinstance(field.dataType, BinaryType)
            else quote_identifier(field.name)
        )
        for field in df.schema
    )
    return df.selectExpr(*select_exprs)
