"""Helpers for materializing a DataFrame to durable storage so it can be reused without recomputation."""

import itertools
import math
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from ledgerloom.operators.frames import alias_columns, quote_identifier
from ledgerloom.sources.files import make_scratch_path, get_shared_dir

BROADCAST_LIMIT_BYTES = 64 * 2**20
_FIELD_BYTES = 24  # Maximum per-field overhead in Spark's row format, excluding string or binary contents.
_ROWS_PER_PARTITION = 1_000_000


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return aggregate metrics over all rows, collected in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(aggregates))),
        observation.get,
    )


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the partition count for `row_count` narrow rows: at least one per core, and more as the data grows.

    A checkpoint writes one file per partition, even if empty, and each downstream read runs one task per file.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _ROWS_PER_PARTITION),
    )


def write_scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a new Parquet table in the shared directory and read them back.

    Unlike a checkpoint, the table is compressed and supports column pruning, which suits text and other wide rows.
    """
    path = make_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class LoopState:
    """State for an iterative self-join, stored in two alternating scratch tables.

    A checkpoint inherits the planner's size estimate, which each self-join squares until query planning stalls.
    A table reports its actual size. A stored DataFrame stays valid until the second subsequent `store` call.
    """

    def __init__(self, spark: SparkSession):
        self._paths = itertools.cycle(
            [make_scratch_path(spark, "loop"), make_scratch_path(spark, "loop")]
        )

    def store(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write `rows` to the next scratch table and return the reloaded DataFrame with its aggregate metrics."""
        path = next(self._paths)
        observation = Observation()
        rows.observe(observation, *alias_columns(aggregates)).write.mode(
            "overwrite"
        ).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


def broadcast_if_small(rows: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Materialize the right side of a join, hinting a broadcast join if it is small and a sort-merge join otherwise.

    Spark cannot estimate the size of an aggregate in advance and would conservatively shuffle the large side.
    Also, adaptive query execution only splits a skewed partition when both sides come directly from a shuffle,
    which holds for a checkpoint but not for an aggregate on the join key.
    """
    materialized, is_small = materialize_with_size_check(rows, limit_bytes)
    return F.broadcast(materialized) if is_small else materialized.hint("merge")


def materialize_with_size_check(
    rows: DataFrame, limit_bytes: int | None = None
) -> tuple[DataFrame, bool]:
    """Materialize `rows` and also return whether they are small enough to broadcast."""
    row_size_expr = " + ".join(
        _size(quote_identifier(field.name), field.dataType) for field in rows.schema
    )
    materialized, metrics = materialize_with_metrics(
        rows, size=F.expr(f"coalesce(sum({row_size_expr}), 0)")
    )
    return materialized, metrics["size"] <= (
        BROADCAST_LIMIT_BYTES if limit_bytes is None else limit_bytes
    )


def _size(column: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        return " + ".join(
            _size(f"{column}.{quote_identifier(field.name)}", field.dataType)
            for field in kind
        )
    if isinstance(kind, StringType | BinaryType):
        return f"{_FIELD_BYTES} + coalesce(octet_length({column}), 0)"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, IntegralType):
        return f"{2 * _FIELD_BYTES} + 9L * coalesce(array_size({column}), 0)"
    if isinstance(kind, ArrayType | MapType):
        raise TypeError(f"cannot measure the collection {column}")
    return str(_FIELD_BYTES)
