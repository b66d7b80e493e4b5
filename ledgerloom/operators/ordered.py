"""Skew-resistant running totals, as-of joins and exact quantiles.

A plain window sorts all rows of a key in one task, and a single account can make up a third of a ledger.
These operators range-partition rows by key and sort order into evenly sized chunks, so a hot key spans
many chunks. Window functions run within each chunk, and each key's carry-over from earlier chunks
is applied afterwards.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ledgerloom.operators.frames import alias_columns, union_all
from ledgerloom.operators.keys import join_null_safe
from ledgerloom.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

_CHUNK_KEYS = ["_chunk", "_scan_key"]


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running columns per key in ascending `order_by` order. Both mappings go from output name to source column.

    `sums` adds running totals through the current row, over non-null numbers or structs of them (e.g. wide numbers).
    `previous` adds the source column's last non-null value before the current row.
    """
    sums, previous = sums or {}, previous or {}
    sum_types = {name: df.schema[source].dataType for name, source in sums.items()}
    # Range boundaries are sampled, so materialize the chunks to keep them consistent across reads.
    chunked, metrics = materialize_with_metrics(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_chunk", F.spark_partition_id()
        ),
        chunks=F.expr("nvl(max(_chunk), 0) + 1"),
    )

    chunk_window = Window.partitionBy("_chunk", *keys).orderBy(*order_by)
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    # Use one task per chunk: hash partitioning could put several chunks of a hot key in the same task.
    local_scan = chunked.repartitionById(metrics["chunks"], "_chunk").select(
        "*",
        *(
            _apply_fieldwise(
                lambda value: F.sum(value).over(running_window),
                sum_types[name],
                sums[name],
            ).alias(name)
            for name in sums
        ),
        *(
            F.last(source, ignorenulls=True).over(preceding_window).alias(name)
            for name, source in previous.items()
        ),
    )
    if metrics["chunks"] == 1:
        return local_scan

    scan_key = F.struct(*keys) if keys else F.lit(0)
    # Safe to broadcast: at most two rows per chunk, so the size scales with the partition count, not the data.
    carry_df = F.broadcast(
        _compute_chunk_carry(
            chunked.withColumn("_scan_key", scan_key),
            order_by,
            sums,
            sum_types,
            previous,
        )
    )
    return (
        local_scan.withColumn("_scan_key", scan_key)
        .join(carry_df, _CHUNK_KEYS, "left")
        .select(
            *df.columns,
            *(
                _apply_fieldwise(
                    _add_carry, sum_types[name], name, f"_carried_{name}"
                ).alias(name)
                for name in sums
            ),
            *(F.coalesce(name, f"_carried_{name}").alias(name) for name in previous),
        )
    )


def _compute_chunk_carry(
    chunked: DataFrame,
    order_by: Sequence[str],
    sums: Mapping[str, str],
    sum_types: Mapping[str, DataType],
    previous: Mapping[str, str],
) -> DataFrame:
    """Compute each key's carry-over from earlier chunks. Only a chunk's first and last keys can span a boundary."""
    boundary_keys = (
        chunked.groupBy("_chunk")
        .agg(F.array(F.min("_scan_key"), F.max("_scan_key")).alias("ends"))
        .select("_chunk", F.explode("ends").alias("_scan_key"))
    )
    last_values = {
        name: F.max_by(source, F.when(F.col(source).isNotNull(), F.struct(*order_by)))
        for name, source in previous.items()
    }
    chunk_aggregates = (
        chunked.join(F.broadcast(boundary_keys), _CHUNK_KEYS, "left_semi")
        .groupBy(*_CHUNK_KEYS)
        .agg(
            *(
                _apply_fieldwise(F.sum, sum_types[name], sums[name]).alias(name)
                for name in sums
            ),
            *alias_columns(last_values),
        )
    )
    preceding_window = (
        Window.partitionBy("_scan_key")
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = {
        name: _apply_fieldwise(
            lambda value: F.sum(value).over(preceding_window), sum_types[name], name
        )
        for name in sums
    }
    carries |= {
        name: F.last(name, ignorenulls=True).over(preceding_window) for name in previous
    }
    return chunk_aggregates.select(
        *_CHUNK_KEYS,
        *(carry.alias(f"_carried_{name}") for name, carry in carries.items()),
    )


def _add_carry(total: Column, carry: Column) -> Column:
    return total + F.coalesce(carry, F.lit(0))


def _apply_fieldwise(
    func: Callable[..., Column], data_type: DataType, *columns: str
) -> Column:
    """Apply `func` to numeric columns, or field by field if they are structs."""
    if not isinstance(data_type, StructType):
        return func(*map(F.col, columns))
    return F.struct(
        *(
            func(*(F.col(f"{column}.{field}") for column in columns)).alias(field)
            for field in data_type.names
        )
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    inclusive: bool = False,
) -> DataFrame:
    """Join each left row to the latest preceding right row with the same key. Unmatched rows get nulls.

    With `inclusive`, right rows with equal `order_by` values also match. Ties resolve to the greatest right row.
    """
    value_columns = [
        column for column in right.columns if column not in (*keys, *order_by)
    ]
    # Salt with a row hash so that left rows with equal `order_by` values can spread across chunks.
    tagged_left = left.withColumns(
        {"_goes_last": F.lit(inclusive), "_spread": F.xxhash64(*left.columns)}
    )
    tagged_right = right.distinct().select(
        *keys,
        *order_by,
        F.lit(not inclusive).alias("_goes_last"),
        F.struct(*value_columns).alias("_offer"),
    )
    scanned = prefix_scan(
        union_all([tagged_left, tagged_right]),
        keys,
        [*order_by, "_goes_last", "_offer", "_spread"],
        previous={"_match": "_offer"},
    )
    return scanned.filter("_offer IS NULL").select(*left.columns, "_match.*")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles, one column each, for every key with a non-null value.

    Avoids Spark's `percentile`, which holds all of a key's distinct values in the memory of one task.
    """
    value_counts = materialize(
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_copies"))
    )
    group_sizes = broadcast_if_small(
        value_counts.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    )
    ranked = join_null_safe(
        prefix_scan(value_counts, keys, [value_column], sums={"_through": "_copies"}),
        group_sizes,
        keys,
        "inner",
    )

    def build_quantile_expr(fraction: float) -> Column:
        position = f"{fraction}BD * (_size - 1)"
        lower, upper = (
            f"min({value_column}) FILTER (WHERE _through > {round_func}({position}))"
            for round_func in ("floor", "ceil")
        )
        return F.expr(
            f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * double(min({position}) % 1))"
        )

    return ranked.groupBy(*keys).agg(
        *(
            build_quantile_expr(fraction).alias(name)
            for name, fraction in quantiles.items()
        )
    )
