"""Sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

Each shard corresponds to a prefix of the `doc_id` hash. All rows start in one bucket, and a bucket is split on the
next bit only if it exceeds the byte limit, so adding documents only moves rows in shards that overflow. Prefixes are
encoded as integers with a leading 1 bit: the root bucket is 1, and shard n splits into 2n and 2n + 1.

The directory is paged. Each pass sums bytes by the next ten hash bits for buckets that are still oversized, so a few
deep splits do not double the size of the entire directory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text import get_unused_column_name
from ledgerloom.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from ledgerloom.operators.ordered import prefix_scan

SHARD_BYTES = 64 * 2**20
_HASH_BITS = 60
_BITS_PER_PASS = 10
_BUCKET_AGGREGATES = {"n_bytes": "sum", "largest": "max", "low": "min", "high": "max"}
_OUTPUT_COLUMNS = {
    "n_bytes": "n_bytes",
    "shard_id": "bucket.prefix",
    "local_depth": "bucket.depth",
    "overflow_page": "overflow_page",
}


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, size: Column | None = None
) -> DataFrame:
    """Add `n_bytes`, `shard_id`, the shard's `local_depth` in bits, and `overflow_page` to `docs`.

    Row size is the UTF-8 byte length of the text unless `size` is given; null counts as 0. Each (shard, page) pair
    holds at most `max_bytes`, except that an oversized row gets its own. The page is 0 unless rows with the same ID
    (including null) exceed the limit. Those rows share a hash and cannot be split, so they fill numbered pages.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_bytes = F.coalesce(
        F.octet_length("text") if size is None else size, F.lit(0)
    ).cast("long")
    address = (
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _HASH_BITS) + 2**_HASH_BITS
    )
    df = docs.select(
        F.struct("*").alias("row"), address.alias("address"), n_bytes.alias("n_bytes")
    )

    unassigned = materialize(df.drop("row"))
    has_overflow = False
    df = df.withColumn(
        "bucket", F.lit(None).cast("struct<prefix long, depth int, page_rows long>")
    )
    for depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        buckets, metrics = materialize_with_metrics(
            _split_buckets(unassigned, depth, max_bytes),
            global_depth=F.expr("max(IF(is_final, depth, NULL))"),
            too_large=F.expr("count_if(NOT is_final)"),
            overflowing=F.count("page_rows"),
        )
        has_overflow |= metrics["overflowing"] > 0
        if metrics["global_depth"] is not None:
            df = _lookup_buckets(
                df, buckets.filter("is_final"), metrics["global_depth"]
            )
        if not metrics["too_large"]:
            break
        oversized = broadcast_if_small(buckets.filter("NOT is_final").select("prefix"))
        unassigned = materialize(
            unassigned.join(
                oversized,
                _hash_prefix(depth + _BITS_PER_PASS) == F.col("prefix"),
                "left_semi",
            )
        )

    df = (
        _assign_overflow_pages(df)
        if has_overflow
        else df.withColumn("overflow_page", F.lit(0).cast("long"))
    )
    temp_col = get_unused_column_name(docs, "place")
    assigned = df.select(
        "row.*", F.struct("n_bytes", "bucket", "overflow_page").alias(temp_col)
    )
    return assigned.withColumns(
        {
            name: F.col(f"{temp_col}.{source}")
            for name, source in _OUTPUT_COLUMNS.items()
        }
    ).drop(temp_col)


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard and page under `path`, which must not exist, and read the result back."""
    assigned = assign_shards(docs, max_bytes)
    partition_cols = ["shard_id", "overflow_page"]
    sorted_df = assigned.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "doc_id"
    )
    sorted_df.write.partitionBy(*partition_cols).parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("address", _HASH_BITS - depth)


def _split_buckets(df: DataFrame, min_depth: int, max_bytes: int) -> DataFrame:
    """Run one split pass from `min_depth`, returning final buckets and those still oversized at its deepest level."""
    max_depth = min_depth + _BITS_PER_PASS
    slots = df.groupBy(_hash_prefix(max_depth).alias("slot")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.max("n_bytes").alias("largest"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    buckets = (
        slots.withColumn(
            "depth", F.expr(f"explode(sequence({min_depth}, {max_depth}))")
        )
        .groupBy(
            "depth", F.expr(f"shiftright(slot, {max_depth} - depth)").alias("prefix")
        )
        .agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in _BUCKET_AGGREGATES.items()
            )
        )
    )
    sibling_window = Window.partitionBy(F.shiftright("prefix", 1))
    parent = {
        name: F.expr(f"{agg_func}({name})").over(sibling_window)
        for name, agg_func in _BUCKET_AGGREGATES.items()
    }
    parent_splits = (parent["n_bytes"] > max_bytes) & (parent["low"] < parent["high"])
    return (
        buckets.withColumn("exists", parent_splits | (F.col("depth") == min_depth))
        .withColumn("is_final", F.expr(f"n_bytes <= {max_bytes} OR low = high"))
        .filter(f"`exists` AND (is_final OR depth = {max_depth})")
        .selectExpr(
            "prefix",
            "depth",
            "is_final",
            f"IF(is_final AND n_bytes > {max_bytes}, greatest({max_bytes} DIV largest, 1), NULL) AS page_rows",
        )
    )


def _lookup_buckets(df: DataFrame, buckets: DataFrame, global_depth: int) -> DataFrame:
    """Fill in `bucket` by joining to a directory with one slot per `global_depth`-bit prefix covered by `buckets`."""
    start_slot, stop_slot = (
        f"shiftleft({prefix}, {global_depth} - depth)"
        for prefix in ("prefix", "prefix + 1")
    )
    directory = buckets.selectExpr(
        f"explode(sequence({start_slot}, {stop_slot} - 1)) AS slot",
        "struct(prefix, depth, page_rows) AS entry",
    )
    joined = df.join(
        broadcast_if_small(directory),
        _hash_prefix(global_depth) == F.col("slot"),
        "left",
    )
    return joined.withColumn("bucket", F.coalesce("bucket", "entry")).drop(
        "slot", "entry"
    )


def _assign_overflow_pages(df: DataFrame) -> DataFrame:
    # The tiebreaker sort key spreads even identical rows across tasks. Their order does not affect the result.
    overflow_df = df.filter("bucket.page_rows IS NOT NULL").withColumns(
        {
            "one": F.lit(1),
            "content": F.xxhash64(F.col("row").cast("string")),
            "tie": F.monotonically_increasing_id(),
        }
    )
    numbered = prefix_scan(
        materialize(overflow_df),
        ["address"],
        ["content", "tie"],
        sums={"number": "one"},
    )
    paged = numbered.selectExpr(
        *df.columns, "(number - 1) DIV bucket.page_rows AS overflow_page"
    )
    return paged.unionByName(
        df.filter("bucket.page_rows IS NULL").withColumn("overflow_page", F.lit(0))
    )
