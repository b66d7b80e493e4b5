"""Exact deduplication with separate handling of hot keys to avoid skew.

Grouping by digest sends all copies of a text to one task, and a single text can make up a third of a crawl. A
Misra-Gries summary (Misra and Gries, 1982; merged as in Agarwal et al., 2012) finds every digest that accounts for
more than 1 / (max_counters + 1) of the rows. These hot keys are counted exactly and broadcast with the id to keep,
so their duplicates are resolved without a shuffle. Only the remaining digests are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text import get_unused_column_name
from ledgerloom.operators.materialize import materialize, materialize_with_metrics

MAX_COUNTERS = 4096


def find_exact_duplicates(
    docs: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's SHA-256 `digest` for each document.

    Only identical texts are duplicates, and null is treated as empty text. The largest id in each group is kept, with
    null ids ranked lowest. Rows with the same id and text as the kept row are all counted and all marked as kept.
    """
    digests, hot_keys = _compute_digests_and_hot_keys(docs, max_counters)
    joined = digests.join(hot_keys, "digest", "left")
    digest_window = Window.partitionBy("digest")
    non_hot_rows = joined.filter("group_size IS NULL").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    resolved = joined.filter("group_size IS NOT NULL").unionByName(non_hot_rows)
    return resolved.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per text, choosing a row that `find_exact_duplicates` marks as kept."""
    _, hot_keys = _compute_digests_and_hot_keys(docs, max_counters)
    digest_col, keep_id_col, rank_col = (
        get_unused_column_name(docs, name) for name in ("digest", "keep_id", "rank")
    )
    candidates = (
        docs.withColumn(digest_col, _digest())
        .join(
            hot_keys.selectExpr(f"digest AS {digest_col}", f"keep_id AS {keep_id_col}"),
            digest_col,
            "left",
        )
        .filter(f"{keep_id_col} IS NULL OR doc_id = {keep_id_col}")
    )
    ranked = candidates.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(digest_col).orderBy(F.desc("doc_id"))),
    )
    return ranked.filter(f"{rank_col} = 1").drop(digest_col, keep_id_col, rank_col)


def find_frequent_digests(
    digests: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return up to `max_counters` digests, including all that occur in more than 1 / (max_counters + 1) of rows."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = []
        for batch in batches:
            weighted = batch.append_column(
                "weight", pa.array(np.ones(batch.num_rows, np.int64))
            )
            summary = _merge_and_prune_counts(
                pa.Table.from_batches([*summary, weighted]), max_counters
            ).to_batches()
        yield from summary

    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, weight long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    return (
        merged.orderBy(F.desc("weight"), "digest").limit(max_counters).select("digest")
    )


def _merge_and_prune_counts(counts: pa.Table, max_counters: int) -> pa.Table:
    """Sum the counts per digest, then decrement them equally until at most `max_counters` remain positive."""
    summed = counts.group_by("digest", use_threads=False).aggregate([("weight", "sum")])
    weights = summed["weight_sum"].to_numpy()
    if len(weights) > max_counters:
        weights = weights - np.partition(weights, -max_counters - 1)[-max_counters - 1]
    return pa.table([summed["digest"], weights], schema=counts.schema).filter(
        weights > 0
    )


def _digest() -> Column:
    return F.expr("unhex(sha2(nvl(text, ''), 256))")


def _compute_digests_and_hot_keys(
    docs: DataFrame, max_counters: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest and a broadcast table of verified hot keys, at most `max_counters` small rows."""
    digests, metrics = materialize_with_metrics(
        docs.select("doc_id", _digest().alias("digest")), n=F.count("*")
    )
    hot_keys = (
        digests.join(
            F.broadcast(find_frequent_digests(digests, max_counters)),
            "digest",
            "left_semi",
        )
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, metrics["n"] // (max_counters + 1)))
    )
    return digests, F.broadcast(materialize(hot_keys))
