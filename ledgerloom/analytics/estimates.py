"""Approximate aggregations that use fixed-size sketches to avoid a full-table shuffle."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ledgerloom.analytics.transfers import ZERO_ADDRESS
from ledgerloom.operators import daily
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.materialize import materialize

SENDER_SKETCH_LG_K = 14  # Standard error of 0.8%.
RECIPIENT_SKETCH_LG_K = 13  # Standard error of 1.1%.
QUANTILE_SKETCH_SIZE = 10_000  # Maximum rank error of about 0.03%.
SIZE_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
TRAILING_DAYS = 30
HEAVY_HITTER_ONE_IN = 1000
# Sketches are merged in two stages so that, on large inputs, no single task receives a sketch from every scan task.
TASKS_PER_MERGE = 512
TOKENS_PER_BLOCK = 32


def _group_for_partial_agg(rows: DataFrame, *keys: str) -> GroupedData:
    return rows.withColumn(
        "lane", F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    ).groupBy("lane", *keys)


def build_sender_sketches(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog sketch of senders per date. Sketches can be merged across dates."""
    # Hash the address first because the sketch ignores empty binary values.
    sender_hash = F.when(
        F.col("sender_address").isNotNull(), F.xxhash64("sender_address")
    )
    return transactions.groupBy(F.to_date("block_time").alias("date")).agg(
        F.count("*").alias("transactions"),
        F.hll_sketch_agg(sender_hash, SENDER_SKETCH_LG_K).alias("senders"),
    )


def estimate_active_senders(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct senders. Expects one input row per date."""
    daily_sketches = daily.fill_forward(sketches, [], until=F.col("date")).selectExpr(
        "date",
        "IF(date = since, transactions, 0) AS transactions",
        "IF(date = since, senders, NULL) AS senders",
    )
    window_starts = {
        "senders_1d": 0,
        "senders_30d": 1 - TRAILING_DAYS,
        "senders_to_date": Window.unboundedPreceding,
    }
    unions = {
        name: F.hll_union_agg("senders", True).over(
            daily.by_date([]).rowsBetween(start, Window.currentRow)
        )
        for name, start in window_starts.items()
    }
    estimates = (
        F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).alias(name)
        for name, union in unions.items()
    )
    return daily_sketches.select("date", "transactions", *estimates)


def estimate_transfer_size_quantiles(transfers: DataFrame) -> DataFrame:
    """Estimate quantiles of raw transfer amounts per token, along with the exact count, minimum and maximum."""
    amounts = transfers.selectExpr(
        "contract_address AS token", "double(raw_amount) AS amount"
    ).dropna()
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    return (
        _group_for_partial_agg(amounts, "token")
        .agg(
            F.count("*").alias("transfers"),
            F.min("amount").alias("smallest"),
            F.kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.max("amount").alias("largest"),
        )
        .groupBy("token")
        .agg(
            F.sum("transfers").alias("transfers"),
            F.min("smallest").alias("smallest"),
            F.kll_sketch_get_quantile_double(
                merged_sketch, F.lit(list(SIZE_QUANTILES.values()))
            ).alias("quantiles"),
            F.max("largest").alias("largest"),
        )
        .selectExpr(
            "token",
            "transfers",
            "smallest",
            *(
                f"quantiles[{index}] AS {name}"
                for index, name in enumerate(SIZE_QUANTILES)
            ),
            "largest",
        )
    )


def find_frequent_identifiers(
    log: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find heavy hitters: identifiers that account for at least 1 / `one_in` of all keys after the selector.

    The first pass uses a fixed number of counters to build a candidate list guaranteed to include every heavy hitter.
    The second pass counts only those candidates, so the long tail of identifiers is never shuffled.
    """
    mentions = log.selectExpr("posexplode(keys) AS (place, identifier)").filter(
        "place > 0 AND identifier IS NOT NULL"
    )
    num_counters = 4 * one_in
    candidates = (
        _group_for_partial_agg(mentions)
        .agg(
            F.expr(
                f"approx_top_k_accumulate(hex(identifier), {num_counters}) AS sketch"
            )
        )
        .groupBy(
            F.lit("all lanes")
        )  # A global aggregate would fail on empty input, with no sketches to combine.
        .agg(F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {num_counters}))")
        .selectExpr("unhex(item) AS candidate")
    )
    return (
        mentions.join(F.broadcast(candidates), F.expr("identifier = candidate"), "left")
        .groupBy(F.col("candidate").alias("identifier"))
        .agg(F.count("*").alias("mentions"))
        .withColumn("all_mentions", F.sum("mentions").over(Window.partitionBy()))
        .filter(f"identifier IS NOT NULL AND mentions * {one_in} >= all_mentions")
        .drop("all_mentions")
    )


def estimate_token_recipient_overlap(
    transfers: DataFrame, prices: DataFrame
) -> DataFrame:
    """Estimate recipient counts and the Jaccard index of the recipient sets for each pair of priced tokens.

    Transfers are aggregated to one theta sketch per token in a single pass. Only the sketches are compared, so that
    step scales with the number of priced tokens rather than transfers. Tokens are paired in blocks, so each sketch
    is shuffled once per block instead of once per pair.
    """
    priced_transfers = (
        transfers.filter(F.col("to_address") != ZERO_ADDRESS)
        .join(
            prices.select("contract_address").distinct(),
            "contract_address",
            "left_semi",
        )
        .withColumnRenamed("contract_address", "token")
    )
    sketches = materialize(
        _group_for_partial_agg(priced_transfers, "token")
        .agg(
            F.theta_sketch_agg(F.xxhash64("to_address"), RECIPIENT_SKETCH_LG_K).alias(
                "sketch"
            )
        )
        .groupBy("token")
        .agg(F.theta_union_agg("sketch", RECIPIENT_SKETCH_LG_K).alias("sketch"))
        .withColumn("audience", F.theta_sketch_estimate("sketch"))
    )
    block_id = F.floor(
        (F.row_number().over(Window.orderBy("token")) - 1) / TOKENS_PER_BLOCK
    )
    token_blocks = materialize(
        sketches.join(sketches.select("token", block_id.alias("block")), "token")
        .groupBy("block")
        .agg(F.collect_list(F.struct("token", "audience", "sketch")))
    )
    block_pairs = (
        token_blocks.selectExpr(
            "block AS block_b", "explode(sequence(0, block)) AS block_a"
        )
        .join(token_blocks.toDF("block_a", "firsts"), "block_a")
        .join(token_blocks.toDF("block_b", "seconds"), "block_b")
    )

    def estimate_pair_overlaps(first: Column) -> Column:
        greater_tokens = F.filter("seconds", lambda second: second.token > first.token)
        return F.transform(
            greater_tokens, lambda second: _estimate_overlap(first, second)
        )

    return block_pairs.select(
        F.inline(F.flatten(F.transform("firsts", estimate_pair_overlaps)))
    )


def _estimate_overlap(first: Column, second: Column) -> Column:
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection(first.sketch, second.sketch)
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union(first.sketch, second.sketch, RECIPIENT_SKETCH_LG_K)
    )
    fields = {
        "token_a": first.token,
        "token_b": second.token,
        "audience_a": first.audience,
        "audience_b": second.audience,
        "jaccard": F.least(intersection_size / union_size, F.lit(1.0)),
    }
    return F.struct(*alias_columns(fields))
