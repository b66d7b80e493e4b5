"""Detection of lending accounts whose coordinated activity suggests a common operator."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import epoch_seconds
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.keys import get_latest_per_key
from ledgerloom.operators.materialize import broadcast_if_small, materialize
from ledgerloom.operators.ordered import prefix_scan

TIME_BUCKET_SECONDS = 3600
AMOUNT_BAND = 2.0
GRID_OFFSETS = (0.0, 0.5)
MIN_SHARED_ACTIONS = 2
MIN_SIMILARITY = 0.4
NUM_SORT_PASSES = 32
HASHES_PER_PASS = 3


def build_action_fingerprints(flows: DataFrame) -> DataFrame:
    """Return each user's distinct action fingerprints (`mark`), hashed from market, hour and signed amount buckets.

    Times and amounts are bucketed on two grids offset by half a bucket, so similar actions are rarely split by a
    bucket boundary on both.
    """

    def build_bucket_sql(amount_col: str) -> str:
        return f"sign({amount_col}), nvl(floor(log({AMOUNT_BAND}, abs(double({amount_col}))) + shift), 0)"

    fingerprint_sql = f"""xxhash64(shift, pool_address, collateral_token, debt_token, floor(second / {TIME_BUCKET_SECONDS} + shift),
                        {build_bucket_sql("collateral_delta")}, {build_bucket_sql("debt_delta")}) AS mark"""
    return (
        flows.filter("is_liquidate = 0")
        .withColumn("second", epoch_seconds("block_time").cast("double"))
        .withColumn("shift", F.explode(F.lit(list(GRID_OFFSETS))))
        .selectExpr("user", fingerprint_sql)
        .distinct()
    )


def find_candidate_pairs(fingerprints: DataFrame) -> DataFrame:
    """Return pairs of accounts that may be similar enough to link, with each account's fingerprint count.

    Each pass sorts accounts by a short MinHash signature and pairs each account with its predecessor (an LSH
    forest: Bawa, Condie and Ganesan, 2005). Accounts that share several actions sort closer together than those
    that share only one, and accounts with identical fingerprints are always contiguous. Each account adds at most
    `NUM_SORT_PASSES` pairs, regardless of how common an action is.
    """
    seeds = F.explode(F.sequence(F.lit(1), F.lit(NUM_SORT_PASSES))).alias("ordering")
    hash_cols = [f"hash_{i}" for i in range(HASHES_PER_PASS)]
    signatures = (
        fingerprints.select("user", "mark", seeds)
        .groupBy("user", "ordering")
        .agg(
            *(
                F.min(F.xxhash64("ordering", F.lit(name), "mark")).alias(name)
                for name in hash_cols
            ),
            F.bit_xor("mark").alias("all_marks"),
            F.count("*").alias("marks"),
        )
        .filter(F.col("marks") >= MIN_SHARED_ACTIONS * len(GRID_OFFSETS))
        .withColumn("account", F.struct("marks", "user", "hash_0"))
    )
    return (
        prefix_scan(
            signatures,
            ["ordering"],
            [*hash_cols, "all_marks", "user"],
            previous={"before": "account"},
        )
        .filter("before.hash_0 = hash_0")
        .selectExpr(
            "least(before, account) AS smaller", "greatest(before, account) AS larger"
        )
        .select("smaller.user", "larger.user", "smaller.marks", "larger.marks")
        .toDF("src", "dst", "src_marks", "dst_marks")
        .filter(f"src_marks >= {MIN_SIMILARITY} * dst_marks")
        .distinct()
    )


def find_remaining_pairs(fingerprints: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return all account pairs that could still merge two `clusters`, with each account's fingerprint count.

    With fingerprints sorted rarest first, the overlap of two accounts is bounded by the number either has remaining
    from their first shared one (prefix and positional filtering: Xiao, Wang, Lin and Yu, 2008). Filters are applied
    to set sizes first and to clusters next, so accounts that are too dissimilar or already in the same cluster are
    never expanded into individual pairs.
    """
    user_window = Window.partitionBy("user")
    prefixes = materialize(
        fingerprints.join(
            broadcast_if_small(
                fingerprints.groupBy("mark").agg(F.count("*").alias("holders"))
            ),
            "mark",
        )
        .withColumn("marks", F.count("*").over(user_window))
        .withColumn(
            "rest", F.row_number().over(user_window.orderBy(F.desc("holders"), "mark"))
        )
        .filter(f"holders > 1 AND rest >= {MIN_SHARED_ACTIONS * len(GRID_OFFSETS)}")
        .filter(f"rest / marks >= {MIN_SIMILARITY}")
        .join(clusters, "user", "left")
        .selectExpr(
            "mark", "marks", "rest", "nvl(component, user) AS component", "user"
        )
    )

    def select_side(side: str, *columns: str) -> DataFrame:
        return prefixes.selectExpr(
            "mark", *(f"{name} AS {side}_{name}" for name in columns)
        ).distinct()

    def expand_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("src", "dst"):
            pairs = pairs.join(
                select_side(side, *columns),
                ["mark", *(f"{side}_{name}" for name in columns[:-1])],
            )
        return pairs

    max_overlap_sql = "least(src_rest, dst_rest)"
    return (
        select_side("src", "marks", "rest")
        .join(select_side("dst", "marks", "rest"), "mark")
        .filter(
            f"{max_overlap_sql} / (src_marks + dst_marks - {max_overlap_sql}) >= {MIN_SIMILARITY}"
        )
        .transform(expand_pairs, "marks", "rest", "component")
        .filter("src_component < dst_component")
        .transform(expand_pairs, "marks", "rest", "component", "user")
        .selectExpr("src_user AS src", "dst_user AS dst", "src_marks", "dst_marks")
        .distinct()
    )


def _score_pairs(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    return materialize(
        pairs.join(fingerprints.withColumnRenamed("user", "src"), "src")
        .join(
            fingerprints.withColumnRenamed("user", "dst"), ["dst", "mark"], "left_semi"
        )
        .groupBy("src", "dst", "src_marks", "dst_marks")
        .count()
        .selectExpr(
            "src",
            "dst",
            f"count / {len(GRID_OFFSETS)} AS shared_actions",
            "count / (src_marks + dst_marks - count) AS similarity",
        )
    )


def _cluster_matches(matches: DataFrame) -> DataFrame:
    edges = matches.filter(
        f"shared_actions >= {MIN_SHARED_ACTIONS} AND similarity >= {MIN_SIMILARITY}"
    )
    return connected_components(edges.select("src", "dst")).withColumnRenamed(
        "node", "user"
    )


def group_accounts_by_operator(flows: DataFrame) -> DataFrame:
    """Return each active account with its likely `operator_id` (the cluster's lowest address) and closest match.

    `similarity` is the exact Jaccard index of two accounts' fingerprints, and the clusters are the same as an
    all-pairs comparison would produce. The closest match is chosen only among the pairs from `find_candidate_pairs`
    and `find_remaining_pairs`, and is null for an account that appears in neither.
    """
    fingerprints = materialize(build_action_fingerprints(flows))
    matches = _score_pairs(find_candidate_pairs(fingerprints), fingerprints)
    matches = matches.unionByName(
        _score_pairs(
            find_remaining_pairs(fingerprints, _cluster_matches(matches)), fingerprints
        )
    )
    clusters = _cluster_matches(matches)
    symmetric_matches = matches.selectExpr(
        "stack(2, src, dst, dst, src) AS (user, closest_account)",
        "shared_actions",
        "similarity",
    )
    return (
        fingerprints.select("user")
        .distinct()
        .join(clusters, "user", "left")
        .join(
            get_latest_per_key(
                symmetric_matches, ["user"], ["similarity", "shared_actions"]
            ),
            "user",
            "left",
        )
        .selectExpr(
            "user",
            "nvl(component, user) AS operator_id",
            "nvl(size, 1) AS operator_accounts",
            "closest_account",
            "nvl(shared_actions, 0) AS shared_actions",
            "nvl(similarity, 0) AS similarity",
        )
    )
