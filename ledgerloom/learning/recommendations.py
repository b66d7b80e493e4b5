"""Protocol recommendations for wallets, based on protocol co-occurrence.

Wallets that use the same protocols get the same recommendations, so candidates are scored once per distinct basket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analytics.protocols import count_shared_users, build_user_baskets
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.materialize import broadcast_if_small, materialize

NUM_RECOMMENDATIONS = 3
PRIOR_USERS = 10  # Pseudo-count of users that smooths co-occurrence rates toward overall popularity.


def rank_candidates(usage: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each user's `top_k` unused protocols, ranked by `score` (`place`) and by popularity (`popular_place`).

    The score is the mean, over the user's protocols, of the share of their users who also use the candidate, smoothed
    toward its popularity. Candidates with no co-occurrence are scored by popularity alone, so only the most popular
    of them can reach the top ranks and the rest are never generated.
    """
    user_baskets = materialize(
        build_user_baskets(usage).withColumn("basket_id", F.to_json("basket"))
    )
    baskets = materialize(user_baskets.groupBy("basket_id", "basket").count())
    pair_counts = materialize(count_shared_users(baskets))
    user_counts = pair_counts.filter("protocol_a = protocol_b").selectExpr(
        "protocol_a AS protocol", "shared_users AS audience"
    )
    cooccurrences = pair_counts.filter("protocol_a != protocol_b").selectExpr(
        "stack(2, protocol_a, protocol_b, protocol_b, protocol_a) AS (used, protocol)",
        "shared_users",
    )
    popularity_window = Window.orderBy(
        F.desc("audience"), "protocol"
    )  # Unpartitioned, but only one row per protocol.
    user_counts = broadcast_if_small(
        user_counts.withColumn("rank", F.row_number().over(popularity_window))
    )
    basket_items = (
        baskets.selectExpr("basket_id", "basket", "explode(basket) AS used")
        .join(user_counts.selectExpr("protocol AS used", "audience"), "used")
        .selectExpr(
            "basket_id",
            "basket",
            "used",
            f"1 / size(basket) / (audience + {PRIOR_USERS}) AS weight",
        )
    )
    cooccurrence_candidates = basket_items.join(
        broadcast_if_small(cooccurrences), "used"
    ).selectExpr("basket_id", "basket", "protocol", "weight * shared_users AS evidence")
    popular_candidates = baskets.selectExpr(
        "basket_id", "basket", f"explode(sequence(1, size(basket) + {top_k})) AS rank"
    )
    popular_candidates = popular_candidates.join(user_counts, "rank").selectExpr(
        "basket_id", "basket", "protocol", "0D AS evidence"
    )
    prior = (
        PRIOR_USERS
        * F.col("weight")
        * F.col("audience")
        / baskets.agg(F.sum("count")).scalar()
    )
    basket_window = Window.partitionBy("basket_id")
    top_candidates = (
        union_all([cooccurrence_candidates, popular_candidates])
        .filter("NOT array_contains(basket, protocol)")
        .groupBy("basket_id", "protocol")
        .agg(F.sum("evidence").alias("evidence"))
        .join(user_counts, "protocol")
        .join(
            basket_items.groupBy("basket_id").agg(F.sum("weight").alias("weight")),
            "basket_id",
        )
        .withColumn("score", F.col("evidence") + prior)
        .withColumn(
            "place",
            F.row_number().over(basket_window.orderBy(F.desc("score"), "protocol")),
        )
        .withColumn(
            "popular_place",
            F.row_number().over(basket_window.orderBy(F.desc("audience"), "protocol")),
        )
        .filter(F.least("place", "popular_place") <= top_k)
    )
    return user_baskets.join(broadcast_if_small(top_candidates), "basket_id").select(
        "user_address", "place", "protocol", "score", "popular_place"
    )


def compute_hit_rates(
    rankings: DataFrame,
    training: DataFrame,
    holdout: DataFrame,
    top_k: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return one row with the hit rate at `top_k` for the recommendations and for a popularity baseline.

    Only users from `training` who adopted a candidate protocol in `holdout` are evaluated.
    """
    usage_key = ["user_address", "protocol"]
    known_usage = training.select(*usage_key).dropna().distinct()
    new_usage = (
        holdout.select(*usage_key)
        .distinct()
        .join(known_usage.select("protocol").distinct(), "protocol", "left_semi")
        .join(known_usage, usage_key, "left_anti")
        .join(known_usage, "user_address", "left_semi")
    )
    return (
        new_usage.join(rankings, usage_key, "left")
        .groupBy("user_address")
        .agg(
            F.min("place").alias("place"), F.min("popular_place").alias("popular_place")
        )
        .selectExpr(
            "count(*) AS judged_users",
            f"avg(IF(place <= {top_k}, 1, 0)) AS hit_rate",
            f"avg(IF(popular_place <= {top_k}, 1, 0)) AS baseline_hit_rate",
        )
    )
