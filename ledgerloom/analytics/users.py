"""User activity and retention metrics for the lending protocol. Being liquidated does not count as activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import wide
from ledgerloom.functions.times import period_start
from ledgerloom.ledger.decode import flag_leverage
from ledgerloom.ledger.protocol import EVENT_ORDER
from ledgerloom.operators import daily
from ledgerloom.operators.keys import join_null_safe
from ledgerloom.operators.materialize import broadcast_if_small, materialize

ACTIVITY_WINDOW_DAYS = {"active_7d": 7, "active_30d": 30}


def count_daily_active_users(flows: DataFrame) -> DataFrame:
    """Count new users and exact daily, weekly and monthly active users per date, including dates with no activity.

    On any date only a user's latest visit is counted, so the rolling counts are plain sums over visits. Visits
    with the same date and next date are pre-aggregated, so the remaining work scales with dates rather than users.
    """
    user_window = daily.by_date(["user"])
    visits = (
        flows.filter("is_liquidate = 0")
        .select("user", "date")
        .distinct()
        .select(
            F.col("date").alias("visit"),
            F.lag("date").over(user_window).isNull().alias("is_first"),
            F.lead("date").over(user_window).alias("next_visit"),
        )
    )
    visit_counts = materialize(
        visits.groupBy("visit", "is_first", "next_visit").count()
    )
    intervals = visit_counts.withColumn(
        "until",
        F.coalesce(
            F.date_sub("next_visit", 1), visit_counts.agg(F.max("visit")).scalar()
        ),
    )
    return (
        intervals.withColumn("date", F.explode(F.sequence("visit", "until")))
        .groupBy("date")
        .agg(
            F.expr("sum(IF(date = visit, count, 0)) AS active_users"),
            F.expr("sum(IF(date = visit AND is_first, count, 0)) AS new_users"),
            *(
                F.expr(f"sum(IF(date < visit + {days}, count, 0)) AS {name}")
                for name, days in ACTIVITY_WINDOW_DAYS.items()
            ),
            F.sum("count").alias("users_to_date"),
        )
    )


def compute_cohort_retention(flows: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort of new users, in its first week and every subsequent week."""
    user_weeks = (
        flows.filter("is_liquidate = 0")
        .select("user", period_start("date", "week").alias("week"))
        .distinct()
    )
    cohort_activity = materialize(
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user"))
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_users"))
    )
    week_spine = (
        cohort_activity.filter("week = cohort_week")
        .selectExpr("cohort_week", "active_users AS cohort_size")
        .withColumn("until", cohort_activity.agg(F.max("week")).scalar())
        .withColumn(
            "week", F.expr("explode(sequence(cohort_week, until, INTERVAL 7 DAYS))")
        )
    )
    return week_spine.join(cohort_activity, ["cohort_week", "week"], "left").selectExpr(
        "cohort_week",
        "int(datediff(week, cohort_week) / 7) AS weeks_later",
        "cohort_size",
        "nvl(active_users, 0) AS active_users",
        "nvl(active_users, 0) / cohort_size AS retention",
    )


def build_user_lifecycle(flows: DataFrame) -> DataFrame:
    """Find each user's first supply, first borrow at or after it, and first repayment and liquidation after that."""
    events = materialize(
        flows.selectExpr(
            "user",
            f"struct({', '.join(EVENT_ORDER)}, pool_address) AS event",
            "is_liquidate = 0 AND collateral_delta > 0 AS supplies",
            "is_liquidate = 0 AND debt_delta > 0 AS borrows",
            "is_liquidate = 0 AND debt_delta < 0 AS repays",
            "is_liquidate = 1 AS is_liquidated",
        )
    )
    first_supplies = materialize(
        events.groupBy("user").agg(
            F.expr("min(event) FILTER (WHERE supplies) AS supply")
        )
    )
    # The join key is a struct, so the next groupBy cannot reuse its partitioning and Spark can split skewed partitions.
    first_borrows = broadcast_if_small(
        join_null_safe(events.filter("borrows"), first_supplies, ["user"], "inner")
        .filter("event >= supply")
        .groupBy("user")
        .agg(F.min("event").alias("borrowing"))
    )
    loan_outcomes = (
        join_null_safe(
            events.filter("repays OR is_liquidated"), first_borrows, ["user"], "inner"
        )
        .filter("event > borrowing")
        .groupBy("user")
        .agg(
            F.expr("min(event.block_time) FILTER (WHERE repays) AS repaid_at"),
            F.expr(
                "min(event.block_time) FILTER (WHERE is_liquidated) AS liquidated_at"
            ),
        )
    )
    return (
        first_supplies.join(first_borrows, "user", "left")
        .join(loan_outcomes, "user", "left")
        .selectExpr(
            "user",
            "supply.pool_address AS first_pool",
            "supply.block_time AS supplied_at",
            "borrowing.block_time AS borrowed_at",
            "repaid_at",
            "liquidated_at",
        )
    )


def compute_leverage_usage(
    flows: DataFrame, leverage_transactions: DataFrame
) -> DataFrame:
    """Compute total and leveraged transactions, users and borrowed amounts per week and token pair."""
    group_keys = ["week", "collateral_token", "debt_token"]
    amount_columns = ("borrowed", "leveraged_borrowed")
    return (
        flag_leverage(flows.filter("is_liquidate = 0"), leverage_transactions)
        .withColumn("week", period_start("date", "week"))
        # A transaction has one sender, so aggregating per user first avoids a distinct count in the final step.
        .groupBy(*group_keys, "user", "transaction_hash", "is_multiply")
        .agg(
            wide.sum_amounts("debt_delta", where="debt_delta > 0").alias("borrowed"),
            wide.sum_amounts(
                "debt_delta", where="debt_delta > 0 AND is_multiply = 1"
            ).alias("leveraged_borrowed"),
        )
        .groupBy(*group_keys, "user")
        .agg(
            F.count("*").alias("sent"),
            F.sum("is_multiply").alias("levered"),
            *(wide.sum_totals(name).alias(name) for name in amount_columns),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("sent").alias("transactions"),
            F.sum("levered").alias("leveraged_transactions"),
            F.count("*").alias("users"),
            F.expr("count_if(levered > 0) AS leveraged_users"),
            *(wide.sum_totals(name).alias(name) for name in amount_columns),
        )
        .withColumns({name: wide.to_decimal(name) for name in amount_columns})
    )


def build_pool_owner_rollup(flows: DataFrame, pools: DataFrame) -> DataFrame:
    """Roll up events, liquidations and distinct users of named pools by owner, pool and month, with a grand total."""
    owners = (
        pools.groupBy(F.col("contract_address").alias("pool_address"))
        .agg(F.min("owner").alias("pool_owner"), F.count("name").alias("names"))
        .filter("names > 0")
    )
    user_activity = flows.groupBy(
        "pool_address", period_start("date", "month").alias("month"), "user"
    ).agg(F.count("*").alias("events"), F.sum("is_liquidate").alias("liquidations"))
    level_sql = """CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(pool_address) = 0 THEN 'pool'
                    WHEN grouping(pool_owner) = 0 THEN 'owner' ELSE 'total' END AS level"""
    return (
        user_activity.join(owners, "pool_address")
        .rollup("pool_owner", "pool_address", "month")
        .agg(
            F.expr(level_sql),
            F.sum("events").alias("events"),
            F.sum("liquidations").alias("liquidations"),
            F.count_distinct("user").alias("users"),
        )
        .select(
            "level",
            "pool_owner",
            "pool_address",
            "month",
            "events",
            "liquidations",
            "users",
        )
    )


def aggregate_activity_by_tag(flows: DataFrame, tags: DataFrame) -> DataFrame:
    """Aggregate lending activity by tag, given distinct (address, tag) pairs. Inactive tags are kept with zeros."""
    activity = flows.groupBy(F.col("user").alias("address")).agg(
        F.count("*").alias("events"), F.sum("is_liquidate").alias("liquidations")
    )
    return (
        tags.join(activity, "address", "left")
        .groupBy("tag")
        .agg(
            F.count("*").alias("addresses"),
            F.count("events").alias("users"),
            F.expr("nvl(sum(events), 0) AS events"),
            F.expr("nvl(sum(liquidations), 0) AS liquidations"),
        )
    )
