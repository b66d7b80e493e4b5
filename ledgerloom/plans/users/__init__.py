"""User analytics jobs for the lending protocol."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import uploaded_lists, users
from ledgerloom.ledger import decode
from ledgerloom.operators.frames import hex_encode_binary
from ledgerloom.plans.common import flows_of
from ledgerloom.sources.inputs import Inputs


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact active user counts per day, trailing week and trailing month, plus new user counts."""
    return users.count_daily_active_users(flows_of(Inputs(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort of new users that is active in each subsequent week."""
    return users.compute_cohort_retention(flows_of(Inputs(spark, data_dir)))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each user first reached each lifecycle stage: supply, borrow, then repayment or liquidation."""
    return hex_encode_binary(
        users.build_user_lifecycle(flows_of(Inputs(spark, data_dir)))
    )


def leverage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of activity from leverage transactions per token pair and week."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        users.compute_leverage_usage(
            flows_of(inputs), decode.find_leverage_transactions(inputs.log, inputs.spec)
        )
    )


def pool_owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by pool owner, pool and month, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return hex_encode_binary(
        users.build_pool_owner_rollup(flows_of(inputs), inputs.pools)
    )


def activity_by_uploaded_tag(
    spark: SparkSession, data_dir: str, tag_file: str = "Address Tags.v2.csv"
) -> DataFrame:
    """Aggregate lending activity by the tags in an uploaded address list."""
    inputs = Inputs(spark, data_dir)
    tags_df = uploaded_lists.parse_address_tags(
        uploaded_lists.get_file_lines(inputs.upload_lines, tag_file)
    )
    return users.aggregate_activity_by_tag(flows_of(inputs), tags_df)
