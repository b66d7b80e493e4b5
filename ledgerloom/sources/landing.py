"""Landing zone for the event log: deduplicated events in plain Parquet, partitioned by date."""

import secrets
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerloom.ledger.protocol import EVENT_ID
from ledgerloom.operators.frames import empty_frame, literal_frame, union_all
from ledgerloom.sources.files import Folder, literal_path
from ledgerloom.sources.schemas import SCHEMAS

LANDED_SCHEMA = StructType([*SCHEMAS["chain_events"], StructField("date", DateType())])
LANDED_TABLE = "event_log"
EVENTS_PER_FILE = 1_000_000
IS_LATE = "ingested_at > block_time + INTERVAL 24 HOURS"


def read_landed_events(
    spark: SparkSession, path: str, partition_dirs: Collection[str] | None = None
) -> DataFrame:
    """Read landed events, optionally restricted to the given date partition directories."""
    if partition_dirs is None and not Folder(spark, path).names():
        return empty_frame(spark, LANDED_SCHEMA)
    paths = (
        [path]
        if partition_dirs is None
        else [f"{path}/{folder}" for folder in partition_dirs]
    )
    return (
        spark.read.schema(LANDED_SCHEMA)
        .option("basePath", path)
        .parquet(*map(literal_path, paths))
    )


def append_new_events(batch_df: DataFrame, path: str) -> None:
    """Append the batch's events that are not already stored, partitioned by block date.

    Existing files are never rewritten. A retry skips any events that an interrupted load already committed.
    """
    writer = get_new_events(batch_df, path).write.mode("append").partitionBy("date")
    # Use a random attempt ID: jobs stage under attempt 0 by default and would commit files left by a killed load.
    writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    ).parquet(path)


def get_new_events(batch_df: DataFrame, path: str) -> DataFrame:
    """Return the batch's distinct events that are not already stored, repartitioned for writing by date.

    Duplicates share a block time, so stored event IDs are read only for the batch's dates. A single shuffle on
    date and hash bucket deduplicates the batch, matches it against those IDs and controls output file size.
    """
    spark = batch_df.sparkSession
    dated_df = batch_df.withColumn("date", F.to_date("block_time"))
    # One row per date, so the result is small enough to collect and broadcast.
    bucket_counts = (
        dated_df.groupBy("date").agg(F.ceil(F.count("*") / EVENTS_PER_FILE)).collect()
    )
    events_df = dated_df.withColumn("is_stored", F.lit(False))
    if overlapping_dirs := set(Folder(spark, path).names()) & {
        f"date={date}" for date, _ in bucket_counts
    }:
        events_df = union_all(
            [
                events_df,
                read_landed_events(spark, path, overlapping_dirs).selectExpr(
                    *EVENT_ID, "date", "true AS is_stored"
                ),
            ]
        )
    dedup_window = Window.partitionBy("date", "bucket", *EVENT_ID).orderBy(
        F.desc("is_stored")
    )
    new_events_df = (
        events_df.join(
            F.broadcast(literal_frame(spark, bucket_counts, "date date, buckets long")),
            "date",
        )
        .withColumn("bucket", F.pmod(F.xxhash64(*EVENT_ID), "buckets"))
        .repartition("date", "bucket")
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1 AND NOT is_stored")
    )
    return new_events_df.select(*LANDED_SCHEMA.names)


def build_landing_report(landed_df: DataFrame) -> DataFrame:
    """Summarize event, transaction and late-event counts, payload size and latest ingestion time per date."""
    return landed_df.groupBy("date").agg(
        F.count("*").alias("events"),
        F.count_distinct("transaction_hash").alias("transactions"),
        F.expr(f"count_if({IS_LATE}) AS late_events"),
        F.expr("sum(nvl(array_size(data), 0)) AS payload_words"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def profile_ingestion_lag(feed_df: DataFrame) -> DataFrame:
    """Return the row count and cumulative share of rows for each ingestion lag, in days."""
    lag_counts_df = feed_df.groupBy(
        F.expr("datediff(date(ingested_at), date(block_time)) AS lag_days")
    ).count()
    # Unpartitioned windows are safe here: there is one row per lag value, regardless of input size.
    cumulative_share = F.sum("count").over(Window.orderBy("lag_days")) / F.sum(
        "count"
    ).over(Window.partitionBy())
    return lag_counts_df.select(
        "lag_days",
        F.col("count").alias("deliveries"),
        cumulative_share.alias("share_arrived"),
    )
