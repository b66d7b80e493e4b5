"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import Folder
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.warehouse import Warehouse

REPLAY_BATCHES = 3


class ChangedFeedError(ValueError):
    """Raised when a stream's source no longer matches the one its checkpoint was created for."""


def read_feed(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from `path` and its subdirectories, oldest first, using the schema of `table`."""
    # With the default maxFileAge, Spark skips files modified more than a week before the latest file it has seen.
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)


def replay(
    inputs: Inputs, table: str, warehouse: Warehouse, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an input table as a stream, splitting its existing rows into roughly `num_batches` micro-batches.

    A directory is streamed in place regardless of file count, and files added later are picked up. Spark cannot
    stream a single file, so it is split into part files kept in the warehouse and cannot be appended to. If the
    file size has changed or the directory has moved when a job resumes, an error is raised to avoid silent data loss.
    """
    df, path = inputs.read(table), inputs.path(table)
    file_size = Folder(inputs.spark, path).file_bytes()
    _require_same_origin(
        warehouse, table, path if file_size is None else f"a file of {file_size} bytes"
    )
    if file_size is not None:
        staging_table = warehouse.table(f"{table}_feed")
        if not staging_table.exists():
            staging_table.replace(df, rows_per_file=math.ceil(df.count() / num_batches))
        (path,), df = staging_table.paths(), staging_table.read()
    return read_feed(
        inputs.spark, path, table, max(1, len(df.inputFiles()) // num_batches)
    )


def _require_same_origin(warehouse: Warehouse, table: str, origin: str) -> None:
    origins_dir = Folder(warehouse.spark, warehouse.path("feed_origins"))
    if not origins_dir.holds(table):
        origins_dir.publish_text(table, origin)
    elif (recorded_origin := origins_dir.read_text(table)) != origin:
        raise ChangedFeedError(
            f"{table} was first streamed from {recorded_origin} and is now {origin}; deliver new rows as further files of one"
            " folder, or start again in a new warehouse"
        )
