"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Overwriting Parquet in place deletes the old data before the new data exists. Instead, every write
goes to a new load directory and then commits a small versioned snapshot file listing the table's
directories. Readers use the latest snapshot. Each table supports only one writer at a time.
"""

import itertools
import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.frames import empty_frame, quote_identifier
from ledgerloom.operators.materialize import materialize_with_metrics
from ledgerloom.sources.files import Folder, make_scratch_path, literal_path

log = logging.getLogger(__name__)

# Streaming writes compact a partition's directories once this many share the same compaction level.
COMPACTION_FOLDERS = 8

_LOAD_COLUMN = "load_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _TableSnapshot:
    """Metadata for one table version. The defaults represent a table that has not been written yet."""

    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: Sequence[str] = ()
    last_batch: int = -1
    last_batch_folders: Sequence[str] = ()


def _parse_partition_value(folder: str) -> str:
    return folder.rsplit("=", 1)[1]


def _parse_compaction_count(folder: str) -> int:
    """Parse how many times the data has been compacted from the load directory's name suffix."""
    return int(folder.partition("/")[0].partition("-merges")[2] or 0)


class Table:
    """A stored table, optionally partitioned by a date or integer column to support partition overwrites.

    Partitions are identified by string values, such as "2024-09-08". An existing table defaults to its stored
    partition column.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._root = Folder(spark, path)
        self._pointers = Folder(spark, f"{self._root.path}/_pointers")
        self._version = max(
            (int(name) for name in self._pointers.names() if name.isdigit()), default=0
        )
        self.partition_by = partition_by or self._pointer().partition_by

    def exists(self) -> bool:
        return self._pointer().version > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes do not affect the result."""
        return self._read(
            lambda folder: partitions is None
            or _parse_partition_value(folder) in partitions
        )

    def _read(self, folder_filter: Callable[[str], bool]) -> DataFrame:
        snapshot = self._pointer()
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table is stored at {self._root.path}")
        schema = StructType.fromJson(snapshot.schema)
        selected_folders = list(filter(folder_filter, snapshot.folders))
        if not selected_folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._root.path)
        return reader.parquet(
            *(
                literal_path(f"{self._root.path}/{folder}")
                for folder in selected_folders
            )
        ).to(schema)

    def paths(self) -> list[str]:
        """Return the current snapshot's data directories. A retention job may expire any others."""
        return [f"{self._root.path}/{folder}" for folder in self._pointer().folders]

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self._pointer().folders}

    def stage(self, df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Materialize `df` for writing to this table and collect its partition values in the same pass."""
        partition_value = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
        )
        staged_df, metrics = materialize_with_metrics(
            df, partitions=F.concat_ws(" ", F.collect_set(partition_value))
        )
        return staged_df, set(metrics["partitions"].split())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been committed."""
        return self._pointer().last_batch >= batch_id

    def replace(
        self,
        df: DataFrame,
        rows_per_file: int | None = None,
        measures: Sequence[Column] = (),
    ) -> dict:
        """Overwrite the table with `df` and return the named aggregates in `measures`, observed during the write."""
        return self._load(
            df,
            replaces=lambda folder: True,
            rows_per_file=rows_per_file,
            measures=measures,
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], batch_id: int | None = None
    ) -> None:
        """Overwrite the given partitions with `df`. Rows that belong to other partitions are appended."""
        if batch_id is not None:
            self._compact()
        self._load(
            df,
            replaces=lambda folder: _parse_partition_value(folder) in partitions,
            batch_id=batch_id,
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> set[str]:
        """Append a micro-batch idempotently and return the partitions it was written to.

        Earlier batches are compacted as they accumulate. Pass `fold` to aggregate their rows during compaction.
        """
        if not self.has_batch(batch_id):
            self._compact(fold)
            self._load(df, replaces=lambda folder: False, batch_id=batch_id)
        return {
            _parse_partition_value(folder)
            for folder in self._pointer().last_batch_folders
        }

    def _compact(self, fold: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Run tiered compaction, merging only directories at the same level.

        This limits write amplification: a row is rewritten once each time its partition grows eightfold.
        """
        for level in itertools.count():
            level_folders = [
                folder
                for folder in self._pointer().folders
                if _parse_compaction_count(folder) == level
            ]
            folder_counts = Counter(map(_parse_partition_value, level_folders))
            to_compact = {
                folder
                for folder in level_folders
                if folder_counts[_parse_partition_value(folder)] >= COMPACTION_FOLDERS
            }
            if not to_compact:
                return
            df = self._read(to_compact.__contains__)
            self._load(
                fold(df) if fold else df,
                replaces=to_compact.__contains__,
                merges=level + 1,
            )

    def _load(
        self,
        df: DataFrame,
        replaces: Callable[[str], bool],
        batch_id: int | None = None,
        rows_per_file: int | None = None,
        merges: int = 0,
        measures: Sequence[Column] = (),
    ) -> dict:
        snapshot = self._pointer()
        retained_folders = [
            folder for folder in snapshot.folders if not replaces(folder)
        ]
        if retained_folders and snapshot.partition_by != self.partition_by:
            raise ValueError(
                f"{self._root.path} is split by {snapshot.partition_by}, not {self.partition_by}"
            )

        load_dir = f"{_LOAD_COLUMN}=v{snapshot.version + 1}-{uuid.uuid4().hex[:12]}-merges{merges}"
        # Rebalance to avoid small files and to split partitions that are too large for one task.
        output_df = df.hint("rebalance", self.partition_by) if self.partition_by else df
        observation = Observation()
        writer = (
            output_df.observe(observation, *measures) if measures else output_df
        ).write
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{self._root.path}/{load_dir}")

        new_folders = (
            [f"{load_dir}/{name}" for name in self._root.names(load_dir) if "=" in name]
            if self.partition_by
            else [load_dir]
        )
        new_snapshot = _TableSnapshot(
            version=snapshot.version + 1,
            schema=df.schema.toNullable().jsonValue(),
            partition_by=self.partition_by,
            folders=retained_folders + new_folders,
            last_batch=snapshot.last_batch if batch_id is None else batch_id,
            last_batch_folders=(
                snapshot.last_batch_folders if batch_id is None else new_folders
            ),
        )
        self._pointers.publish_text(
            str(new_snapshot.version), json.dumps(asdict(new_snapshot))
        )
        return observation.get if measures else {}

    def _pointer(self) -> _TableSnapshot:
        while self._pointers.holds(str(self._version + 1)):
            self._version += 1
        return (
            _TableSnapshot(**json.loads(self._pointers.read_text(str(self._version))))
            if self._version
            else _TableSnapshot()
        )


class Warehouse:
    """A directory of named tables. `root` defaults to a new path in the cluster's shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else make_scratch_path(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{quote(name, safe='')}"

    def names(self) -> list[str]:
        """List the names of all entries in the warehouse."""
        return [unquote(entry) for entry in Folder(self.spark, self.root).names()]

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name), partition_by)

    def materialize_result(self, name: str, df: DataFrame) -> int:
        """Overwrite the named table with `df` and return its row count."""
        row_count = self.table(name).replace(
            df, measures=[F.count(F.lit(1)).alias("rows")]
        )["rows"]
        log.info("stored %d rows as %s", row_count, name)
        return row_count

    def read_saved_result(self, name: str) -> DataFrame:
        """Read the named table and register it as a temporary view with the same name."""
        df = self.table(name).read()
        df.createOrReplaceTempView(quote_identifier(name))
        return df

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        self.materialize_result(name, df)
        return self.read_saved_result(name)
