"""Store language model weights as a Spark table with one row per weight block.

Spark writes and updates the table in shared storage. Tasks read it a few blocks at a time, so the weights are
not collected to the driver and each worker holds only the part it is processing.
"""

from collections.abc import Iterator
from pathlib import PurePosixPath
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.maxent import NUM_TABLES, BRANCHING_FACTOR

BLOCK_SCHEMA = "table int, start long, weights binary, squares binary"

_ROWS_PER_BLOCK = 2**12
_BLOCKS_PER_FILE = 8


class WeightBlock(NamedTuple):
    """Weights and accumulated squared gradients, or their deltas, for a contiguous row range of one table."""

    table: int
    start: int
    weights: np.ndarray
    squares: np.ndarray

    @property
    def rows(self) -> slice:
        return slice(self.start, self.start + len(self.squares))

    def record(self) -> pa.RecordBatch:
        key_columns = [
            np.array([self.table], np.int32),
            np.array([self.start], np.int64),
        ]
        return pa.record_batch(
            [*key_columns, [self.weights.tobytes()], [self.squares.tobytes()]],
            self._fields,
        )


def iter_blocks(records: pa.Table, dtype: type = np.float32) -> Iterator[WeightBlock]:
    """Yield a zero-copy `WeightBlock` view of each record, reading its weights as `dtype`."""
    for table_id, start, weights, squared_grads in zip(
        *(records[name] for name in WeightBlock._fields)
    ):
        matrix = np.frombuffer(weights.as_buffer(), dtype).reshape(-1, BRANCHING_FACTOR)
        yield WeightBlock(
            table_id.as_py(),
            start.as_py(),
            matrix,
            np.frombuffer(squared_grads.as_buffer(), np.float32),
        )


def create_zero_blocks(spark: SparkSession, table_rows: int) -> DataFrame:
    """Create zero-initialised weight blocks for an untrained model."""

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                weights = np.zeros(
                    (min(_ROWS_PER_BLOCK, table_rows - start), BRANCHING_FACTOR),
                    np.float32,
                )
                yield from (
                    WeightBlock(table_id, start, weights, weights[:, 0]).record()
                    for table_id in range(NUM_TABLES)
                )

    num_partitions = 1 + table_rows // (_ROWS_PER_BLOCK * _BLOCKS_PER_FILE)
    return spark.range(0, table_rows, _ROWS_PER_BLOCK, num_partitions).mapInArrow(
        generate_blocks, BLOCK_SCHEMA
    )


class StoredWeights(NamedTuple):
    """Handle to the stored blocks of `NUM_TABLES` weight tables, each with `table_rows` rows."""

    path: str
    table_rows: int
    files: list[str]
    copy: (
        Broadcast | None
    )  # Fallback copy of all blocks, set only if Spark can read the storage but Arrow cannot.

    @classmethod
    def write(
        cls, blocks_df: DataFrame, path: str, table_rows: int, codec: str = "none"
    ) -> "StoredWeights":
        """Write the blocks to a new directory, one Parquet row group each so they can be read individually.

        A compression `codec` uses off-heap memory and only pays off for zero blocks. Trained weights compress poorly.
        """
        writer = blocks_df.write.option("maxRecordsPerFile", _BLOCKS_PER_FILE).option(
            "parquet.block.row.count.limit", 1
        )
        writer.parquet(path, partitionBy="table", compression=codec)
        spark = blocks_df.sparkSession
        written_df = spark.read.schema(BLOCK_SCHEMA).parquet(path)
        files = written_df.inputFiles()
        try:
            pq.read_metadata(files[0])
        except (pa.ArrowException, OSError):
            return cls(
                path,
                table_rows,
                files,
                spark.sparkContext.broadcast(written_df.toArrow()),
            )
        return cls(path, table_rows, files, None)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(BLOCK_SCHEMA).parquet(self.path)

    def addresses(self, spark: SparkSession) -> DataFrame:
        """Return the location (`table`, `start`, `file`) of every block without reading its weights."""
        return self.frame(spark).selectExpr(
            "table", "start", "input_file_name() AS file"
        )

    def block(self, table: int, start: int, file: str) -> WeightBlock:
        """Read the block at a location returned by `addresses`."""
        if self.copy is not None:
            return next(
                block
                for block in iter_blocks(self.copy.value)
                if block[:2] == (table, start)
            )
        with pq.ParquetFile(file) as reader:
            starts = reader.read(["start"], use_threads=False)["start"].to_pylist()
            record = reader.read_row_group(starts.index(start), use_threads=False)
        (block,) = iter_blocks(record.append_column("table", pa.array([table])))
        return block

    def blocks(self, table: int) -> Iterator[WeightBlock]:
        """Yield every block of one weight table, in no particular order."""
        _release_unused_memory()
        if self.copy is not None:
            yield from iter_blocks(self.copy.value.filter(pc.field("table") == table))
            return
        for file in self.files:
            if PurePosixPath(file).parent.name == f"table={table}":
                with pq.ParquetFile(file) as reader:
                    records = reader.read(use_threads=False)
                yield from iter_blocks(
                    records.append_column("table", pa.repeat(table, len(records)))
                )
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so the worker does not retain it alongside a weight table."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
