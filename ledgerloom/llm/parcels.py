"""Shuffle large numbers of small records as compressed Arrow batches, one per sender and group.

A Spark row is several times larger than the roughly 12-byte payload of a word-level record. However, each batch has
a header of a few hundred bytes, and a larger corpus means more groups and fewer records per sender and group. Groups
too small to amortize the header are sent as plain rows, so the cost per record never greatly exceeds that of a row.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.text import concat_ranges, find_run_starts

MIN_BATCH_RECORDS = 32


def get_envelope_schema(record_schema: pa.Schema) -> StructType:
    """Return the envelope schema: a `group`, plus either a batch's `size` and `content` or a single `record`."""
    return from_arrow_schema(_get_envelope_arrow_schema(record_schema))


def pack_records(records: pa.RecordBatch, group_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into envelopes keyed by group ID."""
    order = np.argsort(group_ids, kind="stable")
    codec = pa.Codec("zstd", 1)
    schema = _get_envelope_arrow_schema(records.schema)
    group_ids = group_ids[order].astype(np.int64)
    starts = find_run_starts(group_ids)
    counts = np.diff(starts, append=len(order))
    is_batch = counts >= MIN_BATCH_RECORDS
    sizes = []
    payloads = []
    for start, count in zip(starts[is_batch], counts[is_batch]):
        content = records.take(order[start : start + count]).serialize()
        sizes.append(content.size)
        payloads.append(codec.compress(content, asbytes=True))
    unbatched = concat_ranges(starts[~is_batch], counts[~is_batch])
    _, size_type, content, record_type = schema.types
    batch_columns = [
        group_ids[starts[is_batch]],
        sizes,
        payloads,
        pa.nulls(len(sizes), record_type),
    ]
    row_columns = [
        group_ids[unbatched],
        pa.nulls(len(unbatched), size_type),
        pa.nulls(len(unbatched), content),
    ]
    row_columns.append(records.take(order[unbatched]).to_struct_array())
    return pa.concat_batches(
        [pa.record_batch(columns, schema) for columns in (batch_columns, row_columns)]
    )


def apply_by_group(
    envelopes: DataFrame,
    record_schema: pa.Schema,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    output_schema: StructType | str,
) -> DataFrame:
    """Shuffle envelopes by group and apply `func` to each group's records. The caller must bound the group size."""

    def unpack_and_apply(group: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        codec = pa.Codec("zstd")
        payloads = map(
            codec.decompress,
            *(group[name].drop_null().to_pylist() for name in ("content", "size"))
        )
        unbatched = pa.RecordBatch.from_struct_array(
            group["record"].combine_chunks().drop_null()
        ).cast(record_schema)
        records = pa.concat_batches(
            [
                unbatched,
                *(
                    pa.ipc.read_record_batch(payload, record_schema)
                    for payload in payloads
                ),
            ]
        )
        return pa.Table.from_batches([func(records)])

    return envelopes.groupBy("group").applyInArrow(unpack_and_apply, output_schema)


def _get_envelope_arrow_schema(record_schema: pa.Schema) -> pa.Schema:
    return pa.schema(
        {
            "group": pa.int64(),
            "size": pa.int64(),
            "content": pa.binary(),
            "record": pa.struct(record_schema),
        }
    )
