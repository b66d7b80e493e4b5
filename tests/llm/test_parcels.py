import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.parcels import (
    MIN_BATCH_RECORDS,
    apply_by_group,
    pack_records,
    get_envelope_schema,
)
from tests.support.compare import assert_same_rows

RECORD_SCHEMA = pa.schema({"number": pa.int64(), "text": pa.string()})


def records(count: int) -> pa.RecordBatch:
    return pa.record_batch(
        [np.arange(count), [f"é{number}" for number in range(count)]], RECORD_SCHEMA
    )


def test_batched_and_single_records_are_routed_to_their_group(spark):
    group_ids = np.repeat(
        [0, 1, 2, 0, 3], [1, MIN_BATCH_RECORDS - 1, MIN_BATCH_RECORDS, 500, 1]
    )
    batch = records(len(group_ids))
    split_index = 2 * MIN_BATCH_RECORDS
    packed_batches = [
        pack_records(batch[part], group_ids[part])
        for part in (slice(split_index), slice(split_index, None), slice(0))
    ]
    envelopes_df = spark.createDataFrame(
        pa.Table.from_batches(packed_batches), get_envelope_schema(RECORD_SCHEMA)
    )

    def concat_texts(group: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"texts": [" ".join(group.sort_by("number")["text"].to_pylist())]}
        )

    expected = [
        (" ".join(batch["text"].filter(group_ids == group_id).to_pylist()),)
        for group_id in range(4)
    ]
    assert_same_rows(
        apply_by_group(envelopes_df, RECORD_SCHEMA, concat_texts, "texts string"),
        expected,
    )


@pytest.mark.parametrize("groups", [1, 100, 1000, 10**7])
def test_packed_size_per_record_is_bounded_for_any_group_count(groups):
    batch = records(20_000)
    assert pack_records(
        batch, np.random.default_rng(0).integers(groups, size=len(batch))
    ).nbytes < 40 * len(batch)
