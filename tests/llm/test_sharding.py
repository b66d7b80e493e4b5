from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support.compare import assert_same_rows

ROWS = list(enumerate([*("é" * (n % 97) for n in range(600)), *EDGE_CASE_TEXTS]))


def compute_expected_shards(
    rows: list[tuple], max_bytes: int, shard_id: int = 1, depth: int = 0
) -> list[tuple]:
    """Return (doc_id, shard_id, depth) for each (doc_id, hash, bytes) row by recursively splitting oversized buckets."""
    if len(rows) == 1 or sum(size for _, _, size in rows) <= max_bytes:
        return [(doc_id, shard_id, depth) for doc_id, _, _ in rows]
    child_buckets = [
        [row for row in rows if row[1] >> (63 - depth) & 1 == bit] for bit in (0, 1)
    ]
    return [
        row
        for bit in (0, 1)
        for row in compute_expected_shards(
            child_buckets[bit], max_bytes, 2 * shard_id + bit, depth + 1
        )
    ]


def test_splits_only_oversized_buckets_across_multiple_passes(spark):
    docs = make_corpus(spark, ROWS)
    hashed_rows = docs.selectExpr(
        "doc_id", "xxhash64(doc_id)", "nvl(octet_length(text), 0)"
    ).collect()
    expected = compute_expected_shards(hashed_rows, 250)
    assert (
        max(depth for _, _, depth in expected)
        > 10
        > min(depth for _, _, depth in expected)
    )
    assert_same_rows(
        assign_shards(docs, 250).select("doc_id", "shard_id", "local_depth"), expected
    )


def test_duplicate_ids_use_overflow_pages_within_size_limit(spark):
    rows = [
        *ROWS[:100],
        *[(7, "same row")] * 300,
        *[(None, f"nameless {n}") for n in range(100)],
    ]
    assigned = assign_shards(make_corpus(spark, rows), 400).collect()
    page_bytes = Counter()
    for row in assigned:
        page_bytes[row.shard_id, row.overflow_page] += row.n_bytes
    assert_same_rows([(row.doc_id, row.text) for row in assigned], rows)
    assert max(page_bytes.values()) <= 400


def test_writes_all_rows_with_one_file_per_shard(spark, tmp_path):
    docs = make_corpus(spark, ROWS).drop("n_bytes")
    written_df = write_shards(docs, str(tmp_path / "shards"), 20_000)
    assert_same_rows(
        written_df.drop("n_bytes", "shard_id", "local_depth", "overflow_page"), docs
    )
    shards = (
        written_df.groupBy("shard_id").agg(F.sum("n_bytes"), F.count("*")).collect()
    )
    assert all(size <= 20_000 or row_count == 1 for _, size, row_count in shards)
    assert len(list(tmp_path.rglob("*.parquet"))) == len(shards)


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(make_corpus(spark, []), str(tmp_path / "shards")).isEmpty()


def test_job_assigns_every_document_to_a_shard(spark, sample_dir):
    expected_df = queries.read_documents(spark, sample_dir("sf0.001")).selectExpr(
        "doc_id", "1L", "octet_length(text)"
    )
    assigned_df = queries.document_shards(spark, sample_dir("sf0.001"))
    assert_same_rows(assigned_df.select("doc_id", "shard_id", "n_bytes"), expected_df)
