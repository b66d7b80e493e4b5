import pytest
from pyspark.errors import PySparkException

from ledgerloom.sources.merge import merge_upsert
from ledgerloom.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.failures import fail_before_commit
from tests.support.tables import frame

KEY_COLUMNS = ["part", "name"]
FIRST_BATCH = [(1, "a", 1), (2, "a", 2), (2, None, 3), (None, "a", 4)]
SECOND_BATCH = [(2, None, 30), (None, "a", 40), (3, "b", 5)]
MERGED_ROWS = FIRST_BATCH[:2] + SECOND_BATCH


def rows(spark, values):
    return frame(spark, "part int, name string, value int", values)


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("things", "part")
    merge_upsert(table, rows(spark, FIRST_BATCH), KEY_COLUMNS)
    return table


def test_materialized_result_is_overwritten_counted_and_queryable_by_name(
    spark, tmp_path
):
    root = tmp_path / "odd [name] 100%"
    Warehouse(spark, root).materialize_result("numbers", spark.range(9))
    assert Warehouse(spark, root).materialize_result("numbers", spark.range(3)) == 3
    Warehouse(spark, root).read_saved_result("numbers")
    assert_same_rows(spark.sql("SELECT * FROM numbers"), [(0,), (1,), (2,)])


def test_reading_unknown_result_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="nothing"):
        warehouse.read_saved_result("nothing")


def test_failed_write_preserves_previous_result(spark, warehouse):
    warehouse.materialize_result("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.materialize_result(
            "numbers",
            spark.range(99).selectExpr("IF(id < 98, id, raise_error('no')) AS id"),
        )
    assert warehouse.read_saved_result("numbers").count() == 3


def test_merge_rewrites_only_affected_partitions(spark, table):
    snapshot_df = table.read()
    paths_before = set(table.paths())
    merge_upsert(table, rows(spark, SECOND_BATCH), KEY_COLUMNS)
    assert_same_rows(table.read(), MERGED_ROWS)
    assert [path.rsplit("/", 1)[1] for path in paths_before & set(table.paths())] == [
        "part=1"
    ]
    assert_same_rows(snapshot_df, FIRST_BATCH)


def test_merging_empty_batch_is_noop(spark, table):
    paths_before = table.paths()
    merge_upsert(table, rows(spark, []), KEY_COLUMNS)
    assert table.paths() == paths_before


def test_merge_is_atomic_and_idempotent(spark, table):
    with fail_before_commit("things", 2):
        merge_upsert(table, rows(spark, SECOND_BATCH), KEY_COLUMNS)
    assert_same_rows(table.read(), FIRST_BATCH)
    for _ in range(2):
        merge_upsert(table, rows(spark, SECOND_BATCH), KEY_COLUMNS)
        assert_same_rows(table.read(), MERGED_ROWS)


def test_merge_rejects_duplicate_keys_and_keys_without_partition_column(spark, table):
    with pytest.raises(ValueError, match="several rows"):
        merge_upsert(table, rows(spark, [(1, None, 1), (1, None, 2)]), KEY_COLUMNS)
    with pytest.raises(ValueError, match="partition column"):
        merge_upsert(table, rows(spark, SECOND_BATCH), ["name"])
    assert_same_rows(table.read(), FIRST_BATCH)


def test_append_rejects_mismatched_partition_column(spark, warehouse, table):
    with pytest.raises(ValueError, match="split by part, not value"):
        warehouse.table("things", "value").append(rows(spark, SECOND_BATCH), 0)


def test_append_is_idempotent_across_compaction(spark, warehouse):
    table = warehouse.table("log", "part")
    table.append(rows(spark, FIRST_BATCH[:2]), 0)
    assert table.append(rows(spark, FIRST_BATCH[2:3]), 1) == {"2"}
    reopened_table = warehouse.table("log")
    reopened_table.replace(reopened_table.read())
    assert table.append(rows(spark, FIRST_BATCH[2:3]), 1) == {"2"}
    assert len(table.paths()) == 2
    assert_same_rows(table.read(), FIRST_BATCH[:3])


def test_appended_batches_are_compacted_in_tiers(spark, warehouse, monkeypatch):
    monkeypatch.setattr("ledgerloom.sources.warehouse.COMPACTION_FOLDERS", 2)
    table = warehouse.table("totals", "part")

    def sum_by_key(deltas_df):
        return (
            deltas_df.groupBy(*KEY_COLUMNS)
            .sum("value")
            .selectExpr(*KEY_COLUMNS, "int(`sum(value)`) AS value")
        )

    for batch_id in [0, 1, 2, 3, 4, 4, 5, 6]:
        table.append(rows(spark, [(1, "a", 1)]), batch_id, fold=sum_by_key)
    assert len(table.paths()) == 3
    assert_same_rows(table.read().select("value"), [(4,), (2,), (1,)])
