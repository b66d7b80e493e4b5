from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.sources.files import get_shared_dir
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.schemas import SCHEMAS, SchemaError
from tests.support.tables import make_arrow_table, make_timestamp, word


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"contract_address": ["text"], "name": ["Main"]}),
        tmp_path / "lending_pools.parquet",
    )
    with pytest.raises(
        SchemaError,
        match=r"lending_pools: .*contract_address is string, not binary.*owner.*missing",
    ):
        Inputs(spark, tmp_path).read("lending_pools")


def test_read_accepts_extra_columns_reordered_columns_and_utc_timestamps(
    spark, tmp_path
):
    row = (word(1), word(2), make_timestamp("07-01 01:00"), make_timestamp("07-02"))
    table = make_arrow_table(SCHEMAS["chain_transactions"], [row])
    utc_times = table["block_time"].cast(pa.timestamp("us", "UTC"))
    modified = (
        table.drop_columns("block_time")
        .append_column("fee", [[7]])
        .append_column("block_time", utc_times)
    )
    pq.write_table(modified, tmp_path / "chain_transactions.parquet")
    assert Inputs(spark, tmp_path).transactions.collect() == [row]


def mock_cluster_session(conf: dict):
    """Return a mock YARN session and a list that records the directories passed to setCheckpointDir."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(session) == "hdfs:///shared"
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({})[0])
