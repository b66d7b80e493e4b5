import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from ledgerloom.session import build_session, create_isolated_session
from ledgerloom.sources.warehouse import Warehouse
from tests.support.hostile import write_adversarial_inputs
from tests.support.tables import write_inputs
from tests.support.workers import run_in_workers

# Every Hypothesis example runs a Spark job, so property tests use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_runtestloop(session):
    """Run modules in TEST_WORKERS processes (default: one per two cores, up to four). Set it to 1 for debugging."""
    max_workers = int(os.environ.get("TEST_WORKERS", min(4, os.cpu_count() // 2)))
    num_workers = min(max_workers, len({item.path for item in session.items}))
    if (
        num_workers < 2
        or session.testsfailed
        or session.config.option.collectonly
        or not hasattr(os, "fork")
    ):
        return None
    run_in_workers(session, num_workers)
    return True


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # DST skips midnight on 2024-09-08 in this zone, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            # Keep even tiny inputs spread over several tasks, as they would be on a cluster.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def wide_spark(spark):
    """Return a session with far more shuffle partitions than cores and AQE partition coalescing disabled."""
    session = create_isolated_session(spark)
    session.conf.set(
        "spark.sql.shuffle.partitions", 8 * spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor such as "sf0.01" to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def data_dirs(sample_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir("sf0.01"),
        "hostile": write_adversarial_inputs(tmp_path_factory.mktemp("hostile")),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
