from pyspark.sql import SparkSession

from ledgerloom.session import create_isolated_session


def test_isolated_session_inherits_runtime_modifiable_configs(spark):
    # Mimic a builder applied to a running session: it also records configs that only take effect at startup.
    builder_options = {
        "spark.executor.memory": "1234m",
        "spark.sql.shuffle.partitions": "3",
        "team.label": "risk",
    }
    parent = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, builder_options
    )
    session = create_isolated_session(parent)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert session.conf.get("team.label") == "risk"
