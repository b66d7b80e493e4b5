"""Helpers for creating Spark sessions and sharing them across threads. Library functions accept any session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints from iterative jobs once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let streaming queries, which run in separate sessions, share generated code with other queries.
    "spark.sql.artifact.isolation.enabled": "false",
    # The balances job alone generates more classes than the default cache holds, forcing recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and configuration, but separate temporary views and functions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # The builder records startup-only configs even on a running session, where they have no effect.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


def run_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable, at_once: int
) -> list:
    """Apply `func` to each item in a thread pool so the resulting Spark jobs run concurrently.

    The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(at_once) as pool:
        # Each call needs its own copy of the caller's local properties because Spark mutates them as queries run.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
