"""Jobs that refresh, preview, test and consume saved queries materialized in the warehouse.

User-defined SQL files and test declarations are read from `sql_dir`, falling back to the `query_files` table.
"""

import datetime as dt
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.analytics import extracts
from ledgerloom.ledger import mart
from ledgerloom.operators import checks, profile
from ledgerloom.operators.frames import hex_encode_binary, literal_frame, union_all
from ledgerloom.operators.materialize import materialize
from ledgerloom.plans.common import EXTRACT_AS_OF, build_daily_balances, log_summary
from ledgerloom.session import create_isolated_session
from ledgerloom.sources import uploads
from ledgerloom.sources.declarations import parse_declared_tests
from ledgerloom.sources.inputs import Inputs, conform_to_schema
from ledgerloom.sources.schemas import SCHEMAS, SchemaError
from ledgerloom.sources.sql_files import (
    FailedQueryError,
    QueryResult,
    QueryRefresher,
    UnknownQueryError,
    export_source_files,
    read_source_files,
)
from ledgerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each definition takes the inputs and the as-of timestamp for the extracts' lookback windows.
QueryDefinition = Callable[[Inputs, dt.datetime], DataFrame]
SAVED_QUERIES: dict[str, QueryDefinition] = {
    "daily_user_balances": lambda inputs, _: build_daily_balances(inputs),
    "recent_blocks": lambda inputs, as_of: extracts.recent_blocks(inputs.blocks, as_of),
    "recent_token_transfers": lambda inputs, as_of: extracts.recent_token_transfers(
        inputs.transfers, inputs.prices, as_of
    ),
    "recent_protocol_transactions": lambda inputs, as_of: extracts.get_recent_protocol_transactions(
        inputs.calls, inputs.contracts, as_of
    ),
}
# An entry without a definition is reported as failed until it is removed from this list.
REFRESH_LIST = (
    "daily_user_balances",
    "retired_query",
    "recent_blocks",
    "recent_token_transfers",
    "recent_protocol_transactions",
)
_OUTCOME_SCHEMA = (
    "query_name string, run_order int, status string, row_count bigint, error string"
)
_FILE_OUTCOME_SCHEMA = "file_name string, status string, row_count bigint, column_names string, error string"
_TEST_SCHEMA = "relation string, column_name string, test string"
_TEST_OUTCOME_SCHEMA = (
    f"{_TEST_SCHEMA}, status string, checked_rows bigint, failures bigint"
)


def _resolve_query_dir(spark: SparkSession, data_dir: str, sql_dir: str | None) -> str:
    return sql_dir or export_source_files(Inputs(spark, data_dir).read("query_files"))


def _start_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    sql_dir: str | None,
    as_of: dt.datetime | None = None,
    stores: bool = True,
) -> QueryRefresher:
    """Create a refresher whose SQL files can reference inputs, uploads, daily balances, the mart and each other.

    If `as_of` is set, they can also reference the extracts as of that time and any other warehouse table.
    """
    session = create_isolated_session(spark) if sql_dir else spark
    inputs = Inputs(session, data_dir)
    warehouse = Warehouse(session, warehouse_dir)
    builtin_queries = SAVED_QUERIES if as_of else ["daily_user_balances"]
    models = {
        name: partial(SAVED_QUERIES[name], inputs, as_of) for name in builtin_queries
    }
    models[mart.MART_TABLE] = lambda: mart.build_balances_mart(
        refresher.relation("daily_user_balances")
    )

    def resolve_warehouse_table(name: str) -> DataFrame | None:
        if (
            name.startswith(uploads.TABLE_PREFIX)
            and stores
            and inputs.holds("upload_lines")
        ):
            uploads.load_upload(
                inputs.upload_lines, name.removeprefix(uploads.TABLE_PREFIX), warehouse
            )
        is_readable = as_of or name.startswith(uploads.TABLE_PREFIX)
        candidates = (
            warehouse.table(entry)
            for entry in warehouse.names()
            if is_readable and entry.lower() == name
        )
        return next((table.read() for table in candidates if table.exists()), None)

    files = read_source_files(session, sql_dir, ".sql") if sql_dir else {}
    tables = {name: partial(inputs.read, name) for name in SCHEMAS}
    refresher = QueryRefresher(
        warehouse, files, tables, models, resolve_warehouse_table, stores
    )
    return refresher


def refresh_saved_results(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    names: Sequence[str] | None = REFRESH_LIST,
    as_of: dt.datetime = EXTRACT_AS_OF,
    sql_dir: str | None = None,
) -> DataFrame:
    """Refresh saved query results and return the status of each. A failed query keeps its previous result.

    If `names` is None, all queries run. Each query's dependencies are refreshed first.
    """
    refresher = _start_refresh(spark, data_dir, warehouse_dir, sql_dir, as_of)
    results = []
    all_names = [*SAVED_QUERIES, *map(refresher.stored_name, refresher.files)]
    for run_order, name in enumerate(all_names if names is None else names, start=1):
        try:
            result = refresher.outcome(name)
        except UnknownQueryError as error:
            log.warning("could not refresh %s: %s", name, error)
            result = QueryResult(error=str(error))
        results.append((name, run_order, result.status, result.row_count, result.error))
    refresher.publish_views(spark)
    return literal_frame(spark, results, _OUTCOME_SCHEMA)


def saved_sql_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sql_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Refresh all user-defined SQL files, or one named query and its dependencies, and return each file's status.

    A file fails and keeps its previous result if it does not contain exactly one query, cannot be evaluated, or has
    a circular or failed dependency. Blank files are skipped.
    """
    refresher = _start_refresh(
        spark, data_dir, warehouse_dir, _resolve_query_dir(spark, data_dir, sql_dir)
    )
    for query_name in [name] if name else refresher.files:
        refresher.outcome(query_name)
    refresher.publish_views(spark)
    results = [
        (
            file_name,
            result.status,
            result.row_count,
            result.columns and ",".join(result.columns).lower(),
            result.error,
        )
        for file_name, result in sorted(refresher.outcomes.items())
        if file_name in refresher.files
    ]
    return literal_frame(spark, results, _FILE_OUTCOME_SCHEMA)


def balances_from_saved_lookups(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sql_dir: str | None = None,
    prices: str = "query_7301",
    pools: str = "query_7302",
) -> DataFrame:
    """Compute daily balances using price and pool lookups from refreshed saved queries or uploads.

    The result is saved under this job's name. If a lookup is missing, fails or lacks a required column, the job logs
    the error, returns an empty DataFrame and leaves the previously saved balances unchanged.
    """
    refresher = _start_refresh(
        spark, data_dir, warehouse_dir, _resolve_query_dir(spark, data_dir, sql_dir)
    )
    try:
        lookup_names = {"token_prices": prices, "lending_pools": pools}
        lookups = {
            table: conform_to_schema(refresher.relation(name), table)
            for table, name in lookup_names.items()
        }
    except (FailedQueryError, SchemaError, UnknownQueryError) as error:
        log.error("no balances were computed: %s", error)
        return hex_encode_binary(
            build_daily_balances(Inputs(spark, data_dir), dates=F.lit(False))
        )
    balances_df = build_daily_balances(
        Inputs(refresher.warehouse.spark, data_dir, lookups)
    )
    refresher.warehouse.materialize_result("balances_from_saved_lookups", balances_df)
    return hex_encode_binary(
        Warehouse(spark, refresher.warehouse.root).read_saved_result(
            "balances_from_saved_lookups"
        )
    )


def user_declared_tests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sql_dir: str | None = None,
) -> DataFrame:
    """Run the data tests declared in `.yml` files on refreshed relations and save failures to `user_test_failures`.

    A test whose type, column or relation cannot be resolved gets the status `error`; the remaining tests still run.
    """
    query_dir = _resolve_query_dir(spark, data_dir, sql_dir)
    refresher = _start_refresh(spark, data_dir, warehouse_dir, query_dir)
    relations = {}
    expectations = defaultdict(lambda: checks.Expectations([], []))
    errors = []
    for test in parse_declared_tests(read_source_files(spark, query_dir, ".yml")):
        try:
            if test.test not in vars(checks.Expectations()):
                raise LookupError("there is no such kind of test")
            df = refresher.relation(test.relation)
            if [name.lower() for name in df.columns].count(
                test.column_name.lower()
            ) != 1:
                raise LookupError("there is no such column")
        except Exception as error:
            log.warning("could not run %s: %s", test, error)
            errors.append((*test, "error", None, None))
        else:
            relations[test.relation] = df
            getattr(expectations[test.relation], test.test).append(test.column_name)

    warehouse = refresher.warehouse
    results_df = literal_frame(warehouse.spark, errors, _TEST_OUTCOME_SCHEMA)
    empty_df = literal_frame(warehouse.spark, [], f"{_TEST_SCHEMA}, failure string")
    # Saved results were counted on write; other relations can be counted during the not-null scan.
    row_counts = {
        name: count
        for name in relations
        if (count := refresher.outcome(name).row_count) is not None
    }
    observations = {
        name: Observation()
        for name in relations
        if name not in row_counts and expectations[name].not_null
    }
    failures_df = (
        checks.get_failing_rows(relations, expectations, observations)
        if relations
        else empty_df
    )
    saved_failures_df = warehouse.save("user_test_failures", failures_df)
    if relations:
        row_counts |= {
            name: observation.get["rows"] for name, observation in observations.items()
        }
        counts_df = checks.count_failures(
            relations, expectations, saved_failures_df, row_counts
        )
        results_df = union_all(
            [
                results_df,
                counts_df.withColumn(
                    "status", F.expr("IF(passed, 'passed', 'failed')")
                ),
            ]
        )
    warehouse.materialize_result("user_test_outcomes", results_df.drop("passed"))
    return Warehouse(spark, warehouse.root).read_saved_result("user_test_outcomes")


def balance_preview(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    name: str = "daily_user_balances",
    as_of: dt.datetime = EXTRACT_AS_OF,
    sql_dir: str | None = None,
) -> DataFrame:
    """Return up to 20 arbitrary rows of a saved query and log their profile, without writing to the warehouse."""
    query_df = _start_refresh(
        spark, data_dir, warehouse_dir, sql_dir, as_of, stores=False
    ).relation(name)
    preview_df = hex_encode_binary(materialize(profile.preview_rows(query_df)))
    log_summary(
        "preview statistics", profile.profile_numeric(preview_df, quartiles="in_memory")
    )
    log_summary("preview columns", profile.profile_columns(preview_df))
    return preview_df
