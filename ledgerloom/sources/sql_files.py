"""Run analysts' saved Spark SQL queries, one per `.sql` file. Queries can depend on tables and on each other."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.words import register_sql_function
from ledgerloom.sources.files import Folder, make_scratch_path
from ledgerloom.sources.uploads import (
    PARTS_PREFIX,
    deduplicate_column_names,
    get_upload_file_name,
)
from ledgerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class UnknownQueryError(LookupError):
    """Raised when a saved query or table name is unknown or ambiguous."""


class FailedQueryError(RuntimeError):
    """Raised when a required query fails to refresh."""


@dataclass(frozen=True)
class QueryResult:
    """Result of a query refresh: the stored `rows` and their original column names, or an `error`."""

    rows: DataFrame | None = None
    row_count: int | None = None
    columns: list[str] | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        return "failed" if self.error else "completed"


def export_source_files(files_df: DataFrame) -> str:
    """Write (file_name, file_text) rows to a new directory as query source files and return its path."""
    folder = Folder(
        files_df.sparkSession, make_scratch_path(files_df.sparkSession, "queries")
    )
    folder.create()
    for name, text in files_df.select("file_name", "file_text").toLocalIterator():
        folder.publish_text(PARTS_PREFIX + quote(name, safe=""), text)
    return folder.path


def read_source_files(spark: SparkSession, path: str, suffix: str) -> dict[str, str]:
    """Return the contents of each non-blank file in `path` with the given suffix, keyed by file name."""
    folder = Folder(spark, path)
    if not folder.holds(""):
        raise FileNotFoundError(f"there is no folder of queries at {path}")
    entries = sorted(
        (get_upload_file_name(entry), entry)
        for entry in folder.names()
        if get_upload_file_name(entry).endswith(suffix)
    )
    contents = {
        name: folder.read_text(entry)
        for name, entry in entries
        if folder.file_bytes(entry)
    }
    return {name: text for name, text in contents.items() if text.strip()}


def result_name(file_name: str) -> str:
    """Derive a result name from a file name, e.g. 'prices___12.sql' -> 'query_12', 'prices.sql' -> 'prices'."""
    title, separator, query_id = file_name.removesuffix(".sql").rpartition("___")
    return (
        f"query_{query_id}" if separator and query_id else title + separator + query_id
    )


class QueryRefresher:
    """Refresh saved queries on demand, in dependency order and at most once per instance.

    Spark's analyzer discovers the dependencies: each missing table is registered as a view and analysis is retried.
    The warehouse must therefore use a dedicated session, so that a stale view cannot mask a dependency.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        files: Mapping[str, str],
        tables: Mapping[str, Callable[[], DataFrame]],
        models: Mapping[str, Callable[[], DataFrame]],
        fallback_resolver: Callable[[str], DataFrame | None],
        stores: bool = True,
    ):
        """`tables` are read as is, `models` are computed and stored, and `fallback_resolver` resolves other names."""
        self.warehouse, self.files = warehouse, files
        self._tables = tables
        self._models = models
        self._find_other = fallback_resolver
        self._stores = stores
        self.outcomes: dict[str, QueryResult] = {}
        self._owners = defaultdict(list)
        for source in (*tables, *models, *files):
            self._owners[result_name(source).lower()].append(source)
        if files:
            register_sql_function(warehouse.spark)

    def relation(self, name: str) -> DataFrame:
        """Return the up-to-date DataFrame for a table or saved query, looked up by case-insensitive name."""
        result = self.outcome(name)
        if result.error:
            raise FailedQueryError(f"{name} failed with {result.error}")
        return result.rows

    def outcome(self, name: str) -> QueryResult:
        """Return the result for a table, saved query or query file name, refreshing it on first access."""
        sources = (
            [name]
            if name in self.files
            else self._owners.get(name.lower(), [name.lower()])
        )
        if len(sources) > 1:
            raise UnknownQueryError(f"{name!r} could be any of {', '.join(sources)}")
        (source,) = sources
        if source not in self.outcomes:
            if source in self.files or source in self._models:
                self.outcomes[source] = QueryResult(
                    error="a dependency on its own result"
                )
                self.outcomes[source] = self._refreshed(source)
            elif (
                df := (
                    self._tables[source]()
                    if source in self._tables
                    else self._find_other(source)
                )
            ) is not None:
                self.outcomes[source] = QueryResult(df)
            else:
                known_names = ", ".join(map(result_name, (*self._models, *self.files)))
                raise UnknownQueryError(
                    f"no saved query is named {name!r}; there are {known_names}"
                )
        return self.outcomes[source]

    def stored_name(self, source: str) -> str:
        """Return a query's output table name: its result name, or its file name on a name collision."""
        return (
            result_name(source)
            if len(self._owners[result_name(source).lower()]) == 1
            else source
        )

    def publish_views(self, spark: SparkSession) -> None:
        """Register every refreshed and stored result as a temporary view in another session."""
        for source, result in self.outcomes.items():
            if result.row_count is not None:
                Warehouse(spark, self.warehouse.root).read_saved_result(
                    self.stored_name(source)
                )

    def _refreshed(self, source: str) -> QueryResult:
        try:
            df = (
                self._planned(self.files[source])
                if source in self.files
                else self._models[source]()
            )
            if not self._stores:
                return QueryResult(df)
            row_count = self.warehouse.materialize_result(
                self.stored_name(source), _prepare_for_storage(df)
            )
            return QueryResult(
                self.warehouse.table(self.stored_name(source)).read(),
                row_count,
                df.columns,
            )
        except Exception as error:
            summary = f"{type(error).__name__}: {str(error).strip()}".splitlines()[0]
            log.warning("could not refresh %s: %s", source, summary)
            return QueryResult(error=summary)

    def _planned(self, sql_text: str) -> DataFrame:
        spark = self.warehouse.spark
        registered_views = set()
        while True:
            try:
                with _suppress_error_logs():
                    # Validate without executing: a view definition must be a single query, and EXPLAIN does not run it.
                    spark.sql(f"EXPLAIN CREATE TEMPORARY VIEW candidate AS {sql_text}")
                    return spark.sql(sql_text)
            except AnalysisException as error:
                missing_table = (error.getMessageParameters() or {}).get("relationName")
                if (
                    error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND"
                    or missing_table in registered_views
                ):
                    raise
            registered_views.add(missing_table)
            self.relation(
                missing_table[1:-1].replace("``", "`")
            ).createOrReplaceTempView(missing_table)


def _prepare_for_storage(df: DataFrame) -> DataFrame:
    renamed_df = df.toDF(*deduplicate_column_names(df.columns))
    return renamed_df.withColumns(
        {
            name: F.lit(None).cast("string")
            for name, data_type in renamed_df.dtypes
            if data_type == "void"
        }
    )


@contextmanager
def _suppress_error_logs() -> Iterator[None]:
    """Suppress PySpark's stack trace logging for errors that the caller handles."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    was_disabled, logger.disabled = logger.disabled, True
    try:
        yield
    finally:
        logger.disabled = was_disabled
