"""The command line: run, preview and refresh jobs, merge the mart, load uploads and run the data tests."""

import argparse
import datetime as dt
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.times import utc_now
from ledgerloom.operators.materialize import materialize
from ledgerloom.plans import ledger, quality, saved
from ledgerloom.plans.catalog import JOBS
from ledgerloom.session import build_session
from ledgerloom.sources.feeds import ChangedFeedError
from ledgerloom.sources.schemas import SchemaError
from ledgerloom.sources.sql_files import FailedQueryError, UnknownQueryError
from ledgerloom.sources.uploads import ingest_csv_tables
from ledgerloom.sources.warehouse import Warehouse

REPORT_ROWS = 1000
_USER_ERRORS = (
    AnalysisException,
    ChangedFeedError,
    FailedQueryError,
    FileNotFoundError,
    SchemaError,
    UnknownQueryError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a refresh or a data test failed."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        succeeded = options.handler(build_session(options.master), options)
    except _USER_ERRORS as error:
        raise SystemExit(str(error)) from error
    return 0 if succeeded else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(
        name: str, handler: Callable, source_flag: str = "--data"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(source_flag, required=True, help="the folder to read")
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of stored tables"
        )
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="store the returned rows under this name"
    )
    preview_parser = add_command("preview", _preview)
    refresh_parser = add_command("refresh", _refresh)
    preview_parser.add_argument("query")
    refresh_parser.add_argument("queries", nargs="*")
    for subparser in (preview_parser, refresh_parser):
        subparser.add_argument(
            "--sql", help="a folder of further saved queries, one per .sql file"
        )
        subparser.add_argument(
            "--as-of",
            type=dt.datetime.fromisoformat,
            default=utc_now(),
            help="the UTC end of extracts; by default now",
        )
    add_command("upload", _upload, source_flag="--folder")
    add_command("merge", _merge).add_argument(
        "--lookback-days",
        type=int,
        default=ledger.MERGE_LOOKBACK_DAYS,
        help="how far before the last run to start",
    )
    add_command("test", _test).add_argument(
        "--sql", help="a folder with .yml files of your own tests, and saved queries"
    )
    return parser


def parse_job_arguments(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse NAME=VALUE strings into keyword arguments, inferring types from the job's defaults. 'none' maps to None."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    job_kwargs = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it has {', '.join(defaults) or 'none'}"
            )
        try:
            job_kwargs[name] = _parse_as_type_of(defaults[name], text)
        except ValueError as error:
            raise SystemExit(f"{name}: {error}") from error
    return job_kwargs


def _parse_as_type_of(default: Any, text: str) -> Any:
    if text == "none":
        return None
    if default is None:
        return (
            dt.datetime.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d[ T\d:.]*", text)
            else text
        )
    if isinstance(default, bool):
        return bool(["false", "true"].index(text))
    if isinstance(default, tuple):
        return tuple(_parse_as_type_of(default[0], item) for item in text.split(","))
    return (
        type(default).fromisoformat(text)
        if isinstance(default, dt.date)
        else type(default)(text)
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a job and show its first rows. A job that keeps no tables of its own is stored under its name."""
    job, table = JOBS[options.job], options.save_as
    job_kwargs = parse_job_arguments(job, options.set)
    if "warehouse_dir" in inspect.signature(job).parameters:
        job_kwargs["warehouse_dir"] = options.warehouse
    else:
        table = table or options.job
    result = job(spark, options.data, **job_kwargs)
    if table:
        result = Warehouse(spark, options.warehouse).save(table, result)
    result.show()
    return True


def _preview(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show 20 rows of a saved query, with their statistics."""
    saved.balance_preview(
        spark,
        options.data,
        options.warehouse,
        options.query,
        options.as_of,
        options.sql,
    ).show()
    return True


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Refresh all saved queries, or the named ones."""
    query_names = options.queries or None
    results = saved.refresh_saved_results(
        spark, options.data, options.warehouse, query_names, options.as_of, options.sql
    )
    results.show(REPORT_ROWS, truncate=False)
    return results.filter("status = 'failed'").isEmpty()


def _upload(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load a folder of CSV files as tables."""
    ingest_csv_tables(spark, options.folder, Warehouse(spark, options.warehouse)).show(
        REPORT_ROWS, truncate=False
    )
    return True


def _merge(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Incrementally update the scheduled mart from its last recorded run to the current time."""
    ledger.scheduled_mart_run(
        spark, options.data, options.warehouse, (), options.lookback_days
    )
    return True


def _test(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the built-in data tests, or those that a folder declares."""
    if options.sql:
        results = saved.user_declared_tests(
            spark, options.data, options.warehouse, options.sql
        )
    else:
        results = materialize(
            quality.declared_data_tests(spark, options.data, options.warehouse)
        )
    results.show(REPORT_ROWS, truncate=False)
    return results.filter(
        "status != 'passed'" if options.sql else "NOT passed"
    ).isEmpty()
