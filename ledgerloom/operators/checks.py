"""Declarative data quality tests. Failures are reported as rows and never stop the remaining tests."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerloom.operators.frames import (
    hex_encode_binary,
    literal_frame,
    quote_identifier,
    union_all,
)
from ledgerloom.operators.keys import find_duplicate_keys


class DataTest(NamedTuple):
    """Identifies a test by relation, column and test name."""

    relation: str
    column_name: str
    test: str


@dataclass(frozen=True)
class Expectations:
    """Not-null and single-column uniqueness constraints for a relation."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the checked rows and null values for each column in a single pass."""
    results = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("failures"),
        )
        for name in columns
    )
    counts = rows.agg(
        F.count("*").alias("checked_rows"), F.array(*results).alias("results")
    )
    return counts.select("checked_rows", F.inline("results")).select(
        "column_name", "checked_rows", "failures"
    )


def check_unique(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their `row_count`."""
    return find_duplicate_keys(rows.dropna(subset=list(columns)), columns)


def _count_duplicates(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.groupBy(F.col(column).alias("value"))
        .count()
        .select(
            F.lit(column).alias("column_name"),
            F.expr("nvl(sum(count), 0) AS checked_rows"),
            F.expr("count_if(count > 1 AND value IS NOT NULL) AS failures"),
        )
    )


def _add_test_labels(result: DataFrame, relation: str, test: str) -> DataFrame:
    return result.withColumns({"relation": F.lit(relation), "test": F.lit(test)})


def run_checks(
    relations: Mapping[str, DataFrame], declared: Mapping[str, Expectations]
) -> DataFrame:
    """Return one row per declared test of the given relations, with its failure count and whether it passed."""

    def iter_results(name: str, rows: DataFrame) -> Iterator[DataFrame]:
        if declared[name].not_null:
            yield _add_test_labels(
                check_not_null(rows, declared[name].not_null), name, "not_null"
            )
        for column in declared[name].unique:
            yield _add_test_labels(_count_duplicates(rows, column), name, "unique")

    report = union_all(
        result
        for name, rows in relations.items()
        for result in iter_results(name, rows)
    )
    return report.selectExpr(
        "relation",
        "column_name",
        "test",
        "checked_rows",
        "failures",
        "failures = 0 AS passed",
    )


def _select_violations(
    rows: DataFrame, is_violation: Column, observation: Observation | None
) -> DataFrame:
    if observation is None:
        return rows.filter(is_violation)
    # Project valid rows to a single null so that they are counted without copying their columns.
    flagged = rows.select(F.when(is_violation, F.struct("*")).alias("offender"))
    return (
        flagged.observe(observation, F.count("*").alias("rows"))
        .filter("offender IS NOT NULL")
        .select("offender.*")
    )


def get_failing_rows(
    relations: Mapping[str, DataFrame],
    declared: Mapping[str, Expectations],
    observations: Mapping[str, Observation] | None = None,
) -> DataFrame:
    """Return one row per failure counted by `run_checks`, with the failing row or duplicate value as JSON.

    For a relation with a not-null test, an optional entry in `observations` records its `rows` count in the same pass.
    """

    def iter_failures(name: str, rows: DataFrame) -> Iterator[DataFrame]:
        failure = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
            "failure"
        )
        if required_columns := declared[name].not_null:
            null_checks = [
                F.when(F.isnull(quote_identifier(column)), column)
                for column in required_columns
            ]
            violations = hex_encode_binary(
                _select_violations(
                    rows,
                    F.coalesce(*null_checks).isNotNull(),
                    (observations or {}).get(name),
                )
            )
            column_names = F.explode(F.array_compact(F.array(*null_checks))).alias(
                "column_name"
            )
            yield _add_test_labels(
                violations.select(column_names, failure), name, "not_null"
            )
        for column in declared[name].unique:
            duplicates = hex_encode_binary(
                check_unique(
                    rows.selectExpr(f"{quote_identifier(column)} AS value"), ["value"]
                )
            )
            duplicates = duplicates.withColumnRenamed("value", column)
            yield _add_test_labels(
                duplicates.select(F.lit(column).alias("column_name"), failure),
                name,
                "unique",
            )

    all_failures = union_all(
        failure
        for name, rows in relations.items()
        for failure in iter_failures(name, rows)
    )
    return all_failures.select("relation", "column_name", "test", "failure")


def count_failures(
    relations: Mapping[str, DataFrame],
    declared: Mapping[str, Expectations],
    failures: DataFrame,
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build the `run_checks` report from the stored output of `get_failing_rows`.

    Relations are read only to count their rows. Those listed in `row_counts` are not read at all.
    """

    def get_row_count(name: str, rows: DataFrame) -> DataFrame:
        if row_counts and name in row_counts:
            return literal_frame(
                rows.sparkSession, [(row_counts[name],)], "checked_rows bigint"
            )
        return rows.agg(F.count("*").alias("checked_rows"))

    def list_tests(name: str, rows: DataFrame) -> DataFrame:
        test_structs = [
            F.struct(
                F.lit(name).alias("relation"),
                F.lit(column).alias("column_name"),
                F.lit(test).alias("test"),
            )
            for test, columns in vars(declared[name]).items()
            for column in columns
        ]
        return get_row_count(name, rows).select(
            F.inline(F.array(*test_structs)), "checked_rows"
        )

    report_inputs = [
        *(list_tests(name, rows) for name, rows in relations.items()),
        failures.select(*DataTest._fields),
    ]
    return (
        union_all(report_inputs)
        .groupBy(*DataTest._fields)
        .agg(
            F.max("checked_rows").alias("checked_rows"),
            F.expr("count_if(checked_rows IS NULL) AS failures"),
        )
        .withColumn("passed", F.col("failures") == 0)
    )


def check_foreign_key(
    children: DataFrame, foreign_key: str, time_col: str, parents: DataFrame, key: str
) -> DataFrame:
    """Count rows whose `foreign_key` is null or has no matching `key` in `parents`, by the date of `time_col`."""
    key_counts = children.groupBy(
        F.to_date(time_col).alias("date"), F.col(foreign_key).alias("key")
    ).count()
    parent_keys = (
        parents.select(F.col(key).alias("key"))
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    is_orphan = "key IS NOT NULL AND is_known IS NULL"
    return (
        key_counts.join(parent_keys, "key", "left")
        .groupBy("date")
        .agg(
            F.sum("count").alias("checked_rows"),
            F.expr("sum(IF(key IS NULL, count, 0)) AS null_references"),
            F.expr(f"sum(IF({is_orphan}, count, 0)) AS orphan_rows"),
            F.expr(f"count_if({is_orphan}) AS missing_keys"),
        )
    )
