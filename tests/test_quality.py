import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation

from ledgerloom.operators import checks, profile
from ledgerloom.plans import audits, quality, steps
from ledgerloom.plans.statements import load_statement
from tests.support.compare import assert_same_rows, query
from tests.support.tables import frame


@pytest.mark.parametrize("quartiles", ["exact", "in_memory"])
def test_numeric_profile_matches_pandas(spark, quartiles):
    rows = [
        (1, 5.0, None, "x"),
        (2, None, None, "y"),
        (3, None, None, None),
        (4, None, None, "z"),
    ]
    pandas_stats = (
        pd.DataFrame(
            [row[:3] for row in rows], columns=["a.b", "one", "none"], dtype=float
        )
        .describe()
        .T
    )
    expected = [
        (name, int(count), *(None if pd.isna(value) else value for value in stats))
        for name, count, *stats in pandas_stats.itertuples()
    ]
    df = frame(spark, "`a.b` int, one double, none decimal(38,0), text string", rows)
    assert_same_rows(profile.profile_numeric(df, quartiles), expected)


def test_approximate_quartiles_are_within_tolerance(spark):
    stats = profile.profile_numeric(spark.range(100_000), "approximate").first()
    assert [stats.q25, stats.q50, stats.q75] == pytest.approx(
        [25_000, 50_000, 75_000], abs=20
    )


def test_non_null_counts_match_pyarrow(spark, data_dir):
    expected = []
    for name in quality.LARGE_TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        for position, column in enumerate(table.column_names, start=1):
            expected.append(
                (
                    name,
                    column,
                    position,
                    len(table) - table[column].null_count,
                    len(table),
                )
            )
    assert_same_rows(
        quality.profile_column_fill(spark, data_dir).drop("column_type"), expected
    )


def test_decoded_event_non_null_counts_match_sql(spark, data_dir):
    ((total, *counts),) = query(
        data_dir,
        f"SELECT count(*), count(COLUMNS(*)) FROM ({load_statement('lending_events')})",
    )
    actual_df = steps.profile_columns(spark, data_dir).select(
        "column_position", "non_null_rows", "total_rows"
    )
    assert_same_rows(
        actual_df,
        [(position, count, total) for position, count in enumerate(counts, start=1)],
    )


def test_unique_check_ignores_nulls_and_not_null_check_allows_empty_strings(spark):
    relations = {
        "t": frame(spark, "id int, text string", [(None, ""), (None, ""), (1, "x")])
    }
    expectations = {
        "t": checks.Expectations(not_null=["id", "text"], unique=["id", "text"])
    }
    results_df = checks.run_checks(relations, expectations).select(
        "column_name", "test", "failures"
    )
    expected = [
        ("id", "not_null", 2),
        ("text", "not_null", 0),
        ("id", "unique", 0),
        ("text", "unique", 1),
    ]
    assert_same_rows(results_df, expected)
    failures_df = checks.get_failing_rows(relations, expectations).select("failure")
    assert_same_rows(
        failures_df, [('{"id":null,"text":""}',)] * 2 + [('{"text":"","row_count":2}',)]
    )


def test_observing_row_count_does_not_change_failing_rows(spark):
    rows = [
        (None, None, None),
        (None, None, None),
        (None, b"\x01", []),
        (1, b"", [b"\x02", None]),
    ]
    relations = {
        "t": frame(spark, "`a.b` int, offender binary, keys array<binary>", rows)
    }
    expectations = {
        "t": checks.Expectations(not_null=["a.b", "keys"], unique=["offender"])
    }
    observation = Observation()
    failures = checks.get_failing_rows(
        relations, expectations, {"t": observation}
    ).collect()
    assert_same_rows(
        failures, checks.get_failing_rows(relations, expectations).collect()
    )
    assert len(failures) == 5 and observation.get == {"rows": 4}


def test_saved_failures_match_reported_counts(spark, data_dirs, warehouse):
    key_columns = ["relation", "column_name", "test"]
    failed_df = quality.declared_data_tests(
        spark, data_dirs["hostile"], warehouse.root
    ).where("NOT passed")
    saved_counts_df = (
        warehouse.read_saved_result("data_test_failures").groupBy(*key_columns).count()
    )
    assert not failed_df.isEmpty()
    assert_same_rows(saved_counts_df, failed_df.select(*key_columns, "failures"))


def test_every_checked_event_is_written_to_exactly_one_table(
    spark, data_dirs, warehouse
):
    audits.event_quarantine(spark, data_dirs["hostile"], warehouse.root)
    valid_df, quarantined_df = map(
        warehouse.read_saved_result, ("sound_events", "quarantined_events")
    )
    checked_events_sql = f"""SELECT DISTINCT unhex(transaction_hash), event_index, data FROM ({load_statement("typed_log")})
        WHERE is_emitter AND kind IN ('position', 'liquidation', 'accumulator')"""
    combined_df = valid_df.unionByName(quarantined_df.drop("reasons")).select(
        "transaction_hash", "event_index", "data"
    )
    assert_same_rows(combined_df, query(data_dirs["hostile"], checked_events_sql))
