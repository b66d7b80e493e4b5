"""Tests for user-defined SQL queries and declared data tests. The files are synthetic, and many are intentionally invalid."""

import logging
from pathlib import Path

import pytest

from ledgerloom.operators import checks
from ledgerloom.plans import saved
from ledgerloom.plans.statements import load_statement
from tests.support.compare import assert_matches_sql, assert_same_rows, query
from tests.support.tables import make_address, write_inputs

FILES = {
    "a_mart.sql": "-- not cycle_one;\nSELECT Protocol, 'from cycle_one' AS note FROM QUERY_12;  -- no\r\n",
    "b stage___12.sql": "WITH a_mart AS (SELECT * FROM protocol_contracts) SELECT * FROM a_mart",
    "nested___1.sql": "SELECT (SELECT count(*) FROM a_mart) AS n, 1 AS n, NULL AS nothing",
    "uploaded.sql": "SELECT * FROM dataset_my_rates WHERE rate > 5",
    "first___5.sql": "SELECT 1 AS x",
    "second___5.sql": "SELECT 2 AS x",
    "blank.sql": " \n",
    "OTHER.SQL": "SELECT 1",
}
FAILING_FILES = {
    "ambiguous.sql": "SELECT * FROM query_5",
    "cycle_one.sql": "SELECT * FROM cycle_two",
    "cycle_two.sql": "SELECT * FROM cycle_one",
    "unknown.sql": "SELECT * FROM a_callers_view",
    "after_failure.sql": "SELECT * FROM breaks_late LIMIT 0",
    "breaks_late.sql": "SELECT string(raise_error(protocol)) AS x FROM protocol_contracts",
    "two.sql": "SELECT 1; SELECT 2",
    "cut off: é.sql": "WITH a AS (SELECT 1)",
}
MODELS_YAML = """
models:
  - name: a_mart
    columns:
      - {name: PROTOCOL, tests: [not_null, unique, unique, plausible]}
      - {name: note, tests: [not_null, {accepted_values: [1]}]}
      - {name: no, tests: [unique]}
  - {name: cycle_one, columns: [{name: x, tests: [unique]}]}
  - just a word
sources:
  - tables: [{name: dataset_my_rates, columns: [{name: rate, tests: [unique]}]}]
"""


def write_query_inputs(
    folder: Path, files: dict[str, str], protocols: list[str | None]
) -> str:
    contracts = [
        (make_address(index), protocol) for index, protocol in enumerate(protocols)
    ]
    lines = [
        (line_id, "My Rates.csv", text)
        for line_id, text in enumerate(["rate", "1", "2"])
    ]
    return write_inputs(
        folder / "data",
        query_files=files.items(),
        protocol_contracts=contracts,
        upload_lines=lines,
    )


def test_refresh_runs_in_dependency_order_and_isolates_failures(
    spark, tmp_path, warehouse
):
    spark.range(1).createOrReplaceTempView("a_callers_view")
    failing_files = FAILING_FILES | {
        "writes.sql": f"INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT 1"
    }
    input_dir = write_query_inputs(tmp_path, FILES | failing_files, ["A", "A", None])
    results = saved.saved_sql_refresh(spark, input_dir, warehouse.root).collect()
    assert_same_rows(
        [(*row[:4], bool(row.error)) for row in results],
        [
            ("a_mart.sql", "completed", 3, "protocol,note", False),
            ("b stage___12.sql", "completed", 3, "contract_address,protocol", False),
            ("nested___1.sql", "completed", 1, "n,n,nothing", False),
            ("uploaded.sql", "completed", 0, "rate", False),
            *(
                (name, "completed", 1, "x", False)
                for name in ("first___5.sql", "second___5.sql")
            ),
            *((name, "failed", None, None, True) for name in failing_files),
        ],
    )
    assert spark.table("query_1").first()[0] == 3
    assert not (tmp_path / "out").exists()


def test_refresh_propagates_upstream_changes_and_keeps_previous_result_on_failure(
    spark, tmp_path, warehouse
):
    def refresh_and_count_rows(files: dict[str, str], num_contracts: int) -> list:
        input_dir = write_query_inputs(tmp_path, files, ["A"] * num_contracts)
        results = saved.saved_sql_refresh(
            spark, input_dir, warehouse.root, name="a_mart"
        ).collect()
        return [
            *(row.row_count for row in results),
            warehouse.read_saved_result("a_mart").count(),
        ]

    assert refresh_and_count_rows(FILES, 5) == [5, 5, 5]
    assert refresh_and_count_rows(FILES, 9) == [9, 9, 9]
    assert refresh_and_count_rows({"a_mart.sql": FILES["a_mart.sql"]}, 1) == [None, 9]


def test_balances_use_saved_lookups_and_are_empty_on_schema_mismatch(
    spark, data_dirs, tmp_path, warehouse, caplog
):
    input_dir = data_dirs["hostile"]
    sql_dir = tmp_path / "sql"
    prices_sql = "SELECT 1 AS extra, day, contract_address, 'X' AS symbol, price, 2 AS decimals FROM token_prices"
    pools_sql = "SELECT contract_address, min(name) AS Name, 'us' AS owner FROM lending_pools GROUP BY 1"
    sql_dir.mkdir()
    for name, text in {
        "p___7301": prices_sql,
        "q___7302": "FROM pools",
        "pools": pools_sql,
        "broken": "SELECT",
    }.items():
        (sql_dir / f"{name}.sql").write_text(text)
    expected_sql = f"""WITH p AS ({prices_sql}), q AS ({pools_sql})
        FROM (WITH token_prices AS (FROM p), lending_pools AS (FROM q) FROM ({load_statement("daily_user_balances")}))"""
    assert_matches_sql(
        saved.balances_from_saved_lookups(
            spark, input_dir, warehouse.root, str(sql_dir)
        ),
        expected_sql,
        input_dir,
    )

    assert saved.balances_from_saved_lookups(
        spark, input_dir, warehouse.root, str(sql_dir), prices="pools"
    ).isEmpty()
    assert "column price (double) is missing" in caplog.text
    assert warehouse.read_saved_result("balances_from_saved_lookups").count() == len(
        query(input_dir, expected_sql)
    )
    assert "daily_user_balances" not in warehouse.names()


def test_declared_tests_run_on_refreshed_results_and_store_failures(
    spark, tmp_path, warehouse, caplog
):
    files = (
        FILES
        | FAILING_FILES
        | {"schema.yml": MODELS_YAML, "again.yml": MODELS_YAML, "broken.yml": "a: [b"}
    )
    input_dir = write_query_inputs(tmp_path, files, ["A", "A", "a", None, None])
    with caplog.at_level(logging.WARNING, "ledgerloom"):
        results_df = saved.user_declared_tests(spark, input_dir, warehouse.root)
    errored_tests = [
        ("a_mart", "PROTOCOL", "plausible"),
        ("a_mart", "no", "unique"),
        ("cycle_one", "x", "unique"),
    ]
    assert_same_rows(
        results_df,
        [
            ("a_mart", "PROTOCOL", "not_null", "failed", 5, 2),
            ("a_mart", "PROTOCOL", "unique", "failed", 5, 1),
            ("a_mart", "note", "not_null", "passed", 5, 0),
            ("dataset_my_rates", "rate", "unique", "passed", 2, 0),
            *((*test, "error", None, None) for test in errored_tests),
        ],
    )
    assert warehouse.read_saved_result("user_test_failures").count() == 3
    assert (
        "broken.yml, which is not YAML" in caplog.text
        and "malformed entry under models" in caplog.text
    )


def test_declared_tests_do_not_rescan_relations_for_row_counts(
    spark, tmp_path, monkeypatch
):
    expected = [
        ("a_mart", "protocol", "unique", "failed", 5, 1),
        ("uploaded", "rate", "unique", "passed", 0, 0),
        ("dataset_my_rates", "rate", "not_null", "passed", 2, 0),
        ("protocol_contracts", "protocol", "not_null", "failed", 5, 2),
        ("protocol_contracts", "protocol", "unique", "failed", 5, 1),
        ("PROTOCOL_CONTRACTS", "contract_address", "not_null", "passed", 5, 0),
        ("chain_events", "data", "not_null", "passed", 0, 0),
        ("chain_events", "event_index", "unique", "passed", 0, 0),
    ]
    models = (
        "{{name: {}, columns: [{{name: {}, tests: [{}]}}]}}".format(*row[:3])
        for row in expected
    )
    input_dir = write_query_inputs(
        tmp_path,
        FILES | {"schema.yml": f"models: [{', '.join(models)}]"},
        ["A", "A", "", None, None],
    )
    original_count_failures = checks.count_failures
    scanned_files = []

    def spy_count_failures(*args):
        report_df = original_count_failures(*args)
        scanned_files.extend(report_df.inputFiles())
        return report_df

    monkeypatch.setattr(checks, "count_failures", spy_count_failures)
    assert_same_rows(saved.user_declared_tests(spark, input_dir), expected)
    assert scanned_files and all(
        "/user_test_failures/" in path for path in scanned_files
    )


@pytest.mark.parametrize(
    "job",
    [
        saved.saved_sql_refresh,
        saved.balances_from_saved_lookups,
        saved.user_declared_tests,
    ],
)
def test_job_returns_empty_result_without_query_files(spark, data_dirs, job):
    assert job(spark, data_dirs["empty"]).isEmpty()
