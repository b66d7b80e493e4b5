import datetime as dt

import pytest

from ledgerloom import cli
from ledgerloom.plans.catalog import JOBS


@pytest.fixture
def run(spark, data_dirs, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args, dataset="sample": cli.main(
        [*args, "--data", data_dirs[dataset], "--warehouse", warehouse.root]
    )


def test_list_prints_all_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ] == list(JOBS)


def test_run_saves_result_and_passes_parameters(run, warehouse):
    assert run("run", "profile_numeric_columns", "--set", "table=raw_blocks") == 0
    assert warehouse.read_saved_result("profile_numeric_columns").count() == 3
    assert run("run", "recent_blocks", "--set", "as_of=2020-01-01") == 0
    assert warehouse.read_saved_result("recent_blocks").isEmpty()


def test_parameter_types_are_inferred_from_defaults():
    merge_job = JOBS["balances_mart_merge"]
    history_job = JOBS["block_history_upsert"]
    assert cli.parse_job_arguments(merge_job, ["lookback_days=none"]) == {
        "lookback_days": None
    }
    assert cli.parse_job_arguments(history_job, ["runs=2024-01-01,2024-01-02"])["runs"][
        1
    ] == dt.datetime(2024, 1, 2)
    for invalid_arg in ("colour=red", "lookback_days=many"):
        with pytest.raises(SystemExit, match=invalid_arg.split("=")[0]):
            cli.parse_job_arguments(merge_job, [invalid_arg])


def test_exit_code_is_nonzero_on_failure(run):
    assert run("refresh", "recent_blocks") == 0
    assert run("refresh", "recent_blocks", "nothing") == 1
    assert run("test", dataset="empty") == 0
    assert run("test", dataset="hostile") == 1


def test_daily_merge_runs_without_date_arguments(run, warehouse):
    assert run("merge", dataset="empty") == 0
    assert warehouse.read_saved_result("balances_mart_scheduled").isEmpty()


@pytest.mark.parametrize(
    ("column", "status"), [("transaction_hash", 0), ("sender_address", 1)]
)
def test_runs_user_defined_data_tests(run, tmp_path, column, status):
    config_yaml = f"models: [{{name: chain_transactions, columns: [{{name: {column}, tests: [unique]}}]}}]"
    (tmp_path / "mine.yml").write_text(config_yaml)
    assert run("test", "--sql", str(tmp_path)) == status


def test_user_error_exits_with_message_instead_of_traceback(run):
    with pytest.raises(SystemExit, match="no saved query is named 'nothing'"):
        run("preview", "nothing")
