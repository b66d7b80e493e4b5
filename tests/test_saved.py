import logging

import pytest

from ledgerloom.plans import saved
from ledgerloom.plans.statements import load_statement
from tests.support.compare import assert_same_rows, query


def test_refresh_reports_every_entry_in_order(spark, data_dir):
    expected = [
        (
            (
                name,
                order,
                "completed",
                len(query(data_dir, load_statement(name))),
                False,
            )
            if name in saved.SAVED_QUERIES
            else (name, order, "failed", None, True)
        )
        for order, name in enumerate(saved.REFRESH_LIST, start=1)
    ]
    results = saved.refresh_saved_results(spark, data_dir).collect()
    assert [(*row[:4], bool(row.error)) for row in results] == expected


def test_failed_refresh_keeps_previous_result_and_other_queries_succeed(
    spark, data_dirs, warehouse, monkeypatch
):
    def refresh():
        names = ["recent_blocks", "recent_token_transfers"]
        return saved.refresh_saved_results(
            spark, data_dirs["sample"], warehouse.root, names
        ).collect()

    before = refresh()
    failing_df = spark.range(5).selectExpr("string(raise_error('no')) AS text")
    monkeypatch.setitem(
        saved.SAVED_QUERIES, "recent_blocks", lambda inputs, at: failing_df
    )
    after = refresh()
    assert after[0].status == "failed" and after[1] == before[1]
    assert [warehouse.read_saved_result(row.query_name).count() for row in before] == [
        row.row_count for row in before
    ]


def test_preview_returns_complete_aggregates_and_logs_profile(spark, data_dir, caplog):
    def get_key(row):
        return row[:5] + row[9:12]

    expected_by_key = {
        get_key(row): row
        for row in query(data_dir, load_statement("daily_user_balances"))
    }
    with caplog.at_level(logging.INFO, "ledgerloom"):
        preview_rows = saved.balance_preview(spark, data_dir).collect()
    assert (
        len(set(map(get_key, preview_rows)))
        == len(preview_rows)
        == min(20, len(expected_by_key))
    )
    assert_same_rows(
        preview_rows, [expected_by_key[get_key(row)] for row in preview_rows]
    )
    assert (
        caplog.text.count("preview statistics") == 9
        and caplog.text.count("preview columns") == 15
    )


def test_preview_raises_for_unknown_query(spark, data_dirs):
    with pytest.raises(
        saved.UnknownQueryError, match="no saved query is named 'nothing'"
    ):
        saved.balance_preview(spark, data_dirs["sample"], name="nothing")


def test_sql_files_can_query_inputs_and_refreshed_results(
    spark, data_dirs, warehouse, tmp_path
):
    input_dir = data_dirs["hostile"]
    options = {"warehouse_dir": warehouse.root, "sql_dir": str(tmp_path)}
    (tmp_path / "broken.sql").write_text("SELECT nothing FROM raw_blocks")
    (tmp_path / "first_words.sql").write_text(
        "SELECT word_number(get(data, 0)) AS number FROM chain_events"
    )
    (tmp_path / "symbols.sql").write_text(
        "SELECT DISTINCT asset_symbol FROM daily_user_balances;\n"
    )
    results = saved.refresh_saved_results(
        spark, input_dir, names=None, **options
    ).collect()
    assert [row.query_name for row in results if row.status == "failed"] == ["broken"]
    first_words = query(
        input_dir, f"SELECT words[1] FROM ({load_statement('typed_log')})"
    )
    assert_same_rows(warehouse.read_saved_result("first_words"), first_words)
    symbols = query(
        input_dir,
        f"SELECT DISTINCT asset_symbol FROM ({load_statement('daily_user_balances')})",
    )
    assert_same_rows(
        saved.balance_preview(spark, input_dir, name="symbols", **options), symbols
    )
