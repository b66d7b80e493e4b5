"""Test the physical plan properties that determine whether the jobs scale."""

import datetime as dt
import re
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerloom.analytics import extracts
from ledgerloom.ledger import decode
from ledgerloom.operators import materialize
from ledgerloom.operators.keys import build_key_filter
from ledgerloom.operators.ordered import prefix_scan
from ledgerloom.plans import (
    base_chain,
    ingest,
    ledger,
    positions,
    pricing,
    quality,
    users,
)
from ledgerloom.plans.common import EXTRACT_AS_OF, build_daily_balances, flows_of
from ledgerloom.plans.statements import load_statement
from ledgerloom.sources import landing
from ledgerloom.sources.inputs import Inputs
from tests.support.compare import assert_matches_sql

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted") -> str:
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def inputs(spark, data_dirs):
    return Inputs(spark, data_dirs["sample"])


def make_session(spark, conf: dict[str, str]):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def test_emitter_and_date_filters_are_pushed_down_to_parquet(inputs, explain):
    plan = explain(decode.lending_events(inputs.log, inputs.spec))
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert (
        "In(from_address" in pushed_filters
        and "GreaterThanOrEqual(block_time" in pushed_filters
    )
    assert "Exchange" not in plan and "ingested_at" not in plan


def test_lookback_filter_is_pushed_down_to_event_log_scan(inputs, explain):
    plan = explain(
        build_daily_balances(inputs, dates=F.col("date") >= dt.date(2024, 9, 8))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(block_time,2024-09-08", plan
    )


def test_lookback_filters_prune_date_partitions(spark, data_dirs, tmp_path, explain):
    input_dir = tmp_path / "data"
    date_filter = F.col("date") >= dt.date(2024, 9, 8)
    shutil.copytree(
        data_dirs["hostile"],
        input_dir,
        ignore=shutil.ignore_patterns("chain_events.*", "raw_blocks.*"),
    )
    unpartitioned = Inputs(spark, data_dirs["hostile"])
    partitioned = Inputs(spark, input_dir)
    landing.append_new_events(unpartitioned.log, partitioned.path("chain_events"))
    blocks_df = unpartitioned.blocks.withColumn("date", F.to_date("block_timestamp"))
    blocks_df.write.parquet(partitioned.path("raw_blocks"), partitionBy="date")

    blocks_df = extracts.recent_blocks(
        partitioned.read("raw_blocks", extracts.is_date_in_lookback(EXTRACT_AS_OF, 7)),
        EXTRACT_AS_OF,
    )
    assert re.search(
        r"PartitionFilters: .*>= 2024-10-24.*<= 2024-10-30", explain(blocks_df)
    )
    assert re.search(
        r"PartitionFilters: .*>= 2024-09-08",
        explain(build_daily_balances(partitioned, dates=date_filter)),
    )
    assert_matches_sql(
        ingest.recent_blocks(spark, input_dir),
        load_statement("recent_blocks"),
        data_dirs["hostile"],
    )


@pytest.mark.parametrize("since", [None, dt.date(2024, 9, 8)])
def test_balance_lookups_share_one_event_log_scan(inputs, monkeypatch, since):
    original_checkpoint = type(inputs.log).checkpoint
    reads_log = []

    def checkpoint_spy(df):
        reads_log.append(any("chain_events" in file for file in df.inputFiles()))
        return original_checkpoint(df)

    monkeypatch.setattr(type(inputs.log), "checkpoint", checkpoint_spy)
    build_daily_balances(
        inputs, known_at=EXTRACT_AS_OF, dates=since and F.col("date") >= since
    )
    assert sum(reads_log) == 1


def test_landing_shuffles_the_payload_once(spark, data_dirs, tmp_path, explain):
    events_df = Inputs(spark, data_dirs["hostile"]).log
    landing.append_new_events(events_df.filter("event_index = 1"), str(tmp_path))
    assert (
        explain(landing.get_new_events(events_df, str(tmp_path)), "simple").count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_flows_shuffle_events_and_transactions_once_each(spark, data_dirs, explain):
    session = make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        explain(flows_of(Inputs(session, data_dirs["sample"])), "simple").count(
            "Exchange"
        )
        == 2
    )


@pytest.mark.parametrize("words", [1, 500])
def test_key_filter_has_no_false_negatives_at_any_size(spark, words):
    filtered_df = build_key_filter(spark.range(0, 20_000, 10), "id", words)(
        spark.range(20_000)
    )
    assert filtered_df.filter("id % 10 = 0").count() == 2000
    assert words == 1 or filtered_df.count() < 2500


def test_data_test_counts_are_computed_from_saved_failures(spark, data_dirs, explain):
    plan = explain(quality.declared_data_tests(spark, data_dirs["hostile"]))
    assert re.findall(r"raw_blocks.parquet\]\s+ReadSchema: (.*)", plan) == ["struct<>"]


def test_prefix_scan_sorts_chunks_without_extra_shuffle(spark, explain):
    plan = explain(
        prefix_scan(spark.range(50_000), [], ["id"], sums={"total": "id"}), "simple"
    )
    assert "Exchange shufflepartitionidpassthrough" in plan
    assert plan.split("Scan ExistingRDD")[0].count("Exchange") == 1


def test_payload_column_is_pruned_when_amounts_are_unused(inputs, explain):
    for df in (
        flows_of(inputs).select("user", "date"),
        decode.find_leverage_transactions(inputs.log, inputs.spec),
    ):
        assert not re.search(r"ReadSchema: .*data:", explain(df))


def test_balances_shuffle_events_only_for_sender_join_and_aggregation(
    spark, sample_dir, explain
):
    # A broadcast threshold between the price and transaction table sizes simulates join planning at cluster scale.
    session = make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"})
    plan = explain(build_daily_balances(Inputs(session, sample_dir("sf0.1"))), "simple")
    assert re.findall(r"SortMergeJoin \[(\w+)", plan) == ["transaction_hash"]
    assert re.search(
        r"Exchange hashpartitioning\(transaction_hash.*\n.*BroadcastHashJoin \[pmod.*LeftSemi",
        plan,
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_decoding_codegen_stays_below_jit_method_size_limit(spark, data_dirs, explain):
    inputs = Inputs(
        make_session(spark, {"spark.sql.adaptive.enabled": "false"}),
        data_dirs["sample"],
    )
    for df in (
        decode.lending_events(inputs.log, inputs.spec),
        flows_of(inputs).filter("nominal_delta != 0"),
    ):
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen")))
            )
            < JIT_LIMIT_BYTES
        )


def test_top_suppliers_applies_window_group_limit_before_shuffle(
    spark, data_dirs, explain
):
    plan = explain(positions.top_suppliers(spark, data_dirs["sample"]), "simple")
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_lookup_is_broadcast_only_within_size_limit(spark, explain):
    facts_df = spark.range(100)
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS name")
    assert "BroadcastHashJoin" in explain(
        facts_df.join(materialize.broadcast_if_small(lookup_df, 200_000), "id", "left")
    )
    assert "SortMergeJoin" in explain(
        facts_df.join(materialize.broadcast_if_small(lookup_df, 50_000), "id", "left")
    )


@pytest.mark.parametrize(
    "job",
    [
        ledger.daily_user_balances,
        ledger.enriched_ledger,
        positions.daily_position_snapshots,
        positions.repayment_lot_matching,
        pricing.point_in_time_valuation,
        users.user_lifecycle,
        base_chain.daily_protocol_metrics,
        base_chain.round_trip_transfers,
    ],
)
def test_results_match_sql_without_broadcasts_aqe_or_ansi_mode(
    spark, data_dirs, monkeypatch, job
):
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", -1)
    conf = dict.fromkeys(
        ["spark.sql.adaptive.enabled", "spark.sql.ansi.enabled"], "false"
    )
    session = make_session(
        spark, {**conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert_matches_sql(
        job(session, data_dirs["hostile"]),
        load_statement(job.__name__),
        data_dirs["hostile"],
    )
