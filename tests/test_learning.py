"""Test model accuracy on held-out data and check that the heuristics detect injected synthetic patterns."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.learning import (
    call_gas,
    event_layouts,
    liquidation_risk,
    shared_control,
)
from ledgerloom.learning.segments import FEATURE_COLUMNS
from ledgerloom.ledger.decode import filter_by_selector
from ledgerloom.ledger.protocol import MARKET_KEY
from ledgerloom.plans import learning
from ledgerloom.plans.statements import load_statement
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.schemas import SCHEMAS
from tests.support import graphs, tables
from tests.support.compare import assert_same_rows, query
from tests.support.tables import (
    make_address,
    make_timestamp,
    make_event,
    frame,
    make_payload,
    word,
)

OPEN_LOANS_SQL = f"""SELECT "user", pool_address, collateral_token, debt_token,
    bool_or(is_liquidate = 1 AND date BETWEEN '2024-10-01' AND '2024-10-30') FROM ({load_statement("exact_flows")})
    GROUP BY ALL HAVING sum(nominal) FILTER (date < '2024-10-01') > 0::BIGNUM"""


def copy_inputs_with_changes(source_dir: str, target_dir, **transforms) -> str:
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            transforms[name](table) if name in transforms else table,
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def test_every_open_loan_gets_a_liquidation_probability(spark, data_dir):
    scored = learning.liquidation_risk_scores(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in scored], query(data_dir, OPEN_LOANS_SQL))
    assert all(0 <= row.risk <= 1 for row in scored)


def test_risk_model_meets_auc_threshold_on_holdout_month(spark, sample_dir):
    scored_df = learning.liquidation_risk_scores(spark, sample_dir("sf0.1"))
    loans = scored_df.toPandas()
    positive_scores, negative_scores = (
        loans.risk[loans.liquidated == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.8
    assert liquidation_risk.compute_auc(scored_df).first().auc == pytest.approx(
        auc, abs=1e-3
    )


def test_risk_scores_ignore_data_on_or_after_cutoff(spark, data_dirs, tmp_path):
    pre_cutoff_dir = copy_inputs_with_changes(
        data_dirs["sample"],
        tmp_path,
        chain_events=lambda table: table.filter(
            pc.field("block_time") < make_timestamp("10-01")
        ),
        token_prices=lambda table: table.filter(pc.field("day") < dt.date(2024, 10, 1)),
    )
    risks = [
        {
            row[:4]: row.risk
            for row in learning.liquidation_risk_scores(spark, input_dir).collect()
        }
        for input_dir in (data_dirs["sample"], pre_cutoff_dir)
    ]
    assert risks[0] == pytest.approx(risks[1], rel=1e-6)


def test_every_user_gets_features_and_a_segment(spark, data_dir):
    features_sql = f"""SELECT "user", count(*), count(DISTINCT date), count(DISTINCT pool_address),
        count(*) FILTER (debt_delta > 0), sum(is_liquidate) FROM ({load_statement("position_flows")}) GROUP BY 1"""
    users = learning.user_segments(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in users], query(data_dir, features_sql))
    assert {row.segment for row in users} <= set(range(5))
    assert len({row[1:] for row in users}) == len({row[1:-1] for row in users})


def test_segments_converge_with_low_within_cluster_variance(spark, sample_dir):
    users = learning.user_segments(spark, sample_dir("sf0.1")).toPandas()
    features = np.log1p(users[FEATURE_COLUMNS].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users.segment == label].mean(axis=0) for label in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert ((features - centroids[users.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def test_every_holdout_call_gets_a_gas_prediction(spark, data_dir):
    holdout_calls_sql = """SELECT lower(hex(tx_hash)), block_time, lower(hex(contract_address)),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM token_transfers) WHERE evt_tx_hash = tx_hash), gas_used
        FROM (SELECT DISTINCT * FROM contract_calls)
        WHERE tx_hash NOTNULL AND gas_used NOTNULL AND block_time >= '2024-10-29'"""
    predictions = learning.expected_call_gas(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in predictions], query(data_dir, holdout_calls_sql)
    )
    assert all(0 <= row.expected_gas < np.inf for row in predictions)


def test_gas_model_beats_median_baseline_and_saved_model_scores_new_calls(
    spark, sample_dir, warehouse
):
    input_dir = sample_dir("sf0.1")
    calls = learning.expected_call_gas(spark, input_dir, warehouse.root).toPandas()
    ((median,),) = query(
        input_dir,
        "SELECT median(gas_used) FROM contract_calls WHERE block_time < '2024-10-29'",
    )
    assert (calls.gas_used - calls.expected_gas).abs().mean() <= 0.4 * (
        calls.gas_used - median
    ).abs().mean()
    payment_df = frame(
        spark, "contract_address binary, transfers bigint", [(make_address(1), 0)]
    )
    assert (
        call_gas.predict(payment_df, warehouse.read_saved_result("call_gas_model"))
        .first()
        .expected_gas
        == 21_000
    )


def test_gas_predictions_have_no_target_leakage(spark, data_dirs, tmp_path):
    def triple_holdout_gas(table):
        factor = pc.if_else(
            pc.greater_equal(table["block_time"], make_timestamp("10-29")), 3, 1
        )
        return table.drop_columns("gas_used").append_column(
            "gas_used", pc.multiply(table["gas_used"], factor)
        )

    modified_dir = copy_inputs_with_changes(
        data_dirs["sample"], tmp_path, contract_calls=triple_holdout_gas
    )
    before_df, after_df = (
        learning.expected_call_gas(spark, path)
        for path in (data_dirs["sample"], modified_dir)
    )
    assert_same_rows(after_df.drop("gas_used"), before_df.drop("gas_used"))


def get_protocol_usage(data_dir: str) -> tuple[dict, dict]:
    train = defaultdict(set)
    holdout = defaultdict(set)
    usage_sql = """SELECT lower(hex(user_address)), protocol, block_time < '2024-10-28'
        FROM contract_calls JOIN protocol_contracts USING (contract_address)
        WHERE user_address NOTNULL AND protocol NOTNULL AND block_time NOTNULL"""
    for user, protocol, is_before_cutoff in query(data_dir, usage_sql):
        (train if is_before_cutoff else holdout)[user].add(protocol)
    return train, holdout


def collect_recommendations(spark, data_dir: str) -> dict:
    by_user = defaultdict(list)
    for row in sorted(learning.protocol_recommendations(spark, data_dir).collect()):
        by_user[row.user_address].append(row)
    return by_user


def test_recommendations_are_ranked_and_exclude_used_protocols(spark, data_dir):
    train, _ = get_protocol_usage(data_dir)
    known_protocols = set().union(*train.values())
    recs = collect_recommendations(spark, data_dir)
    assert set(recs) <= set(train)
    for user, used in train.items():
        rows = recs[user]
        assert [row.place for row in rows] == [1, 2, 3][: len(known_protocols - used)]
        assert len({row.protocol for row in rows} & (known_protocols - used)) == len(
            rows
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    (train, holdout), recs = get_protocol_usage(
        sample_dir("sf0.1")
    ), collect_recommendations(spark, sample_dir("sf0.1"))
    user_counts = Counter(protocol for used in train.values() for protocol in used)
    by_popularity = sorted(
        user_counts, key=lambda protocol: (-user_counts[protocol], protocol)
    )
    hit_deltas = []
    for user, used in train.items():
        candidates = [protocol for protocol in by_popularity if protocol not in used]
        if adopted := holdout[user].intersection(candidates):
            hit_deltas.append(
                any(row.protocol in adopted for row in recs[user])
                - bool(adopted & set(candidates[:3]))
            )
    assert len(hit_deltas) >= 500 and np.mean(hit_deltas) >= 0.15


def test_every_distinct_transfer_gets_a_finite_score(spark, data_dir):
    scores = [
        row.anomaly_score
        for row in learning.transfer_anomaly_scores(spark, data_dir).collect()
    ]
    assert len(scores) == len(query(data_dir, "SELECT DISTINCT * FROM token_transfers"))
    assert all(0 <= score < np.inf for score in scores)


def test_injected_anomalies_are_flagged_with_expected_reason(spark, tmp_path):
    rng = random.Random(5)

    def make_transfer(tx_id, sender, hour, log_amount):
        time = make_timestamp("10-01") + dt.timedelta(hours=hour)
        return (
            word(tx_id),
            0,
            time,
            make_address(200),
            make_address(sender),
            make_address(999),
            Decimal(int(10**9 * np.exp(log_amount))),
        )

    baseline = [
        make_transfer(n, 10 + n % 40, n // 40, rng.uniform(-2, 2)) for n in range(1200)
    ]
    low_value = [make_transfer(2000 + hour, 1, hour, -1.9) for hour in range(80)]
    burst = [make_transfer(3000 + n, 10, 100, 0) for n in range(30)]
    outliers = [make_transfer(4000, 2, 0, 12), make_transfer(4001, 1, 90, 2.5)]
    input_dir = tables.write_inputs(
        tmp_path, token_transfers=baseline + low_value + burst + outliers
    )
    flagged = (
        learning.transfer_anomaly_scores(spark, input_dir)
        .where("reason IS NOT NULL")
        .collect()
    )
    expected = {
        4000: "token",
        4001: "sender",
        **dict.fromkeys(range(3000, 3030), "burst"),
    }
    assert {int(row.evt_tx_hash, 16): row.reason for row in flagged} == expected


def test_every_active_account_belongs_to_one_operator(spark, data_dir):
    accounts = learning.same_operator_accounts(spark, data_dir).collect()
    active = query(
        data_dir,
        f"""SELECT DISTINCT "user" FROM ({load_statement("position_flows")}) WHERE is_liquidate = 0""",
    )
    group_sizes = Counter(row.operator_id for row in accounts)
    assert_same_rows([row[:1] for row in accounts], active)
    assert all(
        row.operator_accounts == group_sizes[row.operator_id]
        and 0 <= row.similarity <= 1
        for row in accounts
    )


def test_groups_sybil_accounts_but_not_unrelated_launch_users(spark, tmp_path):
    rng, actions = random.Random(6), []
    sybil_groups = [range(100, 140), range(200, 203)]
    for sybil_group in sybil_groups:
        for _ in range(6):
            minute = rng.randrange(10**5)
            pool = rng.randrange(3)
            amount = rng.randrange(10**6, 10**9)
            for user in sybil_group:
                actions.append(
                    (
                        user,
                        minute + rng.randrange(5),
                        pool,
                        int(amount * rng.uniform(0.97, 1.03)),
                    )
                )
    for user in range(300, 400):
        actions.append((user, 0, 0, 10**6))
        actions += [
            (user, rng.randrange(10**5), rng.randrange(3), rng.randrange(10**9))
            for _ in range(user % 6)
        ]
    events, transactions = [], []
    for tx_id, (user, minute, pool, amount) in enumerate(actions):
        time = make_timestamp("07-01") + dt.timedelta(minutes=minute)
        events.append(
            make_event(
                tx_id,
                0,
                time,
                [tables.POSITION, word(pool), word(7), word(0)],
                make_payload(amount),
            )
        )
        transactions.append((word(tx_id), word(user), time, time))
    groups = defaultdict(set)
    input_dir = tables.write_inputs(
        tmp_path, chain_events=events, chain_transactions=transactions
    )
    for row in (
        learning.same_operator_accounts(spark, input_dir)
        .where("operator_accounts > 1")
        .collect()
    ):
        groups[int(row.operator_id, 16)].add(int(row.user, 16))
    assert groups == {sybil_group[0]: set(sybil_group) for sybil_group in sybil_groups}


def test_groups_similar_accounts_despite_noise_and_popular_actions(spark):
    pair = range(2)
    sybil_group = range(10, 30)
    launch_users = range(1000, 11_000)
    # Each action is identified by its day. The Sybil group and the unrelated launch users share the launch on day 0.
    days = {user: {1, 2, 3, 4, 5, 6} for user in pair} | {
        user: {0, *range(10, 17), 100 + user} for user in sybil_group
    }
    days |= {100 + day: {day} for day in range(1, 17)}
    days |= {
        200 + day: {day, *range(200 + 9 * day, 209 + 9 * day)} for day in range(1, 17)
    }
    days |= {user: {0, user} for user in launch_users}
    actions = [
        (word(user), make_timestamp("07-01") + dt.timedelta(day))
        for user in days
        for day in days[user]
    ]
    defaults = {
        **dict.fromkeys(MARKET_KEY, b"m"),
        "is_liquidate": 0,
        "collateral_delta": 1000,
        "debt_delta": 0,
    }
    flows_df = frame(spark, "user binary, block_time timestamp_ntz", actions)
    rows = shared_control.group_accounts_by_operator(
        flows_df.withColumns({name: F.lit(defaults[name]) for name in defaults})
    ).collect()

    grouped = {
        int.from_bytes(row.user): int.from_bytes(row.operator_id)
        for row in rows
        if row.operator_accounts > 1
    }
    assert grouped == {
        user: group[0] for group in (pair, sybil_group) for user in group
    }
    for row in rows:
        if row.closest_account:
            user_days = days[int.from_bytes(row.user)]
            neighbor_days = days[int.from_bytes(row.closest_account)]
            assert row.similarity == pytest.approx(
                len(user_days & neighbor_days) / len(user_days | neighbor_days)
            )


def test_groups_match_brute_force_when_other_accounts_sort_between_borderline_pairs(
    spark,
):
    day_sets, day_counter = [], itertools.count()
    for _ in range(10):
        popular_days = [next(day_counter) for _ in range(4)]
        day_sets += [
            {*popular_days, *itertools.islice(day_counter, 3)} for _ in range(2)
        ]
        day_sets += [
            {*combo, next(day_counter)}
            for combo in itertools.combinations(popular_days, 3)
            for _ in range(40)
        ]
    days = {word(user): day_set for user, day_set in enumerate(day_sets)}
    pairs = itertools.combinations(days, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(days[a] & days[b]) / len(days[a] | days[b]) >= 0.4
    ]
    actions = [
        (user, make_timestamp("07-01") + dt.timedelta(day))
        for user in days
        for day in days[user]
    ]
    defaults = {
        **dict.fromkeys(MARKET_KEY, b"m"),
        "is_liquidate": 0,
        "collateral_delta": 1000,
        "debt_delta": 0,
    }
    flows_df = frame(spark, "user binary, block_time timestamp_ntz", actions)
    actual_df = shared_control.group_accounts_by_operator(
        flows_df.withColumns({name: F.lit(defaults[name]) for name in defaults})
    )
    assert_same_rows(
        actual_df.select("user", "operator_id", "operator_accounts"),
        graphs.find_connected_components(edges),
    )


def test_discovery_infers_known_position_layout(spark, data_dirs):
    inputs = Inputs(spark, data_dirs["sample"])
    fields_df = event_layouts.infer_layouts(
        filter_by_selector(inputs.log, inputs.spec.position), inputs.transactions
    )
    roles = {(row.part, row.position): row.role for row in fields_df.collect()}
    assert [roles["keys", position] for position in range(2, 6)] == ["address"] * 4
    assert [roles["data", position] for position in range(1, 13)] == [
        "amount",
        "high_word",
        "sign",
    ] * 4


def test_discovery_reports_only_unknown_event_types(spark, tmp_path):
    account = word(2**250)
    events = [
        make_event(
            n,
            index,
            make_timestamp("07-01"),
            [selector, account],
            [word(n % 2), word(0), word(10**20 + n), b""],
        )
        for n in range(20)
        for index, selector in enumerate([tables.POSITION, word(77), None])
    ]
    transaction = (word(1), account, make_timestamp("07-01"), make_timestamp("07-01"))
    input_dir = tables.write_inputs(
        tmp_path, chain_events=events, chain_transactions=[transaction]
    )
    fields_df = learning.event_layout_discovery(spark, input_dir)
    actual_df = fields_df.select(
        "selector", "part", "position", "role", "known_account_share"
    )
    payload_roles = enumerate(["flag", "unused", "amount", "high_word"], start=1)
    expected = [
        ("keys", 2, "address", 1.0),
        *(("data", position, role, 0.0) for position, role in payload_roles),
    ]
    assert_same_rows(actual_df, [(word(77).hex(), *row) for row in expected])
