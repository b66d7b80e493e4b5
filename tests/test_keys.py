import pytest

from ledgerloom.operators import materialize
from ledgerloom.operators.keys import BLOOM_FILTER_WORDS, sparse_join
from tests.support.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(3000, numPartitions=3).selectExpr(
        "nullif(id % 2000, 7) AS key", "sha2(string(id), 256) AS text"
    )


@pytest.fixture
def facts(spark):
    return spark.range(60).selectExpr(
        "nullif(id DIV 2 * 100, 500) AS key", "id AS fact"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "words"), [(2**20, BLOOM_FILTER_WORDS), (-1, BLOOM_FILTER_WORDS), (-1, 1)]
)
def test_sparse_join_matches_regular_join_even_with_saturated_bloom_filter(
    monkeypatch, rows, facts, how, limit, words
):
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", limit)
    actual_df = sparse_join(rows, facts, "key", how, words)
    expected_df = rows.join(facts, "key", how)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df, expected_df.collect())


def test_sparse_join_prefilters_rows_before_single_shuffle(monkeypatch, rows, facts):
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", -1)
    plan = (
        sparse_join(rows, facts, "key", "left")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    )
    shuffle_inputs = [
        plan[i + 1]
        for i, line in enumerate(plan)
        if "Exchange hashpartitioning" in line
    ]
    assert (
        len(shuffle_inputs) == 2
        and "BroadcastHashJoin" in shuffle_inputs[0]
        and "LeftSemi" in shuffle_inputs[0]
    )


def test_sparse_join_rejects_mismatched_key_types_and_full_outer_join(rows, facts):
    with pytest.raises(TypeError):
        sparse_join(rows, facts.selectExpr("int(key) AS key"), "key", "inner")
    with pytest.raises(ValueError):
        sparse_join(rows, facts, "key", "full")
