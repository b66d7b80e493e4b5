"""Test that the chunked operators match sequential implementations and spread a hot key across partitions."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import daily
from ledgerloom.operators.keys import get_latest_per_key, anti_join
from ledgerloom.operators.ordered import asof_join, exact_quantiles, prefix_scan
from tests.support.compare import assert_same_rows
from tests.support.tables import frame

KEYS = ["hot"] * 12 + [None] * 4 + ["a", "b", "z"]


@pytest.mark.parametrize("keys", [["key"], []])
def test_prefix_scan_propagates_totals_and_previous_values_across_chunks(spark, keys):
    rng = random.Random(1)
    # Non-null `mark` values are sparse, so they must be forward-filled through chunks that have none.
    rows = [
        (rng.choice(KEYS), seq, rng.randint(-9, 9), seq if seq % 1499 == 7 else None)
        for seq in range(6000)
    ]
    expected, totals, last_values = [], {}, {}
    for row in rows:
        key = row[0] if keys else None
        totals[key] = totals.get(key, 0) + row[2]
        expected.append((*row, totals[key], last_values.get(key)))
        last_values[key] = last_values.get(key) if row[3] is None else row[3]
    unsorted_df = frame(
        spark, "key string, turn int, change int, mark int", rng.sample(rows, len(rows))
    )
    assert_same_rows(
        prefix_scan(
            unsorted_df,
            keys,
            ["turn"],
            sums={"total": "change"},
            previous={"last": "mark"},
        ),
        expected,
    )


def test_prefix_scan_splits_hot_key_across_partitions(spark):
    df = spark.range(200_000).selectExpr("'hot' AS key", "id", "1 AS one")
    numbered_df = prefix_scan(df, ["key"], ["id"], sums={"place": "one"})
    counts = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.expr("place = id + 1")).alias("right"))
        .collect()
    )
    assert sum(row.right for row in counts) == 200_000
    assert max(row.right for row in counts) < 100_000


@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_join_matches_latest_preceding_row(spark, inclusive):
    rng = random.Random(2)
    left = [(rng.choice(KEYS), rng.randrange(40), row_id) for row_id in range(1500)] * 2
    right = [
        (rng.choice(KEYS[:-1]), rng.randrange(3, 40), rng.randrange(5))
        for _ in range(120)
    ]

    def get_expected_value(key, time):
        candidates = [
            (ts, value)
            for right_key, ts, value in right
            if right_key == key and ts < time + inclusive
        ]
        return max(candidates)[1] if candidates else None

    joined_df = asof_join(
        frame(spark, "key string, time int, number int", left),
        frame(spark, "key string, time int, value int", right),
        ["key"],
        ["time"],
        inclusive=inclusive,
    )
    assert_same_rows(
        joined_df,
        [
            (key, time, row_id, get_expected_value(key, time))
            for key, time, row_id in left
        ],
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(3)
    groups = {
        "hot": [rng.choice([1.0, rng.random() * 9]) for _ in range(5000)],
        None: [1, 2, 3, 4],
        "one": [7],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [("nulls", None)]
    quantiles = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}
    actual_df = exact_quantiles(
        frame(spark, "key string, value double", rows), ["key"], "value", quantiles
    )
    assert_same_rows(
        actual_df,
        [
            (key, *np.quantile(values, [*quantiles.values()]))
            for key, values in groups.items()
        ],
    )


def test_latest_per_key_ranks_nulls_lowest_and_returns_whole_rows(spark):
    rows = [
        ("a", None, 9),
        ("a", 1, None),
        ("a", 0, 5),
        ("b", 2, 1),
        ("b", 2, 3),
        (None, None, None),
    ]
    latest_df = get_latest_per_key(
        frame(spark, "key string, day int, price int", rows), ["key"], ["day"]
    )
    assert_same_rows(latest_df, [("a", 1, None), ("b", 2, 3), (None, None, None)])


def test_anti_join_is_null_safe(spark):
    keys = list(itertools.product([1, None], repeat=2))
    unmatched_df = anti_join(
        frame(spark, "a int, b int", keys),
        frame(spark, "a int, b int", keys[1::2]),
        ["a", "b"],
    )
    assert_same_rows(unmatched_df, keys[::2])


def test_join_as_of_date_forward_fills_values_without_expiry(spark):
    dates = [dt.date(2024, 1, 1) + dt.timedelta(offset) for offset in range(900)]
    series_df = frame(
        spark, "key int, date date, value int", [(1, dates[2], 20), (1, dates[5], 50)]
    )
    facts_df = frame(
        spark,
        "key int, date date",
        [(1, dates[n]) for n in (1, 2, 4, 5, 899)] + [(2, dates[5])],
    )
    joined_df = daily.join_as_of_date(
        facts_df, daily.prepare_as_of_lookup(series_df, ["key"]), ["key"]
    )
    assert [row.value for row in joined_df.orderBy("key", "date").collect()] == [
        None,
        20,
        20,
        50,
        50,
        None,
    ]
