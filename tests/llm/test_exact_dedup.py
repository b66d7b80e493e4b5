import hashlib
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm import queries, statements
from ledgerloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from tests.llm.support import EDGE_CASE_TEXTS, assert_matches_statement, make_corpus
from tests.support.compare import assert_same_rows

TEXTS = (
    ["hot"] * 200
    + ["warm"] * 90
    + [f"text {n // 2}" for n in range(290)]
    + EDGE_CASE_TEXTS
)
ROWS = [
    *enumerate(TEXTS),
    (199, "hot"),
    (None, "hot"),
    (None, "nameless"),
    (None, "nameless"),
    (5, "id used twice"),
]


@pytest.mark.parametrize("counters", [1, 8, 4096])
def test_duplicate_groups_are_independent_of_sketch_size(spark, counters):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: max({*ids} - {None}, default=None) for text, ids in ids_by_text.items()
    }
    expected = [
        (
            doc_id,
            keep_ids[text],
            len(ids),
            doc_id == keep_ids[text],
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    docs = make_corpus(spark, ROWS)
    assert_same_rows(find_exact_duplicates(docs, counters), expected)

    deduplicated = drop_exact_duplicates(docs, counters)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        [(row.text or "", row.doc_id) for row in deduplicated.collect()],
        keep_ids.items(),
    )


def test_sketch_is_bounded_and_contains_all_frequent_digests(spark):
    digests = [(text or "").encode() for text in TEXTS]
    df = make_corpus(spark, zip(digests), "value binary").selectExpr("value AS digest")
    actual = {bytes(row.digest) for row in find_frequent_digests(df, 8).collect()}
    assert len(actual) <= 8
    assert (
        {b"hot", b"warm"}
        == {digest for digest, n in Counter(digests).items() if n > len(digests) / 9}
        <= actual
    )


def test_empty_input_has_no_duplicate_groups(spark):
    assert (
        find_exact_duplicates(make_corpus(spark, [])).isEmpty()
        and drop_exact_duplicates(make_corpus(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    assert_matches_statement(
        queries.exact_duplicate_groups(spark, data_dir),
        statements.EXACT_DUPLICATE_GROUPS,
        data_dir,
    )
