import itertools

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries, statements
from ledgerloom.llm.near_dedup import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from ledgerloom.operators import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_corpus,
    replace_random_words,
    get_component_ids,
    generate_words,
    words_of,
)
from tests.support.compare import assert_same_rows


def shingles(text: str | None, width: int = 5) -> set:
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_dedup(texts: list[str | None], min_percent: int = 80) -> list[tuple]:
    sets = dict(enumerate(map(shingles, texts)))
    pairs = itertools.combinations((doc_id for doc_id in sets if sets[doc_id]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    ]
    component_ids = get_component_ids(sets, edges)
    return [
        (
            doc_id,
            len(sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sets
    ]


def make_near_duplicate_texts() -> list[str | None]:
    cluster = [
        replace_random_words(generate_words(1, 120), seed, seed % 5)
        for seed in range(80)
    ]
    chain = [generate_words(2, 500)[start : start + 104] for start in range(0, 300, 10)]
    boilerplate = [
        generate_words(3, 80) + generate_words(100 + seed // 2, 25) + [f"end{seed}"]
        for seed in range(60)
    ]
    threshold_cases = [
        generate_words(4, 104),
        generate_words(4, 84),
        generate_words(5, 104),
        generate_words(5, 83),
    ]
    long_pair = [
        generate_words(6, 30_000),
        replace_random_words(generate_words(6, 30_000), 0, 200),
    ]
    texts = [
        " ".join(words)
        for words in (*cluster, *chain, *boilerplate, *threshold_cases, *long_pair)
    ]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[0].upper().replace(" ", "\n\t"),
        "a a a a a",
        "a a a a a a a",
        "a a",
    ]


@pytest.mark.parametrize("block_shingles", [100_000, 600])
def test_groups_match_brute_force_across_block_sizes(spark, block_shingles):
    texts = make_near_duplicate_texts()
    groups_df = find_near_duplicates(
        make_corpus(spark, enumerate(texts)), MinMaxHash(block_shingles=block_shingles)
    )
    assert_same_rows(groups_df, brute_force_dedup(texts))


def test_finds_pairs_that_collide_only_in_oversized_bucket(spark):
    # With one value per band and nearly all shingles shared, these documents all hash to the same LSH buckets.
    texts = [
        " ".join(
            generate_words(1, 3000) + generate_words(10 + n // 2, 20) + [f"end{n}"]
        )
        for n in range(30)
    ]
    texts += [
        " ".join(generate_words(1, 3000) + generate_words(100 + n, 40))
        for n in range(10)
    ]
    hasher = MinMaxHash(
        min_percent=99, permutations=1, band_values=1, block_shingles=15_000
    )
    groups_df = find_near_duplicates(make_corpus(spark, enumerate(texts)), hasher)
    assert_same_rows(groups_df, brute_force_dedup(texts, 99))


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    texts = pa.array(["a b c d", "c d e f"])
    similarity = 1 / 3
    hashers = [MinMaxHash(shingle_words=1, seed=seed) for seed in range(400)]
    estimates = [
        np.equal(*hasher.signatures(hasher.shingle_sets(texts))).mean()
        for hasher in hashers
    ]
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert np.var(estimates) < similarity * (1 - similarity) / (
        2 * hashers[0].permutations
    )


def test_null_ids_are_kept_and_repeated_rows_are_kept_or_dropped_together(spark):
    text = " ".join(generate_words(1, 50))
    docs = make_corpus(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, text + " more"),
            (2, text + " more"),
            (3, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id"), [(None,), (1,), (1,), (3,)])


def test_dedup_matches_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", -1)
    texts = make_near_duplicate_texts()[70:]
    docs = make_corpus(
        spark, [*enumerate(texts), (None, texts[0])], "doc_id int, text string"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(None,), *(row[:1] for row in brute_force_dedup(texts) if row[-1])],
    )


def test_small_corpus_checkpoints_are_not_over_partitioned(wide_spark, monkeypatch):
    texts = make_near_duplicate_texts()[70:130]
    partition_counts = []
    docs = make_corpus(wide_spark, enumerate(texts))
    original_checkpoint = type(docs).checkpoint

    def checkpoint_and_count_partitions(df):
        checkpointed_df = original_checkpoint(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_and_count_partitions)
    assert_same_rows(find_near_duplicates(docs), brute_force_dedup(texts))
    # Only the component roots and labels are checkpointed with their shuffle partitioning.
    assert (
        sum(
            count > wide_spark.sparkContext.defaultParallelism
            for count in partition_counts
        )
        <= 2
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_corpus(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    assert_matches_statement(
        queries.near_duplicate_groups(spark, data_dir),
        statements.NEAR_DUPLICATE_GROUPS,
        data_dir,
    )
