import itertools
from collections import Counter

import pyarrow as pa
import pytest

from ledgerloom.llm import queries, statements
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.llm.suffix_trees import partition_by_prefix
from ledgerloom.llm.text import Words
from ledgerloom.operators import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_corpus,
    replace_random_words,
    generate_words,
    words_of,
)
from tests.support.compare import assert_same_rows


def brute_force_dedup(texts: list[str | None], width: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        runs = itertools.groupby(
            range(len(windows)), key=lambda start: windows[start] in seen
        )
        runs = [list(starts) for is_repeat, starts in runs if is_repeat]
        repeated_spans = [(starts[0], starts[-1] + width) for starts in runs]
        removed_positions = {pos for span in repeated_spans for pos in range(*span)}
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        rows.append(
            (doc_id, len(words), len(removed_positions), repeated_spans, deduped_text)
        )
        seen.update(windows)
    return rows


def make_repetitive_texts() -> list[str | None]:
    passage = generate_words(1, 20)
    overlapping = [
        generate_words(100 + n, n % 9)
        + passage[n % 3 :]
        + generate_words(300 + n, n % 7)
        for n in range(150)
    ]
    near_duplicates = [
        replace_random_words(generate_words(2, 300), seed, seed % 4)
        for seed in range(12)
    ]
    small_vocab = [generate_words(seed, 200, vocabulary=2) for seed in range(5)]
    self_repeating = generate_words(3, 30) * 3
    long_pair = [
        generate_words(4, 5000),
        generate_words(5, 2000) + generate_words(4, 5000)[-13:],
    ]
    texts = (
        *overlapping,
        *near_duplicates,
        *small_vocab,
        self_repeating,
        *long_pair,
        ["a"] * 300,
        ["a"] * 12,
        ["a"] * 13,
        passage[:12],
    )
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n\t".join(passage),
        " ".join(passage).upper(),
    ]


@pytest.mark.parametrize(
    ("width", "limits"),
    [
        (13, {}),
        (13, {"group_words": 6000}),
        (4, {"group_words": 2000, "max_prefixes": 20}),
        (1, {}),
    ],
)
def test_repeats_match_brute_force_across_suffix_tree_partitionings(
    spark, width, limits
):
    texts = make_repetitive_texts()
    actual = remove_repeated_passages(
        make_corpus(spark, enumerate(texts)), width, **limits
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.repeats)), row.text) for row in actual]
    assert_same_rows(actual, brute_force_dedup(texts, width))


def test_dedup_matches_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", -1)
    texts = make_repetitive_texts()
    deduped_df = remove_repeated_passages(
        make_corpus(spark, [*enumerate(texts), (None, texts[0])]), 13
    ).select("doc_id", "text")
    assert_same_rows(
        deduped_df,
        [
            (None, texts[0]),
            *((row[0], row[-1]) for row in brute_force_dedup(texts, 13)),
        ],
    )


def test_frequent_prefixes_are_extended_to_bound_group_size(spark):
    texts = [
        " ".join(f"of the {word}" for word in generate_words(seed, 100))
        + " the very same end" * 6
        for seed in range(100)
    ]
    words = Words.of(pa.array(texts))
    starts = words.window_starts(6)
    partitioner = partition_by_prefix(
        make_corpus(spark, enumerate(texts)), 6, len(starts), group_suffixes=1000
    )
    group_ids, is_skewed = partitioner.place(words, starts)
    assert partitioner.has_crowded_nodes and 0 < is_skewed.mean() < 0.1
    assert max(Counter(group_ids[~is_skewed]).values()) < 1500


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x a b c"),
        (2, "x y"),
        (-5, "p q"),
        (3, "p q"),
    ]
    expected = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x"),
        (2, "x"),
        (-5, "p q"),
        (3, ""),
    ]
    assert_same_rows(
        remove_repeated_passages(make_corpus(spark, rows), 2).select("doc_id", "text"),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, "too short")]])
def test_handles_empty_input_and_text_shorter_than_window(spark, rows):
    assert_same_rows(
        remove_repeated_passages(make_corpus(spark, rows)),
        [(1, 2, 0, [], "too short")] * len(rows),
    )


def test_job_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    assert_matches_statement(
        queries.repeated_passages(spark, data_dir),
        statements.REPEATED_PASSAGES,
        data_dir,
    )
