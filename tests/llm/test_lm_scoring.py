import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, deque
from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import lm_scoring, maxent, queries
from ledgerloom.llm.lm_scoring import fit_language_model, score_documents
from ledgerloom.llm.lm_weights import StoredWeights
from ledgerloom.llm.maxent import (
    END_TOKEN,
    BRANCHING_FACTOR,
    Lexicon,
    Tree,
    _scatter_add,
    compute_context_gains,
    compute_history_hashes,
    weights_to_odds,
    tokenize_texts,
)
from ledgerloom.llm.text import extended
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, get_executed_plan, words_of
from tests.support.compare import assert_same_rows


def tokens(text: str | None) -> list[str]:
    return [*words_of(text, lower=True), END_TOKEN]


def compute_unigram_stats(text: str | None, counts: Counter) -> tuple:
    smoothed_total = counts.total() + len(counts) + 1
    log_probs = [
        math.log10((counts[token] + 1) / smoothed_total) for token in tokens(text)
    ]
    return (
        len(log_probs),
        sum(token in counts for token in tokens(text)),
        sum(log_probs),
    )


def bracketed(seed: int) -> str:
    """Generate text where a word determines the one two positions later, which only skip-gram features capture."""
    rng = random.Random(seed)
    return " ".join(
        f"open{n} filler{rng.randrange(3000)} close{n}"
        for n in rng.choices(range(10), k=30)
    )


def get_softmax_path(rank: int, tree: Tree) -> list[tuple[int, list[int], int]]:
    """Return (node ID, outcome rank bounds, chosen outcome) for each softmax on the path to a rank."""
    path, slots = [], tree.slot_bounds.tolist()
    node, bounds = 0, slots[::BRANCHING_FACTOR]
    while len(path) < 2 or bounds[-1] - bounds[0] > 1:
        outcome = next(
            n for n in range(BRANCHING_FACTOR) if bounds[n] <= rank < bounds[n + 1]
        )
        path.append((node * maxent._DEPTHS + len(path) + 1, bounds, outcome))
        if len(path) == 1:
            node, bounds = (
                outcome,
                slots[outcome * BRANCHING_FACTOR :][: BRANCHING_FACTOR + 1],
            )
        else:
            node, end = bounds[outcome], min(bounds[outcome + 1], tree.unknown)
            bounds = [
                min(node + n * math.ceil((end - node) / BRANCHING_FACTOR), end)
                for n in range(BRANCHING_FACTOR + 1)
            ]
    return path


def measure_peak_memory(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


TRAINING_ROWS = [
    *enumerate(map(bracketed, range(400))),
    *enumerate(EDGE_CASE_TEXTS, 400),
    (None, "nameless"),
    (0, bracketed(0)),
]
LIMITS = {"phases": 2, "trainer_tokens": 7000, "max_common_tokens": 10_000}


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_corpus(spark, TRAINING_ROWS), **LIMITS)


def test_counts_are_exact_for_common_rare_and_unknown_tokens(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    assert model.train_tokens == counts.total() and 0 < len(model.lexicon.tokens) < len(
        counts
    )
    rows = [
        *TRAINING_ROWS[380:],
        (0, bracketed(0)),
        (999, "never SEEN open1 " * 20_000),
    ]
    scored = score_documents(make_corpus(spark, rows), model).collect()
    assert_same_rows(
        [row[:4] for row in scored],
        [(doc_id, *compute_unigram_stats(text, counts)) for doc_id, text in rows],
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_conditional_probabilities_sum_to_one(model):
    counts = {**dict(model.counts.select("token", "count").collect()), "unknown": 0}
    texts = tokenize_texts(pa.array(f"open3 filler7 {token}" for token in counts))
    odds = weights_to_odds(model.weights)
    ranks = Lexicon.of(model.counts.toArrow()).ranks(texts)
    ranks[ranks < 0] = model.tree.unknown
    gains = compute_context_gains(
        model.tree, odds, compute_history_hashes(texts), ranks
    )[texts.bounds[:-1] + 2]
    probabilities = (
        (np.array(list(counts.values())) + 1) / model.smoothed_total * np.exp(gains)
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)
    assert list(counts)[probabilities.argmax()] == "close3"


def test_unseen_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    shuffled_text = " ".join(random.Random(0).sample(bracketed(1000).split(), 90))
    docs = make_corpus(spark, [(1, bracketed(1000)), (2, shuffled_text)])
    original, shuffled = score_documents(docs, model).sort("doc_id").collect()
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > original.base_score + 20
        and shuffled.score < shuffled.base_score
    )


@pytest.mark.parametrize("stem", ["cue", "long" * 20], ids=["rare", "long"])
def test_non_broadcast_tokens_still_predict_next_token(spark, stem):
    rows = [(n, f"{stem}{n % 20} {'odd' if n % 2 else 'even'}") for n in range(400)]
    model = fit_language_model(make_corpus(spark, rows), phases=1, max_common_tokens=10)
    eval_rows = [(n, f"{stem}{n // 2} {'odd' if n % 2 else 'even'}") for n in range(40)]
    scores = [
        row.score
        for row in score_documents(make_corpus(spark, eval_rows), model)
        .sort("doc_id")
        .collect()
    ]
    assert all(
        scores[2 * i + i % 2] > scores[2 * i + 1 - i % 2] + 0.3 for i in range(20)
    )


def test_context_distinguishes_equally_frequent_tokens_across_vocabulary(spark):
    rows = [(n, f"ask{n % 2000:04} reply{n % 2000:04}") for n in range(12_000)]
    model = fit_language_model(
        make_corpus(spark, rows), phases=1, max_common_tokens=2000
    )
    eval_rows = [
        (2 * n + mismatch, f"ask{n:04} reply{n ^ mismatch:04}")
        for n in range(2000)
        for mismatch in (0, 1)
    ]
    scores = np.array(
        [
            row.score
            for row in score_documents(make_corpus(spark, eval_rows), model)
            .sort("doc_id")
            .collect()
        ]
    )
    assert (scores[::2] > scores[1::2] + 0.3).all()


def test_probabilities_sum_to_one_in_deep_tree_with_random_weights():
    counts = np.array([900, 40, 3, 2, 1])
    sizes = np.array([7, 1500, 9001, 20_000, 70_001])
    smoothed_counts = np.append(np.repeat(counts + 1, sizes), 1)
    rng = np.random.default_rng(0)
    odds = weights_to_odds(rng.normal(size=(4096, BRANCHING_FACTOR)).astype(np.float32))
    histories = rng.integers(
        2**63, size=(maxent.MAX_CONTEXT_OFFSET, 1), dtype=np.uint64
    ).repeat(len(smoothed_counts), axis=1)
    gains = compute_context_gains(
        Tree.of(counts, sizes), odds, histories, np.arange(len(smoothed_counts))
    )
    assert smoothed_counts @ np.exp(gains) / smoothed_counts.sum() == pytest.approx(
        1, abs=1e-5
    )


def test_broadcast_and_joined_ranks_give_same_scores(spark, model):
    docs = make_corpus(spark, [*TRAINING_ROWS[390:], (999, "never SEEN open1")])
    join_only_model = replace(
        model, lexicon=Lexicon.of(model.counts.limit(0).toArrow())
    )
    assert_same_rows(
        score_documents(docs, join_only_model).collect(),
        score_documents(docs, model).collect(),
    )


def test_weight_table_grows_with_training_token_count(spark, model):
    small_model = fit_language_model(make_corpus(spark, TRAINING_ROWS[:10]), phases=1)
    assert len(small_model.weights) < len(model.weights)


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained = fit_language_model(
        make_corpus(spark, reversed(TRAINING_ROWS)).repartition(5), **LIMITS
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(make_corpus(spark, []), phases=1)
    assert score_documents(make_corpus(spark, []), model).isEmpty()
    assert tuple(
        score_documents(make_corpus(spark, [(1, "a b")]), model).first()
    ) == pytest.approx((1, 3, 0, 0, 0, 1))


def test_job_fits_only_on_training_split_and_beats_unigram_baseline(spark, sample_dir):
    texts = dict(
        queries.read_documents(spark, sample_dir("sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens(texts[doc_id])
    )
    rows = queries.language_model_scores(spark, sample_dir("sf0.001")).collect()
    assert_same_rows(
        [
            (
                row.doc_id,
                row.held_out,
                row.train_tokens,
                row.n_tokens,
                row.n_known,
                row.base_score,
            )
            for row in rows
        ],
        [
            (n, n in held_out, counts.total(), *compute_unigram_stats(text, counts))
            for n, text in texts.items()
        ],
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8


@pytest.mark.parametrize("table_rows", [1, 50, 100_000])
def test_scatter_add_accumulates_gradients_for_duplicate_indices(table_rows):
    rng = np.random.default_rng(0)
    rows = rng.integers(table_rows, size=500)
    gradients = rng.integers(-9, 9, (500, BRANCHING_FACTOR)).astype(np.float32)
    table = rng.integers(-9, 9, (table_rows, BRANCHING_FACTOR)).astype(np.float32)
    expected = table.copy()
    for row, gradient in zip(rows, gradients):
        expected[row] += gradient
    _scatter_add(table, rows, table[rows], gradients, np.empty(table_rows, np.int16))
    assert np.array_equal(table, expected)


def test_training_step_matches_per_token_adagrad_reference(model):
    lexicon = Lexicon.of(model.counts.toArrow())
    rows_per_feature = 64
    smoothed_counts = [
        row["count"] + 1 for row in model.counts.sort("rank").collect()
    ] + [1]
    texts = tokenize_texts(pa.array([bracketed(1), "", bracketed(2)]))
    ranks = np.split(lexicon.ranks(texts), texts.bounds[1:-1])
    paths = [
        [get_softmax_path(rank, model.tree) for rank in doc_ranks]
        for doc_ranks in ranks
    ]
    hashes = np.split(texts.hashes(), texts.bounds[1:-1])
    table_rows = rows_per_feature * len(maxent.CONTEXT_OFFSETS)
    weights = (
        np.random.default_rng(0)
        .normal(size=(maxent.NUM_TABLES * table_rows, BRANCHING_FACTOR))
        .astype(np.float32)
    )
    expected = weights.astype(float)
    squared_grad_sums = np.zeros(len(weights))
    for depth in range(maxent._DEPTHS):
        gradients = np.zeros_like(expected)
        for doc_paths, token_hashes in zip(paths, hashes):
            for pos, path in enumerate(doc_paths):
                if depth >= len(path):
                    continue
                node_id, bounds, outcome = path[depth]
                rows = []
                for feature, offsets in enumerate(maxent.CONTEXT_OFFSETS):
                    history = [
                        token_hashes[pos - offset] if pos >= offset else 0
                        for offset in offsets
                    ]
                    key = reduce(
                        extended, [*history, 0], np.array([node_id], np.uint64)
                    ).item()
                    rows.append(
                        (depth > 1) * table_rows
                        + feature * rows_per_feature
                        + (key * rows_per_feature >> 64)
                    )
                priors = np.array(
                    [sum(smoothed_counts[start:end]) for start, end in pairwise(bounds)]
                )
                odds = priors * np.exp(expected[rows].sum(axis=0))
                gradient = np.eye(BRANCHING_FACTOR)[outcome] - odds / odds.sum()
                gradients[rows] += gradient
                squared_grad_sums[rows] += gradient @ gradient
        expected += (
            maxent._LEARNING_RATE
            * gradients
            / np.sqrt(squared_grad_sums + maxent._CAUTION)[:, None]
        )
    maxent.train_adagrad(
        model.tree,
        weights,
        np.zeros(len(weights), np.float32),
        compute_history_hashes(texts),
        lexicon.ranks(texts),
    )
    assert weights == pytest.approx(expected, abs=1e-4)


def test_small_lookup_does_not_scan_lexicon():
    size, pool = 200_000, pa.default_memory_pool()
    lexicon = Lexicon.of(
        pa.table({"token": [f"w{n}" for n in range(size)], "rank": np.arange(size)})
    )
    texts = tokenize_texts(pa.array(["w199999 unseen w0 w70000"]))
    allocated_before = pool.total_bytes_allocated()
    assert lexicon.ranks(texts).tolist() == [199_999, -1, 0, 70_000, -1]
    assert pool.total_bytes_allocated() - allocated_before < size / 10


def test_rank_lookup_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        maxent,
        "string_hashes",
        lambda words: np.array(list(map(len, words.to_pylist())), np.uint64),
    )
    common = Lexicon.of(
        pa.table({"token": ["ab", "cd", END_TOKEN, "ef"], "rank": [0, 1, 2, 3]})
    )
    rare = Lexicon.of(pa.table({"token": ["gh", "ij"], "rank": [4, 5]}))
    encoded = common.coded(tokenize_texts(pa.array(["ij ef xy cd gh longer ab"])), rare)
    assert encoded.ranks[encoded.codes].tolist() == [5, 3, -1, 1, 4, -1, 0, 2]


def test_softmax_nodes_with_equal_counts_share_priors():
    tree = Tree.of(
        np.array([900, 40, 3, 2, 1]), np.array([7, 1500, 9001, 20_000, 70_001])
    )
    *_, deepest_level = tree.levels(1, np.arange(tree.unknown))
    assert len(deepest_level.priors) < len(set(deepest_level.names)) / 10


def test_weights_and_gains_are_independent_of_hash_batch_size(monkeypatch):
    tree = Tree.of(np.array([900, 3, 1]), np.array([700, 9001, 70_001]))
    rng = np.random.default_rng(0)
    ranks = rng.integers(tree.unknown, size=70_000)
    histories = rng.integers(
        2**63, size=(maxent.MAX_CONTEXT_OFFSET, len(ranks)), dtype=np.uint64
    )

    def train_and_score() -> np.ndarray:
        weights = np.zeros((4096, BRANCHING_FACTOR), np.float32)
        maxent.train_adagrad(
            tree, weights, np.zeros(len(weights), np.float32), histories, ranks
        )
        return np.append(
            weights,
            compute_context_gains(tree, weights_to_odds(weights), histories, ranks),
        )

    expected = train_and_score()
    monkeypatch.setattr(maxent, "_SCORED_AT_ONCE", maxent._BATCH_TOKENS)
    monkeypatch.setattr(maxent, "_HASHED_AT_ONCE", maxent._BATCH_TOKENS)
    assert np.array_equal(train_and_score(), expected)


def test_counts_are_exact_when_partitioned_into_many_groups(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_GROUP_TEXT_BYTES", 5000)
    counts = lm_scoring._count_tokens(
        make_corpus(spark, TRAINING_ROWS).fillna({"text": ""})
    ).collect()
    assert_same_rows(
        counts,
        list(
            Counter(
                token for _, text in TRAINING_ROWS for token in tokens(text)
            ).items()
        ),
    )


def test_large_counts_table_uses_sort_merge_join_with_same_scores(spark, model):
    docs = make_corpus(spark, TRAINING_ROWS[390:])
    sort_merge_df = score_documents(docs, replace(model, counts_bytes=2**60))
    assert "ShuffledHashJoin" not in get_executed_plan(sort_merge_df)
    assert_same_rows(sort_merge_df.collect(), score_documents(docs, model).collect())


def test_fit_and_score_do_not_collect_weights_to_driver(spark):
    docs = make_corpus(spark, TRAINING_ROWS[:20])
    table_rows = 2**18
    peak_bytes = measure_peak_memory(
        lambda: score_documents(docs, fit_language_model(docs, 1, table_rows)).collect()
    )
    assert peak_bytes < table_rows * BRANCHING_FACTOR * 4 / 2


def test_task_loads_one_weight_table_at_a_time(spark):
    model = fit_language_model(
        make_corpus(spark, TRAINING_ROWS[:20]), phases=1, table_rows=2**18
    )
    texts = Lexicon.of(model.counts.toArrow()).coded(
        tokenize_texts(pa.array([bracketed(1)]))
    )
    table_bytes = model.weights.nbytes / maxent.NUM_TABLES
    assert (
        measure_peak_memory(
            lambda: deque(
                lm_scoring._train_block_deltas(model.tree, model.stored, [texts]), 0
            )
        )
        < 1.5 * table_bytes
    )
    batches = [(pa.record_batch({"doc_id": [1]}), texts)]
    assert (
        measure_peak_memory(
            lambda: lm_scoring._add_common_gains(batches, model.tree, model.stored)
        )
        < 1.5 * table_bytes
    )


def test_scores_are_independent_of_task_buffer_size(spark, model, monkeypatch):
    docs = make_corpus(
        spark,
        [
            *TRAINING_ROWS[390:],
            *((n, f"{'unseen' * 20} open1 " * 12_000) for n in range(3)),
        ],
    ).coalesce(1)
    expected = score_documents(docs, model).collect()
    monkeypatch.setattr(lm_scoring, "_SCORED_BYTES", 1)
    assert_same_rows(score_documents(docs, model).collect(), expected)


def test_tree_aggregation_of_updates_gives_same_weights(spark, model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_FAN_IN", 2)
    assert np.allclose(
        fit_language_model(make_corpus(spark, TRAINING_ROWS), **LIMITS).weights,
        model.weights,
        rtol=0,
        atol=0.02,
    )


@pytest.mark.parametrize(
    "folder", ["{local}/a b%20c", "viewfs://weights/mounted/blocks"]
)
def test_weights_load_from_any_spark_readable_path(spark, model, tmp_path, folder):
    session = spark.newSession()
    docs = make_corpus(spark, TRAINING_ROWS[390:])
    session.conf.set("fs.viewfs.mounttable.weights.link./mounted", tmp_path.as_uri())
    stored = StoredWeights.write(
        model.stored.frame(session),
        folder.format(local=tmp_path),
        model.stored.table_rows,
    )
    assert (stored.copy is not None) == folder.startswith("viewfs")
    relocated_model = replace(model, stored=stored)
    assert_same_rows(
        score_documents(docs, relocated_model).collect(),
        score_documents(docs, model).collect(),
    )


def test_applying_updates_does_not_shuffle_stored_weights(spark, monkeypatch):
    original_updated, plans = lm_scoring._updated, []

    def capture_plan(*args):
        blocks_df = original_updated(*args)
        plans.append(get_executed_plan(blocks_df))
        return blocks_df

    monkeypatch.setattr(lm_scoring, "_updated", capture_plan)
    fit_language_model(make_corpus(spark, TRAINING_ROWS[:20]), phases=1)
    assert re.findall(r"ReadSchema: (.*start.*)", *plans) == ["struct<start:bigint>"]


@pytest.mark.parametrize(
    "folder", ["{local}/a b%20c", "viewfs://addresses/mounted/blocks"]
)
def test_blocks_are_read_individually_by_address(spark, model, tmp_path, folder):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.addresses.link./mounted", tmp_path.as_uri())
    blocks_df = model.stored.frame(session).coalesce(1)
    stored = StoredWeights.write(
        blocks_df, folder.format(local=tmp_path), model.stored.table_rows
    )
    expected = {
        block[:2]: block
        for table in range(maxent.NUM_TABLES)
        for block in model.stored.blocks(table)
    }
    addresses = stored.addresses(session).collect()
    assert sorted(address[:2] for address in addresses) == sorted(expected)
    assert all(
        stored.block(*address).record() == expected[address[:2]].record()
        for address in addresses
    )
    assert sum(
        pq.read_metadata(file).num_row_groups for file in tmp_path.rglob("*.parquet")
    ) == len(expected)


def test_empty_phases_leave_weights_unchanged(spark):
    # Duplicate rows are assigned to the same phase, so the other phases are empty.
    docs = make_corpus(spark, [(None, bracketed(0))] * 2)
    one_phase_weights, three_phase_weights = (
        fit_language_model(docs, phases, table_rows=10_000).weights for phases in (1, 3)
    )
    assert one_phase_weights.any() and np.array_equal(
        one_phase_weights, three_phase_weights
    )
