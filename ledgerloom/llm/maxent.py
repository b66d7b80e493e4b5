"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

    P(token | history) = P(class | history) P(slot | class, history) P(token | slot, history)

The most frequent tokens get a dedicated slot, and the rest are bucketed into slots by frequency. A hierarchical softmax
recursively splits each shared slot down to single tokens, so every token depends on its history at any vocabulary size.
All softmaxes use add-one smoothed priors, so a model with zero weights is exactly the add-one unigram model, and
any weights give a proper distribution over the training tokens and one unknown token. Each n-gram or skip-gram feature
of the history is hashed, from its token strings, to a row of weights with one entry per softmax outcome.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.text import (
    Words,
    sizes_to_offsets,
    extended,
    concat_ranges,
    find_run_starts,
    string_hashes,
)

END_TOKEN = (
    ""  # End-of-text marker. Words are never empty, so it cannot collide with one.
)
BRANCHING_FACTOR = 32  # Outcomes per softmax: classes, slots in a class, or subranges of the tokens in a slot.
# Lookback offsets for each feature: the bigram, the trigram and two skip-bigrams.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))
MAX_CONTEXT_OFFSET = max(map(max, CONTEXT_OFFSETS))
NUM_TABLES = 2  # One weight table for classes and slots, and another for the many deeper softmaxes to limit collisions.

_SLOTS = BRANCHING_FACTOR * BRANCHING_FACTOR
_OWN_SLOTS = _SLOTS - 2 * BRANCHING_FACTOR
_DEPTHS = 16  # Exceeds the maximum tree depth for 64-bit ranks.
_BATCH_TOKENS = 2048
_SCORED_AT_ONCE = (
    4 * _BATCH_TOKENS
)  # Scoring does not update weights, so its batch size does not affect results.
_HASHED_AT_ONCE = 8 * _SCORED_AT_ONCE
_LEARNING_RATE = 0.25
_CAUTION = 4.0  # Added to each row's sum of squared gradients to damp updates for rare features.
_MAX_LOGIT = 60.0
_MAX_SQUARED_LOGIT = 40.0  # Keeps squared exponentials within float32 range.
_PAGE_BYTES = 2**21
_HASH_MULTIPLIER = extended(
    np.uint64(1), 0
)  # Rolling hash multiplier, applied before adding the next word.
_ONES = np.ones(BRANCHING_FACTOR, np.float32)
_ROW_DTYPE = np.dtype(
    (np.void, 4 * BRANCHING_FACTOR)
)  # Views a row of weights as a single element.
_DECISION_INDICES = np.arange(_BATCH_TOKENS, dtype=np.int16)
_PAIR_INDICES = np.arange(_BATCH_TOKENS * BRANCHING_FACTOR // 2).reshape(
    _BATCH_TOKENS, -1
)  # Flat indices of each row's float pairs.


def tokenize_texts(texts: pa.StringArray) -> Words:
    """Split each text into ASCII-lowercased words and append `END_TOKEN`."""
    words = Words.of(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
    return Words(vocabulary, codes, words.bounds + np.arange(len(words.bounds)))


class EncodedTexts(NamedTuple):
    """Dictionary-encoded model input, with hashes and ranks in place of token strings."""

    spellings: np.ndarray  # Hash of each distinct token.
    ranks: np.ndarray  # Rank of each distinct token; -1 if it is not in the lexicon.
    codes: np.ndarray  # The token sequence, as indices into `spellings` and `ranks`.
    bounds: (
        np.ndarray
    )  # Start offset of each text in `codes`, followed by the end offset.

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in self)

    def hashes(self) -> np.ndarray:
        return self.spellings.take(self.codes)


def compute_history_hashes(tokens: Words | EncodedTexts) -> np.ndarray:
    """Return the token hashes at each lag up to `MAX_CONTEXT_OFFSET`, zero-padded at the start of each text."""
    hashes = tokens.hashes()
    histories = np.empty((MAX_CONTEXT_OFFSET, len(hashes)), np.uint64)
    for lag, lagged_hashes in enumerate(histories, 1):
        lagged_hashes[lag:] = hashes[:-lag]
        lagged_hashes[
            concat_ranges(tokens.bounds[:-1], np.minimum(np.diff(tokens.bounds), lag))
        ] = 0
    return histories


class Lexicon(NamedTuple):
    """Maps a subset of the training tokens to their global rank by descending count.

    Entries are sorted by hash, so small lookups can use binary search instead of a full scan.
    """

    tokens: pa.StringArray
    token_ranks: np.ndarray
    spellings: np.ndarray  # Hash of each token.

    @classmethod
    def of(cls, entries: pa.Table) -> "Lexicon":
        tokens = entries["token"].combine_chunks().cast(pa.string())
        hashes = np.empty(len(entries), np.uint64)
        for start in range(0, len(tokens), _HASHED_AT_ONCE):
            hashes[start : start + _HASHED_AT_ONCE] = string_hashes(
                tokens.slice(start, _HASHED_AT_ONCE)
            )
        order = hashes.argsort()
        return cls(tokens.take(order), entries["rank"].to_numpy()[order], hashes[order])

    def ranks(self, tokens: Words) -> np.ndarray:
        """Return the rank of each token, or -1 if it is not in this lexicon."""
        return self._ranks_of(tokens.vocabulary, string_hashes(tokens.vocabulary)).take(
            tokens.codes
        )

    def coded(self, tokens: Words, fallback: "Lexicon | None" = None) -> EncodedTexts:
        """Encode the texts with codes assigned in rank order, looking up missing tokens in `fallback`."""
        hashes = string_hashes(tokens.vocabulary)
        ranks = self._ranks_of(tokens.vocabulary, hashes)
        if fallback is not None:
            missing = np.flatnonzero(ranks < 0)
            ranks[missing] = fallback._ranks_of(
                tokens.vocabulary.take(missing), hashes[missing]
            )
        order = ranks.argsort()
        codes = np.empty(len(ranks), tokens.codes.dtype)
        codes[order] = np.arange(len(order))
        return EncodedTexts(
            hashes[order], ranks[order], codes.take(tokens.codes), tokens.bounds
        )

    def _ranks_of(self, vocabulary: pa.StringArray, hashes: np.ndarray) -> np.ndarray:
        if not len(self.tokens):
            return np.full(len(vocabulary), -1)
        order = hashes.argsort()
        indices = np.empty(len(hashes), np.int64)
        indices[order] = self.spellings[:-1].searchsorted(hashes[order])
        misses = np.flatnonzero(
            pc.not_equal(self.tokens.take(indices), vocabulary).to_numpy(
                zero_copy_only=False
            )
        )
        # A hash match is only a candidate. Resolve collisions by comparing the token strings.
        collisions = misses[self.spellings[indices[misses]] == hashes[misses]]
        indices[misses] = -1
        if len(collisions):
            indices[collisions] = (
                pc.index_in(vocabulary.take(collisions), self.tokens)
                .fill_null(-1)
                .to_numpy()
            )
        return np.where(indices < 0, -1, self.token_ranks.take(indices))


class TreeLevel(NamedTuple):
    """The softmax decisions for a sequence of tokens at one depth of the tree."""

    priors: (
        np.ndarray
    )  # Count-based outcome probabilities. Equivalent softmax nodes share a row.
    names: (
        np.ndarray
    )  # Per distinct token: the ID of its softmax node, unique within the tree.
    kinds: np.ndarray  # Per distinct token: the row of `priors` for its softmax node.
    outcomes: np.ndarray  # Per distinct token: the outcome that leads to it.
    places: np.ndarray  # Per decision: the position of its token in the texts.
    codes: np.ndarray  # Per decision: the index of its token among the distinct tokens.


class Tree(NamedTuple):
    """A hierarchical softmax tree over token ranks. The unknown token has the last rank.

    Each node splits a range of ranks, so its priors can be derived from the histogram of token counts. A corpus of n
    tokens has fewer than sqrt(2n) distinct counts, so the tree stays small without truncating the vocabulary.
    """

    rank_bounds: (
        np.ndarray
    )  # First rank of each distinct count, followed by the end of the rank range.
    mass_bounds: (
        np.ndarray
    )  # Cumulative add-one smoothed count before each of `rank_bounds`.
    slot_bounds: (
        np.ndarray
    )  # First rank of each slot, followed by the end of the rank range.

    @classmethod
    def of(cls, counts: np.ndarray, sizes: np.ndarray) -> "Tree":
        """Build the tree from descending `counts`, where `sizes[i]` distinct tokens each occur `counts[i]` times."""
        # Singletons share the last slot with the unknown token, which trains the model to predict unseen tokens.
        num_repeated = sizes[counts > 1].sum()
        counts = np.append(counts, 0)
        sizes = np.append(sizes, 1)
        num_dedicated = min(num_repeated, _OWN_SLOTS)
        ranks = sizes_to_offsets(sizes)
        masses = sizes_to_offsets(sizes * (counts + 1))
        mass_splits = np.linspace(
            *np.interp([num_dedicated, num_repeated], ranks, masses),
            _SLOTS - num_dedicated
        )
        shared_bounds = np.interp(mass_splits, masses, ranks).round().astype(np.int64)
        return cls(
            ranks,
            masses,
            np.concatenate([np.arange(num_dedicated), shared_bounds, ranks[-1:]]),
        )

    @property
    def unknown(self) -> int:
        return int(self.rank_bounds[-1]) - 1

    def masses(self, bounds: np.ndarray) -> np.ndarray:
        """Sum the add-one smoothed counts between consecutive rank bounds in each row."""
        return np.diff(np.interp(bounds, self.rank_bounds, self.mass_bounds))

    def levels(
        self, table_id: int, ranks: np.ndarray, codes: np.ndarray | None = None
    ) -> Iterator[TreeLevel]:
        """Yield one table's decisions, top-down, along the path to each of `ranks` (or `ranks[codes]` if given).

        Ranks of -1 are skipped. With `codes`, sorted ranks are faster because adjacent ranks share priors.
        """
        if codes is None:
            ranks, codes = np.unique(ranks, return_inverse=True)
        slots = np.searchsorted(self.slot_bounds[1:], ranks, "right")
        return (self._below_slots if table_id else self._down_to_slots)(
            ranks, slots, codes
        )

    def _down_to_slots(
        self, ranks: np.ndarray, slots: np.ndarray, codes: np.ndarray
    ) -> Iterator[TreeLevel]:
        (classes, outcomes), root = np.divmod(
            slots.astype(np.int16), BRANCHING_FACTOR
        ), np.zeros(len(slots), np.int8)
        positions = np.flatnonzero((ranks >= 0).take(codes))
        masses = self.masses(self.slot_bounds).reshape(
            BRANCHING_FACTOR, BRANCHING_FACTOR
        )
        codes = codes.take(positions)
        yield TreeLevel(
            _normalize_masses(masses.sum(axis=1)[None]),
            root + 1,
            root,
            classes,
            positions,
            codes,
        )
        yield TreeLevel(
            _normalize_masses(masses),
            classes * _DEPTHS + 2,
            classes,
            outcomes,
            positions,
            codes,
        )

    def _below_slots(
        self, ranks: np.ndarray, slots: np.ndarray, codes: np.ndarray
    ) -> Iterator[TreeLevel]:
        positions = np.arange(len(codes))
        # The unknown token never occurs in training, so its share of its slot is fixed and other tokens split the rest.
        starts = np.where(
            (ranks == self.unknown) | (ranks < 0), self.unknown, self.slot_bounds[slots]
        )
        ends = np.minimum(self.slot_bounds[slots + 1], self.unknown)
        for depth in itertools.count(3):
            is_shared = ends - starts > 1
            if not is_shared.any():
                return
            active = np.flatnonzero(is_shared.take(codes))
            positions = positions.take(active)
            codes = (np.cumsum(is_shared) - 1).take(codes.take(active))
            ranks = ranks[is_shared]
            starts = starts[is_shared]
            ends = ends[is_shared]
            strides = (ends - starts + BRANCHING_FACTOR - 1) // BRANCHING_FACTOR
            outcomes = (ranks - starts) // strides
            run_starts = self._unlike(starts, ends)
            prior_rows = np.arange(len(run_starts)).repeat(
                np.diff(run_starts, append=len(starts))
            )
            priors = self._priors(
                starts[run_starts], strides[run_starts], ends[run_starts]
            )
            yield TreeLevel(
                priors,
                starts * _DEPTHS + depth,
                prior_rows,
                outcomes.astype(np.int8),
                positions,
                codes,
            )
            starts = starts + outcomes * strides
            ends = np.minimum(starts + strides, ends)

    def _unlike(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Find the rank ranges that cannot reuse the previous range's priors. Within one count, only length matters."""
        runs = np.searchsorted(self.rank_bounds, starts, "right")
        return find_run_starts(
            np.where(ends <= self.rank_bounds[runs], -runs, starts), ends - starts
        )

    def _priors(
        self, starts: np.ndarray, strides: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Split each rank range by its stride and return the prior probability of each subrange."""
        priors = np.empty((len(starts), BRANCHING_FACTOR), np.float32)
        for offset in range(0, len(starts), _BATCH_TOKENS):
            batch = slice(offset, offset + _BATCH_TOKENS)
            bounds = np.minimum(
                starts[batch, None]
                + strides[batch, None] * np.arange(BRANCHING_FACTOR + 1),
                ends[batch, None],
            )
            priors[batch] = _normalize_masses(self.masses(bounds))
        return priors


def weights_to_odds(weights: np.ndarray) -> np.ndarray:
    """Clip and exponentiate the weights, so scoring can multiply rows instead of calling `exp` per token."""
    bound = _MAX_LOGIT / len(CONTEXT_OFFSETS)
    return np.exp(np.clip(weights, -bound, bound))


def compute_context_gains(
    tree: Tree,
    odds: np.ndarray,
    histories: np.ndarray,
    ranks: np.ndarray,
    codes: np.ndarray | None = None,
    table_ids: Sequence[int] = range(NUM_TABLES),
) -> np.ndarray:
    """Return ln(P(token | history) / P(token)) for each token, where P(token) is the unigram probability.

    With `codes`, the token ranks are `ranks[codes]`. `odds` holds only the tables in `table_ids`; gains are additive
    across tables. Tokens with rank -1 have zero gain.
    """
    gains = np.zeros(histories.shape[1])
    for table_id, table_odds in zip(table_ids, np.split(odds, len(table_ids))):
        for level in tree.levels(table_id, ranks, codes):
            _accumulate_level_gains(level, table_odds, histories, gains)
    return gains


def train_adagrad(
    tree: Tree,
    weights: np.ndarray,
    squares: np.ndarray,
    histories: np.ndarray,
    ranks: np.ndarray,
    codes: np.ndarray | None = None,
    table_ids: Sequence[int] = range(NUM_TABLES),
) -> None:
    """Update the weights in place by minibatch AdaGrad. `squares` holds each row's sum of squared gradients.

    See `compute_context_gains` for `codes` and `table_ids`. Each softmax uses one table, so tables train independently.
    """
    for table_id, table_weights, table_squares in zip(
        table_ids, np.split(weights, len(table_ids)), np.split(squares, len(table_ids))
    ):
        for level in tree.levels(table_id, ranks, codes):
            _train_level(level, table_weights, table_squares, histories)


def _accumulate_level_gains(
    level: TreeLevel, odds: np.ndarray, histories: np.ndarray, gains: np.ndarray
) -> None:
    tables = _split_by_feature(odds)
    workspace = aligned_empty(2, _SCORED_AT_ONCE, BRANCHING_FACTOR)
    for positions, rows, prior_rows, outcomes in _iter_sparse_batches(
        level, len(tables[0]), histories, _SCORED_AT_ONCE
    ):
        factors, scratch = workspace[:, : len(outcomes)]
        _gather_rows(tables[0], rows[0], factors)
        for table, feature_rows in zip(tables[1:], rows[1:]):
            factors *= _gather_rows(table, feature_rows, scratch)
        normalizers = np.einsum(
            "ij,ij->i", factors, _gather_rows(level.priors, prior_rows, scratch)
        )
        np.add.at(
            gains,
            positions,
            (np.log(factors.take(outcomes)) - np.log(normalizers)).astype(gains.dtype),
        )


def _train_level(
    level: TreeLevel, weights: np.ndarray, squares: np.ndarray, histories: np.ndarray
) -> None:
    # An unpickled array has its own dtype instance, which makes `np.add.at` take a much slower path.
    tables = _split_by_feature(weights)
    accumulators = _split_by_feature(squares.view(np.float32))
    row_writers = np.empty(len(tables[0]), np.int16)
    workspace = _allocate_workspace(1 + len(CONTEXT_OFFSETS))
    log_priors = np.log(level.priors)
    for _, rows, prior_rows, outcomes in _iter_sparse_batches(
        level, len(row_writers), histories, _BATCH_TOKENS
    ):
        errors, *row_buffers = workspace[:, : len(outcomes)]
        features = list(zip(tables, accumulators, rows, row_buffers))
        _gather_rows(log_priors, prior_rows, errors)
        for table, _, feature_rows, row_buffer in features:
            errors += _gather_rows(table, feature_rows, row_buffer)
        np.exp(
            errors.clip(-_MAX_SQUARED_LOGIT, _MAX_SQUARED_LOGIT, out=errors), out=errors
        )
        # The gradients are always `errors / scales`, so one pass both normalizes them and applies the learning rate.
        scales = -(errors @ _ONES)
        np.add.at(errors.reshape(-1), outcomes, scales)
        squared_norms = np.einsum("ij,ij->i", errors, errors) / scales**2
        # Iterate in reverse, since the most recently read rows are the most likely to still be in the CPU cache.
        for table, accumulator, feature_rows, row_buffer in reversed(features):
            np.add.at(accumulator, feature_rows, squared_norms)
            learning_rates = _LEARNING_RATE / np.sqrt(
                accumulator.take(feature_rows) + _CAUTION
            )
            errors *= (learning_rates / scales)[:, None]
            scales = learning_rates
            _scatter_add(table, feature_rows, row_buffer, errors, row_writers)


def aligned_empty(*shape: int) -> np.ndarray:
    """Allocate a huge-page-aligned float32 array, so a random row read costs two cache lines and no page-table walk."""
    buffer = np.empty(4 * math.prod(shape) + 2 * _PAGE_BYTES, np.uint8)
    return np.ndarray(shape, np.float32, buffer, -buffer.ctypes.data % _PAGE_BYTES)


def _normalize_masses(masses: np.ndarray) -> np.ndarray:
    """Normalize each row to probabilities. Empty outcomes get a small epsilon to keep their log finite."""
    masses = np.maximum(masses, 1e-15, dtype=np.float32)
    return masses / masses.sum(axis=1, keepdims=True)


def _split_by_feature(table: np.ndarray) -> list[np.ndarray]:
    """Split a table into equal-sized views, one per feature."""
    return np.split(
        table[: len(table) - len(table) % len(CONTEXT_OFFSETS)], len(CONTEXT_OFFSETS)
    )


def _allocate_workspace(num_buffers: int) -> np.ndarray:
    """Allocate scratch buffers of shape (decisions, outcomes). Reusing a few keeps each batch in the CPU cache."""
    return aligned_empty(num_buffers, _BATCH_TOKENS, BRANCHING_FACTOR)


def _gather_rows(table: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    # Clip mode avoids the temporary array that `take` fills in its default mode.
    return table.take(rows, axis=0, out=out[: len(rows)], mode="clip")


def _scatter_add(
    table: np.ndarray,
    rows: np.ndarray,
    row_buffer: np.ndarray,
    steps: np.ndarray,
    row_writers: np.ndarray,
) -> None:
    """Add `steps` to `table[rows]`. `row_buffer` must be a copy of those rows; it and `row_writers` are overwritten.

    For duplicate row indices the last write wins, so the earlier steps are first accumulated into the last occurrence.
    Only duplicates take this slow element-wise path; everything else operates on whole rows.
    """
    batch_indices = _DECISION_INDICES[: len(rows)]
    row_writers.put(rows, batch_indices, mode="clip")
    last_writers = row_writers.take(rows, mode="clip")
    (duplicates,) = (last_writers != batch_indices).nonzero()
    row_buffer += steps
    # Viewing float pairs as complex numbers halves the number of index lookups.
    pair_indices = _PAIR_INDICES.take(last_writers.take(duplicates), axis=0).ravel()
    np.add.at(
        row_buffer.view(np.complex64).ravel(),
        pair_indices,
        steps.take(duplicates, axis=0).view(np.complex64).ravel(),
    )
    table.view(_ROW_DTYPE).put(rows, row_buffer.view(_ROW_DTYPE), mode="clip")


def _iter_sparse_batches(
    level: TreeLevel, rows_per_feature: int, histories: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a level's decisions in sparse batches of up to `size`.

    For each decision, a batch holds the token position, the row in each feature table, the prior row, and the outcome
    as a flat index into the (decisions, outcomes) matrix. A feature's row is the hash of the node ID followed by
    the context. Row indices do not depend on the weights, so they are computed for several batches at once.
    """
    node_hashes = level.names.astype(np.uint64) * _HASH_MULTIPLIER
    row_offsets = np.resize(np.arange(size) * BRANCHING_FACTOR, _HASHED_AT_ONCE)
    for chunk_start in range(0, len(level.places), _HASHED_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _HASHED_AT_ONCE)
        positions, codes = level.places[chunk], level.codes[chunk].astype(
            np.intp, copy=False
        )
        lagged_hashes = [hashes.take(positions) for hashes in histories]
        seeds = node_hashes.take(codes)
        keys = np.empty((len(CONTEXT_OFFSETS), len(positions)), np.uint64)
        for key, lags in zip(keys, CONTEXT_OFFSETS):
            rolling_hash = seeds
            for lag in lags:
                rolling_hash = np.multiply(
                    np.add(rolling_hash, lagged_hashes[lag - 1], out=key),
                    _HASH_MULTIPLIER,
                    out=key,
                )
        outcomes = row_offsets[: len(positions)] + level.outcomes.take(codes)
        rows = _hashes_to_rows(keys, rows_per_feature)
        prior_rows = level.kinds.take(codes)
        for batch_start in range(0, len(positions), size):
            batch = slice(batch_start, batch_start + size)
            yield positions[batch], rows[:, batch], prior_rows[batch], outcomes[batch]


def _hashes_to_rows(hashes: np.ndarray, rows: int) -> np.ndarray:
    """Map 64-bit hashes to row indices in [0, rows), in place."""
    hashes >>= 32
    hashes *= rows
    hashes >>= 32
    return hashes.view(np.int64)
