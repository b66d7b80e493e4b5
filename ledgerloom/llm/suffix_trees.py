"""A word-level suffix tree of a corpus, built in partitions that fit in memory.

Suffixes are partitioned by variable-length prefixes (Phoophakdee and Zaki, 2007; Mansour et al., 2011): a prefix
shared by too many suffixes is extended one word at a time until its subtree is small enough. Subtrees are assigned to
groups, and each group builds its subtrees top-down. Construction stops at the minimum repeat length, since every
longer repeat passes through a node at that depth. Nodes at that depth with leaves in multiple documents are called
deep internal nodes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.parcels import apply_by_group, pack_records, get_envelope_schema
from ledgerloom.llm.text import Words, extended, iter_chunks, compute_window_hashes
from ledgerloom.operators.materialize import broadcast_if_small, write_scratch_table

# A run is the windows at `count` consecutive positions in a document, beginning at word offset `start`.
RUN_SCHEMA = pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "count": pa.int32()})
MAX_PREFIXES = 100_000

_SUFFIX_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "text": pa.string()}
)
_CHUNK_BYTES = (
    24 * 2**20
)  # Measured in suffix text, which repeats each word once per tree level.
_SUBTREES_PER_GROUP = 4


@dataclass(frozen=True)
class PrefixPartition:
    """Partitioning scheme that defines which prefixes are extended and how their subtrees are assigned to groups."""

    depth: int
    extended_prefixes: np.ndarray
    has_crowded_nodes: bool  # Whether any node is skewed, i.e. its prefix is too frequent even at full depth.
    groups: int
    slices: int  # Splits each subtree by path hash. Above 1 only when the prefix limit leaves subtrees too large.

    def place(self, words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the group ID of the suffix at each start, and a mask of those that fall under skewed nodes instead."""
        hashes = words.hashes()
        prefix_index = pd.Index(self.extended_prefixes)
        prefixes = np.zeros(len(starts), np.uint64)
        active = np.arange(len(starts))
        for level in range(self.depth):
            prefixes[active] = extended(
                prefixes[active], hashes[starts[active] + level]
            )
            active = active[prefix_index.get_indexer(prefixes[active]) >= 0]
        group_ids = (prefixes >> 16) % self.groups
        if self.slices > 1:
            group_ids = (
                group_ids * self.slices
                + (compute_window_hashes(hashes, self.depth)[starts] >> 16)
                % self.slices
            )
        return group_ids, np.bincount(active, minlength=len(starts)) > 0


def partition_by_prefix(
    passages: DataFrame,
    depth: int,
    n_suffixes: int,
    group_suffixes: int,
    max_prefixes: int = MAX_PREFIXES,
) -> PrefixPartition:
    """Build a partitioning scheme by finding frequent prefixes in one pass, at most `max_prefixes` per tree level.

    Each chunk reports only prefixes whose local frequency exceeds the threshold. Unreported occurrences add up to no
    more than that fraction of all suffixes, so an unextended prefix has a frequency of at most twice the threshold.
    """
    threshold = max(
        group_suffixes / (2 * _SUBTREES_PER_GROUP * max(n_suffixes, 1)),
        1 / max_prefixes,
    )

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            hashes = words.hashes()
            starts = words.window_starts(depth)
            prefixes = np.zeros(len(starts), np.uint64)
            count_threshold = threshold * len(starts)
            for level in range(depth):
                codes, distinct = pd.factorize(
                    extended(prefixes, hashes[starts + level])
                )
                counts = np.bincount(codes, minlength=len(distinct))
                columns = {
                    "prefix": distinct.astype(np.int64),
                    "length": np.full(len(counts), level + 1),
                    "n": counts,
                }
                yield pa.record_batch(columns).filter(counts > count_threshold)
                is_frequent = counts[codes] > count_threshold
                starts = starts[is_frequent]
                prefixes = distinct[codes[is_frequent]]

    partial_counts = passages.select("text").mapInArrow(
        count_prefixes, "prefix long, length long, n long"
    )
    totals = partial_counts.groupBy("prefix", "length").agg(F.sum("n").alias("n"))
    frequent_prefixes = totals.where(F.col("n") > threshold * n_suffixes).toArrow()
    n_groups = math.ceil(1 / (2 * _SUBTREES_PER_GROUP * threshold))
    return PrefixPartition(
        depth,
        frequent_prefixes["prefix"].to_numpy().astype(np.uint64),
        depth in frequent_prefixes["length"].to_numpy(),
        n_groups,
        max(1, round(n_suffixes / (n_groups * group_suffixes))),
    )


def find_later_occurrences(
    passages: DataFrame, partition: PrefixPartition, n_doc_groups: int
) -> DataFrame:
    """Return the leaves of deep internal nodes outside each node's first document, as `RUN_SCHEMA` envelopes.

    Runs are grouped by document. Each passage has a `doc_id`, a `start` word offset in that document, and its `text`.
    """

    def pack_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes, group_ids in _iter_suffixes(batches, partition, crowded=False):
            yield pack_records(suffixes, group_ids)

    def find_duplicates(suffixes: pa.RecordBatch) -> pa.RecordBatch:
        return _pack_leaves_as_runs(
            suffixes.take(_find_duplicate_leaves(suffixes, partition.depth)),
            n_doc_groups,
        )

    runs = apply_by_group(
        passages.mapInArrow(pack_suffixes, get_envelope_schema(_SUFFIX_SCHEMA)),
        _SUFFIX_SCHEMA,
        find_duplicates,
        get_envelope_schema(RUN_SCHEMA),
    )
    return (
        runs.union(_find_skewed_node_duplicates(passages, partition, n_doc_groups))
        if partition.has_crowded_nodes
        else runs
    )


def pack_by_document(runs: pa.RecordBatch, n_doc_groups: int) -> pa.RecordBatch:
    """Pack runs into envelopes, hash-partitioned by `doc_id`."""
    return pack_records(
        runs, pd.util.hash_array(runs["doc_id"].to_numpy()) % n_doc_groups
    )


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], partition: PrefixPartition, crowded: bool
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield suffixes truncated to the tree depth, with group IDs. `crowded` selects skewed or non-skewed nodes."""
    depth = partition.depth
    for chunk in iter_chunks(batches, _CHUNK_BYTES // depth):
        words = Words.of(chunk["text"])
        starts = words.window_starts(depth)
        group_ids, is_skewed = partition.place(words, starts)
        starts = starts[is_skewed == crowded]
        group_ids = group_ids[is_skewed == crowded]
        row_indices = words.owners[starts]
        positions = (
            chunk["start"].to_numpy()[row_indices] + starts - words.bounds[row_indices]
        )
        texts = words.joined(starts, np.full(len(starts), depth))
        yield pa.record_batch(
            [chunk["doc_id"].take(row_indices), positions.astype(np.int32), texts],
            _SUFFIX_SCHEMA,
        ), group_ids


def _find_duplicate_leaves(suffixes: pa.RecordBatch, depth: int) -> np.ndarray:
    """Return indices of suffixes found in an earlier document, pruning single-document branches level by level."""
    words, doc_ids = Words.of(suffixes["text"]), suffixes["doc_id"].to_numpy()
    paths = words.codes.reshape(-1, depth)
    leaves, nodes = np.arange(len(doc_ids)), np.zeros(len(doc_ids), np.int64)
    for level in range(depth):
        nodes, edges = pd.factorize(
            nodes * len(words.vocabulary) + paths[leaves, level]
        )
        min_doc_ids = np.full(len(edges), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, nodes, doc_ids)
        is_later = doc_ids > min_doc_ids[nodes]
        is_shared = (np.bincount(nodes[is_later], minlength=len(edges)) > 0)[nodes]
        leaves, nodes, doc_ids, is_later = (
            column[is_shared] for column in (leaves, nodes, doc_ids, is_later)
        )
    return leaves[is_later]


def _find_skewed_node_duplicates(
    passages: DataFrame, partition: PrefixPartition, n_doc_groups: int
) -> DataFrame:
    """Find duplicates under skewed nodes, which no prefix can split, by joining to each node's minimum `doc_id`."""

    def iter_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes, _ in _iter_suffixes(batches, partition, crowded=True):
            yield suffixes

    def pack_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_leaves_as_runs(batch, n_doc_groups)

    leaves = write_scratch_table(
        passages.mapInArrow(iter_leaves, "doc_id long, start int, text string"),
        "leaves",
    )
    nodes = broadcast_if_small(
        leaves.groupBy("text").agg(F.min("doc_id").alias("first_doc"))
    )
    duplicates = leaves.join(nodes, "text").where("doc_id > first_doc")
    return duplicates.select("doc_id", "start").mapInArrow(
        pack_leaves, get_envelope_schema(RUN_SCHEMA)
    )


def _pack_leaves_as_runs(leaves: pa.RecordBatch, n_doc_groups: int) -> pa.RecordBatch:
    runs = pa.record_batch(
        [leaves["doc_id"], leaves["start"], np.ones(len(leaves), np.int32)], RUN_SCHEMA
    )
    return pack_by_document(runs, n_doc_groups)
