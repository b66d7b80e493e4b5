"""Remove long passages that appear in an earlier document, using prefix-partitioned suffix trees.

Most suffixes branch near the root and never reach a deep node, so a prefilter excludes them from the trees.
Each window is represented by an anchor, the shorter n-gram within it that has the minimum hash (winnowing: Schleimer,
Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window with a unique anchor has no duplicate and
can safely be skipped. The prefilter only selects candidates; the trees compare the actual words. Leaves of deep nodes
at consecutive positions are merged into maximal repeats.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.parcels import apply_by_group, pack_records, get_envelope_schema
from ledgerloom.llm.suffix_trees import (
    MAX_PREFIXES,
    RUN_SCHEMA,
    pack_by_document,
    find_later_occurrences,
    partition_by_prefix,
)
from ledgerloom.llm.text import (
    Words,
    to_list_array,
    sizes_to_offsets,
    iter_chunks,
    find_run_starts,
    select_texts,
    compute_window_hashes,
)
from ledgerloom.operators.keys import sparse_join
from ledgerloom.operators.materialize import write_scratch_table

GROUP_WORDS = 2_500_000
_ANCHOR_SCHEMA = pa.schema(
    [*RUN_SCHEMA, ("tag", pa.int32()), ("is_repeated", pa.bool_())]
)
_BYTES_PER_WORD = 6  # Only used to size prefilter groups; text with one-letter words makes them three times as large.


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    group_words: int = GROUP_WORDS,
    max_prefixes: int = MAX_PREFIXES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_removed`, maximal `repeats` and deduplicated `text`.

    A word is removed if it is part of `min_words` consecutive words that also occur in the original text of a document
    with a smaller ID. Repeats within one document are kept. Each repeat is a zero-based word range [`start`, `stop`).
    The remaining words are joined with single spaces. Each task holds about `group_words` words at a time.

    No words are removed from null or empty texts, or those shorter than `min_words`. Rows with a null ID are excluded
    from matching. Rows with the same ID count as one document: a repeat position in any of them is removed from all.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_texts(docs)
    keyed_texts = texts.where("doc_id IS NOT NULL")
    n_bytes = keyed_texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_groups = math.ceil(n_bytes / (_BYTES_PER_WORD * group_words))

    passages = _extract_passages(
        keyed_texts,
        _merge_runs(_find_candidate_runs(keyed_texts, min_words, n_groups)),
        min_words,
    )
    n_suffixes = passages.agg(F.sum("count")).first()[0] or 0
    partition = partition_by_prefix(
        passages,
        min_words,
        n_suffixes,
        math.ceil(group_words / min_words),
        max_prefixes,
    )
    repeats = _merge_runs(find_later_occurrences(passages, partition, n_groups))
    return _strip_repeats(sparse_join(texts, repeats, "doc_id", "left"), min_words)


def _find_candidate_runs(texts: DataFrame, width: int, n_groups: int) -> DataFrame:
    """Return envelopes containing the runs of windows whose anchor occurs more than once."""
    anchor_words = math.ceil(0.6 * width)

    def pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            ngram_hashes = compute_window_hashes(words.hashes(), anchor_words)
            starts = words.window_starts(width)
            min_hashes = ngram_hashes.copy()
            for offset in range(1, width - anchor_words + 1):
                np.minimum(
                    min_hashes[:-offset],
                    ngram_hashes[offset:],
                    out=min_hashes[:-offset],
                )
            row_indices = words.owners
            run_starts = find_run_starts(min_hashes[starts], row_indices[starts])
            counts = np.diff(run_starts, append=len(starts))
            starts = starts[run_starts]
            anchors, doc_ids = (
                min_hashes[starts],
                chunk["doc_id"].to_numpy()[row_indices[starts]],
            )
            positions = starts - words.bounds[row_indices[starts]]
            # One run per anchor and chunk is enough to match across chunks. Spread the rest over groups to avoid skew.
            is_repeated, is_redundant = (
                pd.Index(anchors).duplicated(keep) for keep in (False, "first")
            )
            shuffle_keys = np.where(
                is_redundant, pd.util.hash_array(doc_ids + positions), anchors >> 32
            )
            columns = [
                doc_ids,
                positions.astype(np.int32),
                counts.astype(np.int32),
                anchors.astype(np.int32),
            ]
            yield pack_records(
                pa.record_batch([*columns, is_repeated], _ANCHOR_SCHEMA),
                shuffle_keys % n_groups,
            )

    def keep_repeated(runs: pa.RecordBatch) -> pa.RecordBatch:
        has_duplicate_tag = pd.Index(runs["tag"].to_numpy()).duplicated(keep=False)
        repeated = runs.filter(
            has_duplicate_tag | runs["is_repeated"].to_numpy(zero_copy_only=False)
        )
        return pack_by_document(repeated.select(RUN_SCHEMA.names), n_groups)

    # A run's shuffle key depends on its chunk, so a retried task must see its rows in the same order.
    envelopes = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_anchors, get_envelope_schema(_ANCHOR_SCHEMA)
    )
    return apply_by_group(
        envelopes, _ANCHOR_SCHEMA, keep_repeated, get_envelope_schema(RUN_SCHEMA)
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent runs, returning one row per document with their `starts` and `counts`."""

    def merge_intervals(runs: pa.RecordBatch) -> pa.RecordBatch:
        doc_indices, doc_ids = pd.factorize(runs["doc_id"].to_numpy())
        starts = doc_indices.astype(np.int64) << 32 | runs["start"].to_numpy()
        starts, stops = np.sort(starts), np.sort(starts + runs["count"].to_numpy())
        is_gap = starts[1:] > stops[:-1]
        starts, stops = starts[np.append(True, is_gap)], stops[np.append(is_gap, True)]
        offsets = sizes_to_offsets(np.bincount(starts >> 32))
        list_arrays = [
            to_list_array(values.astype(np.int32), offsets)
            for values in (starts, stops - starts)
        ]
        return pa.record_batch([doc_ids, *list_arrays], ["doc_id", "starts", "counts"])

    return apply_by_group(
        runs,
        RUN_SCHEMA,
        merge_intervals,
        "doc_id long, starts array<int>, counts array<int>",
    )


def _extract_passages(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Write each run's text to a scratch table, clustering similar passages so that their suffixes compress well."""

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            row_indices, starts, counts = _flatten_runs(chunk)
            # Clip each run, since it may come from a longer text with the same ID.
            counts = np.minimum(
                counts, words.sizes[row_indices] - width + 1 - starts
            ).astype(np.int32)
            row_indices, starts, counts = (
                column[counts > 0] for column in (row_indices, starts, counts)
            )
            offsets = words.bounds[row_indices] + starts
            window_hashes = np.append(
                compute_window_hashes(words.hashes(), width).astype(np.int64), 0
            )
            min_hashes = np.minimum.reduceat(
                window_hashes, np.column_stack([offsets, offsets + counts]).ravel()
            )[::2]
            columns = [
                chunk["doc_id"].take(row_indices),
                starts,
                counts,
                words.joined(offsets, counts + width - 1),
                min_hashes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "count", "text", "likeness"]
            )

    passages = sparse_join(texts, runs, "doc_id", "inner")
    passages = passages.mapInArrow(
        slice_passages, "doc_id long, start int, count int, text string, likeness long"
    )
    clustered = passages.hint("rebalance", "likeness").sortWithinPartitions(
        "likeness", "doc_id", "start"
    )
    return write_scratch_table(clustered.drop("likeness"), "passages")


def _strip_repeats(texts: DataFrame, width: int) -> DataFrame:
    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            row_indices, starts, counts = _flatten_runs(chunk)
            stops = starts + counts + width - 1
            span_bounds = (
                words.bounds[row_indices] + np.minimum(bound, words.sizes[row_indices])
                for bound in (starts, stops)
            )
            start_counts, stop_counts = (
                np.bincount(bound, minlength=len(words.codes) + 1)
                for bound in span_bounds
            )
            keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
            kept_words = Words(
                words.vocabulary,
                words.codes[keep_mask],
                sizes_to_offsets(keep_mask)[words.bounds],
            )
            new_columns = {
                "n_words": words.sizes,
                "n_removed": words.sizes - kept_words.sizes,
            }
            new_columns["text"] = kept_words.joined(
                kept_words.bounds[:-1], kept_words.sizes
            )
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", "starts", "counts")}
                | new_columns
            )

    output_schema = "doc_id long, starts array<int>, counts array<int>, n_words long, n_removed long, text string"
    repeats_expr = f"zip_with(starts, counts, (at, n) -> named_struct('start', at, 'stop', at + n + {width - 1}))"
    cleaned = texts.mapInArrow(remove_spans, output_schema)
    return cleaned.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"nvl({repeats_expr}, array()) AS repeats",
        "text",
    )


def _flatten_runs(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and count of every run in a chunk of documents."""
    row_indices = np.repeat(
        np.arange(len(chunk)), chunk["starts"].value_lengths().fill_null(0).to_numpy()
    )
    return (
        row_indices,
        chunk["starts"].flatten().to_numpy(),
        chunk["counts"].flatten().to_numpy(),
    )
