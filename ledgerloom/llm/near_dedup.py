"""Near-duplicate detection by min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

The probability that two sets have the same minimum under a random permutation equals their Jaccard similarity, and
likewise for the maximum. Keeping both doubles the signature length at the same hashing cost, and since the two are
negatively correlated, the estimate is unbiased with lower variance. Signatures are split into LSH bands, and documents
that match in any band are compared on their full shingle sets.

Buckets can be heavily skewed (one can hold a third of the corpus), so no step enumerates all pairs in a bucket:

1. Documents with identical shingle sets are deduplicated.
2. Buckets with the same minimum document ID form a cell. Cells are partitioned into blocks of bounded size, and each
   block yields a spanning forest of its similarity graph.
3. If a multi-block cell still has several components, documents that could have an edge to another component
   are compared with the rest of the cell, one pair of blocks (a tile) at a time. Every pair in a bucket is resolved.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.parcels import apply_by_group, pack_records, get_envelope_schema
from ledgerloom.llm.text import (
    Words,
    to_list_array,
    sizes_to_offsets,
    iter_chunks,
    select_texts,
    compute_window_hashes,
)
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.keys import sparse_join
from ledgerloom.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    estimate_partition_count,
    write_scratch_table,
)

_CACHED_BYTES = (
    2**19
)  # Text chunk size that keeps the shingles in the CPU cache across all permutations.
_BLOCK_DOCUMENTS = 128
_GROUP_SHINGLES = 500_000
_SHINGLE_SCHEMA = pa.schema(
    {
        "shingle": pa.int64(),
        "is_shared": pa.bool_(),
        "label": pa.int64(),
        "key": pa.int64(),
        "n_shingles": pa.int64(),
    }
)
_PRIVATE_COUNT_SCHEMA = "key long, n_shingles long, private long"


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    The defaults give 40 bands, with a false negative rate of five per million at exactly 80% similarity.
    `block_shingles` limits how many shingles one task compares at a time.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 120
    band_values: int = 6
    block_shingles: int = 100_000
    seed: int = 0

    def __post_init__(self):
        if (
            self.permutations % self.band_values
            or self.shingle_words < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "bands must divide the permutations, shingles need a word, and min_percent is 1 to 100"
            )

    def shingle_sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle is hashed whole."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = compute_window_hashes(hashes, self.shingle_words)
        shingle_sets = []
        for start, size in zip(words.bounds.tolist(), words.sizes.tolist()):
            if size < self.shingle_words:
                shingle_sets.append(
                    compute_window_hashes(hashes[start : start + size], size)[:1]
                )
            else:
                sorted_shingles = np.sort(
                    shingles[start : start + size - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: its minimum under each permutation, then its maxima. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
        values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        scales, shifts = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.permutations), dtype=np.uint32
        )
        extrema = np.zeros((2, self.permutations, len(shingle_sets)), np.uint32)
        for i in range(self.permutations):
            permuted = values * (scales[i] | 1) + shifts[i]
            extrema[0, i, sizes > 0] = np.minimum.reduceat(permuted, starts)
            extrema[1, i, sizes > 0] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(-1, len(shingle_sets)).T

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band to a bucket key. No band holds both extrema of a permutation, so its values are independent."""
        weights = np.random.default_rng(self.seed + 1).integers(
            2**64, size=signatures.shape[1], dtype=np.uint64
        )
        return (
            (signatures * (weights | 1))
            .reshape(len(signatures), -1, self.band_values)
            .sum(axis=2)
        )


def find_near_duplicates(
    docs_df: DataFrame, scheme: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum ID in its component) and `kept` for each document.

    Shingling ignores ASCII case. Texts without words never match. Rows with a null ID never match either: they get a
    null component and are kept. Rows with the same ID are treated as one document with the edges of all its texts.
    """
    texts_df = select_texts(docs_df)
    sketches_df = write_scratch_table(_compute_sketches(texts_df, scheme), "sketches")
    # Partition materialized tables according to corpus size. Tile comparisons use all of the session's shuffle partitions.
    total_hashes = F.sum(
        F.col("n_shingles") + 2 * scheme.permutations // scheme.band_values
    )
    num_partitions = estimate_partition_count(
        docs_df.sparkSession, sketches_df.agg(total_hashes).first()[0] or 0
    )
    digest_groups_df = (
        sketches_df.dropna()
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    )
    sketches_df = sketches_df.join(
        broadcast_if_small(
            digest_groups_df.where("rows > 1").drop("rows").coalesce(num_partitions)
        ),
        "digest",
        "left",
    )
    sketches_df = sketches_df.withColumn("original", F.coalesce("first", "doc_id"))

    members_df = _assign_lsh_buckets(
        sketches_df.where("doc_id = original AND n_shingles > 0"),
        scheme,
        num_partitions,
    )
    candidates_df = sparse_join(
        texts_df,
        members_df.select("doc_id").distinct().coalesce(num_partitions),
        "doc_id",
        "left_semi",
    )
    candidates_df = write_scratch_table(
        candidates_df.distinct().coalesce(num_partitions), "candidates"
    )
    blocks_df = members_df.selectExpr(
        "doc_id",
        "doc_id AS label",
        "cell",
        "pmod(xxhash64(cell, doc_id), blocks) AS tile",
    )
    labels_df = _compute_component_labels(
        _find_verified_edges(blocks_df, candidates_df, scheme), num_partitions
    )

    multi_block_df = _join_component_labels(
        members_df.where("blocks > 1"), labels_df, "doc_id"
    )
    labeled_df = _join_component_labels(sketches_df, labels_df, "original")
    if (
        tiles_df := _build_cross_block_tiles(
            multi_block_df, candidates_df, scheme, num_partitions
        )
    ) is not None:
        labeled_df = _join_component_labels(
            labeled_df,
            _compute_component_labels(
                _find_verified_edges(tiles_df, candidates_df, scheme), num_partitions
            ),
            "label",
        )
    return labeled_df.selectExpr(
        "doc_id", "n_shingles", "label AS component_id", "doc_id <=> label AS kept"
    )


def drop_near_duplicates(
    docs_df: DataFrame, scheme: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Deduplicate `docs_df`, keeping the document with the minimum ID in each `find_near_duplicates` component."""
    duplicate_ids_df = (
        find_near_duplicates(docs_df, scheme).where("NOT kept").select("doc_id")
    )
    keyed_df = docs_df.selectExpr("CAST(doc_id AS long) AS doc_id", "struct(*) AS row")
    return sparse_join(keyed_df, duplicate_ids_df, "doc_id", "left_anti").select(
        "row.*"
    )


def _compute_sketches(texts_df: DataFrame, scheme: MinMaxHash) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CACHED_BYTES):
            shingle_sets = scheme.shingle_sets(chunk["text"])
            bands = scheme.bands(scheme.signatures(shingle_sets)).astype(np.int64)
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": to_list_array(
                        bands.ravel(), np.arange(len(shingle_sets) + 1) * bands.shape[1]
                    ),
                }
            )

    return texts_df.mapInArrow(
        sketch_partition,
        "doc_id long, n_shingles long, digest binary, bands array<long>",
    )


def _assign_lsh_buckets(
    sketches_df: DataFrame, scheme: MinMaxHash, num_partitions: int
) -> DataFrame:
    """Return one row per document and `cell` it belongs to, with the number of `blocks` the cell needs."""
    exploded_df = sketches_df.selectExpr(
        "doc_id", "n_shingles", "explode(bands) AS bucket"
    )
    buckets_df = exploded_df.groupBy("bucket").agg(
        F.min("doc_id").alias("cell"), F.max("doc_id").alias("last")
    )
    shared_buckets_df = broadcast_if_small(
        buckets_df.where("cell < last").drop("last").coalesce(num_partitions)
    )
    members_df = (
        exploded_df.join(shared_buckets_df, "bucket")
        .select("cell", "doc_id", "n_shingles")
        .distinct()
    )
    members_df = materialize(members_df.coalesce(num_partitions))
    required_blocks = F.greatest(
        F.sum("n_shingles") / scheme.block_shingles, F.count("*") / _BLOCK_DOCUMENTS
    )
    block_counts_df = members_df.groupBy("cell").agg(
        F.ceil(required_blocks).alias("blocks")
    )
    return members_df.join(
        broadcast_if_small(block_counts_df.coalesce(num_partitions)), "cell"
    )


def _compute_component_labels(edges_df: DataFrame, num_partitions: int) -> DataFrame:
    return broadcast_if_small(
        connected_components(edges_df)
        .select("node", "component")
        .coalesce(num_partitions)
    )


def _join_component_labels(
    df: DataFrame, labels_df: DataFrame, node_col: str
) -> DataFrame:
    """Set `label` to the component of the document ID in `node_col`, falling back to the ID itself."""
    joined_df = df.join(labels_df, F.col(node_col) == F.col("node"), "left")
    return joined_df.withColumn("label", F.coalesce("component", node_col)).drop(
        "node", "component"
    )


def _find_verified_edges(
    tiles_df: DataFrame, texts_df: DataFrame, scheme: MinMaxHash
) -> DataFrame:
    """Return a spanning forest over the labels in each tile of a cell, verified by exact Jaccard similarity."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = scheme.shingle_sets(tile["text"].combine_chunks())
        labels = tile["label"].to_numpy()
        merged_labels = _merge_similar_labels(
            shingle_sets, labels.copy(), scheme.min_percent
        )
        return pa.table({"src": labels, "dst": merged_labels}).filter(
            labels != merged_labels
        )

    return (
        tiles_df.join(texts_df, "doc_id")
        .groupBy("cell", "tile")
        .applyInArrow(find_tile_edges, "src long, dst long")
    )


def _merge_similar_labels(
    shingle_sets: list[np.ndarray], labels: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge the labels of similar sets in place, keeping the minimum label of each component.

    The set with the highest mean shingle frequency is compared with all others first. Sets already in its component
    are then skipped, since they need no edges between them. A cluster of near duplicates thus costs about one pass.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = sizes_to_offsets(sizes)
    _, codes, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_candidate = (
        100 * np.add.reduceat(doc_freqs[codes] > 1, offsets[:-1]) >= min_percent * sizes
    )
    order = np.argsort(-np.add.reduceat(doc_freqs[codes], offsets[:-1]) / sizes)
    order = order[is_candidate[order]]
    shingle_mask = np.zeros(len(doc_freqs), np.int64)
    for member in order:
        if member == order[0] or labels[member] != labels[order[0]]:
            member_codes = codes[offsets[member] : offsets[member + 1]]
            shingle_mask[member_codes] = 1
            intersection_sizes = np.add.reduceat(shingle_mask[codes], offsets[:-1])
            shingle_mask[member_codes] = 0
            matched_labels = labels[
                100 * intersection_sizes
                >= min_percent * (sizes + sizes[member] - intersection_sizes)
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels


def _build_cross_block_tiles(
    members_df: DataFrame, texts_df: DataFrame, scheme: MinMaxHash, num_partitions: int
) -> DataFrame | None:
    """Pair each non-core block with every other block in its cell, or return None if there are no non-core blocks.

    The core is the cell's largest component. Non-core blocks, counted by `stray_blocks`, are numbered first.
    """
    members_df = _find_multi_component_members(members_df, scheme, num_partitions)
    if members_df is not None:
        members_df = _find_multi_component_members(
            _prune_by_private_shingles(members_df, texts_df, scheme, num_partitions),
            scheme,
            num_partitions,
        )
    if members_df is None:
        return None
    hash_expr = "xxhash64(cell, doc_id)"
    block_expr = f"IF(label = core, stray_blocks + pmod({hash_expr}, core_blocks), pmod({hash_expr}, stray_blocks))"
    partners_expr = "sequence(0L, stray_blocks + IF(label = core, 0, core_blocks) - 1)"
    block_pairs_df = members_df.selectExpr(
        "doc_id",
        "label",
        "cell",
        f"{block_expr} AS block",
        f"explode({partners_expr}) AS partner",
    )
    return block_pairs_df.withColumn(
        "tile",
        F.expr("shiftleft(least(block, partner), 32) + greatest(block, partner)"),
    )


def _find_multi_component_members(
    members_df: DataFrame, scheme: MinMaxHash, num_partitions: int
) -> DataFrame | None:
    """Return members of multi-component cells, with the largest component (`core`) and block counts; None if empty."""
    members_df = members_df.select("cell", "doc_id", "n_shingles", "label")
    component_sizes_df = members_df.groupBy("cell", "label").agg(
        (F.sum("n_shingles") / scheme.block_shingles).alias("load")
    )
    cells_df = component_sizes_df.groupBy("cell").agg(
        F.expr("max_by(label, struct(load, label)) AS core"),
        F.expr("ceil(max(load)) AS core_blocks"),
        F.expr("ceil(sum(load) - max(load)) AS stray_blocks"),
    )
    multi_component_df, metrics = materialize_with_metrics(
        cells_df.where("stray_blocks > 0").coalesce(num_partitions), cells=F.count("*")
    )
    return (
        members_df.join(broadcast_if_small(multi_component_df), "cell")
        if metrics["cells"]
        else None
    )


def _prune_by_private_shingles(
    members_df: DataFrame, texts_df: DataFrame, scheme: MinMaxHash, num_partitions: int
) -> DataFrame:
    """Drop members with too many private shingles (found in no other component) to match another component.

    This exact bound prunes, in linear time, the skewed buckets caused by shared boilerplate. A shingle repeated in
    a chunk is shuffled once and marked as shared, which reduces skew from hot shingles and never drops a true match.
    """
    labeled_df, metrics = materialize_with_metrics(
        members_df.groupBy("doc_id", "label")
        .agg(F.max("n_shingles").alias("n"))
        .coalesce(num_partitions),
        shingles=F.sum("n"),
    )
    num_groups = math.ceil(metrics["shingles"] / _GROUP_SHINGLES)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = scheme.shingle_sets(chunk["text"])
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            shingles, first_indices, counts = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[first_indices]
            columns = [
                counts > 1,
                chunk["label"].take(doc_indices),
                chunk["key"].take(doc_indices),
                sizes[doc_indices],
            ]
            yield pack_records(
                pa.record_batch([shingles.view(np.int64), *columns], _SHINGLE_SCHEMA),
                (shingles >> 32) % num_groups,
            )

    def count_private_shingles(records: pa.RecordBatch) -> pa.RecordBatch:
        shingles_pdf = records.to_pandas(use_threads=False)
        by_shingle = shingles_pdf.groupby("shingle")
        is_private = (
            by_shingle.label.transform("min") == by_shingle.label.transform("max")
        ) & ~by_shingle.is_shared.transform("any")
        counts_pdf = (
            shingles_pdf[is_private]
            .groupby(["key", "n_shingles"])
            .size()
            .reset_index(name="private")
        )
        return pa.RecordBatch.from_pandas(counts_pdf)

    keyed_df = texts_df.join(broadcast_if_small(labeled_df), "doc_id").withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    partial_counts_df = apply_by_group(
        keyed_df.mapInArrow(partition_shingles, get_envelope_schema(_SHINGLE_SCHEMA)),
        _SHINGLE_SCHEMA,
        count_private_shingles,
        _PRIVATE_COUNT_SCHEMA,
    )
    totals_df = partial_counts_df.groupBy("key", "n_shingles").agg(
        F.sum("private").alias("private")
    )
    pruned_keys_df = totals_df.where(
        f"100 * (n_shingles - private) < {scheme.min_percent} * n_shingles"
    ).select("key")
    candidate_ids_df = keyed_df.join(
        broadcast_if_small(pruned_keys_df.coalesce(num_partitions)), "key", "left_anti"
    ).select("doc_id")
    return members_df.join(
        broadcast_if_small(candidate_ids_df.coalesce(num_partitions)),
        "doc_id",
        "left_semi",
    )
