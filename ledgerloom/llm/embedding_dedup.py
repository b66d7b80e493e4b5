"""Near-duplicate detection for embeddings using an inverted multi-index.

Each distinct vector is indexed in one cell of a product grid and probes as many of its nearest cells as the target
recall requires. It is shuffled once per probed region of neighbouring cells rather than once per cell. Query vectors
are compared with a cell's indexed vectors by exact cosine similarity, in tiles of bounded size, so a skewed cell is
spread across many tasks. Each tile emits link counts and spanning edges instead of every matching pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.multi_index import MultiIndex, normalize_rows, to_unit_vectors
from ledgerloom.llm.text import to_list_array, find_run_starts
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.graph.in_task import link_to_roots
from ledgerloom.operators.materialize import (
    broadcast_if_small,
    materialize,
    write_scratch_table,
)

SAMPLE_ROWS = 20_000
RECALL_QUERIES = 1000
TILE_ROWS = 1024

_SAMPLE_VALUES = 8_000_000  # Caps the sample's memory use for high-dimensional vectors.
_CELL_ROWS = 512  # Comparing a query with this many indexed vectors costs about as much as shuffling it.
_REGION_CELLS = 32  # Maximum cells per task. Cells in a grid row share a centroid, so the same queries probe them.
_CENTROID_RANGE = (4, 512)
_TILE_RESULT_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    target_recall: float = 0.98,
    sample_rows: int = SAMPLE_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id`, `kept` and `recall` for each (`vec_id`, `embedding`) input row.

    `n_links` counts the other rows found with cosine similarity of at least `min_cosine`, in double precision.
    `component_id` is the smallest id in the connected component, and that row is kept. The index is fitted on at most
    `sample_rows` vectors but covers all of them. `recall` is the fraction of true links the index finds, measured by
    brute-force search of `RECALL_QUERIES` queries against all vectors. It is null if the queries have no true links.

    Null, empty and zero vectors, vectors with a null or non-finite element, and rows with a null id are never
    linked. Only vectors of equal dimension are compared. Rows with the same id share their links.
    """
    if not (0 < min_cosine <= 1 and 0 < target_recall <= 1):
        raise ValueError("min_cosine and target_recall must be above 0 and at most 1")
    is_valid_expr = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    digest_expr = "struct(xxhash64(embedding), xxhash64(1, embedding))"
    hashed = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "embedding",
        f"IF(vec_id IS NOT NULL AND {is_valid_expr}, {digest_expr}, NULL) AS digest",
    )
    groups = hashed.where("digest IS NOT NULL").groupBy("digest", "embedding")
    distinct = write_scratch_table(
        groups.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "vectors",
    )
    dim_counts = distinct.groupBy(F.size("embedding").alias("length")).count()
    if (
        most_common_dim := dim_counts.orderBy(F.desc("count"), "length").first()
    ) is None:
        singletons = hashed.selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        return singletons.withColumns(
            {"kept": F.lit(True), "recall": F.lit(None).cast("double")}
        )

    fit_vectors = distinct.where(F.size("embedding") == most_common_dim["length"])
    index, n_probes, recall = _build_calibrated_index(
        fit_vectors, *most_common_dim, min_cosine, target_recall, sample_rows
    )
    region_size = min(index.size, _REGION_CELLS)
    links = materialize(
        _verify_candidates(
            _assign_cells(distinct, index, n_probes), region_size, min_cosine, tile_rows
        )
    )
    link_counts = links.groupBy(F.col("vec_id").alias("original")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = connected_components(links.selectExpr("vec_id AS src", "root AS dst"))
    duplicate_groups = distinct.where("copies > 1").selectExpr(
        "digest", "vec_id AS first", "copies"
    )
    return (
        hashed.join(broadcast_if_small(duplicate_groups), "digest", "left")
        .withColumn("original", F.expr("IF(digest IS NULL, NULL, nvl(first, vec_id))"))
        .join(broadcast_if_small(link_counts), "original", "left")
        .join(
            broadcast_if_small(components.selectExpr("node AS original", "component")),
            "original",
            "left",
        )
        .selectExpr(
            "vec_id", "nvl(n_links, 0) + nvl(copies, 1) - 1", "nvl(component, vec_id)"
        )
        .toDF("vec_id", "n_links", "component_id")
        .withColumns(
            {
                "kept": F.expr("vec_id <=> component_id"),
                "recall": F.lit(recall).cast("double"),
            }
        )
    )


def _build_calibrated_index(
    vectors: DataFrame,
    dimensions: int,
    n_rows: int,
    min_cosine: float,
    target_recall: float,
    sample_rows: int,
) -> tuple[MultiIndex, int, float | None]:
    """Fit an index and return it with the probe count needed for the target recall and the measured recall."""
    (ids, sample), rng = _sample_vectors(
        vectors, dimensions, n_rows, sample_rows
    ), np.random.default_rng(0)
    n_centroids = np.clip(math.ceil(math.sqrt(n_rows / _CELL_ROWS)), *_CENTROID_RANGE)
    index = MultiIndex.fit(sample, min(n_centroids, len(sample)), rng)
    ids = ids[:RECALL_QUERIES]
    queries = sample[:RECALL_QUERIES]
    true_hits = _count_probes_to_true_neighbours(
        vectors, index, ids, queries, min_cosine
    ).cumsum()
    borderline_hits = _count_probes_to_borderline_neighbours(
        index, queries, min_cosine, rng
    ).cumsum()
    n_probes = max(
        int(np.searchsorted(hits, target_recall * hits[-1]))
        for hits in (true_hits, borderline_hits)
    )
    return (
        index,
        n_probes,
        float(true_hits[: n_probes + 1][-1] / true_hits[-1]) if true_hits[-1] else None,
    )


def _sample_vectors(
    vectors: DataFrame, dimensions: int, n_rows: int, sample_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and unit vectors of the rows with the smallest hashes. A pre-filter limits the sort's input."""
    sample_size = max(1, min(sample_rows, _SAMPLE_VALUES // dimensions))
    prefiltered = vectors.where(
        F.col("digest.col1") / 2.0**64 + 0.5 <= (1.2 * sample_size + 50) / n_rows
    )
    sample = (
        prefiltered.orderBy("digest")
        .limit(sample_size)
        .select("vec_id", "embedding")
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), to_unit_vectors(
        sample["embedding"].combine_chunks(), dimensions
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_ROWS):
            block = batch.slice(start, TILE_ROWS)
            yield block, to_unit_vectors(block["embedding"], dimensions)


def _count_probes_to_true_neighbours(
    vectors: DataFrame,
    index: MultiIndex,
    ids: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return a histogram of the number of probes needed to reach each true neighbour of the queries."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(index.size**2 + 1, np.int64)
        for block, unit_vectors in _iter_blocks(batches, index.dimensions):
            is_neighbour = (queries @ unit_vectors.T >= min_cosine) & (
                ids[:, None] != block["vec_id"].to_numpy()
            )
            primary_cells = index.nearest_cells(unit_vectors, 1)[:, 0]
            for query_idx in np.flatnonzero(is_neighbour.any(axis=1)):
                cells, counts = np.unique(
                    primary_cells[is_neighbour[query_idx]], return_counts=True
                )
                np.add.at(histogram, index.steps_to(queries[query_idx], cells), counts)
        yield pa.record_batch(
            {"steps": np.flatnonzero(histogram), "links": histogram[histogram > 0]}
        )

    histograms = vectors.select("vec_id", "embedding").mapInArrow(
        search_partition, "steps long, links long"
    )
    probe_counts, link_counts = (
        column.to_numpy()
        for column in histograms.groupBy("steps").sum("links").toArrow().columns
    )
    return np.bincount(probe_counts, link_counts, 1)


def _count_probes_to_borderline_neighbours(
    index: MultiIndex, queries: np.ndarray, min_cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return the probe histogram for synthetic neighbours at the threshold, so dense clusters don't mask hard pairs."""
    probe_counts = []
    for query in queries:
        noise = rng.normal(size=(4, len(query)))
        noise = normalize_rows(noise - np.outer(noise @ query, query))
        neighbours = min_cosine * query + math.sqrt(1 - min_cosine**2) * noise
        probe_counts.append(
            index.steps_to(query, index.nearest_cells(neighbours, 1)[:, 0])
        )
    return np.bincount(np.concatenate(probe_counts))


def _assign_cells(vectors: DataFrame, index: MultiIndex, n_probes: int) -> DataFrame:
    """Add the `cells` that each vector probes. The first is its primary cell, where it is indexed."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, unit_vectors in _iter_blocks(batches, index.dimensions):
            cells = index.nearest_cells(unit_vectors, n_probes)
            yield block.append_column(
                "cells",
                to_list_array(cells.ravel(), np.arange(len(cells) + 1) * n_probes),
            )

    vectors = vectors.select("vec_id", "copies", "embedding")
    return write_scratch_table(
        vectors.mapInArrow(add_cells, f"{vectors.schema.toDDL()}, cells array<int>"),
        "index",
    )


def _verify_candidates(
    indexed: DataFrame, region_size: int, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Verify candidates by exact cosine and return each linked vector's link count and `root` per tile block."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["vec_id"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        summaries = (
            _summarise_links(ids, copy_counts, *links)
            for links in _find_tile_links(tile, min_cosine)
        )
        return pa.concat_tables(
            [_TILE_RESULT_SCHEMA.empty_table(), *summaries]
        ).combine_chunks()

    tiles = _assign_tiles(indexed, region_size, tile_rows).groupBy(
        "length", "region", "tile"
    )
    return tiles.applyInArrow(verify_tile, "vec_id long, root long, n_links long")


def _assign_tiles(indexed: DataFrame, region_size: int, tile_rows: int) -> DataFrame:
    """Replicate each vector to every tile where it is indexed (`is_resident`), a query (`is_visitor`) or both.

    A region is `region_size` consecutive cells. Its indexed vectors are hashed into buckets with at most about
    `tile_rows` rows per cell, and its queries into buckets with a bounded number of probes. Each pair of an indexed
    bucket and a query bucket forms a tile.
    """
    probes = indexed.selectExpr(
        "size(embedding) AS length", "posexplode(cells) AS (step, cell)"
    )
    cell_stats = probes.groupBy("length", "cell").agg(
        F.expr("count_if(step = 0) AS residents"), F.count("*").alias("n")
    )
    region_buckets = cell_stats.where("residents > 0").groupBy(
        "length", F.expr(f"cell DIV {region_size}").alias("region")
    )
    region_buckets = region_buckets.agg(
        F.ceil(F.max("residents") / tile_rows).alias("resident_parts"),
        F.ceil(F.sum("n") / (_REGION_CELLS * tile_rows)).alias("visitor_parts"),
    )
    region_expr = f"explode(array_distinct(transform(cells, cell -> cell DIV {region_size}))) AS region"
    query_tiles = "sequence(visitor_part, visitor_part + (resident_parts - 1) * visitor_parts, visitor_parts)"
    indexed_tiles = "sequence(resident_part * visitor_parts, (resident_part + 1) * visitor_parts - 1)"
    return (
        indexed.selectExpr("*", "size(embedding) AS length", region_expr)
        .join(broadcast_if_small(region_buckets), ["length", "region"])
        .selectExpr(
            "*",
            f"IF(cells[0] DIV {region_size} = region, pmod(xxhash64(vec_id), resident_parts), NULL) AS resident_part",
            "pmod(xxhash64(vec_id), visitor_parts) AS visitor_part",
        )
        .selectExpr(
            "*",
            f"explode(array_union({query_tiles}, nvl({indexed_tiles}, array()))) AS tile",
        )
        .withColumn("is_resident", F.expr("tile DIV visitor_parts <=> resident_part"))
        .selectExpr(
            *(
                "length",
                "region",
                "tile",
                "vec_id",
                "copies",
                "embedding",
                "is_resident",
            ),
            "tile % visitor_parts = visitor_part AS is_visitor",
            f"filter(cells, (cell, step) -> is_resident OR step = 0 OR cell DIV {region_size} = region) AS cells",
        )
    )


def _find_tile_links(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching (query, indexed) vector pairs, one cell and query block at a time."""
    is_indexed, is_query, ids = (
        tile[name].to_numpy() for name in ("is_resident", "is_visitor", "vec_id")
    )
    embeddings = tile["embedding"].combine_chunks()
    cells = tile["cells"].combine_chunks()
    probe_rows = cells.value_parent_indices().to_numpy().astype(np.int64)
    probe_cells = cells.flatten().to_numpy()
    primary_cells = probe_cells[find_run_starts(probe_rows)]
    probe_keys = pd.Index(probe_rows << 32 | probe_cells)
    dimensions = tile["length"][0].as_py()
    for cell in np.unique(primary_cells[is_indexed]):
        indexed_rows = np.flatnonzero(is_indexed & (primary_cells == cell))
        query_rows = probe_rows[(probe_cells == cell) & is_query[probe_rows]]
        indexed_vectors = to_unit_vectors(embeddings.take(indexed_rows), dimensions)
        for start in range(0, len(query_rows), TILE_ROWS):
            block = query_rows[start : start + TILE_ROWS]
            matches = np.nonzero(
                to_unit_vectors(embeddings.take(block), dimensions) @ indexed_vectors.T
                >= min_cosine
            )
            src_rows = block[matches[0]]
            dst_rows = indexed_rows[matches[1]]
            # Vectors that probe each other's primary cell match twice. Keep the match whose query has the smaller id.
            is_mutual = (
                probe_keys.get_indexer(dst_rows << 32 | primary_cells[src_rows]) >= 0
            )
            keep_mask = np.where(
                is_mutual, ids[src_rows] < ids[dst_rows], ids[src_rows] != ids[dst_rows]
            )
            if keep_mask.any():
                yield src_rows[keep_mask], dst_rows[keep_mask]


def _summarise_links(
    ids: np.ndarray, copy_counts: np.ndarray, src_rows: np.ndarray, dst_rows: np.ndarray
) -> pa.Table:
    src, dst = ids[src_rows], ids[dst_rows]
    roots = link_to_roots(
        pa.table({"src": src, "dst": dst, "src_rank": src, "dst_rank": dst})
    )
    endpoints = pd.Index(roots["node"].to_numpy()).get_indexer(
        np.concatenate([src, dst])
    )
    n_links = np.bincount(
        endpoints,
        np.concatenate([copy_counts[dst_rows], copy_counts[src_rows]]),
        len(roots),
    )
    return pa.table(
        [roots["node"], roots["root"], n_links.astype(np.int64)],
        schema=_TILE_RESULT_SCHEMA,
    )
