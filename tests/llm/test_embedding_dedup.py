import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.embedding_dedup import find_embedding_duplicates
from ledgerloom.llm.multi_index import MultiIndex, normalize_rows
from tests.llm.support import make_corpus, get_component_ids
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so its cosine similarity to the original is `cosine`."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def compute_exact_adjacency(vectors: np.ndarray) -> np.ndarray:
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_traversal_visits_cells_in_distance_order():
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(200, 9)))
    index = MultiIndex.fit(vectors, 6, rng)
    centroids = np.array(
        [
            np.concatenate([first, second])
            for first in index.first
            for second in index.second
        ]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for count in (1, 4, 36):
        assert (
            index.nearest_cells(vectors, count) == cells_by_distance[:, :count]
        ).all()
    assert index.steps_to(vectors[0], cells_by_distance[0]).tolist() == list(
        range(1, 37)
    )


def test_meets_recall_target_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(2000, 32)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:1000], 0.9001, rng),
            rotate_vectors(base[1000:], 0.8999, rng),
        ]
    )
    df = find_embedding_duplicates(
        make_corpus(spark, enumerate(vectors.tolist()), SCHEMA), sample_rows=1000
    ).orderBy("vec_id")
    actual = df.toPandas()
    expected = compute_exact_adjacency(vectors).sum(axis=1)
    assert (actual.n_links <= expected).all()
    assert actual.n_links.sum() / expected.sum() >= 0.97 and actual.recall[0] >= 0.98


@pytest.mark.parametrize("tile_rows", [100, 20])
def test_counts_each_link_once_when_dense_clusters_span_tiles(spark, tile_rows):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(600, 24)))
    cluster = rotate_vectors(np.tile(base[0], (300, 1)), 0.99, rng)
    vectors = np.vstack(
        [base, cluster, np.tile(cluster[:2], (100, 1)), 1e200 * base[1:20]]
    )
    adjacency = compute_exact_adjacency(vectors)
    component_ids = get_component_ids(range(len(vectors)), zip(*np.nonzero(adjacency)))
    actual = find_embedding_duplicates(
        make_corpus(spark, enumerate(vectors.tolist()), SCHEMA), tile_rows=tile_rows
    )
    assert_same_rows(
        actual.drop("recall"),
        [
            (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
            for n in component_ids
        ],
    )


def test_invalid_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 0.0]] * 2
    valid = [[1.0, 0.0], [2.0, 0.1], [-1.0, 0.0], [1.0, 0.0, 0.0], [1.0, 0.0, 0.1]]
    rows = [
        *enumerate(invalid, 10),
        *enumerate(valid),
        (None, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
    ]
    singletons = [(n, 0, n, True) for n in (*range(10, 22), None)]
    linked = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 1, 2, True),
        (2, 1, 2, True),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert_same_rows(
        find_embedding_duplicates(make_corpus(spark, rows, SCHEMA)).drop("recall"),
        singletons + linked,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3.0])]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    assert_same_rows(
        find_embedding_duplicates(make_corpus(spark, rows, SCHEMA)),
        [(1, 0, 1, True, None)] * len(rows),
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir('sf0.01')}/embeddings.parquet").collect()
    link_counts = (
        compute_exact_adjacency(np.array([row.embedding for row in rows]))
        .sum(axis=1)
        .tolist()
    )
    actual = queries.embedding_duplicate_groups(spark, sample_dir("sf0.01")).select(
        "vec_id", "n_links"
    )
    assert_same_rows(actual, zip((row.vec_id for row in rows), link_counts))
