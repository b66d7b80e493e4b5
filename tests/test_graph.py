"""Test the graph operators with per-task edge limits small enough that components span multiple tasks."""

import itertools
import random
from unittest import mock

import pytest

from ledgerloom.operators import graph
from ledgerloom.operators.graph import reach
from ledgerloom.operators.materialize import LoopState
from tests.support import graphs
from tests.support.compare import assert_same_rows
from tests.support.tables import frame


def make_edge_case_graph(seed: int) -> list[tuple[bytes, bytes]]:
    """Build an edge list containing a long chain leading into a cycle, a hub, and a sparse random subgraph."""
    rng = random.Random(seed)
    chain, cycle, spokes, random_nodes = (
        [rng.randbytes(3) for _ in range(count)] for count in (150, 70, 80, 90)
    )
    chain.sort()
    edges = [*itertools.pairwise([*chain, *cycle, cycle[0]])]
    edges += [(b"", spoke) for spoke in spokes] + [
        (spoke, b"") for spoke in spokes[:30]
    ]
    edges += [tuple(rng.sample(random_nodes, 2)) for _ in range(130)]
    return list(dict.fromkeys(edges))


@pytest.mark.parametrize("task_edges", [25, 10**6])
def test_connected_components(spark, task_edges):
    edges = make_edge_case_graph(1)
    components_df = graph.connected_components(
        frame(spark, "src binary, dst binary", [*edges, (b"x", b"x")]), task_edges
    )
    assert_same_rows(components_df, graphs.find_connected_components(edges))


def test_connected_components_skips_extra_passes_when_few_edges_remain(wide_spark):
    edges = make_edge_case_graph(1)
    with mock.patch.object(
        LoopState, "store", autospec=True, side_effect=LoopState.store
    ) as store_spy:
        components_df = graph.connected_components(
            frame(wide_spark, "src binary, dst binary", edges)
        )
    assert store_spy.call_count == 1
    assert_same_rows(components_df, graphs.find_connected_components(edges))


@pytest.mark.parametrize(
    ("task_edges", "exact_steps"), [(60, 3), (60, 24), (10**6, 24)]
)
def test_strong_components_are_computed_per_scope(spark, task_edges, exact_steps):
    edges_by_scope = {
        b"a": make_edge_case_graph(2),
        b"b": make_edge_case_graph(2)[200:],
        b"c": [(b"1", b"2"), (b"2", b"1")],
    }
    rng = random.Random(7)
    ids = [bytes([i]) for i in range(60)]
    for scope in ids[:40]:
        edges_by_scope[scope] = {
            tuple(rng.sample(ids, 2)) for _ in range(rng.randrange(55, 120))
        }
    rows = [(scope, *edge) for scope, edges in edges_by_scope.items() for edge in edges]
    expected = [
        (scope, node, min(component), len(component))
        for scope, edges in edges_by_scope.items()
        for node, component in graphs.find_strongly_connected_components(edges).items()
    ]
    components_df = graph.strong_components(
        frame(spark, "scope binary, src binary, dst binary", rows),
        task_edges,
        exact_steps,
    )
    assert_same_rows(components_df, expected)


def test_label_propagation_converges_quickly_on_cycles_with_incoming_chains(
    spark, monkeypatch
):
    # Every large cycle links to one shared small cycle, so the graph is weakly connected and must be partitioned.
    cycle_length, edges = 400, [(b"drain", b"back"), (b"back", b"drain")]
    for cycle_id in range(8):
        nodes = [f"{cycle_id}-{i}".encode() for i in range(2 * cycle_length)]
        edges += itertools.pairwise([*nodes, nodes[cycle_length], b"drain"])
    step_counter = itertools.count()
    original_store = LoopState.store

    def store_with_step_limit(state, df, **aggregates):
        assert "changes" not in aggregates or next(step_counter) < 60, "too many steps"
        return original_store(state, df, **aggregates)

    monkeypatch.setattr(LoopState, "store", store_with_step_limit)
    edges_df = frame(
        spark, "scope binary, src binary, dst binary", [(b"", *edge) for edge in edges]
    )
    sizes_df = (
        graph.strong_components(edges_df, task_edges=1000).groupBy("size").count()
    )
    assert_same_rows(sizes_df, [(cycle_length, 8 * cycle_length), (2, 2)])


def test_page_rank_with_hub_split_across_edge_bundles(spark):
    edges = make_edge_case_graph(3)
    ranks_df = graph.page_rank(
        frame(spark, "src binary, dst binary", edges), iterations=4, bundle_edges=9
    )
    assert_same_rows(ranks_df, graphs.page_rank(set(edges), 4))


@pytest.mark.parametrize("task_edges", [40, 10**6])
def test_earliest_arrivals_respect_time_order_and_allow_equal_timestamps(
    spark, task_edges
):
    rng = random.Random(4)
    pairs = make_edge_case_graph(4)
    edges = [
        (*pair, i // 10 if i < 200 else rng.randrange(20))
        for i, pair in enumerate(pairs)
    ]
    sources = {pairs[0][0], *(pair[0] for pair in pairs[-12:])}
    edges_df = frame(spark, "src binary, dst binary, time bigint", edges)
    arrivals_df = graph.earliest_arrivals(
        edges_df, frame(spark, "node binary", zip(sources)), task_edges
    )
    expected = [
        (node, time)
        for node, time in graphs.compute_earliest_arrivals(edges, sources).items()
        if node not in sources
    ]
    assert len(expected) > 200
    assert_same_rows(arrivals_df.filter("arrival >= 0"), expected)


@pytest.mark.parametrize("partitions", [1, 16])
def test_temporal_path_takes_one_pass_per_time_slice_regardless_of_partition_count(
    spark, monkeypatch, partitions
):
    session = spark.newSession()
    in_shares_spy = mock.Mock(wraps=reach.in_shares)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    monkeypatch.setattr(reach, "in_shares", in_shares_spy)
    chain_df = session.range(5000).selectExpr(
        "binary(string(id)) AS src", "binary(string(id + 1)) AS dst", "id AS time"
    )
    assert (
        graph.earliest_arrivals(
            chain_df, frame(session, "node binary", [(b"0",)])
        ).count()
        == 5001
    )
    assert in_shares_spy.call_count == reach.MIN_SLICES
