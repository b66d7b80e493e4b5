"""Task-local graph algorithms that run on one chunk of edges. Spark partitions the edges and combines the results."""

import heapq
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 1_000_000
UNREACHED = np.iinfo(np.int64).max


def in_shares(solve: Callable[[pa.Table], pa.Table], limit: int) -> Callable:
    """Return a `mapInArrow` function that calls `solve` on chunks of at most `limit` edges, for any partition size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else []), batch]
            )
            while buffer.num_rows >= limit:
                yield from solve(buffer.slice(0, limit)).to_batches()
                buffer = buffer.slice(limit)
        if buffer:
            yield from solve(buffer).to_batches()

    return process_partition


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the endpoints, returning the distinct nodes and each edge's source and destination index."""
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    return endpoints.dictionary, src, dst


def _build_adjacency_index(
    src: np.ndarray, node_count: int
) -> tuple[np.ndarray, list[int]]:
    """Return the permutation that sorts edges by source and each node's offset into it (CSR layout)."""
    order = np.argsort(src)
    return order, np.searchsorted(src[order], np.arange(node_count + 1)).tolist()


def link_to_roots(edges: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node in its local component, and flag nodes with outgoing edges in `edges`."""
    nodes, src, dst = _index_nodes(edges)
    rank = np.empty(len(nodes), np.int64)
    rank[src], rank[dst] = edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()
    rank_order = np.argsort(rank)
    position = np.argsort(rank_order)
    root = np.arange(len(nodes))
    left = position[src]
    right = position[dst]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_source = np.bincount(src, minlength=len(nodes)) > 0
    return pa.table(
        {
            "node": nodes,
            "root": nodes.take(rank_order[root[position]]),
            "is_source": is_source,
        }
    )


def find_cycles(edges: pa.Table) -> pa.Table:
    """Map each node of one subgraph to the root of its strongly connected component using Tarjan's algorithm."""
    nodes, src, dst = _index_nodes(edges)
    order, offsets = _build_adjacency_index(src, len(nodes))
    targets = dst[order].tolist()
    cursor = offsets[:-1]
    stack_index = [-1] * len(nodes)
    lowlink = [0] * len(nodes)
    root = [-1] * len(nodes)
    scc_stack: list[int] = []
    for start_node in range(len(nodes)):
        dfs_stack = [start_node] if stack_index[start_node] < 0 else []
        while dfs_stack:
            node = dfs_stack[-1]
            if stack_index[node] < 0:
                stack_index[node] = lowlink[node] = len(scc_stack)
                scc_stack.append(node)
            if cursor[node] == offsets[node + 1]:
                dfs_stack.pop()
                while lowlink[node] == stack_index[node] < len(scc_stack):
                    root[scc_stack.pop()] = node
            elif stack_index[target := targets[cursor[node]]] < 0:
                dfs_stack.append(target)
            else:
                cursor[node] += 1
                if root[target] < 0:
                    lowlink[node] = min(lowlink[node], lowlink[target])
    return pa.table(
        {
            "scope": pa.repeat(edges["scope"][0], len(nodes)),
            "node": nodes,
            "root": nodes.take(root),
        }
    )


def follow_in_time(edges: pa.Table) -> pa.Table:
    """Traverse edges in time order from sources with a non-null `arrival`, returning nodes whose arrival improves."""
    nodes, src, dst = _index_nodes(edges)
    known_arrivals = np.full(len(nodes), UNREACHED)
    known_arrivals[src] = edges["arrival"].fill_null(UNREACHED).to_numpy()
    order, offsets = _build_adjacency_index(src, len(nodes))
    targets = dst[order].tolist()
    times = edges["time"].to_numpy()[order].tolist()
    earliest = known_arrivals.tolist()
    heap = sorted(
        (earliest[node], node)
        for node in np.flatnonzero(known_arrivals < UNREACHED).tolist()
    )
    while heap:
        arrival, node = heapq.heappop(heap)
        if arrival == earliest[node]:
            for edge in range(offsets[node], offsets[node + 1]):
                if arrival <= times[edge] < earliest[targets[edge]]:
                    earliest[targets[edge]] = times[edge]
                    heapq.heappush(heap, (times[edge], targets[edge]))
    return pa.table({"node": nodes, "arrival": pa.array(earliest, pa.int64())}).filter(
        np.array(earliest) < known_arrivals
    )
