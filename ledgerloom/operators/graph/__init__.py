"""Graph algorithms over DataFrames of edges with `src` and `dst` columns.

Transfer graphs have hubs and very long chains. Advancing one hop per shuffle would take as many
shuffles as the longest chain has edges, so each task also traverses the paths that lie entirely
within its own bounded chunk of edges.
"""

from ledgerloom.operators.graph.components import connected_components
from ledgerloom.operators.graph.cycles import strong_components
from ledgerloom.operators.graph.influence import page_rank
from ledgerloom.operators.graph.reach import earliest_arrivals

__all__ = [
    "connected_components",
    "earliest_arrivals",
    "page_rank",
    "strong_components",
]
