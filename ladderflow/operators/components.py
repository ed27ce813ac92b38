"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame

from ladderflow.operators.frames import aliased_columns
from ladderflow.operators.lookup import join_lookup
from ladderflow.session import materialize_with_count


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its component, given a two-column edge list.

    Returns ``node`` and ``component`` columns. The minimum node of each component is omitted.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    edges, edge_count = materialize_with_count(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges, edge_count = materialize_with_count(
            _small_star(_large_star(edges, edge_count), edge_count)
        )
    return edges.selectExpr("high AS node", "low AS component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_status = endpoints.groupBy("node").agg(
        *aliased_columns({"unsettled": "any(is_high) AND count(*) > 1"})
    )
    return node_status.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(
        edges,
        min_neighbours,
        ["low"],
        lookup_rows=edge_count,
        spread_by="high",
        how="left",
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = join_lookup(
        edges, _min_neighbours(edges), ["high"], lookup_rows=edge_count, spread_by="low"
    )
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*aliased_columns({"lowest": "min(low)"}))
