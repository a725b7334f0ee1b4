"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from storyhour.operators.relational import join_lookup
from storyhour.sources.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(node, root)`` rows from a two-column DataFrame of undirected edges.

    The root is the minimum node of its component and has no row of its own.
    """
    graph = ScratchTable(_canonicalize_edges(edges), "links")
    while not _is_star_forest(graph.rows):
        previous = graph
        graph = ScratchTable(_small_star(_large_star(graph.rows)), "links")
        previous.free()
    return graph.rows.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping self-loops and duplicates."""
    pairs = edges.toDF("one", "other").filter("one != other")
    return pairs.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()


def _find_min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("high").agg(expr("min(low) AS lowest"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if smaller than the node."""
    min_neighbours = _find_min_neighbours(graph).withColumnRenamed("high", "low")
    return join_lookup(graph, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the minimum among them."""
    joined = join_lookup(graph, _find_min_neighbours(graph), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = graph.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
