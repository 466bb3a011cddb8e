"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, long paths halve with every iteration, and no node's adjacency list is ever collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthmart.functions.sql import exprs, inline_rows
from hearthmart.operators.joins import skew_join
from hearthmart.sources.storage import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its component, given edges in columns ``a`` and ``b``.

    Root nodes have no row of their own.
    """
    edges = materialize(
        input_edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*exprs("min(low) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).toDF("low", "least")
    return (
        skew_join(edges, min_neighbours, ["low"], "left")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _find_min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        inline_rows("high AS node, true AS is_high", "low AS node, false AS is_high")
    )
    node_states = endpoints.groupBy("node").agg(
        *exprs("bool_or(is_high) AND count(*) > 1 AS is_unsettled")
    )
    return node_states.filter("is_unsettled").isEmpty()
