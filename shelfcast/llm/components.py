"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (id, component_id) for each node in the edges (a, b), where component_id is the smallest reachable ID.

    Self-loops and edges with a null endpoint are ignored. A node's neighbours are only aggregated to their min and
    max, and both join sides are materialized, so Spark can split the skewed partitions of a node of any degree.
    """
    edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    steps = cycle([_large_star, _small_star])
    while True:
        edges = materialize(edges.distinct())
        adjacency = edges.selectExpr(
            "stack(2, high, low, low, high) AS (id, neighbour)"
        )
        nodes, metrics = materialize_with_metrics(
            adjacency.groupBy("id").agg(
                F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
            ),
            # At convergence, each node either has a smaller ID than all its neighbours or has only one neighbour.
            unfinished=F.expr("count_if(lowest < id AND lowest <> highest)"),
        )
        if not metrics.get("unfinished"):
            return nodes.selectExpr("id", "least(id, lowest) AS component_id")
        edges = next(steps)(edges, nodes)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return edges.join(nodes, F.expr("low = id")).selectExpr(
        "high", "least(low, lowest) AS low"
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return edges.join(nodes, F.expr("high = id")).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def find_local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted node IDs in one task's edges, and the smallest ID reachable from each through those edges.

    The result preserves connectivity with one row per node, regardless of the number of edges.
    """
    ids = np.unique(np.concatenate([a, b]))
    a = np.searchsorted(ids, a)
    b = np.searchsorted(ids, b)
    roots = np.arange(len(ids))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return ids, ids[roots]
