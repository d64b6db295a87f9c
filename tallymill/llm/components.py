"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.skew import skew_join
from tallymill.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given undirected ``left``/``right`` edges.
    Root nodes have no row of their own. The number of iterations is logarithmic in the component size.
    """
    edges = pairs.filter("left != right").selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS root"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(edges))
        edges = materialize(_large_star(edges))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = skew_join(
        edges, _min_neighbours(edges, "root"), ["root"], ["node"], how="left"
    )
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = skew_join(edges, _min_neighbours(edges, "node"), ["node"], ["root"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, leads_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(leads_down) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
