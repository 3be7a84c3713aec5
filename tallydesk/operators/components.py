"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and long chains collapse in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallydesk.functions.expressions import aliased_exprs
from tallydesk.operators.joins import null_safe_join
from tallydesk.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row.

    ``edges`` has two columns containing the non-null endpoints of undirected edges.
    """
    links = edges.toDF("one", "other").filter("one != other")
    links = links.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    links = materialize(links.distinct())
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_exprs(smallest="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = null_safe_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = null_safe_join(edges, _min_neighbours(edges), ["node"])
    updated_edges = joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
    return updated_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    degrees = endpoints.groupBy("member").agg(
        *aliased_exprs(points="bool_or(points)", links="count(*)")
    )
    return degrees.filter("points AND links > 1").isEmpty()
