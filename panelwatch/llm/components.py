"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.sql import aliased_columns
from panelwatch.operators.joins import lookup_join
from panelwatch.session import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's ``root``, given edges between ``one`` and ``other``.

    The root is the smallest node in the component. Even a chain of n nodes converges in about log2(n)
    iterations, and a node's neighbours are never collected into a single task.
    """
    edges = input_edges.where("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        edges = checkpoint(edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _large_star(_small_star(edges))


def with_component_roots(
    nodes: DataFrame, components: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Set ``root_col`` to the component root of ``node_col``. An isolated node is its own root."""
    joined_df = lookup_join(
        nodes,
        components.selectExpr(f"node AS {node_col}", "root AS _found"),
        [node_col],
    )
    return joined_df.withColumn(
        root_col, *aliased_columns(root=f"coalesce(_found, {node_col})")
    ).drop("_found")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_columns(root="min(root)"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return with_component_roots(
        edges, _find_min_neighbours(edges), "node", "smallest"
    ).selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return with_component_roots(edges, _find_min_neighbours(edges), "root", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, hangs)")
    violations = (
        endpoints.groupBy("node")
        .agg(*aliased_columns(tangled="bool_or(hangs) AND count(*) > 1"))
        .where("tangled")
    )
    return violations.count() == 0
