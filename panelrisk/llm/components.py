"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from panelrisk.operators.joins import find_hot_keys, salted_join

# Each step has a join key (the endpoint whose smallest neighbour becomes ``parent``) and the new edge's expressions.
_LARGE_STAR = "low", ("high", "coalesce(parent, low)")
_SMALL_STAR = "high", ("if(low = parent, high, low)", "parent")


def connected_components(
    pairs_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its component's smallest id, which gets no row of its own.

    Adjacency lists are never collected: minima are aggregated map-side, and high-degree nodes are salted in joins.
    ``checkpoint`` truncates the lineage.
    """
    edges_df = checkpoint(_canonicalize_edges(pairs_df))
    was_large_star = False
    while True:
        nodes_df = checkpoint(
            edges_df.selectExpr(
                "inline(array((high AS node, low AS other), (low AS node, high AS other)))"
            )
            .groupBy("node")
            .agg(F.min("other").alias("parent"), count("*").alias("degree"))
            .filter("parent < node")
        )
        if nodes_df.filter("degree > 1").isEmpty():
            return edges_df.toDF("doc_id", "component_id")
        join_key, edge_exprs = _SMALL_STAR if was_large_star else _LARGE_STAR
        parents_df = nodes_df.selectExpr(f"node AS {join_key}", "parent")
        new_edges_df = salted_join(
            edges_df,
            parents_df,
            [join_key],
            "left",
            find_hot_keys(edges_df, [join_key]),
        ).selectExpr(*edge_exprs)
        edges_df = checkpoint(_canonicalize_edges(new_edges_df))
        was_large_star = not was_large_star


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
