"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each step merges every node into the node with the lowest hash among itself and its neighbours. The
graph shrinks by a constant factor per step in expectation, so long chains need only a logarithmic
number of steps, and each step reads less data than the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.runtime.scratch import materialize
from cardloom.scaling.joins import HotKeys, join_skewed

# Reuse each hash seed so merge targets keep their low hash and star graphs collapse in one step.
_STEPS_PER_HASH = 6


def connected_components(df: DataFrame) -> DataFrame:
    """Group nodes from (node, shared) rows linked directly or transitively by a shared value.

    Returns (node, component), using one of each component's nodes as its id. Isolated nodes are
    omitted. Nodes that share a value are linked to a single representative instead of pairwise,
    so the number of edges grows linearly rather than quadratically.
    """
    representatives_df = df.groupBy("shared").agg(
        F.min_by("node", _node_priority("node", 0)).alias("neighbour")
    )
    directed_df = join_skewed(df, representatives_df, ["shared"]).filter(
        "node <> neighbour"
    )
    bidirectional_df = directed_df.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    edges_df = materialize(bidirectional_df.distinct())

    merge_history = []
    while not edges_df.isEmpty():
        merge_history.append(
            materialize(_choose_merges(edges_df, step=len(merge_history)))
        )
        edges_df = materialize(_contract_edges(edges_df, merge_history[-1]))

    labels_df = (
        merge_history.pop()
        if merge_history
        else edges_df.withColumnRenamed("neighbour", "component")
    )
    for merges_df in reversed(merge_history):
        final_labels_df = labels_df.selectExpr(
            "node AS component", "component AS final"
        )
        joined_df = join_skewed(merges_df, final_labels_df, ["component"], "left")
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels_df


def _node_priority(node_col: str, step: int) -> Column:
    return F.xxhash64(F.lit(step // _STEPS_PER_HASH), node_col)


def _choose_merges(edges_df: DataFrame, step: int) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.min_by("neighbour", _node_priority("neighbour", step)).alias("low")
    )
    merge_target = F.when(
        _node_priority("low", step) < _node_priority("node", step), F.col("low")
    ).otherwise(F.col("node"))
    return min_neighbour_df.select("node", merge_target.alias("component"))


def _contract_edges(edges_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge. Edges are symmetric, so both have the same hot keys."""
    hot_keys = HotKeys.find(edges_df, ["node"])
    for _ in range(2):
        edges_df = hot_keys.join(edges_df, merges_df).selectExpr(
            "neighbour AS node", "component AS neighbour"
        )
    return edges_df.filter("node <> neighbour").distinct()
