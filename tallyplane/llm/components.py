"""Compute the connected components of a graph from its edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyplane.llm.rows import split_hot_keys
from tallyplane.workspace import measure_iteration


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    Each input edge must point from a node to a smaller parent. The smallest node in a component has
    no output row.

    Each iteration attaches a node's other parents to its smallest parent, then shortcuts every edge
    to its parent's smallest parent. The edge count never grows, and long chains halve in length.
    """
    state = measure_iteration(edges.select("node", "parent").distinct())
    while state.rows and state.totals.get("moved", True):
        state = measure_iteration(
            _step(state.frame.select("node", "parent")), moved=F.max("moved")
        )
    return state.frame.select("node", "parent")


def _step(edges: DataFrame) -> DataFrame:
    endpoints = edges.unionByName(
        edges.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    node_stats = endpoints.groupBy("node").agg(
        F.min("parent").alias("least"), F.count("*").alias("degree")
    )
    min_parents = split_hot_keys(node_stats.filter("least IS NOT NULL"), "degree")

    is_rewired = F.col("parent") != F.col("least")
    rewired_edges = min_parents.join(edges, ["node"]).select(
        F.when(is_rewired, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("parent"),
        is_rewired.alias("moved"),
    )
    with_grandparents = min_parents.select(F.col("node").alias("parent"), "least").join(
        rewired_edges, ["parent"], "left"
    )
    return with_grandparents.groupBy(
        "node", F.coalesce("least", "parent").alias("parent")
    ).agg(F.max(F.col("moved") | F.col("least").isNotNull()).alias("moved"))
