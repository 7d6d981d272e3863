"""Connected components and shortest paths over edge tables with ``source`` and ``target``.

Both iterate a join until convergence. Each iteration is checkpointed, so losing an executor means
recomputing at most part of one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    shiftright,
    when,
)

from cablake.operators.joins import Lookup
from cablake.sources.scratch import IterationCheckpointer, materialize

# A path's rank packs, from high bits to low: its cost, its hop count and a flag set if it is new.
LEG, COST_SHIFT = 2, 21


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node of an undirected graph with bigint IDs.

    A component's ID is its smallest node ID. In each iteration a node's parent is its smallest
    neighbour. The edge to the parent is relinked to the grandparent, and every other edge to the
    parents of its endpoints, until only star graphs remain (based on Liu and Tarjan, "Simple
    concurrent labeling algorithms for connected components"). Chain lengths halve in every
    iteration, and the edge count never grows.
    """
    input_edges = materialize(
        edges.select(*_orient_edge(col("source"), col("target"))).distinct()
    )
    current_edges = input_edges.filter(col("node") != col("component"))
    checkpointer = IterationCheckpointer(edges.sparkSession)
    while True:
        current_edges = checkpointer.store(_relink_to_parents(current_edges))
        if current_edges.filter("moved").isEmpty():
            break
    endpoints = current_edges.select(
        explode(array("node", "component")).alias("node"), "component"
    )
    self_loops = input_edges.filter(col("node") == col("component"))
    return (
        endpoints.union(self_loops)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def _orient_edge(source: Column, target: Column) -> tuple[Column, Column]:
    return greatest(source, target).alias("node"), least(source, target).alias(
        "component"
    )


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    parent_lookup = Lookup(
        edges.groupBy("node").agg(F.min("component").alias("parent"))
    )
    edges_with_parent = parent_lookup.join_to(edges, ["node"]).selectExpr(
        "node AS upper", "parent AS upper_parent", "component AS node"
    )
    is_parent = col("node") == col("upper_parent")
    new_endpoints = _orient_edge(
        when(is_parent, col("upper")).otherwise(col("upper_parent")),
        coalesce("parent", "node"),
    )
    return (
        parent_lookup.join_to(edges_with_parent, ["node"], "left")
        .select(*new_endpoints, (~is_parent | col("parent").isNotNull()).alias("moved"))
        .filter(col("node") != col("component"))
        .groupBy("node", "component")
        .agg(F.max("moved").alias("moved"))
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the lowest-cost path between each reachable pair of distinct nodes.

    The output columns are ``source``, ``target``, ``cost`` and ``legs`` (hop count). Edges are
    directed, with bigint node IDs and a positive integer ``cost``; path costs must stay below
    2**42. Ties are broken by fewest hops. Each iteration extends by one edge only the paths that
    improved in the previous iteration.
    """
    rank_increment = col("cost").cast("long") * 2**COST_SHIFT + LEG
    edges = edges.filter("source != target").select("source", "target", rank_increment)
    edge_lookup = Lookup(edges.toDF("target", "beyond", "step"))
    candidates = edge_lookup.rows.selectExpr(
        "target AS source", "beyond AS target", "step + 1 AS rank"
    )
    checkpointer = IterationCheckpointer(edges.sparkSession)
    while True:
        # A known path wins ties with a new one, so it is not extended again.
        best_paths = candidates.groupBy("source", "target").agg(
            F.min("rank").alias("rank")
        )
        paths = checkpointer.store(best_paths)
        improved_paths = paths.filter("rank % 2 = 1")
        if improved_paths.isEmpty():
            break
        extended_paths = edge_lookup.join_to(improved_paths, ["target"]).filter(
            "source != beyond"
        )
        known_paths = paths.selectExpr("source", "target", "rank - rank % 2 AS rank")
        candidates = known_paths.union(
            extended_paths.selectExpr("source", "beyond", "rank + step")
        )
    hop_count = (col("rank") % 2**COST_SHIFT / LEG).cast("int")
    cost = shiftright("rank", COST_SHIFT)
    return paths.select("source", "target", cost.alias("cost"), hop_count.alias("legs"))
