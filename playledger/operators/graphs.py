"""Connected components and PageRank over edge tables.

Neighbours are processed with aggregations and joins, never collected into arrays, so a node may
have any degree. Both algorithms checkpoint their state and iterate until convergence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from playledger.operators.frames import lookup, union_all
from playledger.session import materialize, advance_checkpoint

_STEPS_PER_CHECK = 6


def with_components(nodes: DataFrame, key: str, links: DataFrame) -> DataFrame:
    """Add each node's `component`: the smallest `key` reachable from it through `links`.

    `links` has two key columns, in either order. Large-star and small-star steps alternate until
    every component is a star around its smallest node. The iteration count is roughly logarithmic
    in the component size (Kiveris et al., "Connected Components in MapReduce and Beyond").
    """
    ordered = links.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(ordered.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = advance_checkpoint(edges, _small_star(_large_star(edges)))
    labelled = lookup(nodes, edges.toDF(key, "component"), key)
    return labelled.withColumn("component", coalesce("component", key))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return (
        lookup(edges, min_neighbours, "low")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    edge_exprs = ["IF(low = least, high, low) AS high", "least AS low"]
    return lookup(edges, min_neighbours, "high").selectExpr(*edge_exprs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute PageRank over `edges`, one row per `source` and `target` with a positive `weight`.

    Returns `node`, `in_weight`, `out_weight` and `score`. Scores sum to 1, and each is within the
    relative `tolerance` of its exact value.

    Teleportation goes through a virtual hub, the null node. Each iteration is then one join and
    one aggregation, with no global sum, so several iterations run as one Spark job.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, i, o)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum("i").alias("in_weight"), F.sum("o").alias("out_weight")
        )
    )
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.withColumn("score", lit(0.0))

    moves = materialize(_moves(edges, nodes, num_nodes, damping))
    # Initialize the hub near its stationary mass to avoid a slowly decaying oscillation.
    state = union_all(
        [
            nodes.select("node", lit(1 / num_nodes).alias("mass")),
            nodes.sparkSession.range(1).select(lit(1 - damping).alias("mass")),
        ]
    )
    while True:
        state = advance_checkpoint(
            state, reduce(_step, [moves] * _STEPS_PER_CHECK, state)
        )
        hub_mass, max_delta = state.agg(
            F.sum(when(isnull("node"), col("before"))),
            F.max(when(isnotnull("node"), F.abs(col("mass") - col("before")))),
        ).first()
        # If no node changed by more than a fraction e of its teleport mass, each was within e of
        # its fixed point, and within 2e / (1 - e) once the scores are normalized to sum to 1.
        if max_delta <= tolerance / (2 + tolerance) * hub_mass / num_nodes:
            scores = state.select(
                "node", (col("before") / (2 - damping - hub_mass)).alias("score")
            )
            return nodes.join(scores, "node")


def _moves(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build transition probabilities (`chance`). `stays` rows only carry a node's previous mass."""
    out_weights = nodes.selectExpr("node AS source", "out_weight")
    edge_prob = damping * col("weight") / col("out_weight")
    teleport_prob = when(col("out_weight") > 0, 1 - damping).otherwise(1.0)
    return union_all(
        [
            lookup(edges, out_weights, "source").select(
                "source", "target", edge_prob.alias("chance")
            ),
            out_weights.select("source", teleport_prob.alias("chance")),
            nodes.select(
                col("node").alias("target"), lit(1 / num_nodes).alias("chance")
            ),
            nodes.selectExpr("node AS source", "node AS target", "true AS stays"),
            nodes.sparkSession.range(1).selectExpr("true AS stays"),
        ]
    )


def _step(state: DataFrame, moves: DataFrame) -> DataFrame:
    return (
        state.join(moves, expr("node <=> source"))
        .groupBy(expr("target AS node"))
        .agg(
            expr("sum(mass * chance) AS mass"),
            expr("sum(IF(stays, mass, 0)) AS before"),
        )
    )
