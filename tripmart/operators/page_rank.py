"""Weighted PageRank by power iteration, using joins and aggregations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripmart.operators.relational import attach_totals
from tripmart.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 12


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score``, ``weight_out`` and ``weight_in`` of each ``node``.

    ``edges`` must have one row per non-null ``src`` and ``dst`` pair, with a positive ``weight``.
    The random walk teleports to a uniformly chosen node with probability ``1 - damping``, and
    always does so from a dangling node. The L1 error of the scores is at most ``tolerance``.

    Scores are the normalised solution of ``visits = 1 + damped incoming contributions``. Each
    iteration is one join and one aggregation. Every few iterations, the visits are materialized
    and checked for convergence.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr("src AS node", "weight AS weight_out", "0 AS weight_in")
        .union(edges.selectExpr("dst", "0", "weight"))
        .groupBy("node")
        .agg(
            F.sum("weight_out").alias("weight_out"),
            F.sum("weight_in").alias("weight_in"),
        )
    )
    node_count = max(1, nodes.count())
    transitions = materialize(_build_transitions(edges, nodes, node_count))
    teleports = nodes.select("node", lit(1.0).alias("visits"))

    def run_iteration(visits: DataFrame) -> DataFrame:
        joined = transitions.join(visits, col("src").eqNullSafe(col("node")))
        inflow = teleports.union(
            joined.select("dst", damping * col("share") * col("visits"))
        )
        return inflow.groupBy("node").agg(F.sum("visits").alias("visits"))

    # Each iteration preserves the total and shrinks the error by the damping factor, so the change
    # between checkpoints bounds the remaining error. Dropping the null hub node and normalising
    # can quadruple that error.
    contraction = damping**_STEPS_PER_CHECKPOINT
    threshold = (
        tolerance / 4 * node_count / (1 - damping) * (1 - contraction) / contraction
    )
    visits = nodes.select("node", lit(1 / (1 - damping)).alias("visits"))
    for _ in range(math.ceil(math.log(tolerance / 8, contraction))):
        previous_visits = visits
        for _ in range(_STEPS_PER_CHECKPOINT):
            visits = run_iteration(visits)
        visits = materialize(visits)
        if _l1_distance(previous_visits, visits) <= threshold:
            break

    scored = nodes.join(visits, "node")
    with_total = attach_totals(scored, scored.agg(F.sum("visits").alias("total")))
    return with_total.selectExpr(
        "node", "visits / total AS score", "weight_out", "weight_in"
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Compute transition probabilities. Dangling nodes link to all nodes through a null hub."""
    edges_with_totals = edges.join(nodes, col("src") == col("node"))
    return (
        edges_with_totals.selectExpr("src", "dst", "weight / weight_out AS share")
        .union(nodes.filter("weight_out = 0").selectExpr("node", "NULL", "1D"))
        .union(nodes.select(lit(None), "node", lit(1 / node_count)))
    )


def _l1_distance(previous: DataFrame, current: DataFrame) -> float:
    signed = current.union(previous.select("node", -col("visits")))
    changes = signed.groupBy("node").agg(F.abs(F.sum("visits")).alias("change"))
    return changes.agg(F.sum("change")).first()[0] or 0.0
