"""Additive categorical effects, such as zone and hour, with shrinkage for sparse levels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit

from tripmart.operators.partitioning import broadcast_if_small
from tripmart.sources.scratch import materialize


def logistic(score: Column) -> Column:
    return 1 / (1 + exp(-score))


@dataclass(frozen=True)
class Effects:
    """One lookup table of ``level`` and ``effect`` per factor. Null is treated as its own level."""

    factors: Sequence[Column]
    tables: Sequence[DataFrame]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the sum of a row's effects. Levels unseen in training contribute zero."""
        scored = df.withColumn("score", lit(0.0))
        for factor, table in zip(self.factors, self.tables, strict=True):
            scored = _add_effect(scored, factor, table)
        return scored


def fit_effects(
    training: DataFrame,
    target: Column,
    factors: Sequence[Column],
    shrinkage: float,
    log_odds: bool = False,
) -> Effects:
    """Fit each factor sequentially to the residuals of the preceding factors.

    The training data is scanned once and aggregated to one cell per combination of levels. Each
    effect is a ridge-penalised Newton step on those cells, fitting the mean of ``target`` or, with
    ``log_odds``, the log-odds of a binary (0/1) target.
    """
    levels = [factor.alias(f"level_{index}") for index, factor in enumerate(factors)]
    cells = training.groupBy(*levels).agg(
        count("*").alias("rows"), F.sum(target).alias("total")
    )
    cells = materialize(cells).withColumn("score", lit(0.0))

    prediction = logistic(col("score")) if log_odds else col("score")
    hessian = prediction * (1 - prediction) if log_odds else lit(1.0)
    residual_sum = F.sum(col("total") - col("rows") * prediction)
    newton_step = (residual_sum / (F.sum(col("rows") * hessian) + shrinkage)).alias(
        "effect"
    )

    tables = []
    for index in range(len(factors)):
        level = col(f"level_{index}")
        tables.append(
            broadcast_if_small(cells.groupBy(level.alias("level")).agg(newton_step))
        )
        cells = _add_effect(cells, level, tables[-1])
    return Effects(factors, tables)


def _add_effect(scored: DataFrame, level: Column, table: DataFrame) -> DataFrame:
    joined = scored.join(table, level.eqNullSafe(col("level")), "left")
    score = col("score") + coalesce("effect", lit(0.0))
    return joined.withColumn("score", score).drop("level", "effect")
