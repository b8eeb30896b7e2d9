"""Least squares in a single aggregation, collecting only a small moment matrix to the driver."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

# A term is collinear if the others leave less than this fraction of its variance unexplained.
_RANK_TOLERANCE = 1e-10


class Moments(NamedTuple):
    rows: int
    mean: np.ndarray
    covariance: np.ndarray


class LinearFit(NamedTuple):
    """A fitted linear model. Rank-deficient fits use the minimum-norm solution."""

    rows: int
    intercept: float
    slopes: list[float]
    is_unique: bool

    def predict(self, terms: Sequence[Column]) -> Column:
        weighted_terms = (
            term * slope for term, slope in zip(terms, self.slopes, strict=True)
        )
        return sum(weighted_terms, lit(self.intercept))


def compute_moments(df: DataFrame, columns: Sequence[Column]) -> Moments:
    """Compute means and population covariances, skipping all-null rows. Empty input gives zeros."""
    num_cols = len(columns)
    pairs = list(combinations_with_replacement(range(num_cols), 2))
    values = df.select(
        *(column.cast("double").alias(f"x{i}") for i, column in enumerate(columns))
    )
    row_count, *stats = values.selectExpr(
        "count(x0)",
        *(f"coalesce(avg(x{i}), 0)" for i in range(num_cols)),
        *(f"coalesce(covar_pop(x{i}, x{j}), 0)" for i, j in pairs),
    ).first()
    covariance = np.zeros((num_cols, num_cols))
    for (i, j), value in zip(pairs, stats[num_cols:]):
        covariance[i, j] = covariance[j, i] = value
    return Moments(row_count, np.array(stats[:num_cols]), covariance)


def fit_least_squares(
    df: DataFrame, terms: Sequence[Column], target: Column
) -> LinearFit:
    """Regress ``target`` on ``terms`` with an intercept and no regularization."""
    row_count, mean, covariance = compute_moments(df, [*terms, target])
    stddev = np.sqrt(np.diag(covariance)[:-1])
    stddev[stddev == 0] = 1
    correlations = covariance[:-1, :-1] / np.outer(stddev, stddev)
    target_covariance = covariance[:-1, -1] / stddev
    scaled_slopes, _, rank, _ = np.linalg.lstsq(
        correlations, target_covariance, _RANK_TOLERANCE
    )
    slopes = scaled_slopes / stddev
    intercept = float(mean[-1] - slopes @ mean[:-1])
    return LinearFit(row_count, intercept, slopes.tolist(), rank == len(terms))
