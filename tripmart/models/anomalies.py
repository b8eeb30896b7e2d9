"""Multivariate anomaly scoring of trips based on distance, duration and charges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    coalesce,
    col,
    element_at,
    lit,
    sqrt,
    when,
)

from tripmart.models.linear import Moments, compute_moments
from tripmart.operators.relational import any_of, alias_columns
from tripmart.operators.trips import ANOMALY_FLAGS, flag_trip_anomalies
from tripmart.schemas import DROPOFF, PICKUP, TRIP_MEASURES
from tripmart.sources.scratch import materialize

# Square root of the 99.99th percentile of chi-squared with five degrees of freedom.
ANOMALY_THRESHOLD = 5.07
_TRIMMING_PASSES = 2
# Standard deviation floor, so a feature that is constant in the baseline still has some tolerance.
_MIN_SPREAD = 0.05

_OUTPUT_COLUMNS = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "trip_duration_min",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def _features() -> dict[str, Column]:
    """Return features scaled by asinh (log-like, but defined for x <= 0), or null if not finite."""
    charges = (
        name for name in TRIP_MEASURES if name not in ("trip_distance", "total_amount")
    )
    itemised = sum(coalesce(name, lit(0.0)) for name in charges)
    values = {
        "distance": col("trip_distance"),
        "duration": col("trip_duration_min").cast("double"),
        "fare": col("fare_amount"),
        "tip_share": col("tip_amount") / (F.abs("fare_amount") + 1),
        "unitemised_charge": col("total_amount") - itemised,
    }
    return {
        name: when(F.abs(value) < 1e150, asinh(value)) for name, value in values.items()
    }


def trip_anomaly_scores(clean_trips: DataFrame) -> DataFrame:
    """Score clean trips by Mahalanobis distance and report the likely cause of each anomaly.

    A trip can be anomalous even if each value is normal on its own, such as a long trip with a
    short trip's fare. The baseline is estimated from unflagged trips, then re-estimated with
    outliers trimmed so they cannot mask each other. ``missed_by_flags`` marks anomalies that no
    flag catches.
    """
    features = _features()
    names = list(features)
    columns = [col(name) for name in names]
    is_flagged = any_of(col(flag) for flag in ANOMALY_FLAGS).alias("is_flagged")
    trips = materialize(
        flag_trip_anomalies(clean_trips).select(
            *_OUTPUT_COLUMNS, is_flagged, *alias_columns(features)
        )
    )
    unflagged = trips.filter(~col("is_flagged")).dropna(subset=names)
    is_anomaly = col("anomaly_score") > ANOMALY_THRESHOLD

    baseline = compute_moments(unflagged, columns)
    for _ in range(_TRIMMING_PASSES):
        trimmed = [when(~is_anomaly, column) for column in columns]
        baseline = compute_moments(
            _add_mahalanobis_score(unflagged, names, baseline), trimmed
        )

    return _add_mahalanobis_score(trips, names, baseline).select(
        *_OUTPUT_COLUMNS,
        "anomaly_score",
        when(is_anomaly, col("oddest_feature")).alias("oddest_feature"),
        is_anomaly.alias("is_anomaly"),
        (is_anomaly & ~col("is_flagged")).alias("missed_by_flags"),
    )


def _add_mahalanobis_score(
    trips: DataFrame, names: list[str], baseline: Moments
) -> DataFrame:
    """Add ``anomaly_score``, the Euclidean norm of the Cholesky-whitened features.

    Each whitened feature is its standardized residual given the preceding features. A missing
    feature has a residual of zero. ``oddest_feature`` is the feature with the largest absolute
    standardized residual given all the others.
    """
    cholesky_factor = np.linalg.cholesky(
        baseline.covariance + np.eye(len(names)) * _MIN_SPREAD**2
    )
    residuals: list[Column] = []

    def combine_residuals(weights: list[float]) -> Column:
        return sum(
            (value * weight for value, weight in zip(residuals, weights)), lit(0.0)
        )

    for name, mean, weights in zip(
        names, baseline.mean.tolist(), cholesky_factor.tolist()
    ):
        residual = (col(name) - mean - combine_residuals(weights)) / weights[
            len(residuals)
        ]
        trips = trips.withColumn(f"{name}_surprise", coalesce(residual, lit(0.0)))
        residuals.append(col(f"{name}_surprise"))

    directions = np.linalg.inv(cholesky_factor).T
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    deviations = array(
        *(F.abs(combine_residuals(weights)) for weights in directions.tolist())
    )
    max_deviation_pos = array_position("misfits", array_max("misfits")).cast("int")
    return trips.withColumn("misfits", deviations).withColumns(
        {
            "anomaly_score": sqrt(sum(residual * residual for residual in residuals)),
            "oddest_feature": element_at(lit(names), max_deviation_pos),
        }
    )
