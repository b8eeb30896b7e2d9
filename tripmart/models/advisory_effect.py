"""Estimate the causal effect of advisories on pickups and trip durations.

Advisories are concentrated in busy boroughs and seasons, so a naive comparison is confounded by
location and time. This module fits a two-way fixed-effects regression on a borough-hour panel.
It compares each borough with the others in the same hour, and with itself at the same time of day
in the same weather. The estimate is causal provided that no other borough-specific factor is
correlated with that borough's advisories.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    floor,
    hour,
    inline,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from tripmart.functions.text import normalize_name
from tripmart.functions.wallclock import (
    HOURS_PER_WEEK,
    from_epoch_hours,
    to_epoch_hours,
    is_weekend,
    timestamp_ntz_literal,
)
from tripmart.operators.advisory_calendar import active_advisory_counts, pickup_period
from tripmart.operators.mart import join_pickup_zone
from tripmart.operators.relational import create_literal_df
from tripmart.operators.weather import hourly_conditions
from tripmart.sources.scratch import materialize

OUTCOMES = ("pickups", "duration")
ADVISORY_TYPES = ("construction", "event")

_RESULT_SCHEMA = {
    "outcome": "string",
    "advisory_type": "string",
    "effect_percent": "double",
    "standard_error": "double",
    "lower_95": "double",
    "upper_95": "double",
    "borough_hours": "bigint",
}
_VARIABLES = ("value", *ADVISORY_TYPES)
_ITERATIONS_PER_CHECKPOINT = 3
_TOLERANCE = 1e-3


def advisory_causal_effect(
    fact: DataFrame, zones: DataFrame, advisories: DataFrame, weather: DataFrame
) -> DataFrame:
    """Estimate the percent change in each outcome per additional active advisory of each type.

    Standard errors are clustered by borough and week. Estimates are null for an advisory type with
    no variation left after removing the fixed effects.
    """
    panel = _remove_fixed_effects(_build_panel(fact, zones, advisories, weather))
    weight = col("weight")
    products = {
        f"{left}_{right}": F.sum(weight * col(left) * col(right))
        for left in ADVISORY_TYPES
        for right in _VARIABLES
    }
    week = floor(col("hour") / HOURS_PER_WEEK)
    clusters = panel.groupBy("outcome", "borough_key", week).agg(
        count("*").alias("cells"),
        *(total.alias(name) for name, total in products.items()),
    )
    summaries = clusters.groupBy("outcome").agg(
        F.sum("cells").alias("cells"),
        count_distinct("borough_key").alias("boroughs"),
        array(*map(F.sum, products)).alias("sums"),
        array(*(F.sum(col(a) * col(b)) for a in products for b in products)).alias(
            "squares"
        ),
    )
    by_outcome = {summary.outcome: summary for summary in summaries.collect()}
    rows = [
        row
        for outcome in OUTCOMES
        for row in _estimate_effects(outcome, by_outcome.get(outcome))
    ]
    return create_literal_df(fact.sparkSession, rows, _RESULT_SCHEMA)


def _build_panel(
    fact: DataFrame, zones: DataFrame, advisories: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build one row per outcome, borough and hour, on relative scales comparable across boroughs."""
    period = pickup_period(fact)
    zone_hours = fact.groupBy(
        "pu_location_id", to_epoch_hours(col("pickup_datetime")).alias("hour")
    ).agg(
        count("*").alias("trips"), F.sum(log("trip_duration_min")).alias("log_minutes")
    )
    borough_hours = (
        join_pickup_zone(zone_hours, zones.dropna(subset="borough"))
        .groupBy(normalize_name("pickup_borough").alias("borough_key"), "hour")
        .agg(F.sum("trips").alias("trips"), F.sum("log_minutes").alias("log_minutes"))
    )
    borough_hours = materialize(borough_hours)
    start_hour, end_hour = (
        to_epoch_hours(timestamp_ntz_literal(day)) for day in (period.start, period.end)
    )
    hour_spine = (
        borough_hours.groupBy("borough_key")
        .agg((F.sum("trips") / (end_hour - start_hour)).alias("usual_trips"))
        .withColumn("hour", explode(sequence(start_hour, end_hour - 1)))
    )
    advisory_counts = (
        active_advisory_counts(advisories, period, "advisory_type")
        .groupBy("borough_key", "day")
        .pivot("advisory_type", list(ADVISORY_TYPES))
        .sum("active")
    )
    hour_ts = from_epoch_hours(col("hour"))
    trips = col("trips")
    avg_trips = col("usual_trips")

    def build_outcome(name: str, value: Column, weight: Column) -> Column:
        return struct(
            lit(name).alias("outcome"), value.alias("value"), weight.alias("weight")
        )

    outcomes = array(
        build_outcome("pickups", trips / avg_trips, avg_trips),
        build_outcome(
            "duration", try_divide("log_minutes", trips), trips.cast("double")
        ),
    )
    stratum = struct(
        "borough_key", is_weekend(hour_ts), hour(hour_ts), "weather_condition"
    )
    return (
        hour_spine.join(borough_hours, ["borough_key", "hour"], "left")
        .join(hourly_conditions(weather), "hour", "left")
        .withColumn("day", hour_ts.cast("date"))
        .join(advisory_counts, ["borough_key", "day"], "left")
        .fillna(0, ["trips", *ADVISORY_TYPES])
        .withColumn("situation", stratum)
        .select("borough_key", "hour", "situation", *ADVISORY_TYPES, inline(outcomes))
        .filter(col("weight") > 0)
    )


def _remove_fixed_effects(panel: DataFrame) -> DataFrame:
    """Alternately subtract weighted means by ``situation`` and ``hour`` until convergence."""
    weight = col("weight")

    def weighted_mean(name: str, group_col: str) -> Column:
        window = Window.partitionBy("outcome", group_col)
        return F.sum(weight * col(name)).over(window) / F.sum(weight).over(window)

    def weighted_rms(name: str) -> Column:
        return sqrt(avg(weight * col(name) ** 2))

    not_converged = [
        weighted_rms(f"{name}_left") > _TOLERANCE * weighted_rms(name) + 1e-9
        for name in _VARIABLES
    ]
    while True:
        for group_col in ("situation", "hour") * _ITERATIONS_PER_CHECKPOINT:
            demeaned = {
                name: col(name) - weighted_mean(name, group_col) for name in _VARIABLES
            }
            panel = panel.withColumns(demeaned)
        panel = materialize(panel)
        residual_means = {
            f"{name}_left": weighted_mean(name, "situation") for name in _VARIABLES
        }
        if not any(panel.withColumns(residual_means).agg(*not_converged).first()):
            return panel


def _estimate_effects(outcome: str, summary: Row | None) -> list[tuple]:
    """Solve one outcome's normal equations, using the sandwich estimator for the variance."""
    estimates = dict.fromkeys(ADVISORY_TYPES, (None,) * 4)
    if summary is None:
        return [
            (outcome, advisory_type, *stats, 0)
            for advisory_type, stats in estimates.items()
        ]

    shape = (len(ADVISORY_TYPES), len(_VARIABLES))
    sums = np.reshape(summary.sums, shape)
    squares = np.reshape(summary.squares, shape * 2)
    has_variance = np.diag(sums[:, 1:]) > 1e-9 * summary.cells
    gram = sums[:, 1:] * np.outer(has_variance, has_variance)
    gram_inv = np.linalg.pinv(gram, 1e-10)
    slopes = gram_inv @ sums[:, 0]
    residual_coefs = np.append(1.0, -slopes)
    score_covariance = np.einsum(
        "iajb,a,b->ij", squares, residual_coefs, residual_coefs
    )
    # The hour fixed effects absorb one borough's worth of degrees of freedom.
    dof_correction = summary.boroughs / max(summary.boroughs - 1, 1)
    variances = np.diag(gram_inv @ score_covariance @ gram_inv) * dof_correction
    for index in np.flatnonzero(np.isclose(np.diag(gram_inv @ gram), 1)):
        effect = 100 * float(slopes[index])
        std_error = 100 * float(max(variances[index], 0)) ** 0.5
        margin = 1.96 * std_error
        estimates[ADVISORY_TYPES[index]] = (
            effect,
            std_error,
            effect - margin,
            effect + margin,
        )
    return [
        (outcome, advisory_type, *stats, summary.cells)
        for advisory_type, stats in estimates.items()
    ]
