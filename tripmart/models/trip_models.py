"""Trip-level models for duration, fare and payment type.

Each predictive model is trained on trips picked up before a ``cutoff`` and scored on later ones,
so its holdout error can be computed directly from its output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    when,
)

from tripmart.functions.conditions import RAIN, SNOW
from tripmart.functions.wallclock import (
    to_epoch_hours,
    is_weekend,
    minutes_between,
    timestamp_ntz_literal,
)
from tripmart.models.effects import fit_effects, logistic
from tripmart.models.linear import fit_least_squares
from tripmart.operators.partitioning import broadcast_if_small
from tripmart.operators.relational import holds, create_literal_df
from tripmart.operators.weather import hourly_conditions
from tripmart.schemas import DROPOFF, PICKUP

# Trips beyond these limits are mostly meter faults, and would dominate any fit.
MAX_MILES = 35
MIN_MINUTES, MAX_MINUTES = 1, 180

# Code values used in the trip records.
CAPPED_FARE_VENDOR = 6
STANDARD_RATE_CODE = 1
CARD_PAYMENT_TYPE = 1


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Filter raw trips to plausible distances and durations, adding unrounded ``minutes``."""
    miles = col("trip_distance")
    with_duration = trips.withColumn(
        "minutes", minutes_between(col(PICKUP), col(DROPOFF))
    )
    has_valid_duration = col("minutes").between(MIN_MINUTES, MAX_MINUTES)
    return with_duration.filter((miles > 0) & (miles <= MAX_MILES) & has_valid_duration)


def predict_trip_duration(
    trips: DataFrame, weather: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the duration in minutes of holdout trips from features available at pickup.

    Traffic has a multiplicative effect on duration, so the model is additive in log minutes: a
    quadratic in log distance, weather indicators, and effects for time of day and both zones.
    """
    valid_trips = _with_pickup_weather(filter_valid_trips(trips), weather, "left")
    log_distance = log1p("trip_distance")
    scored = _fit_and_score(
        training=valid_trips.filter(_is_before(cutoff)),
        scoring=valid_trips.filter(~_is_before(cutoff)),
        target=log("minutes"),
        terms=[
            log_distance,
            log_distance * log_distance,
            _weather_indicator(RAIN),
            _weather_indicator(SNOW),
        ],
        factors=[_time_of_day(), col("pulocationid"), col("dolocationid")],
    )
    return scored.select(
        PICKUP,
        "pulocationid",
        "dolocationid",
        "trip_distance",
        col("minutes").alias("actual_minutes"),
        _clamp(exp("score"), MIN_MINUTES, MAX_MINUTES).alias("predicted_minutes"),
    )


def rederive_capped_fares(trips: DataFrame, cutoff: date) -> DataFrame:
    """Estimate metered fares for the capped-fare vendor's trips and for a holdout set.

    A meter charges for distance and time, so the fare is modeled as linear in both.
    """
    valid_trips = filter_valid_trips(trips)
    is_capped = col("vendorid") == CAPPED_FARE_VENDOR
    has_fare = (col("fare_amount") > 0) & (col("fare_amount") < float("inf"))
    is_metered = ~is_capped & (col("ratecodeid") == STANDARD_RATE_CODE) & has_fare
    terms = [col("trip_distance"), col("minutes")]
    fit = fit_least_squares(
        valid_trips.filter(is_metered & _is_before(cutoff)), terms, col("fare_amount")
    )
    return valid_trips.filter(is_capped | (is_metered & ~_is_before(cutoff))).select(
        when(is_capped, "rederived").otherwise("holdout").alias("row_kind"),
        PICKUP,
        DROPOFF,
        "trip_distance",
        "fare_amount",
        greatest(fit.predict(terms), lit(0.01)).alias("estimated_fare"),
    )


def impute_payment_type(trips: DataFrame, cutoff: date) -> DataFrame:
    """Predict card payment probability for trips with no payment type and for a holdout set.

    All features are categorical, so a missing zone or distance is treated as its own level.
    """
    payment = col("payment_type")
    miles = col("trip_distance")
    distance_bucket = when(
        miles.isNotNull(), floor(log1p(_clamp(miles, 0, MAX_MILES)) * 3)
    )
    intercept = lit(True)
    factors = [intercept, col("pulocationid"), distance_bucket, hour(PICKUP)]
    with_pickup = trips.filter(col(PICKUP).isNotNull())
    is_training = payment.isNotNull() & _is_before(cutoff)
    is_card = (payment == CARD_PAYMENT_TYPE).cast("int")
    effects = fit_effects(
        with_pickup.filter(is_training), is_card, factors, shrinkage=2.0, log_odds=True
    )
    return effects.score(with_pickup.filter(~is_training)).select(
        when(payment.isNull(), "imputed").otherwise("holdout").alias("row_kind"),
        PICKUP,
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "payment_type",
        logistic(col("score")).alias("card_probability"),
    )


def weather_delay_regression(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Regress trip minutes on miles, weekend, rain and snow. Coefficients are null if collinear."""
    terms = {
        "miles": col("trip_distance"),
        "weekend": is_weekend(col(PICKUP)).cast("int"),
        "rain": _weather_indicator(RAIN),
        "snow": _weather_indicator(SNOW),
    }
    with_weather = _with_pickup_weather(filter_valid_trips(trips), weather, "inner")
    fit = fit_least_squares(with_weather, list(terms.values()), col("minutes"))
    rows = [
        (term, coefficient if fit.is_unique else None, fit.rows)
        for term, coefficient in zip(
            ["intercept", *terms], [fit.intercept, *fit.slopes]
        )
    ]
    schema = {"term": "string", "coefficient": "double", "trips": "bigint"}
    return create_literal_df(trips.sparkSession, rows, schema)


def _fit_and_score(
    training: DataFrame,
    scoring: DataFrame,
    target: Column,
    terms: Sequence[Column],
    factors: Sequence[Column],
) -> DataFrame:
    trend = fit_least_squares(training, terms, target).predict(terms)
    effects = fit_effects(training, target - trend, factors, shrinkage=5.0)
    return effects.score(scoring).withColumn("score", col("score") + trend)


def _with_pickup_weather(trips: DataFrame, weather: DataFrame, how: str) -> DataFrame:
    hourly_weather = broadcast_if_small(
        hourly_conditions(weather).select("hour", "weather_condition")
    )
    return trips.withColumn("hour", to_epoch_hours(col(PICKUP))).join(
        hourly_weather, "hour", how
    )


def _weather_indicator(condition: str) -> Column:
    return holds(col("weather_condition") == condition).cast("int")


def _is_before(cutoff: date) -> Column:
    return col(PICKUP) < timestamp_ntz_literal(cutoff)


def _time_of_day() -> Column:
    """Return the pickup hour, offset by 24 on weekends so those hours are separate levels."""
    return hour(PICKUP) + 24 * is_weekend(col(PICKUP)).cast("int")


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
