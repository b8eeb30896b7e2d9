"""Plans that fit a model and apply it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import advisory_effect, anomalies, trip_models, zone_demand
from tripmart.periods import STUDY_PERIOD, Period
from tripmart.plans.inputs import Inputs
from tripmart.sources.extract import read_source

# Default holdouts: the study's last month for trip models, and its last week for the forecast.
TRAINING_CUTOFF = date(2026, 5, 1)
FORECAST_HISTORY = Period(STUDY_PERIOD.start, date(2026, 5, 25))


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a duration model on distance, zones, time and weather, and score the holdout trips."""
    inputs = Inputs(spark, data_dir)
    trips_df = inputs.source("green_trips")
    weather_df = inputs.source("city_weather")
    return trip_models.predict_trip_duration(trips_df, weather_df, cutoff)


def rederive_vendor6_fares(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Re-estimate vendor 6's capped fares from the other vendors' metered trips."""
    return trip_models.rederive_capped_fares(
        read_source(spark, data_dir, "green_trips"), cutoff
    )


def impute_payment_type(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the probability of card payment for each trip with a missing payment type."""
    return trip_models.impute_payment_type(
        read_source(spark, data_dir, "green_trips"), cutoff
    )


def weather_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay in minutes from rain and snow, controlling for distance and day type."""
    inputs = Inputs(spark, data_dir)
    trips_df = inputs.source("green_trips")
    weather_df = inputs.source("city_weather")
    return trip_models.weather_delay_regression(trips_df, weather_df)


def forecast_hourly_demand(
    spark: SparkSession, data_dir: str, history: Period = FORECAST_HISTORY
) -> DataFrame:
    """Forecast each zone's hourly pickups in the week after ``history``."""
    return zone_demand.forecast_hourly_demand(
        read_source(spark, data_dir, "green_trips"), history
    )


def cluster_zone_rhythms(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by their time-of-day demand profile."""
    return zone_demand.cluster_zone_rhythms(
        read_source(spark, data_dir, "green_trips"), clusters
    )


def advisory_causal_effect(
    spark: SparkSession,
    data_dir: str,
    trips: str = "green_trips",
    entries: str = "advisory_entries",
) -> DataFrame:
    """Estimate the causal effect of an advisory on pickups and durations, with standard errors.

    To use the study fleet, pass the table names ``study_trips`` and ``study_entries``.
    """
    inputs = Inputs(
        spark, data_dir, stand_ins={"green_trips": trips, "advisory_entries": entries}
    )
    return advisory_effect.advisory_causal_effect(
        inputs.fact_trip,
        inputs.dim_zone,
        inputs.dim_advisory,
        inputs.source("city_weather"),
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score per clean trip to catch outliers the flags miss."""
    return anomalies.trip_anomaly_scores(Inputs(spark, data_dir).clean_trips)
