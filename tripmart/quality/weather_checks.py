"""Data quality checks for clean hourly weather."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tripmart.operators.relational import sum_or_zero
from tripmart.quality.checks import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    TIMELINESS,
    UNIQUENESS,
    VALIDITY,
    Check,
    SeverityPolicy,
    evaluate_rules,
    sql_not_in,
    sql_not_between,
)
from tripmart.schemas import WEATHER_KEY

# Physically plausible ranges, in metres, degrees Celsius and km/h.
ELEVATION_RANGE = (-500, 9000)
TEMPERATURE_RANGE = (-90, 60)
WIND_SPEED_RANGE = (0, 500)

# Bounding box and time zone of New York City.
CITY_LATITUDE_RANGE = (40.4, 41.0)
CITY_LONGITUDE_RANGE = (-74.3, -73.6)
CITY_TIME_ZONE = "America/New_York"

# WMO weather interpretation codes reported by the weather service, grouped by condition.
WEATHER_CODES = {
    "clear or cloudy": (0, 1, 2, 3),
    "fog": (45, 48),
    "drizzle": (51, 53, 55, 56, 57),
    "rain": (61, 63, 65, 66, 67),
    "snow": (71, 73, 75, 77),
    "showers": (80, 81, 82, 85, 86),
    "thunderstorm": (95, 96, 99),
}


def check_weather(clean_df: DataFrame, now: datetime) -> DataFrame:
    """Run the 20 weather checks. Violation rates below 5% warn; rates of 5% or more fail."""
    policy = SeverityPolicy.UNDER_5_PERCENT
    valid_codes = [code for codes in WEATHER_CODES.values() for code in codes]

    def sql_null_or_out_of_range(column: str, bounds: tuple[float, float]) -> str:
        return f"{column} IS NULL OR {sql_not_between(column, *bounds)}"

    rules = [
        (
            "H1",
            "elevation",
            VALIDITY,
            sql_null_or_out_of_range("elevation", ELEVATION_RANGE),
        ),
        (
            "H2",
            "latitude",
            ACCURACY,
            sql_null_or_out_of_range("latitude", CITY_LATITUDE_RANGE),
        ),
        (
            "H3",
            "longitude",
            ACCURACY,
            sql_null_or_out_of_range("longitude", CITY_LONGITUDE_RANGE),
        ),
        ("H4", "observation_time", COMPLETENESS, "observation_time IS NULL"),
        ("H5", "precipitation", COMPLETENESS, "precipitation IS NULL"),
        ("H6", "rain", COMPLETENESS, "rain IS NULL"),
        ("H7", "snowfall", COMPLETENESS, "snowfall IS NULL"),
        ("H8", "temperature_2m", COMPLETENESS, "temperature_2m IS NULL"),
        ("H9", "timezone", COMPLETENESS, "timezone IS NULL"),
        ("H10", "weather_code", COMPLETENESS, "weather_code IS NULL"),
        ("H11", "wind_speed_10m", COMPLETENESS, "wind_speed_10m IS NULL"),
        (
            "H12",
            "observation_time",
            TIMELINESS,
            f"observation_time > TIMESTAMP_NTZ '{now}'",
        ),
        ("H13", "precipitation", ACCURACY, "precipitation < 0"),
        ("H14", "rain", ACCURACY, "rain < 0"),
        ("H15", "snowfall", ACCURACY, "snowfall < 0"),
        (
            "H16",
            "temperature_2m",
            VALIDITY,
            sql_not_between("temperature_2m", *TEMPERATURE_RANGE),
        ),
        ("H17", "timezone", CONSISTENCY, sql_not_in("timezone", [CITY_TIME_ZONE])),
        ("H18", "weather_code", VALIDITY, sql_not_in("weather_code", valid_codes)),
        (
            "H19",
            "wind_speed_10m",
            VALIDITY,
            sql_not_between("wind_speed_10m", *WIND_SPEED_RANGE),
        ),
    ]
    row_checks = [
        Check(check_id, name, category, policy, condition)
        for check_id, name, category, condition in rules
    ]
    duplicate_keys = count_if(col("count") > 1)
    total_rows = sum_or_zero("count")
    key_check = Check(
        "H20", ", ".join(WEATHER_KEY), UNIQUENESS, policy, duplicate_keys, total_rows
    )
    key_counts = clean_df.groupBy(*WEATHER_KEY).count()
    return evaluate_rules(clean_df, row_checks).unionByName(
        evaluate_rules(key_counts, [key_check])
    )
