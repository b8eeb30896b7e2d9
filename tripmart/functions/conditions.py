"""Classification of weather readings into the three conditions used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Report labels, in order of precedence.
SNOW = "Snow"
RAIN = "Rain/Precipitation"
DRY = "Clear/Dry"


def weather_condition(snowfall: Column, precipitation: Column) -> Column:
    """Classify a single reading. Null measurements are treated as dry."""
    return when(snowfall > 0, SNOW).when(precipitation > 0, RAIN).otherwise(DRY)


def worst_condition() -> Column:
    """Aggregate readings to their most severe condition. Duplicates do not affect the result."""
    return weather_condition(F.max("snowfall"), F.max("precipitation"))
