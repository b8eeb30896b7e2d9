"""Pre-aggregation of trips before dimension joins.

Reports first aggregate the fact table to one row per join key, holding a count and exact partial
sums. Only these subtotals are joined to dimensions, so a busy zone or hour cannot skew the join.
Spark prunes the measures that a report does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from tripmart.functions.exact import FixedPointSum

_MEASURES = ("trip_distance", "trip_duration_min", "fare_amount", "total_amount")


def compute_subtotals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate trips to one row per key, for ``trip_count``, ``total`` and ``mean`` to roll up."""
    partial_aggs = [
        aggregate.alias(f"{measure}_{field}")
        for measure in _MEASURES
        if measure in trips.columns
        for field, aggregate in FixedPointSum.of(measure)._asdict().items()
    ]
    return trips.groupBy(*keys).agg(count("*").alias("trips"), *partial_aggs)


def trip_count() -> Column:
    return F.sum("trips")


def rollup_measure(measure: str, condition: Column | bool = True) -> FixedPointSum:
    """Return aggregates that sum a measure's subtotals over the rows matching ``condition``."""
    subtotal_cols = (F.col(f"{measure}_{field}") for field in FixedPointSum._fields)
    return FixedPointSum(*(F.sum(when(lit(condition), col)) for col in subtotal_cols))


def total(measure: str) -> Column:
    """Return the exact sum of a measure, or null if it has no values."""
    return rollup_measure(measure).total()


def mean(measure: str) -> Column:
    """Return the exact mean of a measure to two decimal places, or null if it has no values."""
    return rollup_measure(measure).mean()
