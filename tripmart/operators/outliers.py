"""IQR outlier detection and the impact of filtering trips at IQR fences or fixed thresholds."""

from __future__ import annotations

from decimal import Context, Decimal, localcontext
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tripmart.operators.quantiles import exact_quantiles
from tripmart.operators.relational import holds, alias_columns, sum_or_zero
from tripmart.operators.subtotals import compute_subtotals, rollup_measure

# Target 0.1% rank error, a tenth of the allowed 1%, because merging sketches loses accuracy.
SKETCH_ACCURACY = 1000


class IqrFences(NamedTuple):
    """Quartiles and their outlier fences; all ``None`` for an empty or all-null column."""

    q1: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @classmethod
    def around(
        cls, q1: float | None, q3: float | None, multiplier: float = 1.5
    ) -> IqrFences:
        """Compute fences in decimal so boundary values compare equal. Clamp the lower one at 0."""
        if q1 is None or q3 is None:
            return cls()
        with localcontext(Context(traps=[])):
            low, high = Decimal(repr(q1)), Decimal(repr(q3))
            margin = Decimal(repr(multiplier)) * (high - low)
            return cls(q1, q3, max(0.0, float(low - margin)), float(high + margin))

    def columns(self, *names: str) -> list[Column]:
        return [lit(getattr(self, name)).cast("double").alias(name) for name in names]

    def excludes(self, column: str) -> Column:
        return (col(column) < self.lower_fence) | (col(column) > self.upper_fence)


def exact_fences(df: DataFrame, column: str, multiplier: float = 1.5) -> IqrFences:
    quartiles = exact_quantiles(
        df, column, {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    return IqrFences.around(*quartiles.first(), multiplier)


def approx_fences(df: DataFrame, column: str, multiplier: float = 1.5) -> IqrFences:
    """Estimate fences in one pass with a mergeable sketch. Quartiles are not interpolated."""
    quartiles = df.agg(
        percentile_approx(column, [0.25, 0.75], SKETCH_ACCURACY)
    ).first()[0]
    return IqrFences.around(*quartiles, multiplier) if quartiles else IqrFences()


def iqr_outliers(df: DataFrame, column: str, multiplier: float = 1.5) -> DataFrame:
    """Return the rows strictly outside the exact fences, with the fences added as columns."""
    fences = exact_fences(df, column, multiplier)
    outliers = df.filter(fences.excludes(column))
    return outliers.select("*", *fences.columns("lower_fence", "upper_fence"))


def distance_fence_summary(clean_trips: DataFrame) -> DataFrame:
    """Return one row with the approximate fences and the exact count of distances outside them."""
    fences = approx_fences(clean_trips, "trip_distance")
    return clean_trips.agg(
        count("trip_distance").alias("trips"),
        *fences.columns(*IqrFences._fields),
        count_if(fences.excludes("trip_distance")).alias("outliers"),
    )


def outlier_cap_options(clean_trips: DataFrame) -> DataFrame:
    """Compute trip counts, means and revenue with each proposed cap applied independently.

    Trips are aggregated once, grouped by which caps they exceed. Each option is then rolled up
    from that small set of subtotals.
    """
    miles = col("trip_distance")
    exceeds_cap = {
        "none": lit(False),
        "miles_100": holds(miles > 100),
        "miles_35": holds(miles > 35),
        "upper_fence": holds(
            miles > exact_fences(clean_trips, "trip_distance").upper_fence
        ),
        "minutes_180": holds(col("trip_duration_min") > 180),
    }

    def summarize_cap(cap: str) -> Column:
        within_cap = ~col(cap)
        return struct(
            lit(cap).alias("cap_name"),
            sum_or_zero(when(col(cap), col("trips"))).alias("trips_removed"),
            sum_or_zero(when(within_cap, col("trips"))).alias("trips_kept"),
            rollup_measure("trip_distance", within_cap)
            .mean()
            .alias("avg_distance_miles"),
            rollup_measure("trip_duration_min", within_cap)
            .mean()
            .alias("avg_duration_minutes"),
            rollup_measure("total_amount", within_cap).total().alias("total_revenue"),
        )

    subtotals = compute_subtotals(clean_trips, *alias_columns(exceeds_cap))
    return subtotals.agg(
        array(*map(summarize_cap, exceeds_cap)).alias("options")
    ).select(inline("options"))
