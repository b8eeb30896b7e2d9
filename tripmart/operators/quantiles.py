"""Exact quantiles computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, log1p, struct, when

from tripmart.operators.relational import all_of, any_of

_BUCKETS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, Fraction],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative fraction reaches each quantile.

    Nulls are ignored. Spark's ``percentile`` merges all of a group's distinct values in one task's
    memory. This instead counts each value and sums the counts into narrow logarithmic buckets,
    whose number is bounded for any set of doubles. Cumulative counts locate the bucket containing
    each target rank, and only the distinct values in that bucket are sorted.
    """
    value = col("value")
    magnitude = log1p(least(F.abs(value), lit(1e308)))
    bucket = floor(
        when(value < 0, -magnitude).otherwise(magnitude) * _BUCKETS_PER_LOG_UNIT
    )
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*group_by, col(column).alias("value"))
        .agg(count("*").alias("rows"))
        .withColumn("band", bucket)
    )

    def reaches_quantile(row_count: Column, quantile: Fraction) -> Column:
        return row_count * quantile.denominator >= col("total") * quantile.numerator

    group_window = Window.partitionBy(*group_by)
    running_count = col("through_band")
    count_below = col("below")
    target_buckets = (
        value_counts.groupBy(*group_by, "band")
        .agg(F.sum("rows").alias("band_rows"))
        .withColumn(
            "through_band", F.sum("band_rows").over(group_window.orderBy("band"))
        )
        .withColumn("total", F.sum("band_rows").over(group_window))
        .withColumn("below", running_count - col("band_rows"))
        .filter(
            any_of(
                reaches_quantile(running_count, q) & ~reaches_quantile(count_below, q)
                for q in quantiles.values()
            )
        )
        .select(struct(*group_by, "band").alias("place"), "below", "total")
    )
    join_condition = all_of(
        col(name).eqNullSafe(col("place")[name]) for name in (*group_by, "band")
    )
    rank = count_below + F.sum("rows").over(
        Window.partitionBy(*group_by, "band").orderBy("value")
    )
    aggregations = [
        F.min(when(reaches_quantile(col("rank"), quantile), value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        value_counts.join(target_buckets, join_condition)
        .withColumn("rank", rank)
        .groupBy(*group_by)
        .agg(*aggregations)
    )
