"""Origin-destination analysis of trips between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, percentile_approx, row_number

from tripmart.operators.outliers import SKETCH_ACCURACY
from tripmart.operators.page_rank import page_rank

_ROUTE_KEYS = ["pu_location_id", "do_location_id"]


def top_zone_flows(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` destinations of each pickup zone, with their share of its trips."""
    origin_window = Window.partitionBy("pu_location_id")
    rank_window = origin_window.orderBy(desc("total_trips"), "do_location_id")
    route_counts = (
        fact.dropna(subset=_ROUTE_KEYS)
        .groupBy(*_ROUTE_KEYS)
        .agg(count("*").alias("total_trips"))
    )
    return route_counts.select(
        *_ROUTE_KEYS,
        row_number().over(rank_window).alias("flow_rank"),
        "total_trips",
        (col("total_trips") / F.sum("total_trips").over(origin_window)).alias(
            "trip_share"
        ),
    ).filter(col("flow_rank") <= top_n)


def route_durations(fact: DataFrame) -> DataFrame:
    """Estimate the median and p90 duration in minutes per route, using bounded-size sketches."""
    percentiles = percentile_approx("trip_duration_min", [0.5, 0.9], SKETCH_ACCURACY)
    trips_by_route = fact.dropna(subset=_ROUTE_KEYS).groupBy(*_ROUTE_KEYS)
    return trips_by_route.agg(
        count("*").alias("total_trips"),
        percentiles[0].alias("median_minutes"),
        percentiles[1].alias("p90_minutes"),
    )


def zone_flow_rank(trips: DataFrame) -> DataFrame:
    """Compute PageRank over zones, weighted by trip count.

    Trips are scanned once and aggregated to one edge per zone pair.
    """
    zone_pairs = trips.selectExpr("pulocationid AS src", "dolocationid AS dst").dropna()
    edges = zone_pairs.groupBy("src", "dst").agg(count("*").alias("weight"))
    return page_rank(edges).selectExpr(
        "node AS location_id",
        "score AS flow_score",
        "weight_out AS trips_out",
        "weight_in AS trips_in",
    )
