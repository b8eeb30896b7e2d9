"""Zone-level demand models: week-ahead pickup forecasts and hourly demand profiles."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    try_divide,
    when,
)

from tripmart.functions.wallclock import (
    HOURS_PER_WEEK,
    from_epoch_hours,
    to_epoch_hours,
    is_weekend,
    timestamp_ntz_literal,
)
from tripmart.operators.relational import sum_or_zero
from tripmart.periods import Period
from tripmart.schemas import PICKUP
from tripmart.session import run_concurrently
from tripmart.sources.scratch import materialize

# Exponential decay factor: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.85
# Trips a zone needs at a given time of day for its own profile to outweigh the citywide prior.
_PRIOR_TRIPS = 8.0
_CLUSTER_SEEDS = (1, 2, 3)


def forecast_hourly_demand(trips: DataFrame, history: Period) -> DataFrame:
    """Return forecast and actual pickups per zone for the 168 hours after ``history``.

    Each zone's recency-weighted weekly volume is distributed across hours using the citywide
    profile, then adjusted toward the zone's own profile according to how many trips support it.
    """
    pickup = col(PICKUP)
    full_period = Period(history.start, history.end + timedelta(weeks=1))
    origin = to_epoch_hours(timestamp_ntz_literal(history.end))
    hourly_counts = materialize(
        trips.filter(full_period.contains(pickup) & col("pulocationid").isNotNull())
        .groupBy("pulocationid", (to_epoch_hours(pickup) - origin).alias("hour"))
        .count()
    )
    hour, is_past = col("hour"), col("hour") < 0
    first_hour = hourly_counts.filter(is_past).agg(F.min(hour)).first()[0] or -1

    # Zero-fill so that every zone has all 168 hour-of-week slots.
    empty_slots = (
        hourly_counts.filter(is_past)
        .select("pulocationid")
        .distinct()
        .select(
            "pulocationid", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))), lit(0)
        )
    )
    slot = col("slot")
    weight = F.pow(_WEEKLY_DECAY, floor((-1 - hour) / HOURS_PER_WEEK))
    weeks_observed = greatest(floor((slot - first_hour) / HOURS_PER_WEEK), lit(1))
    exposure = (1 - F.pow(_WEEKLY_DECAY, weeks_observed)) / (1 - _WEEKLY_DECAY)
    slots = (
        hourly_counts.union(empty_slots)
        .groupBy("pulocationid", pmod(hour, lit(HOURS_PER_WEEK)).alias("slot"))
        .agg(
            sum_or_zero(when(is_past, col("count") * weight)).alias("weighted_trips"),
            sum_or_zero(when(~is_past, col("count"))).alias("actual_trips"),
        )
        .withColumn("rate", col("weighted_trips") / exposure)
        .withColumn("hour_start", from_epoch_hours(origin + slot))
    )

    zone_window = Window.partitionBy("pulocationid")
    hour_window = Window.partitionBy(
        "pulocationid", is_weekend(col("hour_start")), slot % 24
    )
    city_share = try_divide("city_rate", F.sum("city_rate").over(zone_window))
    prior = _PRIOR_TRIPS / exposure
    adjustment = (F.sum("rate").over(hour_window) + prior) / (
        F.sum("city_like").over(hour_window) + prior
    )
    return (
        slots.withColumn("city_rate", F.sum("rate").over(Window.partitionBy("slot")))
        .withColumn("weekly_trips", F.sum("rate").over(zone_window))
        .filter(col("weekly_trips") > 0)
        .withColumn("city_like", col("weekly_trips") * city_share)
        .withColumn("forecast_trips", col("city_like") * adjustment)
        .select("pulocationid", "hour_start", "actual_trips", "forecast_trips")
    )


def zone_profiles(trips: DataFrame, min_trips: int = 24) -> DataFrame:
    """Return trip count, hourly ``shares`` and peak hour per pickup zone meeting ``min_trips``."""
    valid_trips = trips.dropna(subset=[PICKUP, "pulocationid"])
    hourly_counts = valid_trips.groupBy(
        "pulocationid", F.hour(PICKUP).alias("hour")
    ).count()
    hourly_sums = (
        sum_or_zero(when(col("hour") == hour, col("count"))) for hour in range(24)
    )
    zones = hourly_counts.groupBy("pulocationid").agg(
        F.sum("count").alias("total_trips"), array(*hourly_sums).alias("hourly")
    )
    return zones.filter(col("total_trips") >= min_trips).select(
        "pulocationid",
        "total_trips",
        (array_position("hourly", array_max("hourly")) - 1)
        .cast("int")
        .alias("peak_hour"),
        transform("hourly", lambda count: count / col("total_trips")).alias("shares"),
    )


def cluster_zone_rhythms(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster zones by their ``zone_profiles`` with k-means, keeping the best of several seeds.

    If there are at most ``num_clusters`` distinct profiles, each gets its own cluster.
    """
    profiles = materialize(zone_profiles(trips))
    distinct = (
        profiles.select("shares").distinct().orderBy("shares").take(num_clusters + 1)
    )
    if len(distinct) <= num_clusters:
        centroids = lit([row.shares for row in distinct]).cast("array<array<double>>")
        cluster_id = array_position(centroids, col("shares")) - 1
        return profiles.withColumn("cluster_id", cluster_id.cast("int")).drop("shares")
    profiles = profiles.withColumn("shares", array_to_vector("shares"))

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            featuresCol="shares", predictionCol="cluster_id", k=num_clusters, seed=seed
        )
        return k_means.setInitSteps(num_clusters).fit(profiles)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - num_nonempty, model.summary.trainingCost

    models = run_concurrently(
        trips.sparkSession, *(partial(fit, seed) for seed in _CLUSTER_SEEDS)
    )
    return min(models, key=selection_key).transform(profiles).drop("shares")
