"""Model tests that evaluate on holdout data and on synthetic data with known ground truth."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    entry,
    collect_by_key,
    write_source_tables,
    make_weather_reading,
    sample_rows,
    make_trip,
    zone,
)
from tripmart.plans import modelling
from tripmart.schemas import DROPOFF, PICKUP

CUTOFF = datetime(2026, 5, 1)


@pytest.fixture(scope="module")
def trips(medium_dir):
    trips_pdf = pd.read_parquet(f"{medium_dir}/green_trips.parquet")
    return trips_pdf.assign(
        minutes=(trips_pdf[DROPOFF] - trips_pdf[PICKUP]).dt.total_seconds() / 60
    )


@pytest.fixture(scope="module")
def usable(trips):
    return trips.query("0 < trip_distance <= 35 and 1 <= minutes <= 180")


def test_duration_model_beats_median_baseline_on_holdout(spark, medium_dir, usable):
    scored = modelling.predict_trip_duration(spark, medium_dir).toPandas()
    train_median = usable[usable[PICKUP] < CUTOFF].minutes.median()
    assert len(scored) == (usable[PICKUP] >= CUTOFF).sum()
    assert scored.predicted_minutes.between(1, 180).all()
    mae = (scored.predicted_minutes - scored.actual_minutes).abs().mean()
    assert mae <= 0.4 * (scored.actual_minutes - train_median).abs().mean()


def test_duration_model_ignores_dropoff_and_handles_unseen_values(spark, tmp_path):
    train_trips = [
        make_trip(seconds=300 * miles, trip_distance=float(miles))
        for miles in range(1, 9)
    ]
    holdout_trips = [
        make_trip(
            "2026-05-05 08:00",
            seconds,
            pulocationid=zone_id,
            dolocationid=None,
            fare_amount=fare,
        )
        for zone_id in (None, 777)
        for seconds, fare in ((120, 3.0), (9000, 90.0))
    ]
    data_dir = write_source_tables(
        tmp_path, green_trips=train_trips + holdout_trips, city_weather=[]
    )
    predictions = (
        modelling.predict_trip_duration(spark, data_dir).toPandas().predicted_minutes
    )
    assert len(predictions) == 4 and predictions.nunique() == 1
    assert predictions[0] == pytest.approx(10, rel=0.1)


def test_fare_model_beats_median_baseline_on_holdout(spark, medium_dir, usable):
    scored = modelling.rederive_vendor6_fares(spark, medium_dir).toPandas()
    metered = usable.query(
        "vendorid.notna() & vendorid != 6 & ratecodeid == 1 & fare_amount > 0"
    )
    assert Counter(scored.row_kind) == {
        "holdout": (metered[PICKUP] >= CUTOFF).sum(),
        "rederived": (usable.vendorid == 6).sum(),
    }
    assert (scored.estimated_fare > 0).all()
    holdout = scored[scored.row_kind == "holdout"]
    baseline_errors = (
        holdout.fare_amount - metered[metered[PICKUP] < CUTOFF].fare_amount.median()
    ).abs()
    assert (
        holdout.estimated_fare - holdout.fare_amount
    ).abs().mean() <= 0.15 * baseline_errors.mean()


def test_card_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, medium_dir, trips
):
    scored = modelling.impute_payment_type(spark, medium_dir).toPandas()
    with_pickup_time = trips[trips[PICKUP].notna()]
    assert Counter(scored.row_kind) == {
        "holdout": (
            with_pickup_time.payment_type.notna() & (with_pickup_time[PICKUP] >= CUTOFF)
        ).sum(),
        "imputed": with_pickup_time.payment_type.isna().sum(),
    }
    assert scored.card_probability.between(0, 1).all()
    holdout = scored[scored.row_kind == "holdout"]
    is_card = holdout.payment_type == 1
    ranks = holdout.card_probability.rank()
    roc_auc = (ranks[is_card].mean() - (is_card.sum() + 1) / 2) / (~is_card).sum()
    assert roc_auc >= 0.7
    assert holdout.card_probability.mean() == pytest.approx(is_card.mean(), abs=0.03)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir, trips):
    forecast = modelling.forecast_hourly_demand(spark, medium_dir).toPandas()
    counts = Counter(zip(trips.pulocationid, trips[PICKUP].dt.floor("h")))
    zone_hours = list(zip(forecast.pulocationid, forecast.hour_start))
    train_trips = trips[
        trips[PICKUP].between("2026-03-01", "2026-05-25", inclusive="left")
    ]
    assert (
        len(set(zone_hours))
        == len(zone_hours)
        == 168 * train_trips.pulocationid.nunique()
    )
    assert forecast.actual_trips.tolist() == [
        counts[zone_hour] for zone_hour in zone_hours
    ]
    last_week_counts = [
        counts[zone_id, hour - timedelta(weeks=1)] for zone_id, hour in zone_hours
    ]
    assert (forecast.forecast_trips >= 0).all()
    mse = ((forecast.forecast_trips - forecast.actual_trips) ** 2).mean()
    assert mse <= 0.6 * ((last_week_counts - forecast.actual_trips) ** 2).mean()
    assert forecast.forecast_trips.sum() == pytest.approx(
        forecast.actual_trips.sum(), rel=0.1
    )


def test_forecast_has_no_leakage_from_forecast_week(spark, tmp_path):
    past_trips = [make_trip(f"2026-05-{day:02d} 08:10") for day in range(4, 25)]
    future_trips = [
        make_trip("2026-05-26 03:00", pulocationid=zone_id) for zone_id in (1, 1, 2)
    ]

    def run_forecast(subdir, rows):
        forecast_df = modelling.forecast_hourly_demand(
            spark, write_source_tables(tmp_path / subdir, green_trips=rows)
        )
        return collect_by_key(forecast_df, "hour_start", "forecast_trips")

    past_only_forecast = run_forecast("past", past_trips)
    assert past_only_forecast == pytest.approx(
        run_forecast("all", past_trips + future_trips)
    )
    assert past_only_forecast[datetime(2026, 5, 27, 8)] == pytest.approx(1)


def test_clusters_explain_variance_in_daily_profiles(spark, medium_dir, trips):
    zones = (
        modelling.cluster_zone_rhythms(spark, medium_dir)
        .toPandas()
        .set_index("pulocationid")
    )
    counts = pd.crosstab(trips.pulocationid, trips[PICKUP].dt.hour)
    counts = counts[counts.sum(axis=1) >= 24]
    zones = zones.sort_index()
    assert zones.index.tolist() == counts.index.tolist()
    assert zones.total_trips.tolist() == counts.sum(axis=1).tolist()
    assert zones.peak_hour.tolist() == counts.idxmax(axis=1).tolist()
    assert set(zones.cluster_id) == {0, 1, 2, 3}
    shares = counts.div(counts.sum(axis=1), axis=0)
    centroids = shares.groupby(zones.cluster_id.to_numpy()).transform("mean")
    within_ss, total_ss = (
        ((shares - mean) ** 2).to_numpy().sum() for mean in (centroids, shares.mean())
    )
    assert within_ss <= 0.7 * total_ss


@pytest.mark.parametrize("peaks", [[], [8], [8, 8, 17], [8] * 20 + [1, 12, 17]])
def test_cluster_count_matches_distinct_profile_count(spark, tmp_path, peaks):
    rows = [
        make_trip(f"2026-03-10 {hour:02d}:00", pulocationid=n)
        for n, hour in enumerate(peaks)
    ]
    clusters_df = modelling.cluster_zone_rhythms(
        spark, write_source_tables(tmp_path, green_trips=rows * 24)
    )
    assert len({row.cluster_id for row in clusters_df.collect()}) == len(set(peaks))


def test_weather_regression_matches_ordinary_least_squares(spark, medium_dir, usable):
    weather = pd.DataFrame(sample_rows(medium_dir, "city_weather"))
    weather_by_hour = weather.groupby(weather.observation_time.dt.floor("h"))[
        ["snowfall", "precipitation"]
    ]
    joined = usable.assign(hour=usable[PICKUP].dt.floor("h")).join(
        weather_by_hour.max(), "hour", "inner"
    )
    has_snow = joined.snowfall > 0
    terms = {
        "intercept": np.ones(len(joined)),
        "miles": joined.trip_distance,
        "weekend": joined[PICKUP].dt.weekday >= 5,
        "rain": ~has_snow & (joined.precipitation > 0),
        "snow": has_snow,
    }
    ols_coefficients = np.linalg.lstsq(
        np.column_stack(list(terms.values())), joined.minutes
    )[0]
    fit = modelling.weather_delay_regression(spark, medium_dir)
    assert collect_by_key(fit, "term", "coefficient") == pytest.approx(
        dict(zip(terms, ols_coefficients)), rel=1e-9
    )
    assert set(collect_by_key(fit, "term", "trips").values()) == {len(joined)}


def test_weather_regression_returns_null_coefficients_for_collinear_terms(
    spark, tmp_path
):
    weekend_snow = {
        "2026-03-10 08:00": {},
        "2026-03-11 08:00": {"precipitation": 1.0},
        "2026-03-14 08:00": {"snowfall": 1.0},
    }
    weather = [
        make_weather_reading(time, **overrides)
        for time, overrides in weekend_snow.items()
    ]
    rows = [
        make_trip(time, 200 * n, trip_distance=n / 3)
        for time in weekend_snow
        for n in (1, 2, 7)
    ]
    data_dir = write_source_tables(tmp_path, green_trips=rows, city_weather=weather)
    fit = collect_by_key(
        modelling.weather_delay_regression(spark, data_dir),
        "term",
        "coefficient",
        "trips",
    )
    assert len(fit) == 5 and set(fit.values()) == {(None, 9)}


def test_causal_effect_recovers_simulated_slowdown_despite_confounding(spark, tmp_path):
    """Each event slows trips by 10 percent. Events are more likely in slower boroughs and weeks."""
    rng = random.Random(5)
    boroughs = {1: "Queens", 2: "Bronx", 3: "Brooklyn", 4: "Manhattan"}
    trip_rows, entries = [], []
    for offset in range(56):
        day = date(2026, 3, 2) + timedelta(days=offset)
        for zone_id, borough in boroughs.items():
            has_event = rng.random() < 0.1 * zone_id + offset / 150
            entry_types = ["event"] * has_event + ["construction"] * (
                rng.random() < 0.5
            )
            dates = dict.fromkeys(
                ["date_first_mentioned", "date_last_mentioned"], str(day)
            )
            for entry_type in entry_types:
                text = f"{entry_type} in {borough} on {day}"
                overrides = {"entry_type": entry_type, "section_name": borough, **dates}
                entries.append(entry(str(day), text, **overrides))
            for hour in (8, 12, 17):
                slowdown = (
                    0.3 * zone_id + offset / 100 + 0.1 * has_event + rng.gauss(0, 0.02)
                )
                overrides = {"pulocationid": zone_id, "source_month": f"{day:%Y-%m}"}
                trip_rows.append(
                    make_trip(
                        f"{day} {hour:02d}:15", 400 * np.exp(slowdown), **overrides
                    )
                )
    zones = [zone(*pair) for pair in boroughs.items()]
    data_dir = write_source_tables(
        tmp_path,
        green_trips=trip_rows,
        advisory_entries=entries,
        taxi_zones=zones,
        city_weather=[],
    )

    estimates = modelling.advisory_causal_effect(spark, data_dir).collect()

    effects = {(row.outcome, row.advisory_type): row for row in estimates}
    slowdown = effects.pop(("duration", "event"))
    assert slowdown.effect_percent == pytest.approx(10, abs=0.7)
    assert 0 < slowdown.standard_error < 0.7
    assert all(abs(row.effect_percent) < 0.7 for row in effects.values())


def test_anomaly_scores_detect_mismatches_missed_by_flags(spark, tmp_path):
    rng = random.Random(2)

    def make_metered_trip(miles, **overrides):
        fare = round(3 + 3 * miles * rng.uniform(0.9, 1.1), 2)
        values = {
            "trip_distance": miles,
            "fare_amount": fare,
            "total_amount": fare,
        } | overrides
        return make_trip(seconds=miles * 300 * rng.uniform(0.8, 1.2), **values)

    normal_trips = [make_metered_trip(rng.uniform(1, 15)) for _ in range(600)]
    null_fares = [
        make_metered_trip(14, vendorid=2, fare_amount=None, total_amount=None)
    ]
    capped_fares = [
        make_metered_trip(14, vendorid=6, fare_amount=7.0, total_amount=7.0)
        for _ in range(10)
    ]
    inflated_totals = [make_metered_trip(3, vendorid=7, total_amount=40.0)]
    data_dir = write_source_tables(
        tmp_path, green_trips=normal_trips + null_fares + capped_fares + inflated_totals
    )

    scored = modelling.trip_anomaly_scores(spark, data_dir).collect()

    assert Counter(
        (row.vendorid, row.missed_by_flags, row.oddest_feature) for row in scored
    ) == {
        (1, False, None): 600,
        (2, False, None): 1,
        (6, True, "fare"): 10,
        (7, True, "unitemised_charge"): 1,
    }


def test_causal_effect_recovers_known_effect_sizes_in_study_fleet(spark, medium_dir):
    """Each active advisory multiplies the study fleet's pickups by 0.923 and durations by 1.051."""
    true_effects = {"pickups": 100 * np.log(0.923), "duration": 100 * np.log(1.051)}
    estimates_df = modelling.advisory_causal_effect(
        spark, medium_dir, "study_trips", "study_entries"
    )
    for row in estimates_df.collect():
        assert (
            abs(row.effect_percent - true_effects[row.outcome]) < 3 * row.standard_error
        ), row
        assert row.effect_percent == pytest.approx(
            true_effects[row.outcome], rel=0.35
        ), row
