import pytest

from tests.support import (
    row_multiset,
    entry,
    make_df,
    collect_by_key,
    write_source_tables,
    make_weather_reading,
    make_trip,
    zone,
)
from tripmart import schemas
from tripmart.jobs import validation
from tripmart.operators.history import build_history
from tripmart.operators.mart import StarSchema
from tripmart.operators.relational import create_literal_df
from tripmart.operators.trips import cast_trips, stage_trips_strict, with_trip_duration
from tripmart.operators.zones import clean_zones
from tripmart.periods import STUDY_END, STUDY_PERIOD
from tripmart.plans import checking
from tripmart.quality import dashboards
from tripmart.quality.advisory_checks import check_advisories
from tripmart.quality.checks import SeverityPolicy, assign_check_status
from tripmart.quality.mart_checks import check_mart
from tripmart.quality.trip_checks import check_trips
from tripmart.quality.weather_checks import check_weather
from tripmart.quality.zone_checks import check_zones
from tripmart.sources.warehouse import Warehouse


def failures(results_df):
    return collect_by_key(
        results_df.filter("failed_rows > 0"), "check_id", "failed_rows"
    )


@pytest.fixture
def faultless_dir(tmp_path):
    return write_valid_tables(tmp_path / "sources")


def write_valid_tables(data_dir, **trip_overrides):
    return write_source_tables(
        data_dir,
        green_trips=[
            make_trip(**trip_overrides),
            make_trip("2026-03-10 08:30", **trip_overrides),
        ],
        taxi_zones=[zone(1), zone(2)],
        weather_hours=[make_weather_reading()],
        city_weather=[make_weather_reading()],
        advisory_entries=[
            entry("2026-03-10", "x", location_name=f"Road {n}") for n in range(21)
        ],
    )


def test_severity_policies_use_unrounded_failure_rates(spark):
    cases = {
        (SeverityPolicy.STRICT, 0, 0): "PASS",
        (SeverityPolicy.STRICT, 1, 10**9): "FAIL",
        (SeverityPolicy.WARN_ONLY, 9, 9): "WARN",
        (SeverityPolicy.UNDER_5_PERCENT, 49_999, 10**6): "WARN",
        (SeverityPolicy.UNDER_5_PERCENT, 1, 20): "FAIL",
        (SeverityPolicy.UNDER_5_PERCENT, 1, 0): "FAIL",
        (SeverityPolicy.UP_TO_5_PERCENT, 1, 20): "WARN",
        (SeverityPolicy.UP_TO_5_PERCENT, 50_001, 10**6): "FAIL",
        (SeverityPolicy.ALLOW_3, 3, 4): "PASS",
        (SeverityPolicy.ALLOW_3, 4, 4): "WARN",
    }
    rows = [
        (policy.name, *counts, status) for (policy, *counts), status in cases.items()
    ]
    schema = {
        "policy": "string",
        "failed_rows": "bigint",
        "total_rows": "bigint",
        "due": "string",
    }
    status_df = assign_check_status(create_literal_df(spark, rows, schema))
    assert status_df.filter("status <> due").collect() == []


def test_valid_sources_pass_all_checks(spark, faultless_dir):
    assert row_multiset(checking.quality_scorecard(spark, faultless_dir), "status") == {
        "PASS": 69
    }
    assert row_multiset(checking.check_mart(spark, faultless_dir), "status") == {
        "PASS": 14
    }


@pytest.mark.parametrize(
    ("fee", "blocking"), [(None, set()), (0.0, {"ehail_fee_present"})]
)
def test_single_rule_violation_blocks_release(spark, tmp_path, fee, blocking):
    gate_results = checking.release_gate(
        spark, write_valid_tables(tmp_path, ehail_fee=fee)
    ).collect()
    assert {rule.rule_name for rule in gate_results if rule.blocks} == blocking
    assert [rule.release_allowed for rule in gate_results] == [not blocking] * 9


def test_empty_tables_have_null_percentages(spark):
    def make_empty_df(schema):
        return make_df(spark, [], schema)

    log_df = make_empty_df(schemas.ADVISORY_ENTRIES)
    suites = {
        "trips": check_trips(
            with_trip_duration(cast_trips(make_empty_df(schemas.TRIPS))), STUDY_PERIOD
        ),
        "weather": check_weather(make_empty_df(schemas.WEATHER), STUDY_END),
        "zones": check_zones(
            make_empty_df(schemas.ZONES), clean_zones(make_empty_df(schemas.ZONES))
        ),
        "advisories": check_advisories(
            log_df, build_history(log_df, "entry_id"), STUDY_END.date()
        ),
    }
    results = dashboards.combine_results(suites).collect()
    assert {(row.total_rows, row.percentage) for row in results} == {(0, None)}
    assert len(results) == 69
    assert {row.check_id for row in results if row.status != "PASS"} == {"V1", "V2"}


def test_checks_detect_rows_missed_by_cleaning(spark):
    rows = [
        make_trip("2026-02-28 23:59"),
        make_trip("2026-06-01 00:00"),
        make_trip(seconds=-5),
    ]
    unfiltered_df = with_trip_duration(cast_trips(make_df(spark, rows, schemas.TRIPS)))
    assert failures(check_trips(unfiltered_df, STUDY_PERIOD)) == {
        "T15": 2,
        "T16": 1,
        "T17": 1,
    }
    null_timestamp_df = make_df(spark, [make_weather_reading(None)], schemas.WEATHER)
    assert failures(check_weather(null_timestamp_df, STUDY_END)) == {"H4": 1}


def test_zone_checks_count_invalid_raw_ids(spark):
    raw_df = make_df(
        spark, [zone("1"), zone(" 1"), zone("abc")], schemas.ZONE_SNAPSHOTS
    )
    assert failures(check_zones(raw_df, clean_zones(raw_df))) == {
        "Z1": 1,
        "Z2": 2,
        "Z3": 1,
    }


def test_advisory_checks_detect_corrupt_history(spark):
    log_df = make_df(
        spark, [entry("2026-03-01", text) for text in "abc"], schemas.ADVISORY_ENTRIES
    )
    history_df = build_history(log_df, "entry_id").selectExpr(
        "if(advisory_text = 'a', NULL, closure_bk) AS closure_bk",
        "if(advisory_text = 'b', 2, 1) AS times_seen",
        "borough",
        "effective_from",
        "effective_to",
    )
    failure_counts = failures(check_advisories(log_df, history_df, STUDY_END.date()))
    assert failure_counts == {"V2": 1, "V5": 1, "V6": 1, "V9": 1, "V10": 1}


def test_scorecard_view_reflects_subsequent_runs(spark, faultless_dir, warehouse):
    checking.quality_scorecard(spark, faultless_dir, warehouse.root)
    assert row_multiset(spark.table(validation.SCORECARD_VIEW), "status") == {
        "PASS": 69
    }

    raw_df = make_df(
        spark, [*map(zone, range(1, 30)), zone(264, "N/A"), zone(300)], schemas.ZONES
    )
    stored_df = validation.validate_zones(
        Warehouse(spark, warehouse.root), raw_df, clean_zones(raw_df)
    )

    assert [row.check_id for row in stored_df.take(2)] == ["Z4", "Z6"]
    scorecard_df = spark.table(validation.SCORECARD_VIEW)
    assert tuple(dashboards.status_totals(scorecard_df).first()) == (67, 1, 1, 69)
    assert collect_by_key(
        dashboards.get_open_issues(scorecard_df), "issue_no", "check_id"
    ) == {1: "Z4", 2: "Z6"}
    warnings_df = dashboards.get_open_issues(scorecard_df, ["Taxi Zones"], ["WARN"])
    assert collect_by_key(warnings_df, "issue_no", "check_id") == {1: "Z6"}
    assert dashboards.get_open_issues(scorecard_df, ["Weather"]).collect() == []


def test_failing_staging_rows_are_stored_per_test(spark, warehouse):
    trips_df = make_df(
        spark, [make_trip(), make_trip(vendorid=6, total_amount=None)], schemas.TRIPS
    )
    results_df = validation.validate_staging(
        warehouse, stage_trips_strict(trips_df, STUDY_PERIOD)
    )
    assert row_multiset(results_df, "status") == {"PASS": 6, "WARN": 1, "ERROR": 1}
    failed_rows = row_multiset(
        warehouse.staging_offenders.read(), "column_name", "vendorid"
    )
    assert failed_rows == {("vendorid", 6): 1, ("total_amount", 6): 1}


def test_every_trip_check_detects_violations(spark):
    valid_rows = [make_trip(seconds=100 + n) for n in range(40)]
    boundary_rows = [
        make_trip(seconds=10_800, pulocationid=263, ratecodeid=99, vendorid=7)
    ]
    invalid_rows = [
        make_trip(None),
        make_trip(seconds=None),
        *(
            make_trip(**{column: None})
            for column in ("pulocationid", "dolocationid", "total_amount")
        ),
        make_trip(ehail_fee=None),
        make_trip(vendorid=6, ratecodeid=None),
        make_trip(
            pulocationid=264, dolocationid=0, ratecodeid=7, payment_type=0, trip_type=3
        ),
        make_trip("2026-02-28 23:59", -5, passenger_count=0),
        make_trip(seconds=0),
        make_trip(seconds=0, trip_distance=0.0),
        make_trip(seconds=10_801, trip_distance=100.01),
        make_trip(fare_amount=-0.01, total_amount=-0.01, tip_amount=-0.01),
        valid_rows[0],
    ]
    trips_df = make_df(spark, valid_rows + boundary_rows + invalid_rows, schemas.TRIPS)
    failure_counts = failures(
        check_trips(with_trip_duration(cast_trips(trips_df)), STUDY_PERIOD)
    )
    assert failure_counts == {f"T{n}": 1 for n in range(1, 27)} | {"T25": 2}


def test_every_weather_check_detects_violations(spark):
    overrides = [
        *(
            {column: None}
            for column in (*schemas.WEATHER_MEASURES, "timezone", "observation_time")
        ),
        {"elevation": 9000.1, "latitude": 40.39, "longitude": None},
        {"precipitation": -1.0, "rain": -1.0, "snowfall": -1.0, "temperature_2m": 60.1},
        {"timezone": "UTC", "weather_code": 4, "wind_speed_10m": 500.1},
        {
            "elevation": 9000.0,
            "latitude": 40.4,
            "temperature_2m": 60.0,
            "wind_speed_10m": 500.0,
        },
    ]
    rows = [
        make_weather_reading(f"2026-03-01 {hour:02d}:00") | override
        for hour, override in enumerate(overrides)
    ]
    rows += [
        make_weather_reading("2026-06-01 00:00"),
        make_weather_reading("2026-06-01 00:01"),
        *[make_weather_reading()] * 3,
    ]
    failure_counts = failures(
        check_weather(make_df(spark, rows, schemas.WEATHER), STUDY_END)
    )
    assert failure_counts == {f"H{n}": 1 for n in range(1, 21)}


def test_every_zone_check_detects_violations(spark):
    rows = [
        zone(None),
        zone(266, "Atlantis", zone="Zone 4", service_zone="Purple Zone"),
        zone(2, None, zone=None, service_zone=None),
        zone(3, "Unknown", zone="N/A", service_zone="N/A"),
        zone(4),
        zone(265, None, zone=None, service_zone=None),
    ]
    raw_df = make_df(spark, rows, schemas.ZONES)
    assert failures(check_zones(raw_df, clean_zones(raw_df))) == {
        f"Z{n}": 1 for n in range(1, 14)
    }


def test_every_mart_check_detects_violations(spark):
    def make_duplicate_key_df(key):
        return create_literal_df(spark, [(1,), (1,)], {key: "bigint"})

    fact_schema = dict.fromkeys(
        ["pu_location_id", "do_location_id", "pickup_date_hour_key"], "bigint"
    )
    fact_df = create_literal_df(spark, [(1, 1, 1), (2, None, 2)], fact_schema)
    star = StarSchema(
        fact_df,
        *map(
            make_duplicate_key_df,
            ["location_id", "date_hour_key", "date_hour_key", "advisory_id"],
        ),
    )
    reports = {
        f"report_{n}": create_literal_df(
            spark, [(1 + n % 2 * 2,)], {"total_trips": "bigint"}
        )
        for n in range(6)
    }
    assert failures(check_mart(star, reports)) == {f"M{n}": 1 for n in range(1, 15)}


def test_dashboard_panels_count_each_check_once(spark):
    rows = [
        ("a", "PASS", "Validity"),
        ("a", "PASS", "Accuracy"),
        ("b", "FAIL", "Validity"),
    ]
    schema = dict.fromkeys(["dataset", "status", "data_quality_check"], "string")
    panels_df = dashboards.build_dashboard(
        create_literal_df(spark, rows, schema), by_dimension=True
    )
    assert set(row_multiset(panels_df)) == {
        ("total", None, None, None, 3),
        ("status", None, "PASS", None, 2),
        ("status", None, "WARN", None, 0),
        ("status", None, "FAIL", None, 1),
        ("dataset_status", "a", "PASS", None, 2),
        ("dataset_status", "b", "FAIL", None, 1),
        ("dimension", None, None, "Validity", 2),
        ("dimension", None, None, "Accuracy", 1),
    }
