"""General operators against their definitions, on random rows with nulls and repeats."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest

from tests.support import (
    assert_same_table,
    row_multiset,
    entry,
    make_df,
    write_source_tables,
    run_duckdb_query,
    make_trip,
    zone,
)
from tripmart.errors import LoadRefused
from tripmart.operators import history, incremental, relational, reports
from tripmart.operators.gaps import find_gaps
from tripmart.plans import reporting
from tripmart.plans.catalog import plan_sql
from tripmart.plans.inputs import Inputs
from tripmart.schemas import ADVISORY_ENTRIES

PAIR_SCHEMA = {"key": "bigint", "value": "bigint"}


def random_pairs(seed, count=60):
    rng = random.Random(seed)
    return [
        (rng.choice([None, *range(40)]), rng.choice([None, 0, 1])) for _ in range(count)
    ]


@pytest.fixture
def pairs(spark):
    return lambda rows: make_df(
        spark, (dict(zip(PAIR_SCHEMA, row)) for row in rows), PAIR_SCHEMA
    )


@pytest.mark.parametrize("counted", [None, 61, 10**9])
def test_a_null_safe_merge_inserts_unheld_keys_with_their_repeats(pairs, counted):
    held = [(None, 0), *random_pairs(1, 20)]
    delivered = [(None, 1), *random_pairs(2)]
    new = incremental.find_new_rows_null_safe(
        pairs(held), pairs(delivered), ["key"], counted
    )
    assert row_multiset(new) == Counter(
        row for row in delivered if row[0] not in dict(held)
    )
    merged = pairs(held).union(new)
    assert (
        incremental.find_new_rows_null_safe(merged, pairs(delivered), ["key"]).collect()
        == []
    )


def test_an_upsert_is_a_dictionary_update(pairs):
    held = dict([*random_pairs(3), (None, 0)])
    delivered = dict([*random_pairs(4), (None, None)])
    merged = incremental.upsert(pairs(held.items()), pairs(delivered.items()), ["key"])
    assert row_multiset(merged) == Counter((held | delivered).items())


def test_each_run_gets_the_high_water_mark_of_the_earlier_ones(pairs):
    offers = pairs([(1, 5), (1, 2), (2, None), (3, 4), (4, 9), (5, 1)])
    marks = incremental.high_water_marks(offers, "key", "value")
    assert set(row_multiset(marks)) == {(1, None), (2, 5), (3, 5), (4, 5), (5, 9)}


def test_comparing_tables_gives_both_bag_differences(pairs):
    left = Counter(random_pairs(5))
    right = Counter(random_pairs(6))
    found = relational.compare_tables(
        pairs(left.elements()), pairs(right.elements()), ("l", "r")
    )
    differences = {"l": left - right, "r": right - left}
    assert set(row_multiset(found)) == {
        (side, surplus, *row)
        for side, rows in differences.items()
        for row, surplus in rows.items()
    }


def test_shards_unite_by_name_or_by_position(pairs):
    shards = [pairs([(1, 2)]), pairs([(3, 4)]).select("value", "key")]
    assert set(row_multiset(relational.union_all(shards))) == {(1, 2), (3, 4)}
    assert set(row_multiset(relational.union_all(shards, by_name=False))) == {
        (1, 2),
        (4, 3),
    }


def test_the_load_guard_wants_rows_and_columns(pairs):
    relational.validate_load(pairs([(1, 2)]), "pairs", ["value"])
    with pytest.raises(LoadRefused, match="lacks"):
        relational.validate_load(pairs([(1, 2)]), "pairs", ["other"])
    with pytest.raises(LoadRefused, match="no rows"):
        relational.validate_load(pairs([]), "pairs")


def test_gaps_match_walking_the_sorted_slots(pairs):
    rng = random.Random(7)
    series = {
        n: rng.choices(range(-200, 200), k=size)
        for n, size in enumerate((1, 5, 300, 3000))
    }
    rows = pairs((key, slot) for key, slots in series.items() for slot in slots)
    assert row_multiset(find_gaps(rows, ["key"], rows["value"])) == Counter(
        (key, before + 1, after - 1, after - before - 1)
        for key, slots in series.items()
        for before, after in pairwise(sorted(slots))
        if after - before > 1
    )


def test_the_latest_snapshot_has_both_keys(spark):
    log = make_df(
        spark, [entry("2026-03-01", "a"), entry("2026-03-02", "a")], ADVISORY_ENTRIES
    )
    keyed_log = history.with_advisory_keys(log)
    assert (
        len(row_multiset(keyed_log, "closure_bk")),
        len(row_multiset(keyed_log, "advisory_sk")),
    ) == (1, 2)
    latest = history.filter_by_scrape_date(log, history.get_latest_scrape_date(log))
    assert row_multiset(latest, "scrape_date") == {"2026-03-02": 1}


@pytest.mark.parametrize(
    "plan", [reporting.latest_advisory_per_trip, reporting.advisory_volume_correlation]
)
def test_the_advisory_calendar_equals_a_range_join(spark, tmp_path, plan):
    rng = random.Random(10)

    def advisory(number):
        start = date(2026, 3, 1) + timedelta(days=rng.randrange(-12, 36, 3))
        end = start + timedelta(
            days=rng.choice([-2, 0, 0, 1, 2, 2, 7, 40 * (number % 9 == 0)])
        )
        dates = {"date_first_mentioned": str(start), "date_last_mentioned": str(end)}
        return entry(
            "2026-03-01", f"no. {number}", section_name=rng.choice(boroughs), **dates
        )

    boroughs = ["Queens", "Bronx", "Brooklyn"]
    trips = [
        make_trip(
            f"2026-03-{day:02d} {time}", rng.randint(60, 900), pulocationid=zone_id
        )
        for day in range(1, 32)
        for time in ("00:00", "00:00:01", "23:59:59")[: rng.randint(2, 3)]
        for zone_id in range(3)
    ]
    data_dir = write_source_tables(
        tmp_path,
        green_trips=trips,
        taxi_zones=[zone(*pair) for pair in enumerate(boroughs)],
        advisory_entries=[advisory(number) for number in range(70)],
    )
    expected = run_duckdb_query(data_dir, plan_sql(plan.__name__))
    assert_same_table(plan(spark, data_dir).toArrow(), expected)


def test_an_advisory_can_cover_its_whole_last_day(spark, tmp_path):
    dates = dict.fromkeys(["date_first_mentioned", "date_last_mentioned"], "2026-03-10")
    entries = [entry("2026-03-01", "one day", **dates)]
    data_dir = write_source_tables(
        tmp_path,
        green_trips=[make_trip()],
        taxi_zones=[zone(1)],
        advisory_entries=entries,
    )
    for whole_last_day, expected in ((False, "None"), (True, "construction")):
        report = reporting.advisory_impact(
            spark, data_dir, whole_last_day=whole_last_day
        )
        assert row_multiset(report, "advisory_type") == {expected: 1}


def test_reports_come_in_their_stated_order(spark, small_dir):
    for plan in (
        reporting.borough_flows,
        reporting.top_pickup_zones,
        reporting.weather_impact,
    ):
        trips = [row.total_trips for row in plan(spark, small_dir).collect()]
        assert trips == sorted(trips, reverse=True)
    patterns = reporting.temporal_patterns(spark, small_dir)
    hours = patterns.select("is_weekend", "pickup_hour").collect()
    assert hours == sorted(hours)
    data = Inputs(spark, small_dir)
    busiest = reports.top_pickup_zones(data.fact_trip, data.dim_zone, top=3).collect()
    assert busiest == reporting.top_pickup_zones(spark, small_dir).take(3)
