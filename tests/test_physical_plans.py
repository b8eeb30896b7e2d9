"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import row_multiset
from tripmart.operators import reports
from tripmart.operators.partitioning import (
    broadcast_if_small,
    bloom_prefilter,
    salted_join,
    compute_hot_key_salt_counts,
)
from tripmart.operators.relational import dedupe_by_key
from tripmart.operators.trips import stage_trips_strict
from tripmart.periods import STUDY_PERIOD
from tripmart.plans import advisories, auditing, reporting
from tripmart.plans.inputs import Inputs
from tripmart.quality.trip_checks import check_trips
from tripmart.sources.weather_json import parse_responses, explode_hourly_readings


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return Inputs(spark, small_dir)


def parse_plan_operators(plan):
    """Return the operator names in a formatted plan, children before parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_fact_trip_avoids_shuffle_and_prunes_columns(explain, data):
    plan = explain(data.fact_trip)
    assert "Exchange" not in parse_plan_operators(plan)
    assert "tip_amount" not in plan and "vendorid" not in plan


def test_date_filter_is_pushed_down_to_scan(explain, data):
    for trips_df in (
        data.fact_trip,
        stage_trips_strict(data.source("green_trips"), STUDY_PERIOD),
    ):
        pushed_filters = re.search(r"PushedFilters: .*", explain(trips_df))[0]
        assert "GreaterThanOrEqual(lpep_pickup_datetime,2026-03-01" in pushed_filters


def test_reports_aggregate_trips_before_any_join(explain, data):
    operators = parse_plan_operators(
        explain(reports.borough_flows(data.fact_trip, data.dim_zone))
    )
    assert operators.index("HashAggregate") < operators.index("BroadcastHashJoin")


def test_all_trip_checks_share_one_scan(explain, data):
    assert (
        parse_plan_operators(
            explain(check_trips(data.clean_trips, STUDY_PERIOD))
        ).count("Scan")
        == 1
    )


def test_weather_json_is_parsed_once_when_filtered(explain, data):
    readings_df = explode_hourly_readings(
        parse_responses(data.source("weather_responses"))
    )
    assert explain(readings_df.filter("latitude > 0")).count("from_json(") == 1


@pytest.mark.parametrize(
    ("plan", "keyed_shuffles"),
    [
        (advisories.extract_advisory_entries, 1),
        (advisories.extraction_stats, 1),
        (advisories.extract_prose_dates, 0),
        (advisories.split_street_segments, 0),
    ],
)
def test_pages_are_parsed_once(spark, explain, small_dir, plan, keyed_shuffles):
    physical_plan = explain(plan(spark, small_dir))
    assert parse_plan_operators(physical_plan).count("ArrowEvalPython") == 1
    assert physical_plan.count("hashpartitioning") == keyed_shuffles


@pytest.mark.parametrize(
    "plan",
    [
        reporting.latest_advisory_per_trip,
        reporting.advisory_volume_correlation,
        auditing.vendor_fare_plausibility,
        auditing.unmatched_fact_keys,
        advisories.advisory_spells,
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, explain, small_dir, plan):
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython", explain(plan(spark, small_dir))
    )


def test_weather_enrichment_does_not_shuffle_trips(spark, explain, small_dir):
    assert "Exchange" not in parse_plan_operators(
        explain(reporting.weather_at_both_ends(spark, small_dir))
    )


def test_duplicates_are_dropped_before_shuffle(explain, data):
    operators = parse_plan_operators(
        explain(dedupe_by_key(data.source("green_trips"), ["vendorid"], ["extra"]))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    ("row_limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, explain, row_limit, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = broadcast_if_small(
        session.range(10).withColumn("twice", col("id") * 2), row_limit
    )
    assert join in parse_plan_operators(
        explain(session.range(100).join(lookup_df, "id"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END AS key"
    skewed_df = session.range(30_000, numPartitions=8).selectExpr(key_expr)
    lookup_df = session.range(0, 30_000, 2).selectExpr(
        "nullif(id, 0) AS key", "id AS value"
    )

    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)

    expected_df = skewed_df.join(
        lookup_df.toDF("other", "value"), expr("key <=> other"), how
    ).drop("other")
    assert row_multiset(joined_df) == row_multiset(expected_df)
    partition_sizes = row_multiset(joined_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_only_hot_keys_are_salted(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8000")
    unique_df = session.range(300_000, numPartitions=2)
    assert compute_hot_key_salt_counts(unique_df, ["id"]) == {}
    skewed_df = unique_df.selectExpr("if(id % 3 = 0, 0, id) AS id")
    assert list(compute_hot_key_salt_counts(skewed_df, ["id"]).values()) == [100]


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 100 = 0")
    candidates = set(row_multiset(bloom_prefilter(df, keys_df, ["key"])))
    assert set(row_multiset(keys_df)) <= candidates and len(candidates) < 2_020


def test_advisory_texts_and_unrefunded_charges_are_filtered_before_shuffle(
    spark, explain, small_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history_df = Inputs(session, small_dir).advisory_history
    for df in (history_df, auditing.match_refunds(session, small_dir)):
        plan_tree = explain(df).split("\n\n")[0]
        probe_side = plan_tree.split("BroadcastHashJoin LeftSemi")[1].split("Scan")[0]
        assert "Exchange" not in probe_side
