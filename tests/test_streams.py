"""Test that streaming output is independent of row order, micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_table,
    row_multiset,
    write_source_tables,
    sample_rows,
    run_duckdb_query,
    make_trip,
)
from tripmart import schemas
from tripmart.plans import streams
from tripmart.plans.catalog import plan_sql
from tripmart.sources.extract import stream_source
from tripmart.sources.table import Table
from tripmart.sources.warehouse import LIVE
from tripmart.streaming.trips import hourly_demand

NUM_CHUNKS = 3


@pytest.fixture(scope="module")
def whole_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("whole"))


@pytest.fixture
def run_in_pieces(spark, whole_dir, warehouse, tmp_path, monkeypatch):
    """Return a runner that writes randomly ordered source rows in chunks, resuming after each.
    A failure is injected right after the second chunk's output is written, so Spark replays it.
    """

    def inject_failure_after_write(patch, table_name):
        for method in ("append", "replace", "replace_partitions"):

            def write_then_fail(table, *args, original_write=getattr(Table, method)):
                write_result = original_write(table, *args)
                if table.name == table_name:
                    raise InterruptedError
                return write_result

            patch.setattr(Table, method, write_then_fail)

    def run(plan, table_name, *sources):
        rows_by_source = {name: sample_rows(whole_dir, name) for name in sources}
        for rows in rows_by_source.values():
            random.Random(1).shuffle(rows)
        landing_dir = write_source_tables(
            tmp_path / "landing", taxi_zones=sample_rows(whole_dir, "taxi_zones")
        )
        for chunk_index in range(NUM_CHUNKS):
            write_source_tables(
                tmp_path / "landing",
                **{
                    name: rows_by_source[name][chunk_index::NUM_CHUNKS]
                    for name in sources
                }
            )
            if chunk_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    inject_failure_after_write(patch, table_name)
                    plan(spark, landing_dir, warehouse.root)
            result_df = plan(spark, landing_dir, warehouse.root)
        return result_df

    return run


@pytest.mark.parametrize(
    ("plan", "table_name", "sources"),
    [
        (streams.stream_hourly_demand, "hourly_demand", ["green_trips"]),
        (streams.stream_borough_flows, "borough_flows", ["green_trips"]),
        (
            streams.stream_weather_demand,
            "weather_demand",
            ["green_trips", "city_weather"],
        ),
        (streams.stream_advisory_history, "advisory_sightings", ["advisory_entries"]),
    ],
)
def test_streaming_aggregates_match_batch_result(
    run_in_pieces, whole_dir, plan, table_name, sources
):
    result_df = run_in_pieces(plan, table_name, *sources)
    assert_same_table(
        result_df.toArrow(), run_duckdb_query(whole_dir, plan_sql(plan.__name__))
    )


def test_weather_upsert_keeps_latest_reading_and_stores_rejects_once(
    run_in_pieces, whole_dir, warehouse
):
    result_df = run_in_pieces(
        streams.stream_weather_upsert, "newest_readings", "weather_responses"
    )
    assert_same_table(
        result_df.toArrow(),
        run_duckdb_query(whole_dir, plan_sql("stream_weather_upsert")),
    )
    rejected_df = warehouse.table(LIVE, "rejected_weather_responses").read()
    assert row_multiset(rejected_df, "response_id") == dict.fromkeys(range(6, 12), 1)


def test_every_trip_is_routed_and_counted_once(run_in_pieces, whole_dir, warehouse):
    result_df = run_in_pieces(
        streams.stream_trip_quality, "trip_quality", "green_trips"
    )
    assert_same_table(
        result_df.toArrow(),
        run_duckdb_query(whole_dir, plan_sql("stream_trip_quality")),
    )
    count_columns = {
        "accepted_trips": "accepted_rows",
        "quarantined_trips": "rejected_rows",
    }
    for table_name, count_column in count_columns.items():
        routed_df = warehouse.table(
            LIVE, table_name, schemas.TRIPS, "source_month"
        ).read()
        assert routed_df.count() == sum(
            row[count_column] for row in result_df.collect()
        )


def test_each_trip_is_ingested_once_and_unchanged(run_in_pieces, whole_dir):
    sources = ("green_trips", "trip_redelivery")
    stored_df = run_in_pieces(streams.stream_trip_ingest, "trips", *sources)
    source_rows = [row for name in sources for row in sample_rows(whole_dir, name)]
    key_columns = ["source_month", *schemas.TRIP_KEY]
    assert row_multiset(stored_df, *key_columns) == {
        tuple(row[column] for column in key_columns): 1 for row in source_rows
    }
    assert all(row in source_rows for row in stored_df.toArrow().to_pylist())


def test_page_ingest_logs_each_entry_once(run_in_pieces, whole_dir):
    stored_df = run_in_pieces(
        streams.stream_page_ingest, "advisory_log", "advisory_pages"
    )
    expected = brute_force.build_raw_log(sample_rows(whole_dir, "advisory_pages"))
    assert row_multiset(stored_df, "advisory_sk") == {
        row["advisory_sk"]: 1 for row in expected
    }


def test_running_stream_processes_new_files(spark, warehouse, tmp_path):
    landing_dir = write_source_tables(tmp_path / "landing", green_trips=[make_trip()])
    stream_df = stream_source(spark, landing_dir, "green_trips")
    job = hourly_demand(warehouse, stream_df, interval="200 milliseconds")
    try:
        for expected in (1, 2):
            job.query.processAllAvailable()
            assert row_multiset(job.table.read(), "total_trips") == {expected: 1}
            write_source_tables(tmp_path / "landing", green_trips=[make_trip()])
    finally:
        job.query.stop()


def test_micro_batches_bound_directory_count_and_skip_unchanged_partitions(
    spark, warehouse, tmp_path, capsys
):
    write_source_tables(
        tmp_path / "landing", green_trips=[make_trip("2026-03-01 08:00")]
    )
    for _ in range(8):
        landing_dir = write_source_tables(
            tmp_path / "landing", green_trips=[make_trip()]
        )
    job = hourly_demand(
        warehouse, stream_source(spark, landing_dir, "green_trips", files_per_batch=1)
    )
    assert row_multiset(job.result(), "total_trips") == {1: 1, 8: 1}
    assert len(list(Path(job.table.path).iterdir())) <= 3
    assert len(list(Path(job.table.path).glob("*/day=2026-03-01"))) == 1
    job.query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Coalesce" not in plan
