import logging

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    row_multiset,
    make_df,
    write_source_tables,
    make_trip,
)
from tripmart.errors import LoadRefused, TableMissing
from tripmart.jobs import trips
from tripmart.operators.mart import fact_trip
from tripmart.periods import STUDY_PERIOD
from tripmart.schemas import LINEAGE, TRIP_FILE, TRIPS
from tripmart.sources.trip_files import MonthlyFiles, scan_monthly_tables


@pytest.fixture
def deliver(tmp_path):
    landing = MonthlyFiles(str(tmp_path))

    def write_month(month, rows):
        pq.write_table(make_arrow_table(rows, TRIP_FILE), landing.path(month))
        return landing

    return write_month


def merge(warehouse, rows):
    return trips.merge_trips(warehouse, make_df(warehouse.spark, rows, TRIPS))


def test_load_keeps_duplicates_skips_missing_months_and_is_idempotent(
    warehouse, deliver
):
    landing = deliver(
        "2026-03", [make_trip(), make_trip(), make_trip(None, vendorid=None)]
    )
    first_load = trips.load_trip_months(warehouse, landing, "2026-04, 2026-03")
    second_load = trips.load_trip_months(warehouse, landing, "2026-03")
    assert first_load.months == [
        ("2026-03", "OK", 3, 3),
        ("2026-04", "SKIPPED", None, None),
    ]
    assert second_load.months == [("2026-03", "OK", 0, 3)]
    lineage_counts = row_multiset(
        warehouse.raw_trips.read(), "source_system", "batch_id"
    )
    assert lineage_counts == {("green_taxi_files", "20260601_000000"): 3}


def test_reload_ignores_changed_tip_but_inserts_changed_fare(warehouse, deliver):
    trips.load_trip_months(warehouse, deliver("2026-03", [make_trip()]), "2026-03")
    corrected = [
        make_trip(tip_amount=9.0),
        make_trip(fare_amount=10.001),
        make_trip(fare_amount=10.001),
    ]
    deliver("2026-04", [make_trip()])
    result = trips.load_trip_months(
        warehouse, deliver("2026-03", corrected), "2026-03,2026-04"
    )
    assert row_multiset(result.inserted, "source_month", "fare_amount") == {
        ("2026-03", 10.001): 2,
        ("2026-04", 10.0): 1,
    }


def test_load_accepts_mixed_case_columns_and_narrower_integers(warehouse, tmp_path):
    landing = MonthlyFiles(str(tmp_path))
    table = make_arrow_table([make_trip(vendorid=2)], TRIP_FILE | {"vendorid": "int"})
    pq.write_table(
        table.rename_columns({"vendorid": "VendorID"}), landing.path("2026-03")
    )
    assert row_multiset(
        trips.load_trip_months(warehouse, landing, "2026-03").inserted, "vendorid"
    ) == {2: 1}


@pytest.mark.parametrize("months", ["", " , ", "2026-13", "March"])
def test_load_rejects_empty_or_malformed_month_list(warehouse, deliver, months):
    with pytest.raises(LoadRefused):
        trips.load_trip_months(warehouse, deliver("2026-03", [make_trip()]), months)


def test_empty_file_aborts_load_before_any_write(warehouse, deliver):
    deliver("2026-03", [make_trip()])
    with pytest.raises(LoadRefused, match="2026-04"):
        trips.load_trip_months(warehouse, deliver("2026-04", []), "2026-03,2026-04")
    assert not warehouse.raw_trips.exists()


def test_clean_trips_preserves_lineage_and_logs_row_counts(warehouse, caplog):
    merge(warehouse, [make_trip(), make_trip(None), make_trip("2009-01-01 00:00")])
    with caplog.at_level(logging.INFO, "tripmart"):
        clean_df = trips.clean_trips(warehouse, warehouse.raw_trips.read())
    assert set(LINEAGE) <= set(clean_df.columns)
    assert "3 rows before, 2 after, 1 excluded" in caplog.text
    assert trips.quarantine_trips(warehouse, warehouse.raw_trips.read()).count() == 1


def test_clean_trips_raises_on_empty_input(spark, warehouse):
    with pytest.raises(TableMissing):
        trips.clean_trips(warehouse, make_df(spark, [], TRIPS))


def test_stage_trips_filters_to_requested_months(warehouse):
    merge(warehouse, [make_trip(), make_trip(source_month="2026-04", vendorid=2)])
    staged_df = trips.stage_trips(
        warehouse, warehouse.raw_trips.read(), STUDY_PERIOD, "2026-04"
    )
    assert row_multiset(staged_df, "vendorid") == {2: 1}
    assert not set(LINEAGE) & set(staged_df.columns)


def test_discovers_monthly_catalog_tables_by_name(spark):
    session = spark.newSession()
    with pytest.raises(TableMissing):
        scan_monthly_tables(session)
    for name in ("green_03_2026", "green_04_2026", "green_backup"):
        make_df(session, [make_trip()], TRIP_FILE).createOrReplaceTempView(name)
    assert row_multiset(scan_monthly_tables(session), "source_month") == {
        "2026-03": 1,
        "2026-04": 1,
    }


@pytest.fixture
def two_deliveries(tmp_path):
    """Write two batches. The second adds June, bringing a June trip in April's data into range."""
    first_batch = [
        make_trip(),
        make_trip(seconds=5),
        make_trip("2026-06-02 08:00", source_month="2026-04"),
    ]
    second_batch = [make_trip(), make_trip("2026-06-20 08:00", source_month="2026-06")]
    return write_source_tables(
        tmp_path / "sources", green_trips=first_batch, trip_redelivery=second_batch
    )
