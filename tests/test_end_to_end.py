"""End-to-end tests for the library and the CLI."""

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, row_multiset, make_trip, make_weather_body
from tripmart import cli
from tripmart.plans.catalog import all_plans, plan_sql
from tripmart.schemas import TRIP_FILE


def test_every_plan_is_a_documented_command():
    parser = cli.build_parser()
    for name, plan in all_plans().items():
        assert parser.parse_args([name, "folder"]).job is plan
    assert "borough_flows" in parser.format_help()


def test_cli_passes_parameters_to_plan(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "current")
    assert (
        cli.main(["advisories_as_of", small_dir, "--day", "--output", output_path]) == 0
    )
    assert set(row_multiset(spark.read.parquet(output_path), "is_current")) == {True}


def test_cli_builds_reports_from_source_files(spark, warehouse, tmp_path):
    def write_source_file(name, content):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)

    trips = make_arrow_table([make_trip(), make_trip(total_amount=2.5)], TRIP_FILE)
    pq.write_table(trips, tmp_path / "green_tripdata_2026-03.parquet")
    write_source_file(
        "weather/march.json", make_weather_body(["2026-03-10T08:00"], snowfall=[1])
    )
    write_source_file(
        "weather/north.json", make_weather_body(["2026-03-10T08:00"], latitude=40.9)
    )
    write_source_file(
        "zones/zones.csv",
        "LocationID,Borough,Zone,service_zone\n1,queens,a,b\n2,bronx,c,d",
    )
    advisory_html = (
        "<h2 id=q>Queens</h2>\n<h3>Elm</h3>\n<p>March 1, 2026 to March 20, 2026</p>"
    )
    write_source_file("pages/north/notices_2026-03-01.html", advisory_html)
    write_source_file("pages/south/notices_2026-03-02.html", advisory_html)
    output_path = str(tmp_path / "answer")

    for command in (
        ["load_trip_files", str(tmp_path), warehouse.root, "2026-03"],
        ["load_weather_files", f"{tmp_path}/weather", warehouse.root],
        ["load_zone_folder", f"{tmp_path}/zones", warehouse.root],
        ["load_page_files", f"{tmp_path}/pages", warehouse.root],
        ["build_warehouse", warehouse.root],
        [
            "sql",
            warehouse.root,
            "TABLE bi_visualization_advisory_impact",
            "--output",
            output_path,
        ],
    ):
        assert cli.main(command) == 0

    assert row_multiset(spark.read.parquet(output_path)) == {
        ("Queens", "construction", 1, 10.0, 2.5): 1
    }
    weather_report = warehouse.report("weather_impact").read()
    assert row_multiset(weather_report, "weather_condition", "total_trips") == {
        ("Snow", 2): 1
    }
    assert row_multiset(warehouse.advisory_history.read(), "times_seen") == {2: 1}
    assert len(row_multiset(warehouse.advisory_log.read(), "source_url")) == 2


def test_rejected_load_returns_nonzero_exit_code(warehouse, tmp_path):
    assert cli.main(["load_trip_files", str(tmp_path), warehouse.root, ""]) == 1
