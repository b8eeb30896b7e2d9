"""Small synthetic source tables in which nearly every row is an edge case."""

from __future__ import annotations

from pathlib import Path

from tests.support import (
    entry,
    write_source_tables,
    make_page,
    make_page_from_texts,
    make_weather_reading,
    make_response,
    make_trip,
    make_weather_body,
    zone,
)
from tripmart import schemas


def _trips() -> list[dict]:
    single_null_trips = [
        make_trip("2026-03-11 09:00") | {name: None} for name in schemas.TRIP_FILE
    ]
    duration_boundary_trips = [
        make_trip(seconds=s) for s in (-1, -0.25, 0, 59, 60, 10_801, 86_400, 86_401)
    ]
    advisory_boundary_trips = [
        make_trip(pickup, pulocationid=zone_id)
        for pickup in (
            "2026-03-07 00:00",
            "2026-03-13 00:00",
            "2026-03-13 00:00:00.000001",
        )
        for zone_id in (1, 2, 3, 4, 264, 999)
    ]
    hot_key_trips = [make_trip("2026-03-12 17:30", total_amount=12.34)] * 40
    return [
        *single_null_trips,
        *duration_boundary_trips,
        *advisory_boundary_trips,
        *hot_key_trips,
        {"source_month": "2026-03"},
        make_trip("2026-03-12 17:30", total_amount=3.21),
        make_trip(
            "2026-03-12 17:30", fare_amount=-10.0, total_amount=-12.34, tip_amount=-1.0
        ),
        make_trip("2026-03-12 18:30", fare_amount=-7.0, vendorid=None),
        make_trip("2026-03-08 01:59:59.9", 59.2),
        make_trip("2026-03-08 02:30", 3600),
        make_trip("2026-02-28 23:59:59.999999"),
        make_trip("2008-12-31 23:00"),
        make_trip("1969-12-31 23:59:59.5", 61),
        make_trip("2026-04-15 12:00"),
        make_trip("2026-05-31 23:59:59", source_month="2026-05"),
        make_trip("2026-06-01 00:00", source_month="2026-05"),
        make_trip(seconds=200 * 365 * 86_400),
        make_trip(seconds=0, trip_distance=0.0),
        make_trip(trip_distance=100_000.0),
        make_trip(trip_distance=100_000.004),
        make_trip(trip_distance=-1.0),
        make_trip(
            trip_distance=1.005,
            fare_amount=2.675,
            total_amount=-1.005,
            tip_amount=-0.004,
        ),
        make_trip(vendorid=6, ratecodeid=None, passenger_count=0),
        make_trip(
            vendorid=2**40,
            ratecodeid=7,
            payment_type=0,
            trip_type=3,
            pulocationid=2**40,
        ),
    ]


def _redelivery() -> list[dict]:
    return [
        make_trip("2026-03-12 17:30", tip_amount=5.0),
        *[make_trip("2026-03-12 17:30", fare_amount=10.001)] * 2,
        make_trip("2026-03-12 17:30", source_month="2026-05"),
        make_trip("2026-03-11 09:00", vendorid=None),
        {"source_month": "2026-03"},
        make_trip("2026-06-20 10:00", source_month="2026-06"),
    ]


def _zones() -> list[dict]:
    return [
        zone(1, " QUEENS ", zone="jfk airport", service_zone="airports"),
        zone(2, "brooklyn", zone="dumbo/vinegar hill"),
        zone(3, None, zone="ÉLM  park/oak (east)", service_zone=None),
        zone(4, "Queens", zone=" JFK AIRPORT", service_zone="Purple Zone"),
        zone(5, "ewr", zone="  ", service_zone="Ewr"),
        zone(6, "Bronx\t", zone="\xa0soho"),
        zone(264, "Unknown", zone="N/A", service_zone="N/A"),
        zone(265, None, zone=None),
        zone(2**40, "Manhattan", zone="laguardia airport"),
    ]


def _weather() -> list[dict]:
    return [
        *(
            make_weather_reading("2026-03-11 09:00") | {name: None}
            for name in schemas.BOROUGH_WEATHER
        ),
        *[make_weather_reading()] * 3,
        make_weather_reading(timezone=" America/New_York "),
        make_weather_reading(
            "2026-03-10 08:30",
            precipitation=0.2,
            temperature_2m=0.05,
            borough=" queens",
        ),
        make_weather_reading("2026-03-08 01:00", snowfall=0.3, temperature_2m=-0.25),
        make_weather_reading(
            "2026-03-08 02:00", snowfall=0.1, temperature_2m=-0.25, borough="BROOKLYN"
        ),
        make_weather_reading(
            "2026-03-08 03:00", borough="Brooklyn", temperature_2m=None
        ),
        make_weather_reading(
            "2026-03-12 17:00", temperature_2m=-999.0, weather_code=2**40, rain=-1.0
        ),
        make_weather_reading(
            "2026-06-01 00:00", latitude=41.0, longitude=-74.3, wind_speed_10m=500.0
        ),
        make_weather_reading(
            "2026-06-01 00:00:01", latitude=91.0, elevation=-9999.0, timezone="UTC"
        ),
        make_weather_reading("2200-01-01 00:00", weather_code=4),
    ]


def _responses() -> list[dict]:
    hours = ["2026-03-08T01:00", "2026-03-08T02:00", "2026-03-08T02:00", "n/a", None]
    later_fetch_hours = ["2026-03-08T02:00", "2026-05-02T00:00", "2026-02-30T00:00"]
    return [
        make_response(
            1,
            "2026-03-09 01:00",
            make_weather_body(hours, rain=[1, None, 2.5, 3, 4, 99]),
        ),
        make_response(2, "2026-03-09 01:00", make_weather_body(hours[:1], rain=[None])),
        make_response(
            3,
            "2026-05-03 01:00",
            make_weather_body(later_fetch_hours, snowfall=[7, 8, 9]),
        ),
        make_response(
            4, "2026-05-04 01:00", make_weather_body(later_fetch_hours, latitude=None)
        ),
        make_response(
            5, "2026-05-04 02:00", make_weather_body(later_fetch_hours, latitude=40.9)
        ),
        make_response(6, "2026-03-01 00:00", None),
        make_response(7, "2026-04-01 00:00", make_weather_body(hours)[:-1]),
        make_response(8, "2026-04-01 00:00", make_weather_body(hours, rain=[1])),
        make_response(
            9, "2026-04-01 00:00", make_weather_body(hours[:1], rain=["1.5"])
        ),
        make_response(10, "2026-04-01 00:00", make_weather_body([])),
        make_response(11, "2026-04-01 00:00", "<html>502</html>"),
    ]


def _entries() -> list[dict]:
    def make_dated_entry(
        scrape_date: str,
        text: str,
        first_date: str | None,
        last_date: str | None,
        **values,
    ) -> dict:
        return entry(
            scrape_date,
            text,
            date_first_mentioned=first_date,
            date_last_mentioned=last_date,
            **values,
        )

    week = {"advisory_week_start": "2026-03-07", "advisory_week_end": "2026-03-13"}
    return [
        make_dated_entry("2026-04-20", "returns", None, None),
        make_dated_entry("2026-03-07", "returns", "2025-01-01", "2026-03-09"),
        make_dated_entry("2026-03-08", "returns", "2026-01-01", "2028-01-01"),
        make_dated_entry("2026-03-08", "returns", None, "2026-03-02"),
        make_dated_entry(
            "2026-03-07", "one week", "2026-03-07", "2026-03-13", entry_type="event"
        ),
        make_dated_entry("2026-03-07", "same start", "2026-03-07", "2026-03-10"),
        make_dated_entry("2026-03-07", "one day", "2026-03-13", "2026-03-13"),
        make_dated_entry("2026-03-08", "reversed", "2026-03-13", "2026-03-07"),
        make_dated_entry("2026-03-08", "no end", "2026-03-12", None),
        entry("2026-03-10", "undated", section_name="BROOKLYN /Queens", **week),
        entry("2026-03-10", "label", detail_label="~"),
        entry("2026-03-10", "label"),
        entry("2026-03-10", "segment", street_name="A", from_street="B", to_street="C"),
        *(
            entry("2026-04-20", "bridge", section_name="River Crossings")
            for _ in range(9)
        ),
        entry("2026-06-02", "bridge", source_url="https://roads.example/b"),
        entry("2026-06-02", "one day"),
        entry("2026-06-02", "from the future"),
    ]


def write_edge_case_tables(folder: Path) -> str:
    zone_lookup_csv = "LocationID,Borough,Zone,service_zone\n1,Queens,Elm,\nx,,,\n"
    return write_source_tables(
        folder,
        green_trips=_trips(),
        trip_redelivery=_redelivery(),
        taxi_zones=_zones(),
        zone_files=[
            {"folder": "a/b c", "file_name": "zones.csv", "content": zone_lookup_csv}
        ],
        city_weather=_weather(),
        weather_hours=_weather(),
        weather_responses=_responses(),
        advisory_pages=[
            make_page("", "2026-03-01"),
            make_page_from_texts("2026-03-02", "Paving"),
            make_page_from_texts(
                "2026-03-02", "Paving", source_url="https://roads.example/b"
            ),
            make_page_from_texts("2026-08-01", "Parade"),
            make_page("<li>A between B and C", "2026-08-01"),
        ],
        advisory_entries=_entries(),
    )
