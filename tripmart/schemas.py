"""Declared schemas for the sources and the incrementally loaded tables.

A schema is an ordered mapping from column name to Spark SQL type, so schemas can be merged with
``|`` and unpacked into ``select``. ``to_ddl`` renders one as a DDL string for a Spark reader.
"""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


LINEAGE = {"source_system": "string", "ingested_at": "timestamp", "batch_id": "string"}

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"

TRIP_CODES = ("vendorid", "ratecodeid", "passenger_count", "payment_type", "trip_type")
TRIP_MEASURES = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "cbd_congestion_fee",
)

# Trips have no id, so these columns form a composite key, compared with null-safe equality.
TRIP_KEY = (
    "vendorid",
    PICKUP,
    DROPOFF,
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "fare_amount",
)

SOURCE_MONTH = {"source_month": "string"}
TRIP_FILE = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "bigint",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "bigint",
    "payment_type": "bigint",
    "trip_type": "bigint",
} | dict.fromkeys(TRIP_MEASURES, "double")
TRIPS = SOURCE_MONTH | TRIP_FILE
CLEAN_TRIPS = (
    TRIP_FILE
    | dict.fromkeys(TRIP_CODES, "int")
    | {"trip_duration_min": "decimal(10,2)"}
)
REJECTION_REASONS = {
    "outside_window": "boolean",
    "dropoff_before_pickup": "boolean",
    "distance_too_large": "boolean",
}
FACT_TRIP = {
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "pickup_date_hour_key": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_hour": "int",
    "dropoff_hour": "int",
    "passenger_count": "int",
    "trip_distance": "double",
    "trip_duration_min": "double",
    "fare_amount": "double",
    "total_amount": "double",
}

ZONES = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}
ZONE_FILES = {"folder": "string", "file_name": "string", "content": "string"}
# Raw ids are kept as strings so that invalid ones can be counted before they are filtered out.
ZONE_SNAPSHOTS = {"folder": "string"} | ZONES | {"locationid": "string"}

WEATHER_MEASURES = {
    "temperature_2m": "double",
    "precipitation": "double",
    "rain": "double",
    "snowfall": "double",
    "weather_code": "bigint",
    "wind_speed_10m": "double",
}
WEATHER_LOCATION = {
    "latitude": "double",
    "longitude": "double",
    "timezone": "string",
    "elevation": "double",
}
WEATHER = {"observation_time": "timestamp_ntz"} | WEATHER_MEASURES | WEATHER_LOCATION
WEATHER_KEY = ("latitude", "longitude", "observation_time")
BOROUGH_WEATHER = WEATHER | {"borough": "string"}
WEATHER_FETCH = {"response_id": "bigint", "fetched_at": "timestamp_ntz"}
WEATHER_RESPONSES = WEATHER_FETCH | {"body": "string"}

ADVISORY_PAGES = {
    "page_id": "bigint",
    "scrape_date": "string",
    "source_url": "string",
    "scraped_at_iso": "string",
    "html": "string",
}
ADVISORY_FIELDS = {
    "scrape_date": "string",
    "section_id": "string",
    "section_name": "string",
    "location_name": "string",
    "entry_type": "string",
    "detail_label": "string",
    "advisory_text": "string",
    "street_name": "string",
    "from_street": "string",
    "to_street": "string",
    "date_first_mentioned": "string",
    "date_last_mentioned": "string",
    "n_dates_mentioned": "int",
    "advisory_week_start": "string",
    "advisory_week_end": "string",
    "advisory_week_text": "string",
    "source_url": "string",
    "scraped_at_iso": "string",
}
ADVISORY_ENTRIES = {"entry_id": "bigint"} | ADVISORY_FIELDS
ADVISORY_LOG = {"advisory_sk": "string"} | ADVISORY_FIELDS
ADVISORY_HISTORY = {
    "closure_bk": "string",
    "section_id": "string",
    "section_name": "string",
    "borough": "string",
    "location_name": "string",
    "entry_type": "string",
    "detail_label": "string",
    "street_name": "string",
    "from_street": "string",
    "to_street": "string",
    "advisory_text": "string",
    "effective_from": "date",
    "effective_to": "date",
    "advisory_week_start": "date",
    "advisory_week_end": "date",
    "first_seen_scrape": "date",
    "last_seen_scrape": "date",
    "is_current": "boolean",
    "times_seen": "int",
    "source_url": "string",
}
