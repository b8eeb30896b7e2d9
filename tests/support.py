"""Helpers for building small test tables and comparing results. All generated rows are synthetic."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.sources.extract import SOURCE_TABLES
from tripmart.sources.table import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = count(1)


def sample_dir(size: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_trip(
    pickup: str | None = "2026-03-10 08:00", seconds: float | None = 600, **values
) -> dict:
    """Build a raw trip record with valid defaults, overridden by ``values``."""
    start = parse_timestamp(pickup or "2026-03-10 08:00")
    return {
        **dict.fromkeys(schemas.TRIP_MEASURES, 0.0),
        **dict.fromkeys(schemas.TRIP_CODES, 1),
        "source_month": "2026-03",
        schemas.PICKUP: parse_timestamp(pickup),
        schemas.DROPOFF: (
            None if seconds is None else start + timedelta(seconds=seconds)
        ),
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        **values,
    }


def zone(locationid: int | None, borough: str | None = "Queens", **values) -> dict:
    attributes = {
        "borough": borough,
        "zone": f"Zone {locationid}",
        "service_zone": "Boro Zone",
    }
    return {"locationid": locationid, **attributes, **values}


def make_weather_reading(time: str | None = "2026-03-10 08:00", **values) -> dict:
    """Build a raw weather record with valid defaults, overridden by ``values``."""
    return {
        **dict.fromkeys(schemas.WEATHER_MEASURES, 0),
        "observation_time": parse_timestamp(time),
        "temperature_2m": 5.0,
        "latitude": 40.7,
        "longitude": -74.0,
        "timezone": "America/New_York",
        "elevation": 10.0,
        "borough": "Queens",
        **values,
    }


def make_weather_body(
    times: list[str | None], latitude: object = 40.7, **measures: object
) -> str:
    """Build a JSON weather response body; unspecified measures default to zero."""
    hourly = {
        "time": times,
        **dict.fromkeys(schemas.WEATHER_MEASURES, [0] * len(times)),
        **measures,
    }
    location = {
        "latitude": latitude,
        "longitude": -74.0,
        "timezone": "UTC",
        "elevation": 10,
    }
    return json.dumps({**location, "hourly": hourly})


def make_response(response_id: int, fetched_at: str, body: str | None) -> dict:
    return {
        "response_id": response_id,
        "fetched_at": parse_timestamp(fetched_at),
        "body": body,
    }


def entry(scrape_date: str, text: str, **values) -> dict:
    """Build a raw advisory entry with an auto-incrementing ID."""
    return {
        "entry_id": next(_ids),
        "scrape_date": scrape_date,
        "section_id": "queens",
        "section_name": "Queens",
        "location_name": "Elm Street",
        "entry_type": "construction",
        "advisory_text": text,
        "n_dates_mentioned": 0,
        "advisory_week_text": "",
        "source_url": "https://roads.example/a",
        "scraped_at_iso": f"{scrape_date}T01:00:00",
        **values,
    }


def make_page(html: str, scrape_date: str = "2026-03-07", **values) -> dict:
    return {
        "page_id": next(_ids),
        "scrape_date": scrape_date,
        "source_url": "https://roads.example/a",
        "scraped_at_iso": f"{scrape_date}T01:00:00",
        "html": html,
        **values,
    }


def make_page_from_texts(scrape_date: str, *texts: str, **values) -> dict:
    """Build an advisory page with one paragraph per text under a single location heading."""
    paragraphs = "".join(f"<p>{text}</p>" for text in texts)
    return make_page(
        f'<h2 id="q">Queens</h2><h3>Elm Street</h3>{paragraphs}', scrape_date, **values
    )


def make_arrow_table(rows: Iterable[Mapping], schema: schemas.Schema) -> pa.Table:
    fields = {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: schemas.Schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def write_source_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named source table under ``folder`` and return that path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores "_"-prefixed files, so write then rename to hide partial files from streams.
        pq.write_table(
            make_arrow_table(rows, SOURCE_TABLES[name]), table_dir / "_landing"
        )
        (table_dir / "_landing").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(folder)


@contextmanager
def stopped_before_writing(table: Table) -> Iterator[None]:
    """Patch writes to ``table`` to raise ``InterruptedError`` and assert the block raises it."""

    def interrupt_write(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        for method_name in ("append", "replace", "replace_partitions"):
            patch.setattr(table, method_name, interrupt_write)
        yield


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, keyed by tuple or, for a single column, by value."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect ``columns`` into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equality ignoring row order, tolerating floating-point error from summation order."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    expected = expected.select(actual.column_names).cast(schema)
    sort_fields = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-11,
                1e-12,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        first_mismatch = np.flatnonzero(~matches)[:1]
        assert (
            matches.all()
        ), f"{field.name}: {actual.take(first_mismatch).to_pylist()} != {expected.take(first_mismatch).to_pylist()}"
