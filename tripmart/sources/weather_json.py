"""Parse weather service responses: JSON documents with one parallel array per measure."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tripmart.operators.partitioning import spread
from tripmart.operators.relational import alias_columns
from tripmart.schemas import WEATHER_FETCH, WEATHER_MEASURES, WEATHER_LOCATION, to_ddl

_HOURLY_SCHEMA = {"time": "array<string>"} | dict.fromkeys(
    WEATHER_MEASURES, "array<double>"
)
# Read location fields as strings so an invalid value becomes null without rejecting the response.
_RESPONSE_SCHEMA = dict.fromkeys(WEATHER_LOCATION, "string") | {
    "hourly": f"struct<{to_ddl(_HOURLY_SCHEMA)}>"
}
# The key is random so a malformed body cannot close the envelope early and appear valid.
_ENVELOPE_KEY = f"seal_{uuid4().hex}"
_ENVELOPE_SCHEMA = {
    _ENVELOPE_KEY: f"array<struct<{to_ddl(_RESPONSE_SCHEMA)}>>",
    "unreadable": "string",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_LARGEST_EXACT_DOUBLE = 2.0**53
_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def scan_weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved ``.json`` responses, using the file modification time as ``fetched_at``."""
    raw_responses = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    return raw_responses.select(
        xxhash64("_metadata.file_path").alias("response_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a row with its location, ``hourly`` arrays and any ``rejection``."""
    # Spark stops after the first JSON value. A trailing sentinel confirms the whole body was parsed.
    sentinel = lit(f',{{"timezone":"{_ENVELOPE_KEY}"}}]}}')
    envelope = concat(lit(f'{{"{_ENVELOPE_KEY}":['), "body", sentinel)
    # Filters cannot be pushed below a generator, so each body is parsed exactly once.
    parsed = spread(responses).select(
        *WEATHER_FETCH,
        "body",
        inline(
            array(from_json(envelope, to_ddl(_ENVELOPE_SCHEMA), _STRICT_JSON_OPTIONS))
        ),
    )
    response = get(_ENVELOPE_KEY, 0)
    return parsed.select(
        *WEATHER_FETCH,
        *(
            response[name].try_cast(dtype).alias(name)
            for name, dtype in WEATHER_LOCATION.items()
        ),
        response["hourly"].alias("hourly"),
        _parse_exact_codes(response["hourly"]["weather_code"]).alias("exact_codes"),
        _rejection_reason(response["hourly"]).alias("rejection"),
    )


def _parse_exact_codes(codes: Column) -> Column:
    """Reparse the weather codes as bigints if any may have lost precision as a double."""
    may_lose_precision = (
        greatest(array_max(codes), -array_min(codes)) >= _LARGEST_EXACT_DOUBLE
    )
    exact_codes = try_variant_get(
        try_parse_json("body"), "$.hourly.weather_code", "array<bigint>"
    )
    return when(may_lose_precision, exact_codes)


def _rejection_reason(hourly: Column) -> Column:
    lengths = {
        name: coalesce(array_size(hourly[name]), lit(-1)) for name in _HOURLY_SCHEMA
    }
    min_length = least(*lengths.values())
    has_sentinel = get(_ENVELOPE_KEY, 1)["timezone"].eqNullSafe(_ENVELOPE_KEY)
    return (
        when(col("body").isNull(), "NO_BODY")
        .when(col("unreadable").isNotNull() | ~has_sentinel, "MALFORMED")
        .when(min_length < 0, "MISSING_ARRAY")
        .when(lengths["time"] == 0, "NO_HOURS")
        .when(min_length < lengths["time"], "SHORT_ARRAY")
    )


def rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the rejected responses with their rejection reasons."""
    return parsed.filter(col("rejection").isNotNull()).select(
        *WEATHER_FETCH, "rejection"
    )


def explode_hourly_readings(parsed: DataFrame) -> DataFrame:
    """Explode accepted responses to one row per ``time`` element, ignoring extra measure values."""
    accepted = parsed.filter(col("rejection").isNull())
    passthrough = [*WEATHER_FETCH, *WEATHER_LOCATION, "exact_codes"]
    readings = F.slice(arrays_zip(*_HOURLY_SCHEMA), 1, array_size("time"))
    exploded = accepted.select(*passthrough, "hourly.*").select(
        *passthrough, posexplode(readings)
    )
    reading = col("col")
    measures = {
        name: reading[name].try_cast(dtype) for name, dtype in WEATHER_MEASURES.items()
    }
    measures["weather_code"] = coalesce(
        get("exact_codes", "pos"), measures["weather_code"]
    )
    time = when(reading["time"].rlike(_TIME_PATTERN), reading["time"])
    return exploded.select(
        *WEATHER_FETCH,
        (col("pos") + 1).alias("hour_no"),
        time.try_cast("timestamp_ntz").alias("observation_time"),
        *alias_columns(measures),
        *WEATHER_LOCATION,
    )
