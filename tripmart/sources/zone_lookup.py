"""Zone lookups delivered to drop folders as CSV, JSON Lines or Parquet.

Folders in storage are read with Spark's built-in readers. Archived folders are supplied as a table
of ``folder``, ``file_name`` and text ``content``, so any number can be validated in one job.
"""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    from_csv,
    from_json,
    get,
    least,
    lit,
    lower,
    map_contains_key,
    map_from_arrays,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_element_at,
    when,
)

from tripmart.errors import LoadRefused
from tripmart.schemas import to_ddl
from tripmart.sources import files

# Required lookup columns, named exactly as in the source files.
REQUIRED_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")

LOADED = "LOADED"

_DATA_FILE_PATTERN = r"(?i)\.(csv|json|parquet)$(?!\n)"
_CSV_QUOTING = {"escape": '"'}
_READER_OPTIONS = {
    "csv": _CSV_QUOTING | {"header": "true", "multiLine": "true"},
    "json": {"primitivesAsString": "true", "mode": "DROPMALFORMED"},
    "parquet": {},
}
# Spark parses one CSV record at a time from a string. A record ends at a line break outside quotes.
_CSV_RECORD_PATTERN = r'(?:(?<![^,\r\n])(?:"[^"]*+")++|[^\r\n])++'


def scan_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the required columns as strings from a folder's single lookup file; raise if invalid."""

    def make_error(status: str) -> LoadRefused:
        return LoadRefused(f"the zone lookup in {folder} was refused: {status}")

    names = [
        n
        for n in files.find(spark, folder, "*", files_only=True)
        if re.search(_DATA_FILE_PATTERN, n)
    ]
    if len(names) != 1:
        raise make_error("FILE_COUNT")
    file_format = names[0].rpartition(".")[2].lower()
    try:
        df = spark.read.load(
            files.escape_glob(f"{folder}/{names[0]}"),
            file_format,
            **_READER_OPTIONS[file_format],
        )
    except (PySparkException, Py4JJavaError) as exc:
        raise make_error("EMPTY") from exc
    if not df.columns or df.isEmpty():
        raise make_error("EMPTY")
    if not set(REQUIRED_COLUMNS) <= set(df.columns):
        raise make_error("MISSING_COLUMN")
    return df.selectExpr(
        *(f"string({name}) AS {name.lower()}" for name in REQUIRED_COLUMNS)
    )


def parse_lookup_records(lookup_files: DataFrame) -> DataFrame:
    """Parse each data file's readable records into ``folder``, ``row_no`` and a ``record`` map.

    Parquet cannot be stored as text content, so files with that extension yield no records.
    """
    csv_files, json_files = (
        lookup_files.filter(_file_extension() == ext) for ext in ("csv", "json")
    )
    return _parse_csv_records(csv_files).unionByName(_parse_json_records(json_files))


def validate_folders(lookup_files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per folder with its ``status``, ``data_files`` and, if valid, ``rows_read``."""
    file_count = count_if(_file_extension() != "").cast("int").alias("data_files")
    column_checks = [
        bool_or(map_contains_key("record", name)) for name in REQUIRED_COLUMNS
    ]
    record_stats = records.groupBy("folder").agg(
        count("*").alias("rows"), least(*column_checks).alias("has_columns")
    )
    status = (
        when(col("data_files") != 1, "FILE_COUNT")
        .when(col("rows").isNull(), "EMPTY")
        .when(~col("has_columns"), "MISSING_COLUMN")
        .otherwise(LOADED)
    )
    folders = (
        lookup_files.groupBy("folder")
        .agg(file_count)
        .join(record_stats, "folder", "left")
    )
    rows_read = when(status == LOADED, col("rows")).alias("rows_read")
    return folders.select("folder", status.alias("status"), "data_files", rows_read)


def accepted_rows(records: DataFrame, folder_statuses: DataFrame) -> DataFrame:
    """Select the required columns as strings from records in folders that passed validation."""
    accepted = records.join(
        folder_statuses.filter(col("status") == LOADED), "folder", "left_semi"
    )
    columns = (col("record")[name].alias(name.lower()) for name in REQUIRED_COLUMNS)
    return accepted.select("folder", "row_no", *columns)


def _file_extension() -> Column:
    return lower(regexp_extract("file_name", _DATA_FILE_PATTERN, 1))


def _content_without_bom() -> Column:
    """Return ``content`` with any leading byte-order mark removed."""
    return regexp_replace(col("content").cast("string"), r"\A\uFEFF", "")


def _parse_csv_records(csv_files: DataFrame) -> DataFrame:
    lines = regexp_extract_all(_content_without_bom(), lit(_CSV_RECORD_PATTERN), 0)
    file_lines = csv_files.select("folder", lines.alias("lines"))
    header = get("lines", 0)
    max_commas = file_lines.agg(F.max(regexp_count(header, lit(",")))).first()[0] or 0
    columns = [f"field_{index}" for index in range(max_commas + 1)]

    def parse_fields(line: Column) -> Column:
        parsed = from_csv(line, to_ddl(dict.fromkeys(columns, "string")), _CSV_QUOTING)
        return array(*(parsed[name] for name in columns))

    rows = (
        file_lines.withColumn("header", parse_fields(header))
        .select("folder", "header", posexplode("lines").alias("row_no", "line"))
        .filter(col("row_no") > 0)
        .withColumn("fields", parse_fields(col("line")))
    )
    names = array_distinct(array_compact("header"))
    values = transform(
        names,
        lambda name: try_element_at(
            "fields", array_position("header", name).cast("int")
        ),
    )
    return rows.select(
        "folder", "row_no", map_from_arrays(names, values).alias("record")
    )


def _parse_json_records(json_files: DataFrame) -> DataFrame:
    lines = json_files.select(
        "folder",
        posexplode(split(_content_without_bom(), "\n")).alias("row_no", "line"),
    )
    record = from_json("line", "map<string, string>").alias("record")
    return lines.select("folder", "row_no", record).filter(col("record").isNotNull())
