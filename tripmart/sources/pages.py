"""Reader for advisory pages saved as HTML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    xxhash64,
)


def scan_landed_pages(
    spark: SparkSession, folder: str, source_url: str | None = None
) -> DataFrame:
    """Recursively read the ``*YYYY-MM-DD.html`` files under ``folder``, one row per page.

    The scrape date comes from the file name and the scrape time from its modification time.
    ``source_url`` defaults to the file's parent folder, so one subfolder per district gives each
    district its own source. Overwriting a file produces a new ``page_id``. Spark skips empty
    files.
    """
    raw_pages = spark.read.text(
        folder,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="*????-??-??.html",
    )
    path = col("_metadata.file_path")
    scrape_date = (
        regexp_extract(path, r"(.{10})\.html$", 1).try_cast("date").cast("string")
    )
    invalid_name_error = raise_error(
        concat(lit("no valid scrape date in the name of "), path)
    )
    source = lit(source_url) if source_url else regexp_replace(path, r"/[^/]*$", "")
    modified_at = col("_metadata.file_modification_time")
    scraped_at = date_format(modified_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return raw_pages.select(
        xxhash64(path, "_metadata.file_size", modified_at).alias("page_id"),
        coalesce(scrape_date, invalid_name_error).alias("scrape_date"),
        source.alias("source_url"),
        scraped_at.alias("scraped_at_iso"),
        col("value").alias("html"),
    )
