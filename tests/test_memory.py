"""Tests that per-task memory and data transfer stay bounded as input grows. All data is synthetic."""

import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrow_udf,
    col,
    count,
    count_distinct,
    lit,
    substring_index,
)

from tests.support import (
    row_multiset,
    make_df,
    write_source_tables,
    make_page_from_texts,
    make_trip,
)
from tripmart import schemas
from tripmart.operators import extraction, html_outline, incremental, relational
from tripmart.plans import advisories, cleaning, loading, streams
from tripmart.session import ARROW_BATCH_BYTES, set_default_conf


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's defaults, as if it were created outside this library."""
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    return session


@pytest.fixture(scope="module")
def bulky_pages(tmp_path_factory):
    """Write 40 pages with one advisory each (20 MB in total) and return the data directory."""
    pages = [
        make_page_from_texts("2026-03-07", f"Notice {n}", page_id=n) for n in range(40)
    ]
    padded = [
        page | {"html": f"{page['html']}<!--{'x' * 500_000}-->"} for page in pages
    ]
    return write_source_tables(tmp_path_factory.mktemp("bulky"), advisory_pages=padded)


@pytest.mark.parametrize(
    "plan",
    [
        advisories.advisory_rescrape_job,
        advisories.extraction_drift,
        streams.stream_page_ingest,
        advisories.extract_prose_dates,
        advisories.extraction_stats,
        loading.load_advisory_pages,
        advisories.advisory_daily_job,
    ],
)
def test_page_udf_receives_small_arrow_batches(
    plain_session, bulky_pages, monkeypatch, plan
):
    @arrow_udf("string")
    def check_batch_size(pages: pa.Array) -> pa.Array:
        if pages.nbytes > 4_000_000:
            raise MemoryError(f"a batch of {pages.nbytes} bytes")
        return pages

    original_outline = extraction.html_outline
    monkeypatch.setattr(
        extraction,
        "html_outline",
        lambda html: original_outline(check_batch_size(html)),
    )
    monkeypatch.setattr(extraction, "spread", lambda pages: pages.coalesce(1))
    assert plan(plain_session, bulky_pages).collect()


def test_outline_parsing_has_bounded_peak_python_memory():
    def measure_peak_bytes(num_pages):
        pages = pa.array(["<p>Lane closed</p>" * 50] * num_pages)
        tracemalloc.start()
        try:
            assert len(html_outline._parse_outlines(pages).flatten()) == 50 * num_pages
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(1000) < 2 * measure_peak_bytes(100)


def test_set_default_conf_preserves_existing_value(plain_session):
    plain_session.conf.set(ARROW_BATCH_BYTES, "16m")
    set_default_conf(plain_session, ARROW_BATCH_BYTES)
    assert plain_session.conf.get(ARROW_BATCH_BYTES) == "16m"


@pytest.mark.parametrize(
    "plan",
    [
        cleaning.clean_trips,
        loading.merge_trip_redelivery,
        streams.stream_trip_quality,
    ],
)
def test_trip_writes_allow_a_concurrent_writer_per_month(
    plain_session, tmp_path, monkeypatch, plan
):
    """With fewer concurrent writers than month partitions, Spark sorts each task's rows before writing."""
    trips = [
        make_trip(f"2026-0{n}-10 08:00", source_month=f"2026-0{n}") for n in (3, 4, 5)
    ]
    data_dir = write_source_tables(
        tmp_path, green_trips=trips[:2], trip_redelivery=trips[1:]
    )
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        writer_limits.append(
            int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert plan(plain_session, data_dir).collect()
    assert min(writer_limits) >= len(trips)


@pytest.fixture(scope="module")
def mixed_months(spark, tmp_path_factory):
    """Write one file of 600,000 valid trips interleaving 24 months and return the data directory."""
    data_dir = tmp_path_factory.mktemp("mixed")
    month = add_months(lit("2024-06-01"), (col("id") % 24).cast("int")).cast("string")
    trips = spark.range(600_000, numPartitions=1).crossJoin(
        make_df(spark, [make_trip()], schemas.TRIPS)
    )
    interleaved = trips.withColumns(
        {"source_month": month.substr(1, 7), "fare_amount": col("id") / 4}
    )
    interleaved.drop("id").coalesce(1).write.parquet(
        str(data_dir / "green_trips.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (cleaning.clean_trips, "clean/trips"),
        (streams.stream_trip_quality, "live/accepted_trips"),
    ],
)
def test_no_task_sorts_a_large_multi_month_split(
    spark, mixed_months, tmp_path, plan, table
):
    plan(spark, mixed_months, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / table))
    task_stats = output_df.groupBy(substring_index("_metadata.file_name", "-", 2)).agg(
        count_distinct("source_month").alias("months"), count("*").alias("trips")
    )
    assert task_stats.filter("months >= 8 AND trips > 500000").collect() == []
    assert row_multiset(output_df.groupBy("source_month").count(), "count") == {
        25_000: 24
    }


@pytest.fixture
def lookup_sizes(monkeypatch):
    """Record the number of existing keys on the lookup side of each salted join in a merge."""
    sizes, original_join = [], incremental.salted_join

    def spy_join(df, lookup_df, *args):
        sizes.append(lookup_df.count())
        return original_join(df, lookup_df, *args)

    monkeypatch.setattr(incremental, "salted_join", spy_join)
    return sizes


def test_existing_keys_are_prefiltered_before_joining_large_batch(spark, lookup_sizes):
    existing_df = spark.range(100_000)
    incoming_df = spark.range(99_000, 700_000)
    new_df = incremental.find_new_rows_null_safe(
        existing_df, incoming_df, ["id"], incoming_df.count()
    )
    assert tuple(new_df.agg(count("*"), F.min("id")).first()) == (600_000, 100_000)
    assert max(lookup_sizes) < 1_100


def test_join_keys_of_different_types_match(spark):
    incoming_df = spark.range(5, 12).selectExpr("CAST(id AS int) AS id")
    new_df = incremental.find_new_rows_null_safe(
        spark.range(10), incoming_df, ["id"], 7
    )
    assert row_multiset(new_df) == {10: 1, 11: 1}


def test_existing_rows_are_prefiltered_before_joining_corrections(spark, lookup_sizes):
    existing_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "0L AS tip")
    incoming_df = spark.range(-2, 4).selectExpr(
        "nullif(id, 0) AS key", "pmod(id + 1, 2) AS tip"
    )
    ignored_df = incremental.find_ignored_corrections(
        existing_df.union(existing_df), incoming_df.union(incoming_df), ["key"]
    )
    assert row_multiset(ignored_df) == {(None, 1): 2, (2, 1): 2}
    assert len(lookup_sizes) == 2 and max(lookup_sizes) < 10


def test_compare_tables_sizes_shuffle_by_row_count_before_aggregating(spark, capsys):
    row_count = 1_000 * relational.ROWS_PER_COMPARISON
    relational.compare_tables(
        spark.range(5), spark.range(6), ("l", "r"), row_count
    ).explain("formatted")
    plan = capsys.readouterr().out
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("Exchange") < operators.index("HashAggregate")
    assert int(re.search(r"hashpartitioning\(.*, (\d+)\)", plan)[1]) >= 1_000


def test_compare_tables_matches_duplicates_across_partitions(spark):
    left = spark.range(900, numPartitions=7).selectExpr("nullif(id % 3, 0) AS key")
    right = spark.range(901, numPartitions=2).selectExpr(
        "nullif(id div 300 % 3, 0) AS key"
    )
    assert row_multiset(relational.compare_tables(left, right, ("l", "r"))) == {
        ("r", 1, None): 1
    }
