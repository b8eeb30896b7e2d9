"""Plans for advisory pages, the raw advisory log and the advisory history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmart.jobs import advisories as jobs
from tripmart.operators import advisory_networks, extraction, gaps, history
from tripmart.operators.partitioning import broadcast_if_small
from tripmart.operators.relational import dedupe_by_key
from tripmart.periods import STUDY_END
from tripmart.plans.inputs import Inputs
from tripmart.quality import advisory_checks
from tripmart.schemas import ADVISORY_HISTORY
from tripmart.sources.extract import read_source
from tripmart.sources.warehouse import Warehouse


def extract_advisory_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each advisory paragraph and street item, with its section, location and label."""
    return extraction.extract_advisory_entries(
        read_source(spark, data_dir, "advisory_pages")
    )


def extract_prose_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the free-text dates from each paragraph of the saved pages."""
    return extraction.extract_prose_dates(
        read_source(spark, data_dir, "advisory_pages")
    )


def split_street_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each list item of the saved pages into its street and two cross streets."""
    return extraction.split_street_segments(
        read_source(spark, data_dir, "advisory_pages")
    )


def extraction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's extraction counts and week, to detect empty pages and markup changes."""
    return extraction.extraction_stats(read_source(spark, data_dir, "advisory_pages"))


def extraction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scrapes that extracted far fewer locations than usual from a page."""
    pages = read_source(spark, data_dir, "advisory_pages")
    page_stats = extraction.extraction_stats(pages, "source_url", "scrape_date")
    return advisory_checks.measure_extraction_drift(page_stats)


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing scrape dates for each page; these cannot be backfilled."""
    return gaps.scrape_gaps(read_source(spark, data_dir, "advisory_pages"))


def advisory_daily_job(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load, merge and validate all unprocessed scrape dates, and return the ledger by date."""
    pages = read_source(spark, data_dir, "advisory_pages")
    return jobs.run_daily_job(Warehouse(spark, warehouse_dir), pages)


def advisory_rescrape_job(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each date's first page, then its rescrapes, and show each advisory before and after."""
    warehouse = Warehouse(spark, warehouse_dir)
    pages = read_source(spark, data_dir, "advisory_pages")
    order_cols = ["scraped_at_iso", "page_id"]
    first_pages = dedupe_by_key(
        pages.select("scrape_date", *order_cols), ["scrape_date"], order_cols
    )
    jobs.load_and_check(
        warehouse, pages.join(broadcast_if_small(first_pages), "page_id", "left_semi")
    )
    history_before = warehouse.advisory_history.read_or_empty().selectExpr(
        "closure_bk", "times_seen AS times_seen_before", "is_current AS was_current"
    )
    jobs.load_and_check(warehouse, pages)
    history_after = warehouse.advisory_history.read_or_empty()
    return (
        history.with_closing_times(history_after, warehouse.advisory_log.read())
        .join(history_before, "closure_bk", "left")
        .fillna({"times_seen_before": 0, "was_current": False})
        .select(
            *(
                "closure_bk",
                "first_seen_scrape",
                "last_seen_scrape",
                "times_seen",
                "is_current",
            ),
            *("times_seen_before", "was_current", "closed_at"),
        )
    )


def rebuild_history_from_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = STUDY_END,
) -> DataFrame:
    """Reparse all saved pages and rebuild the history, ignoring any stored state."""
    pages = read_source(spark, data_dir, "advisory_pages")
    rebuilt_history = jobs.rebuild_from_pages(
        Warehouse(spark, warehouse_dir, now), pages
    )
    return rebuilt_history.select(*ADVISORY_HISTORY)


def merge_latest_scrape(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the latest scrape into the stored history, and return each advisory's change type.

    If the history table does not exist, it is first backfilled from all earlier scrapes.
    """
    inputs = Inputs(spark, data_dir, warehouse_dir)
    warehouse = inputs.warehouse
    entries = inputs.advisory_entries
    history_table = warehouse.advisory_history
    row_id = history.get_row_id_column(entries)
    if not history_table.exists():
        earlier_entries = entries.filter(
            col("scrape_date") < str(history.get_latest_scrape_date(entries))
        )
        if not earlier_entries.isEmpty():
            jobs.update_history(warehouse, earlier_entries, row_id)
    history_before = history_table.read_or_empty()
    history_after = jobs.update_history(warehouse, entries, row_id)
    return history.history_changes(history_before, history_after).select(
        "closure_bk",
        "change_type",
        "first_seen_scrape",
        "last_seen_scrape",
        "times_seen",
        "is_current",
    )


def advisories_as_of(
    spark: SparkSession, data_dir: str, day: date | None = date(2026, 4, 15)
) -> DataFrame:
    """List the advisories on the page as of ``day``, or the current ones if ``day`` is None."""
    return history.history_as_of(Inputs(spark, data_dir).advisory_history, day).select(
        "closure_bk",
        "location_name",
        "advisory_text",
        "first_seen_scrape",
        "last_seen_scrape",
        "is_current",
    )


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total advisories, current advisories and distinct first-seen dates."""
    return history.history_summary(Inputs(spark, data_dir).advisory_history)


def advisory_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous interval an advisory was listed, accounting for reappearances."""
    return history.advisory_spells(read_source(spark, data_dir, "advisory_entries"))


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ingested row count with the distinct advisory count for each scrape date."""
    return advisory_checks.snapshot_audit(
        read_source(spark, data_dir, "advisory_entries")
    )


def idempotency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and distinct key counts in the raw log and history to detect double counting."""
    inputs = Inputs(spark, data_dir)
    return advisory_checks.idempotency_audit(
        inputs.source("advisory_entries"), inputs.advisory_history
    )


def advisory_freshness(
    spark: SparkSession, data_dir: str, today: date = STUDY_END.date()
) -> DataFrame:
    """Report each page's freshness, distinguishing scraper lag from publisher lag."""
    return advisory_checks.check_freshness(
        read_source(spark, data_dir, "advisory_entries"), today
    )


def closure_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each scrape's closed segments into connected corridors, such as whole parade routes."""
    return advisory_networks.closure_corridors(
        read_source(spark, data_dir, "advisory_entries")
    )


def advisory_edit_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link successive revisions of an advisory, which the history stores as unrelated records."""
    inputs = Inputs(spark, data_dir)
    calendar = history.scrape_calendar(inputs.source("advisory_entries"))
    return advisory_networks.advisory_edit_chains(inputs.advisory_history, calendar)
