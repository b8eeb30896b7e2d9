"""Jobs that load saved advisory pages into the raw log, update the history and validate both."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, substring

from tripmart.errors import LoadRefused
from tripmart.jobs.validation import validate_advisories
from tripmart.operators.extraction import (
    build_log_entries,
    count_entries_per_page,
    parse_pages,
)
from tripmart.operators.history import (
    build_history,
    build_history_since,
    history_summary,
    preserve_unchanged_lineage,
    upsert_history,
    with_first_month,
)
from tripmart.operators.incremental import find_new_rows_by_key
from tripmart.operators.relational import validate_load, union_all
from tripmart.quality import advisory_ledger as ledger
from tripmart.sources.scratch import staged
from tripmart.sources.warehouse import ADVISORY_SOURCE, Warehouse

log = logging.getLogger(__name__)


def load_pages(warehouse: Warehouse, pages_df: DataFrame) -> DataFrame:
    """Append new entries from the given pages to the raw log and return the full log.

    The log is insert-only, and reloading a page is idempotent. Every page is recorded with its
    entry count. A scrape date is rejected if none of its pages has an entry.
    """
    with staged(parse_pages(pages_df)) as parsed_df:
        entry_counts_df = count_entries_per_page(parsed_df)
        date_filter = col("scrape_date").isin(_dates_with_entries(entry_counts_df))
        existing_df = warehouse.advisory_log.read_or_empty().filter(date_filter)
        new_df = find_new_rows_by_key(
            existing_df, build_log_entries(parsed_df), "advisory_sk"
        )
        warehouse.advisory_log.append(_prepare_for_write(warehouse, new_df))
        # Mark pages as parsed last, so that they are reprocessed if the job fails earlier.
        if warehouse.parsed_pages.exists():
            entry_counts_df = find_new_rows_by_key(
                warehouse.parsed_pages.read(), entry_counts_df, "page_id"
            )
        warehouse.parsed_pages.append(entry_counts_df)
    return warehouse.advisory_log.read()


def update_history(
    warehouse: Warehouse,
    raw_log_df: DataFrame,
    row_id_col: str,
    from_scratch: bool = False,
) -> DataFrame:
    """Update the history table from an insert-only log in one atomic write.

    Updates are normally incremental: only unmerged scrapes are read and only the affected month
    partitions are overwritten. Nothing is written if the history is up to date. A late-arriving
    scrape triggers a rebuild from the full log so that it is applied in date order.
    """
    table = warehouse.advisory_history
    row_counts = _count_rows_by_date(raw_log_df)
    if not row_counts:
        raise LoadRefused("the raw advisory log is empty")
    latest_date = max(row_counts)
    log_state = f"{latest_date}_{sum(row_counts.values()) - row_counts[latest_date]}_{row_counts[latest_date]}"
    stored_state = "" if from_scratch else table.token().rpartition("_")[0]
    if log_state == stored_state:
        return table.read()

    def prepare_history_for_write(df: DataFrame) -> DataFrame:
        return with_first_month(warehouse.stamp(df, ADVISORY_SOURCE))

    token = f"{log_state}_{uuid4().hex[:8]}"
    if resume_date := _first_unmerged_day(stored_state, row_counts):
        existing_df = table.read()
        updates_df = prepare_history_for_write(
            build_history_since(raw_log_df, row_id_col, resume_date, existing_df)
        )
        affected_df = existing_df.filter(
            col("first_month").isin(_get_affected_months(existing_df, updates_df))
        )
        table.replace_partitions(
            upsert_history(affected_df, updates_df, latest_date, warehouse.now()), token
        )
    else:
        history_df = prepare_history_for_write(
            build_history(raw_log_df, row_id_col, latest_date)
        )
        table.replace(
            (
                preserve_unchanged_lineage(table.read(), history_df)
                if stored_state
                else history_df
            ),
            token,
        )
    stored_df = table.read()
    log.info(
        "advisory history through %s: %s",
        latest_date,
        history_summary(stored_df).first().asDict(),
    )
    return stored_df


def _count_rows_by_date(df: DataFrame) -> dict[date, int]:
    return dict(df.groupBy(col("scrape_date").cast("date")).count().collect())


def _first_unmerged_day(stored_state: str, row_counts: dict[date, int]) -> date | None:
    """Return the resume date given the stored watermark and row counts, or ``None`` to rebuild."""
    if not stored_state:
        return None
    watermark_str, earlier_count, watermark_count = stored_state.split("_")
    watermark = date.fromisoformat(watermark_str)
    if watermark not in row_counts:
        return None
    if int(earlier_count) != sum(
        count for day, count in row_counts.items() if day < watermark
    ):
        return None
    return (
        watermark + timedelta(days=1)
        if int(watermark_count) == row_counts[watermark]
        else watermark
    )


def _get_affected_months(existing_df: DataFrame, updates_df: DataFrame) -> list[date]:
    """Return the month partitions that contain a current, updated or new advisory."""
    matched_df = existing_df.join(updates_df, "closure_bk", "left_semi")
    month_dfs = (
        df.select("first_month")
        for df in (existing_df.filter("is_current"), matched_df, updates_df)
    )
    return [month for (month,) in union_all(month_dfs).distinct().collect()]


def load_and_check(warehouse: Warehouse, pages_df: DataFrame) -> dict[date, int]:
    """Run the raw, clean and validation tasks for scrape dates with unprocessed pages.

    Each task derives its backlog from the stored tables, so a job interrupted between tasks can
    simply be rerun. A failed task stops the downstream tasks. Returns the log's row count for
    each date.
    """
    unprocessed_df = pages_df.select("page_id", "scrape_date")
    if warehouse.parsed_pages.exists():
        unprocessed_df = find_new_rows_by_key(
            warehouse.parsed_pages.read(), unprocessed_df, "page_id"
        )
    pending_dates = [
        day for (day,) in unprocessed_df.select("scrape_date").distinct().collect()
    ]
    if pending_dates or not warehouse.parsed_pages.exists():
        load_pages(warehouse, pages_df.filter(col("scrape_date").isin(pending_dates)))

    raw_log_df = warehouse.advisory_log.read()
    if row_counts := _count_rows_by_date(raw_log_df):
        history_df = update_history(warehouse, raw_log_df, "advisory_sk")
        validate_advisories(warehouse, raw_log_df, history_df, today=max(row_counts))
    return row_counts


def run_daily_job(warehouse: Warehouse, pages_df: DataFrame) -> DataFrame:
    """Run ``load_and_check`` and refresh the ledger from its earliest stale row.

    The latest date's row is read from the stored tables on every run. The log is rescanned only
    if several dates were loaded at once.
    """
    row_counts = load_and_check(warehouse, pages_df)
    table = warehouse.advisory_ledger
    metrics = _collect_by_date(table.read()) if table.exists() else {}
    if row_counts:
        history_df = warehouse.advisory_history.read()
        checks_df = warehouse.advisory_checks.read()
        latest_date = max(row_counts)
        stale_dates = [
            day
            for day, n in row_counts.items()
            if metrics.get(day, {}).get("log_rows") != n
        ]
        if (backfill_start := min(stale_dates, default=latest_date)) < latest_date:
            raw_log_df = warehouse.advisory_log.read()
            metrics |= _collect_by_date(
                ledger.compute_historical_counts(
                    raw_log_df, history_df, len(row_counts), backfill_start
                )
            )
        metrics[latest_date] = (
            ledger.get_latest_counts(history_df, checks_df).first().asDict()
        )
    loaded_metrics = {
        day: metrics[day] | {"log_rows": count} for day, count in row_counts.items()
    }
    page_counts = _count_rows_by_date(warehouse.parsed_pages.read())
    return table.replace(
        ledger.build_ledger(warehouse.spark, page_counts, loaded_metrics)
    ).drop("log_rows")


def _collect_by_date(df: DataFrame) -> dict[date, dict]:
    return {row.scrape_date: row.asDict() for row in df.collect()}


def rebuild_from_pages(warehouse: Warehouse, pages_df: DataFrame) -> DataFrame:
    """Rebuild the log and history from the saved pages alone, for use after an extraction fix.

    Each table stays readable until its replacement is complete. The ledger is truncated, and the
    next daily run repopulates it.
    """
    with staged(parse_pages(pages_df)) as parsed_df:
        validate_load(parsed_df.filter("is_entry"), "the extraction of the saved pages")
        raw_log_df = warehouse.advisory_log.replace(
            _prepare_for_write(warehouse, build_log_entries(parsed_df))
        )
        warehouse.parsed_pages.replace(count_entries_per_page(parsed_df))
    if warehouse.advisory_ledger.exists():
        warehouse.advisory_ledger.replace(warehouse.advisory_ledger.read().limit(0))
    history_df = update_history(warehouse, raw_log_df, "advisory_sk", from_scratch=True)
    validate_advisories(warehouse, raw_log_df, history_df)
    return history_df


def _dates_with_entries(entry_counts_df: DataFrame) -> list[str]:
    """Return the scrape dates with at least one entry, logging empty pages and rejected dates."""
    page_counts_df = entry_counts_df.groupBy("scrape_date").agg(
        F.count("*"), count_if(col("entries") == 0)
    )
    dates = []
    for day, page_count, empty_count in sorted(page_counts_df.collect()):
        if empty_count == page_count:
            log.warning(
                "refused the scrape of %s: none of its %d pages has an entry",
                day,
                page_count,
            )
            continue
        if empty_count:
            log.info(
                "%d of the %d pages of %s have no entry", empty_count, page_count, day
            )
        dates.append(day)
    return dates


def _prepare_for_write(warehouse: Warehouse, entries_df: DataFrame) -> DataFrame:
    """Add partition and lineage columns, and sort by scrape date to enable data skipping."""
    with_month_df = entries_df.withColumn(
        "scrape_month", substring("scrape_date", 1, 7)
    )
    with_lineage_df = warehouse.stamp(with_month_df, ADVISORY_SOURCE)
    return with_lineage_df.sortWithinPartitions("scrape_month", "scrape_date")
