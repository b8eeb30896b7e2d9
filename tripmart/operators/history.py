"""Build and maintain the advisory history: one row per advisory across all scrapes and sources.

The source pages have no archive, so this history is the only record of their past content. A raw
log has one row per entry and scrape; ``row_id_col`` names its unique column, whose minimum value
breaks ties between duplicates of an advisory within a scrape date.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    substring_index,
    trunc,
    unhex,
    when,
)

from tripmart.functions.keys import closure_key, sighting_key
from tripmart.operators.partitioning import broadcast_if_small, bloom_prefilter
from tripmart.schemas import ADVISORY_HISTORY, LINEAGE
from tripmart.sources.scratch import materialize

# Placeholder borough for bridges and tunnels, which do not belong to any borough.
CROSSINGS = "Crossings"


def get_row_id_column(log: DataFrame) -> str:
    """Return the log's unique column: ``entry_id`` if delivered, ``advisory_sk`` if parsed."""
    return "entry_id" if "entry_id" in log.columns else "advisory_sk"


def with_advisory_keys(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {"closure_bk": closure_key(), "advisory_sk": sighting_key()}
    )


def get_latest_scrape_date(log: DataFrame) -> date | None:
    """Return the latest scrape date of a raw log, or ``None`` if the log is empty."""
    return log.agg(F.max(col("scrape_date").cast("date"))).first()[0]


def filter_by_scrape_date(log: DataFrame, scrape_date: date | None) -> DataFrame:
    """Filter the log to one scrape date in a way that allows predicate pushdown."""
    return log.filter(col("scrape_date") == lit(scrape_date).cast("string"))


def stage_advisories(log: DataFrame) -> DataFrame:
    """Add the business key and borough, and cast dates. A two-borough section maps to the first."""
    section = col("section_name")
    first_borough = substring_index(section, "/", 1)
    return log.withColumns(
        {
            "closure_bk": closure_key(),
            "borough": when(section.contains(CROSSINGS), CROSSINGS).otherwise(
                first_borough
            ),
            "seen_on": col("scrape_date").cast("date"),
            "effective_from": col("date_first_mentioned").cast("date"),
            "effective_to": col("date_last_mentioned").cast("date"),
            "advisory_week_start": col("advisory_week_start").cast("date"),
            "advisory_week_end": col("advisory_week_end").cast("date"),
        }
    )


def build_history(
    log: DataFrame, row_id_col: str, latest_scrape: date | None = None
) -> DataFrame:
    """Aggregate a log into a history, equivalent to applying its scrapes in date order.

    Only keys, dates and row ids go through the two aggregations, which combine duplicates map-side.
    Text columns are joined back afterwards, with a Bloom filter to avoid shuffling those of later
    sightings. ``latest_scrape`` is the log's latest scrape date, if already known.
    """
    by_date = stage_advisories(log).groupBy(unhex("closure_bk").alias("key"), "seen_on")
    sightings = by_date.agg(
        F.min(row_id_col).alias(row_id_col),
        min_by("effective_to", row_id_col).alias("effective_to"),
    )
    day_with_end = when(col("effective_to").isNotNull(), col("seen_on"))
    per_key = sightings.groupBy("key").agg(
        min_by(row_id_col, "seen_on").alias(row_id_col),
        max_by("effective_to", day_with_end).alias("latest_end"),
        F.min("seen_on").alias("first_seen_scrape"),
        F.max("seen_on").alias("last_seen_scrape"),
        count("*").cast("int").alias("times_seen"),
    )
    advisories = materialize(per_key.drop("key"))
    first_entries = advisories.join(
        bloom_prefilter(log, advisories, [row_id_col]), row_id_col
    )
    staged = stage_advisories(first_entries).withColumn(
        "effective_to", col("latest_end")
    )
    latest_date = latest_scrape or advisories.agg(F.max("last_seen_scrape")).scalar()
    return staged.withColumn("is_current", is_in_latest_scrape(latest_date)).select(
        *ADVISORY_HISTORY
    )


def is_in_latest_scrape(latest_scrape: date | Column | None) -> Column:
    """Check whether an advisory was last seen on or after ``latest_scrape``."""
    return col("last_seen_scrape") >= lit(latest_scrape).cast("date")


def with_first_month(history: DataFrame) -> DataFrame:
    """Add the ``first_month`` partition column. Only a late-arriving scrape can change it."""
    return history.withColumn("first_month", trunc("first_seen_scrape", "month"))


def close_missing_advisories(
    history: DataFrame, latest_scrape: date, now: datetime | None = None
) -> DataFrame:
    """Set ``is_current`` to whether each advisory is in the latest scrape. No rows are deleted.

    If ``now`` is given, it becomes the ``ingested_at`` of newly closed advisories.
    """
    if now:
        is_newly_closed = col("is_current") & ~is_in_latest_scrape(latest_scrape)
        ingested_at = when(is_newly_closed, now).otherwise(col("ingested_at"))
        history = history.withColumn("ingested_at", ingested_at)
    return history.withColumn("is_current", is_in_latest_scrape(latest_scrape))


def build_history_since(
    log: DataFrame, row_id_col: str, start_date: date, history: DataFrame
) -> DataFrame:
    """Aggregate scrapes from ``start_date`` on, to merge into a ``history`` with part of that day.

    Additional rows for that day can supersede the sighting that supplied an advisory's end date. If
    the new sightings have none, it must come from earlier ones, so the advisory is rebuilt in full.
    """
    updates = materialize(
        build_history(
            log.filter(col("scrape_date") >= start_date.isoformat()), row_id_col
        )
    )
    effective_to = col("effective_to")
    overlaps_start = (col("first_seen_scrape") < start_date) & (
        col("last_seen_scrape") == start_date
    )
    to_rebuild = history.filter(overlaps_start & effective_to.isNotNull()).join(
        updates.filter(effective_to.isNull()), "closure_bk", "left_semi"
    )
    if to_rebuild.isEmpty():
        return updates
    affected_entries = bloom_prefilter(
        with_advisory_keys(log), to_rebuild, ["closure_bk"]
    )
    rebuilt = materialize(build_history(affected_entries, row_id_col))
    return updates.join(rebuilt, "closure_bk", "left_anti").unionByName(rebuilt)


def upsert_history(
    history: DataFrame,
    updates: DataFrame,
    latest_scrape: date,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert ``updates``, the history of recent scrapes, and close advisories no longer listed.

    An update that goes back to its advisory's first sighting replaces the existing row. Any other
    must start on or after the existing row's last seen date; an overlapping date is counted once.
    Lineage columns, if both sides have them, come from the latest sighting.
    """
    old, new = col("old"), col("new")
    overlap_count = (old["last_seen_scrape"] == new["first_seen_scrape"]).cast("int")
    extended = old.withField(
        "times_seen", old["times_seen"] + new["times_seen"] - overlap_count
    )
    for name in ("effective_to", "last_seen_scrape", *LINEAGE):
        if name in updates.columns:
            extended = extended.withField(name, coalesce(new[name], old[name]))
    extends_existing = old["first_seen_scrape"] < new["first_seen_scrape"]
    merged = when(extends_existing, extended).otherwise(coalesce(new, old))
    return close_missing_advisories(
        _join_histories(history, updates, "full", merged), latest_scrape, now
    )


def preserve_unchanged_lineage(history: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the ``rebuilt`` history, keeping the existing lineage of unchanged closed rows."""
    old, new = col("old"), col("new")
    keep_lineage = (old.dropFields(*LINEAGE) == new.dropFields(*LINEAGE)) & ~new[
        "is_current"
    ]
    return _join_histories(
        history, rebuilt, "right", when(keep_lineage, old).otherwise(new)
    )


def _join_histories(
    existing: DataFrame, incoming: DataFrame, how: str, merge_expr: Column
) -> DataFrame:
    """Join two histories by key as ``old`` and ``new`` structs, combined with ``merge_expr``."""
    old, new = (
        df.select("closure_bk", struct(*incoming.columns).alias(name))
        for df, name in ((existing, "old"), (incoming, "new"))
    )
    return old.join(new, "closure_bk", how).select(inline(array(merge_expr)))


def history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``after`` snapshot with each advisory's ``change_type`` relative to ``before``."""
    was_current = col("was_current")
    is_current = col("is_current")
    change_type = (
        when(was_current.isNull(), "new")
        .when(was_current & is_current, "seen_again")
        .when(is_current, "reopened")
        .when(was_current, "closed")
        .otherwise("unchanged")
    )
    previous_status = before.select("closure_bk", is_current.alias("was_current"))
    joined = after.join(previous_status, "closure_bk", "left")
    return joined.withColumn("change_type", change_type).drop("was_current")


def with_closing_times(history: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``closed_at``: the start time of the first scrape after an advisory was last seen.

    It is null for current advisories. The unpartitioned window processes only one row per day.
    """
    by_date = log.groupBy(col("scrape_date").cast("date").alias("last_seen_scrape"))
    start_times = by_date.agg(F.min("scraped_at_iso").alias("began"))
    closed_at = (
        lead("began").over(Window.orderBy("last_seen_scrape")).alias("closed_at")
    )
    closing_times = broadcast_if_small(
        start_times.select("last_seen_scrape", closed_at)
    )
    return history.join(closing_times, "last_seen_scrape", "left")


def history_as_of(history: DataFrame, as_of_date: date | None = None) -> DataFrame:
    """Return advisories whose first and last seen dates span ``as_of_date``, or else current ones.

    Current advisories are returned only if no date is given. An advisory that disappeared and
    reappeared is also included during the gap; use ``advisory_spells`` for exact intervals.
    """
    if as_of_date is None:
        return history.filter("is_current")
    return history.filter(
        lit(as_of_date).between(col("first_seen_scrape"), col("last_seen_scrape"))
    )


def history_summary(history: DataFrame) -> DataFrame:
    """Return one row counting all advisories, current advisories and distinct first seen dates."""
    return history.agg(
        count("*").alias("rows_total"),
        count_if("is_current").alias("rows_current"),
        count_distinct("first_seen_scrape").alias("scrapes_held"),
    )


def scrape_calendar(log: DataFrame) -> DataFrame:
    """Return each scrape date (``seen_on``) with its ``scrape_no`` and the ``next_scrape`` date.

    The unpartitioned window processes only one row per day.
    """
    date_window = Window.orderBy("seen_on")
    scrape_dates = log.select(
        col("scrape_date").cast("date").alias("seen_on")
    ).distinct()
    return scrape_dates.withColumns(
        {
            "scrape_no": row_number().over(date_window),
            "next_scrape": lead("seen_on").over(date_window),
        }
    )


def advisory_spells(log: DataFrame) -> DataFrame:
    """Return each advisory's runs of consecutive scrapes. Days with no scrape don't end a run."""
    sightings = stage_advisories(log).select("closure_bk", "seen_on").distinct()
    advisory_window = Window.partitionBy("closure_bk")
    scrapes_missed = col("scrape_no") - row_number().over(
        advisory_window.orderBy("seen_on")
    )
    spells = (
        sightings.join(broadcast_if_small(scrape_calendar(log)), "seen_on")
        .withColumn("scrapes_missed", scrapes_missed)
        .groupBy("closure_bk", "scrapes_missed")
        .agg(
            F.min("seen_on").alias("first_seen"),
            F.max("seen_on").alias("last_seen"),
            max_by("next_scrape", "seen_on").alias("closed_on"),
            count("*").cast("int").alias("scrapes"),
        )
    )
    spell_no = (
        row_number().over(advisory_window.orderBy("first_seen")).alias("spell_no")
    )
    return spells.select(
        "closure_bk", spell_no, "first_seen", "last_seen", "closed_on", "scrapes"
    )
