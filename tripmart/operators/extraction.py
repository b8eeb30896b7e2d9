"""Extract advisories from saved HTML pages.

Pages have a flat structure: a heading names a location, and the paragraphs and lists after it
belong to that location until the next heading. Pages are exploded into one row per element, and
window functions forward-fill the location, label and entry type within each section.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    first,
    get,
    last,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    row_number,
    try_element_at,
    when,
)

from tripmart.functions.keys import sighting_key
from tripmart.functions.text import (
    SPACE,
    is_street_segment,
    prose_dates,
    street_segment,
)
from tripmart.operators.html_outline import html_outline
from tripmart.operators.partitioning import spread
from tripmart.operators.relational import dedupe_by_key, holds
from tripmart.schemas import ADVISORY_LOG
from tripmart.session import ARROW_BATCH_BYTES, set_default_conf

# Text patterns for the week heading, notes, list labels and the start of the event listings.
WEEK_HEADING = "Weekly Traffic Advisory for"
NOTE_PREFIX = "*Note"
LABEL = rf"(?i)\A(Location\(s\)|Route|Formation|Dispersal|Miscellaneous){SPACE}*:\z"
EVENT_MARKER = rf"(?i)\AFestivals?,?{SPACE}*Parades and Events\z"
# Longer bold text is an emphasised paragraph, not the name of a location.
MAX_BOLD_HEADING_LENGTH = 150

_PAGE_COLUMNS = ("page_id", "scrape_date", "source_url", "scraped_at_iso")
_WEEK_COLUMNS = ("advisory_week_text", "advisory_week_start", "advisory_week_end")
_ENTRY_COLUMNS = (
    "section_id",
    "section_name",
    "location_name",
    "entry_type",
    "detail_label",
    "advisory_text",
)


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` column with its parsed ``outline``.

    Whole pages are sent to Python in Arrow batches of a few megabytes, whatever the partition size.
    """
    set_default_conf(pages.sparkSession, ARROW_BATCH_BYTES)
    return spread(pages).withColumn("outline", html_outline("html")).drop("html")


def extract_page_elements(pages: DataFrame) -> DataFrame:
    """Return one row per element with its ``position``, page columns and advisory week.

    A page without elements yields one row with null element fields. Outlines are repartitioned
    before being exploded, and all later per-page windows and aggregations reuse that shuffle.
    """
    with_week = _with_advisory_week(parse_page_outlines(pages).repartition("page_id"))
    exploded = with_week.select(
        "*", posexplode_outer("outline").alias("position", "element")
    )
    return exploded.select("*", "element.*").drop("outline", "element")


def _with_advisory_week(outlines: DataFrame) -> DataFrame:
    headings = F.filter(
        "outline", lambda e: (e["tag"] == "h2") & e["text"].contains(WEEK_HEADING)
    )
    return (
        outlines.withColumn(
            "advisory_week_text", coalesce(get(headings, 0)["text"], lit(""))
        )
        .withColumn("_week", prose_dates(col("advisory_week_text")))
        .withColumn("advisory_week_start", get("_week", 0))
        .withColumn("advisory_week_end", get("_week", 1))
        .drop("_week")
    )


def extract_elements_with_context(pages: DataFrame) -> DataFrame:
    """Extend ``extract_page_elements`` with forward-filled context and an ``is_entry`` flag."""
    tag, text = col("tag"), col("text")
    in_section = col("section").isNotNull()
    has_content = in_section & (text != "") & ~text.startswith(NOTE_PREFIX)
    is_bold_heading = (tag == "strong") & (length(text) <= MAX_BOLD_HEADING_LENGTH)
    heading_role = (
        when(text.rlike(EVENT_MARKER), "events")
        .when((tag == "strong") & text.rlike(LABEL), "label")
        .otherwise("location")
    )
    is_heading = has_content & (tag.isin("h3", "h4") | is_bold_heading)
    elements = extract_page_elements(pages).withColumn(
        "role", when(is_heading, heading_role)
    )

    role = col("role")
    section_window = (
        Window.partitionBy("page_id", "section")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # A new location resets the label, using the empty string as the "no label" sentinel.
    label = when(role == "label", regexp_extract(text, LABEL, 1)).when(
        role == "location", ""
    )
    with_context = elements.withColumns(
        {
            "section_id": first("id").over(section_window),
            "section_name": first("text").over(section_window),
            "location_name": last(when(role == "location", text), True).over(
                section_window
            ),
            "open_label": last(label, True).over(section_window),
            "among_events": bool_or(role == "events").over(section_window),
        }
    )

    is_item = (tag == "li") & (text != "")
    is_labelled = holds(col("open_label") != "")
    is_entry = col("location_name").isNotNull() & (
        ((tag == "p") & has_content)
        | (is_item & (is_labelled | is_street_segment(text)))
    )
    return with_context.withColumns(
        {
            "entry_type": when(col("among_events"), "event").otherwise("construction"),
            "detail_label": when(is_item & is_labelled, col("open_label")),
            "advisory_text": text,
            "is_entry": holds(is_entry),
        }
    ).drop("role", "open_label", "among_events", "text")


def extract_advisory_entries(pages: DataFrame) -> DataFrame:
    """Return one row per advisory paragraph or street item, numbered within its page."""
    entry_no = row_number().over(Window.partitionBy("page_id").orderBy("position"))
    entries = extract_elements_with_context(pages).filter("is_entry")
    return entries.select("page_id", entry_no.alias("entry_no"), *_ENTRY_COLUMNS)


def with_prose_dates(df: DataFrame, text: Column) -> DataFrame:
    """Add the first and last dates mentioned in ``text``, in text order, and the date count."""
    date_cols = {
        "date_first_mentioned": get("_dates", 0),
        "date_last_mentioned": try_element_at("_dates", lit(-1)),
        "n_dates_mentioned": coalesce(array_size("_dates"), lit(0)),
    }
    return (
        df.withColumn("_dates", prose_dates(text)).withColumns(date_cols).drop("_dates")
    )


def with_street_segments(df: DataFrame, text: Column) -> DataFrame:
    """Add the street and its two cross streets. Unparseable text is used as the street name."""
    names = ("street_name", "from_street", "to_street")
    street_cols = {name: get("_streets", index) for index, name in enumerate(names)}
    return (
        df.withColumn("_streets", street_segment(text))
        .withColumns(street_cols)
        .drop("_streets")
    )


def extract_prose_dates(pages: DataFrame) -> DataFrame:
    """Extract dates from every paragraph, whether or not it is an advisory."""
    paragraphs = _numbered_texts(
        pages, "paragraph_no", lambda element: element["tag"] == "p"
    )
    return with_prose_dates(paragraphs, col("text")).drop("text")


def split_street_segments(pages: DataFrame) -> DataFrame:
    """Parse street names from every non-empty list item, whether or not it is an advisory."""
    items = _numbered_texts(
        pages, "item_no", lambda e: (e["tag"] == "li") & (e["text"] != "")
    )
    return with_street_segments(items, col("text")).drop("text")


def extraction_stats(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each page's extraction counts, advisory week and ``passthrough_cols``."""
    is_entry = col("is_entry")
    is_segment = (
        is_entry & (col("tag") == "li") & is_street_segment(col("advisory_text"))
    )
    counts = {
        "sections": F.count("id"),
        "locations": count_distinct(when(is_entry, col("location_name"))),
        "entries": count_if(is_entry),
        "split_segments": count_if(is_segment),
    }
    return (
        extract_elements_with_context(pages)
        .groupBy("page_id", *passthrough_cols, *_WEEK_COLUMNS)
        .agg(*(count.cast("int").alias(name) for name, count in counts.items()))
        .select("page_id", *passthrough_cols, *counts, *_WEEK_COLUMNS)
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages once for use by both ``build_log_entries`` and ``count_entries_per_page``.

    Returns the entries plus the first row of every page, so pages without entries still appear.
    """
    is_first_row = coalesce("position", lit(0)) == 0
    filtered = extract_elements_with_context(pages).filter(
        col("is_entry") | is_first_row
    )
    return filtered.select(
        *_PAGE_COLUMNS, *_WEEK_COLUMNS, *_ENTRY_COLUMNS, "position", "tag", "is_entry"
    )


def count_entries_per_page(parsed: DataFrame) -> DataFrame:
    """Count the ``entries`` on each page. Outage notices and changed markup yield zero."""
    return parsed.groupBy(*_PAGE_COLUMNS).agg(count_if("is_entry").alias("entries"))


def build_log_entries(parsed: DataFrame) -> DataFrame:
    """Build raw log rows, keeping the earliest scraped entry per advisory and scrape date."""
    keyed = parsed.filter("is_entry").withColumn("advisory_sk", sighting_key())
    deduped = dedupe_by_key(
        keyed, ["advisory_sk"], ["scraped_at_iso", "page_id", "position"]
    )
    tag, text = col("tag"), col("advisory_text")
    with_dates = with_prose_dates(deduped, when(tag == "p", text))
    with_streets = with_street_segments(with_dates, when(tag == "li", text))
    return with_streets.select(
        *(col(name).cast(dtype) for name, dtype in ADVISORY_LOG.items())
    )


def _numbered_texts(
    pages: DataFrame, number_col: str, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the ``text`` of each matching element, numbered from 1 per page without a shuffle."""
    texts = posexplode(F.filter("outline", predicate)["text"]).alias("index", "text")
    exploded = parse_page_outlines(pages.select("page_id", "html")).select(
        "page_id", texts
    )
    return exploded.select("page_id", (col("index") + 1).alias(number_col), "text")
