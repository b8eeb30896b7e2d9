"""Tests for page extraction, using synthetic pages and a brute-force reference parser."""

import random
from collections import Counter
from datetime import date

import pytest

from tests import brute_force
from tests.support import (
    row_multiset,
    make_df,
    collect_by_key,
    write_source_tables,
    make_page,
    make_page_from_texts,
    sample_rows,
)
from tripmart.operators import extraction
from tripmart.plans import advisories, loading, streams
from tripmart.schemas import ADVISORY_LOG, ADVISORY_PAGES

SAMPLE_PAGE = """
<h2>Weekly Traffic Advisory for March 7, 2026 to March 13, 2026</h2>
<h2 id="bridges">River Crossings</h2>
<p>No location yet, so this is skipped.</p>
<h3>North Bridge</h3>
<p><strong>One lane closed</strong> from March 2nd, 2026 to April 10, 2026.</p>
<p>*Note: skipped.</p>
<ul><li>A link, skipped</li></ul>
<h2 id="bq">Brooklyn/Queens</h2>
<strong>Elm Street</strong>
<p>Paving on February 30, 2026.</p>
<div><p>Not a sibling, skipped.</p></div>
<h3>Festivals, Parades and Events</h3>
<strong>Spring Fair</strong>
<strong>Route:</strong>
<ul><li>Oak Ave between 1st St and 2nd St</li><li>Pine St Bet A and B</li></ul>
"""

# HTML fragments, some deliberately malformed, used to generate random pages.
FRAGMENTS = (
    "<h2 id='a'>Queens</h2>",
    "<H2 class=x id=b><span>Bronx</span>/Manhattan</H2>",
    "<h2>Weekly Traffic Advisory for May 2, 2026</h2>",
    "<h3>Elm Street</h3>",
    "<h3>Route:</h3>",
    "<h4>\xa0</h4>",
    "<h4>FESTIVAL parades and events</h4>",
    "<strong> Oak&nbsp;Avenue </strong>",
    "<strong>location(s) :</strong>",
    "<strong>*Note well</strong>",
    f"<strong>{'x' * 150}</strong>",
    f"<strong>{'y' * 151}</strong>",
    "<p>From dismay 3RD 2026<!-- <p>June 1, 2026</p> -->until April&nbsp;31, 2026</p>",
    "<p>Closed June 9,\n 2026 and January 05, 2025 &amp; 2 < 3</p>",
    "<p></p><p/><style>p > b {}</style>",
    "<h2 data-id=no title='id=no'>Not a section</h2>",
    "<p>Never closed",
    "</p>",
    "<div>",
    "</div>",
    "<hr><img alt='a > b'>",
    "<script>document.write('<p>March 1, 2026</p>')</script>",
    "<ul><li>A St between B and C and D</li><li></li><li>Map</li></ul>",
    "<ol><li>Also:<ul><li>E BETWEEN<br>F between G and <em>H</li></ul></li></ol>",
    "<ul><li>I between J\nK and L</li><li>M\nbetween\xa0N\nand O</ul>",
)


@pytest.fixture(scope="module")
def pages(small_dir):
    rng = random.Random(7)
    header = FRAGMENTS[0] + FRAGMENTS[3]
    random_pages = [
        make_page(header + "".join(rng.choices(FRAGMENTS, k=25))) for _ in range(150)
    ]
    rows = [
        *sample_rows(small_dir, "advisory_pages"),
        *random_pages,
        make_page(""),
        make_page("plain text"),
    ]
    return [row | {"page_id": page_id} for page_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def pages_dir(pages, tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("pages"), advisory_pages=pages)


@pytest.fixture(scope="module")
def documents(pages):
    return {row["page_id"]: brute_force.parse_html(row["html"]) for row in pages}


def test_extracts_entries_from_sample_page(spark):
    parsed = extraction.parse_pages(
        make_df(spark, [make_page(SAMPLE_PAGE)], ADVISORY_PAGES)
    )
    columns = (
        "location_name",
        "entry_type",
        "detail_label",
        "street_name",
        "to_street",
    )
    date_columns = ("date_first_mentioned", "date_last_mentioned", "n_dates_mentioned")
    assert set(
        row_multiset(extraction.build_log_entries(parsed), *columns, *date_columns)
    ) == {
        (
            "North Bridge",
            "construction",
            None,
            None,
            None,
            "2026-03-02",
            "2026-04-10",
            2,
        ),
        ("Elm Street", "construction", None, None, None, None, None, 0),
        ("Spring Fair", "event", "Route", "Oak Ave", "2nd St", None, None, 0),
        ("Spring Fair", "event", "Route", "Pine St Bet A and B", None, None, None, 0),
    }


def test_computes_stats_for_sample_page(spark):
    stats = extraction.extraction_stats(
        make_df(spark, [make_page(SAMPLE_PAGE)], ADVISORY_PAGES)
    ).first()
    assert (stats.sections, stats.locations, stats.entries, stats.split_segments) == (
        2,
        3,
        4,
        1,
    )
    assert stats.advisory_week_start == date(2026, 3, 7)
    assert stats.advisory_week_end == date(2026, 3, 13)


def test_malformed_markup_does_not_fail_the_job(spark):
    malformed_page = make_page_from_texts(
        "2026-03-07", "before <![nonsense]> after", "cut off <a href="
    )
    actual = extraction.extract_advisory_entries(
        make_df(spark, [malformed_page], ADVISORY_PAGES)
    )
    assert collect_by_key(actual, "entry_no", "advisory_text")[1] == "before after"


def test_long_texts_are_not_truncated(spark):
    text = "Detour. " * 50_000 + "Ends May 4, 2026."
    pages_df = make_df(
        spark, [make_page_from_texts("2026-03-07", text)], ADVISORY_PAGES
    )
    (actual,) = extraction.build_log_entries(extraction.parse_pages(pages_df)).collect()
    assert (actual.advisory_text, actual.date_last_mentioned) == (text, "2026-05-04")


def test_location_count_drift_is_measured_per_source(spark, tmp_path):
    def make_scrape(day, num_locations, source_url):
        advisory_html = "".join(
            f"<h3>Road {n}</h3><p>Shut</p>" for n in range(num_locations)
        )
        return make_page(
            f"<h2 id=q>Queens</h2>{advisory_html}",
            f"2026-03-0{day}",
            source_url=source_url,
        )

    large_source = [
        make_scrape(1, 30, "a"),
        make_scrape(2, 0, "a"),
        make_scrape(2, 20, "a"),
        make_scrape(3, 14, "a"),
    ]
    small_source = [make_scrape(day, 3, "b") for day in (1, 3)]
    drift = advisories.extraction_drift(
        spark, write_source_tables(tmp_path, advisory_pages=large_source + small_source)
    )
    assert set(row_multiset(drift.drop("scrape_date"))) == {
        ("a", 30, None, False),
        ("a", 20, 30.0, False),
        ("a", 14, 25.0, True),
        ("b", 3, None, False),
        ("b", 3, 3.0, False),
    }


def test_entries_match_brute_force(spark, pages_dir, documents):
    actual = advisories.extract_advisory_entries(spark, pages_dir)
    columns = actual.columns[2:]
    assert row_multiset(actual) == Counter(
        (page_id, entry_no, *(row[name] for name in columns))
        for page_id, document in documents.items()
        for entry_no, row in enumerate(brute_force.extract_entries(document), start=1)
    )


def test_prose_dates_match_brute_force(spark, pages_dir, documents):
    expected = Counter()
    for page_id, document in documents.items():
        for paragraph_no, paragraph in enumerate(document.walk("p"), start=1):
            dates = brute_force.extract_dates(paragraph.text)
            first_and_last = (dates[0], dates[-1]) if dates else (None, None)
            expected[(page_id, paragraph_no, *first_and_last, len(dates))] += 1
    assert row_multiset(advisories.extract_prose_dates(spark, pages_dir)) == expected


def test_street_segments_match_brute_force(spark, pages_dir, documents):
    assert row_multiset(advisories.split_street_segments(spark, pages_dir)) == Counter(
        (page_id, item_no, *brute_force.parse_street_segment(text))
        for page_id, document in documents.items()
        for item_no, text in enumerate(
            filter(None, (li.text for li in document.walk("li"))), 1
        )
    )


def test_stats_match_brute_force(spark, pages_dir, documents):
    expected = Counter()
    for page_id, document in documents.items():
        entries = brute_force.extract_entries(document)
        num_sections = sum(node.id is not None for node in document.walk("h2"))
        num_locations = len({row["location_name"] for row in entries})
        items = (row["advisory_text"] for row in entries if row["tag"] == "li")
        num_splits = sum(
            brute_force.parse_street_segment(text)[1] is not None for text in items
        )
        week = brute_force.extract_advisory_week(document)
        expected[
            (page_id, num_sections, num_locations, len(entries), num_splits, *week)
        ] += 1
    assert row_multiset(advisories.extraction_stats(spark, pages_dir)) == expected


@pytest.mark.parametrize(
    "plan", [loading.load_advisory_pages, streams.stream_page_ingest]
)
def test_raw_log_matches_brute_force(spark, pages, pages_dir, plan):
    log = plan(spark, pages_dir)
    columns = log.columns
    assert set(columns) <= set(ADVISORY_LOG)
    expected = Counter(
        tuple(row[name] for name in columns) for row in brute_force.build_raw_log(pages)
    )
    assert row_multiset(log) == expected


def test_skips_content_only_for_exact_script_and_style_tags(spark):
    section = '<h2 id="q">Queens</h2><h3>Elm Street</h3>'
    html = f"{section}<style-guide></style-guide><p>a</p><STYLE x><p>hidden</p></style><p>b</p>"
    entries = extraction.extract_advisory_entries(
        make_df(spark, [make_page(html)], ADVISORY_PAGES)
    )
    assert row_multiset(entries, "advisory_text") == {"a": 1, "b": 1}


def test_unclosed_and_unmatched_tags_parse_in_linear_time(spark):
    html = (
        '<h2 id="q">Queens</h2><h3>Elm Street</h3><p>a</p>'
        + "<b>" * 200_000
        + "</i>" * 200_000
    )
    entries = extraction.extract_advisory_entries(
        make_df(spark, [make_page(html)], ADVISORY_PAGES)
    )
    assert row_multiset(entries, "advisory_text") == {"a": 1}
