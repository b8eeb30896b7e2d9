import random
import shutil
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests import brute_force
from tests.support import (
    assert_same_table,
    row_multiset,
    entry,
    make_df,
    collect_by_key,
    write_source_tables,
    make_page,
    make_page_from_texts,
    sample_rows,
    run_duckdb_query,
    stopped_before_writing,
)
from tripmart.errors import LoadRefused
from tripmart.jobs import advisories as jobs
from tripmart.operators.history import build_history, history_as_of
from tripmart.plans import advisories as plans
from tripmart.plans.catalog import plan_sql
from tripmart.quality.advisory_checks import snapshot_audit
from tripmart.schemas import ADVISORY_ENTRIES, ADVISORY_PAGES
from tripmart.sources.pages import scan_landed_pages
from tripmart.sources.warehouse import Warehouse


def update(warehouse, entries):
    log = make_df(warehouse.spark, entries, ADVISORY_ENTRIES)
    return jobs.update_history(warehouse, log, "entry_id")


def run_daily(warehouse, pages):
    return jobs.run_daily_job(
        warehouse, make_df(warehouse.spark, pages, ADVISORY_PAGES)
    )


def collect_sightings(history):
    days_df = history.selectExpr(
        "*", "day(first_seen_scrape) first", "day(last_seen_scrape) last"
    )
    return collect_by_key(
        days_df, "advisory_text", "first", "last", "times_seen", "is_current"
    )


def test_advisories_close_and_reopen_without_double_counting(warehouse):
    log = [entry("2026-03-01", "a"), entry("2026-03-01", "b")]
    assert collect_sightings(update(warehouse, log)) == {
        "a": (1, 1, 1, True),
        "b": (1, 1, 1, True),
    }

    log += [
        entry("2026-03-02", "a"),
        entry("2026-03-02", "a"),
        entry("2026-03-02", "c"),
    ]
    expected_day_2 = {"a": (1, 2, 2, True), "b": (1, 1, 1, False), "c": (2, 2, 1, True)}
    assert collect_sightings(update(warehouse, log)) == expected_day_2
    assert collect_sightings(update(warehouse, log)) == expected_day_2

    history = update(warehouse, [*log, entry("2026-03-03", "b")])
    expected_day_3 = {
        "a": (1, 2, 2, False),
        "b": (1, 3, 2, True),
        "c": (2, 2, 1, False),
    }
    assert collect_sightings(history) == expected_day_3
    assert set(row_multiset(history_as_of(history), "advisory_text")) == {"b"}
    assert set(
        row_multiset(history_as_of(history, date(2026, 3, 1)), "advisory_text")
    ) == {"a", "b"}


@pytest.mark.parametrize("in_date_order", [True, False])
def test_incremental_history_matches_full_rebuild_in_any_arrival_order(
    warehouse, in_date_order
):
    rng = random.Random(8)
    end_dates = [None, None, "2026-04-01", "2026-05-01"]
    log = [
        entry(
            f"2026-0{rng.randint(3, 4)}-0{rng.randint(1, 2)}",
            rng.choice("abcdefg"),
            entry_id=entry_id,
            entry_type=rng.choice(["event", "construction"]),
            date_last_mentioned=rng.choice(end_dates),
        )
        for entry_id in rng.sample(range(60), 60)
    ]
    if in_date_order:
        log.sort(key=lambda row: row["scrape_date"])
    for num_entries in (7, 22, 30, 52, len(log)):
        history = update(warehouse, log[:num_entries]).selectExpr(
            "*", "string(effective_to) AS ends"
        )
        actual = collect_by_key(
            history, "advisory_text", "entry_type", "ends", "times_seen", "is_current"
        )
        assert actual == build_expected_history(log[:num_entries])


def build_expected_history(log):
    entries_by_text = defaultdict(dict)
    for row in sorted(log, key=lambda row: (row["scrape_date"], row["entry_id"])):
        entries_by_text[row["advisory_text"]].setdefault(row["scrape_date"], row)
    latest_date = max(row["scrape_date"] for row in log)
    history = {}
    for text, by_date in entries_by_text.items():
        rows = list(by_date.values())
        end_dates = [None, *filter(None, (row["date_last_mentioned"] for row in rows))]
        history[text] = (
            rows[0]["entry_type"],
            end_dates[-1],
            len(rows),
            latest_date in by_date,
        )
    return history


def test_texts_with_xxhash64_collision_get_distinct_keys(spark):
    # Synthetic texts whose XXH64 hashes collide under every seed.
    texts = [
        "x" * 26 + "qLP4zkV3" + "x" * 24 + "xtKAz3L1" + "x" * 24,
        "x" * 26 + "AHnfoZL3" + "x" * 24 + "IEfo0unj" + "x" * 24,
    ]
    rows = [
        entry("2026-03-01", text, section_id="s", location_name="L") for text in texts
    ]
    log = make_df(spark, rows, ADVISORY_ENTRIES)
    assert (
        build_history(log, "entry_id").count()
        == snapshot_audit(log).first().distinct_keys
        == 2
    )


def test_update_timestamps_closed_rows_and_skips_unaffected_partitions(
    spark, warehouse
):
    log = [entry("2026-01-05", "gone"), entry("2026-02-05", "closing")]
    old_files = {
        path for path in update(warehouse, log).inputFiles() if "=2026-01-01" in path
    }
    later_warehouse = Warehouse(spark, warehouse.root, datetime(2026, 7, 1))
    log.append(entry("2026-03-05", "new"))
    history = update(later_warehouse, log)
    timestamps = {
        "gone": warehouse.now(),
        "closing": later_warehouse.now(),
        "new": later_warehouse.now(),
    }
    assert collect_by_key(history, "advisory_text", "ingested_at") == timestamps
    assert old_files and old_files < set(history.inputFiles())
    rebuilt = update(later_warehouse, [*log, entry("2026-01-06", "late")])
    assert collect_by_key(rebuilt, "advisory_text", "ingested_at") == timestamps | {
        "late": later_warehouse.now()
    }


def test_noop_run_reports_duplicates_without_rewriting_history(warehouse):
    pages = [make_page_from_texts("2026-03-01", "a")]
    table = warehouse.advisory_history
    assert row_multiset(run_daily(warehouse, pages), "rows_total", "fail_checks") == {
        (1, 1): 1
    }
    (data_file,) = (Path(urlparse(uri).path) for uri in table.read().inputFiles())
    shutil.copy(data_file, data_file.with_name("doubled.parquet"))
    files_before = set(table.read().inputFiles())
    assert row_multiset(run_daily(warehouse, pages), "rows_total", "fail_checks") == {
        (2, 2): 1
    }
    assert set(table.read().inputFiles()) == files_before
    pages += [
        make_page_from_texts("2026-03-02", "a"),
        make_page_from_texts("2026-03-03", "a"),
    ]
    assert row_multiset(run_daily(warehouse, pages), "rows_total", "fail_checks") == {
        (2, 2): 3
    }


def test_overwritten_page_file_adds_new_entries(spark, warehouse, tmp_path):
    (tmp_path / "pages").mkdir()
    for texts in (["a"], ["a", "b"]):
        (tmp_path / "pages/2026-03-01.html").write_text(
            make_page_from_texts("2026-03-01", *texts)["html"]
        )
        ledger = jobs.run_daily_job(
            warehouse, scan_landed_pages(spark, str(tmp_path / "pages"))
        )
        assert row_multiset(ledger, "rows_inserted", "rows_total") == {
            (len(texts), len(texts)): 1
        }


def test_rescrapes_of_loaded_dates_reopen_and_close_advisories(spark, tmp_path):
    def make_evening_page(day, *texts):
        return make_page_from_texts(day, *texts, scraped_at_iso=f"{day}T20:00:00")

    pages = [
        *(
            make_page_from_texts("2026-03-01", "a", "b"),
            make_evening_page("2026-03-01", "a", "c"),
        ),
        *(make_page("", "2026-03-02"), make_evening_page("2026-03-02", "a")),
        *(
            make_page_from_texts("2026-03-03", "a"),
            make_evening_page("2026-03-03", "b"),
        ),
    ]
    actual = plans.advisory_rescrape_job(
        spark, write_source_tables(tmp_path, advisory_pages=pages)
    )
    assert set(row_multiset(actual, *actual.columns[3:])) == {
        (3, True, 2, True, None),
        (2, True, 1, False, None),
        (1, False, 0, False, "2026-03-02T20:00:00"),
    }


def test_first_scrape_marks_every_advisory_as_new(spark, tmp_path):
    data_dir = write_source_tables(
        tmp_path, advisory_entries=[entry("2026-03-01", text) for text in "aab"]
    )
    changes = plans.merge_latest_scrape(spark, data_dir)
    assert row_multiset(changes, "change_type", "times_seen") == {("new", 1): 2}


def test_empty_log_is_rejected(warehouse):
    with pytest.raises(LoadRefused):
        update(warehouse, [])


def test_reloading_pages_leaves_existing_rows_unchanged(spark, warehouse, caplog):
    later_page = make_page_from_texts(
        "2026-03-01", "Paving", scraped_at_iso="2026-03-01T09:00:00"
    )
    outage_page = make_page("<h1>Service unavailable</h1>", "2026-03-02")
    initial_rows = row_multiset(
        jobs.load_pages(
            warehouse, make_df(spark, [later_page, outage_page], ADVISORY_PAGES)
        )
    )
    second_batch = [
        later_page,
        outage_page,
        make_page_from_texts("2026-03-01", "Paving"),
    ]
    assert (
        row_multiset(
            jobs.load_pages(warehouse, make_df(spark, second_batch, ADVISORY_PAGES))
        )
        == initial_rows
    )
    assert "refused the scrape of 2026-03-02" in caplog.text
    assert row_multiset(warehouse.parsed_pages.read(), "entries") == {1: 2, 0: 1}


def test_empty_scrape_does_not_close_advisories(warehouse):
    pages = [make_page("", "2026-03-01")]
    assert row_multiset(run_daily(warehouse, pages), "status", "rows_total") == {
        ("FAILED", 0): 1
    }
    assert not warehouse.advisory_history.exists()

    pages += [make_page_from_texts("2026-03-02", "a", "b"), make_page("", "2026-03-03")]
    latest_row = (
        run_daily(warehouse, pages).filter("scrape_date = '2026-03-03'").first()
    )
    assert tuple(latest_row)[1:] == ("FAILED", 0, 2, 2, 1, None, None)
    assert row_multiset(warehouse.advisory_history.read(), "is_current") == {True: 2}


@pytest.mark.parametrize(
    "stopped_table", ["parsed_pages", "advisory_history", "advisory_checks"]
)
def test_restart_between_tasks_does_not_double_count(warehouse, stopped_table):
    pages = [make_page_from_texts("2026-03-01", "a", "b")]
    run_daily(warehouse, pages)
    pages.append(make_page_from_texts("2026-03-02", "a"))
    with stopped_before_writing(getattr(warehouse, stopped_table)):
        run_daily(warehouse, pages)
    assert warehouse.advisory_ledger.read().count() == 1

    assert row_multiset(run_daily(warehouse, pages), "rows_inserted") == {2: 1, 1: 1}
    history = warehouse.advisory_history.read()
    assert collect_sightings(history) == {"a": (1, 2, 2, True), "b": (1, 1, 1, False)}
    assert warehouse.advisory_log.read().count() == 3


def test_rebuild_replaces_existing_data_but_rejects_empty_input(spark, warehouse):
    run_daily(warehouse, [make_page_from_texts("2026-03-05", "misread")])
    jobs.rebuild_from_pages(
        warehouse,
        make_df(spark, [make_page_from_texts("2026-03-01", "a")], ADVISORY_PAGES),
    )
    with pytest.raises(LoadRefused):
        jobs.rebuild_from_pages(
            warehouse, make_df(spark, [make_page("")], ADVISORY_PAGES)
        )
    assert collect_sightings(warehouse.advisory_history.read()) == {
        "a": (1, 1, 1, True)
    }
    assert (
        collect_by_key(warehouse.advisory_checks.read(), "check_id", "total_rows")["V3"]
        == 1
    )


def test_rebuilt_history_matches_brute_force(spark, small_dir, tmp_path):
    log = brute_force.build_raw_log(sample_rows(small_dir, "advisory_pages"))
    expected = run_duckdb_query(
        write_source_tables(tmp_path, advisory_entries=log),
        plan_sql("clean_advisory_history"),
    )
    assert_same_table(
        plans.rebuild_history_from_pages(spark, small_dir).toArrow(), expected
    )


def test_ledger_matches_per_date_sql_checks(spark, small_dir, tmp_path):
    reversed_range = "A between B and C from May 9, 2026 to May 1, 2026"
    list_item_html = (
        f'<h2 id="q">Queens</h2><h3>Elm Street</h3><ul><li>{reversed_range}</li></ul>'
    )
    pages = [
        make_page(list_item_html, "2026-02-01"),
        make_page_from_texts("2026-02-02", reversed_range),
        make_page("", "2026-02-03"),
        make_page(
            list_item_html.replace("Queens", "Qns").replace("Elm", "Oak"), "2026-02-04"
        ),
        *sample_rows(small_dir, "advisory_pages"),
    ]
    pages = [row | {"page_id": page_id} for page_id, row in enumerate(pages)]
    log = brute_force.build_raw_log(pages)
    expected = Counter()
    for day in sorted({row["scrape_date"] for row in pages}):
        new_entries = [row for row in log if row["scrape_date"] == day]
        cumulative_dir = write_source_tables(
            tmp_path / "log", advisory_entries=new_entries
        )
        (summary,) = run_duckdb_query(
            cumulative_dir, plan_sql("history_summary")
        ).to_pylist()
        check_statuses = run_duckdb_query(cumulative_dir, plan_sql("check_advisories"))[
            "status"
        ].to_pylist()
        check_counts = (
            (check_statuses.count("FAIL"), check_statuses.count("WARN"))
            if new_entries
            else (None, None)
        )
        status = "LOADED" if new_entries else "FAILED"
        expected[
            (
                date.fromisoformat(day),
                status,
                len(new_entries),
                *summary.values(),
                *check_counts,
            )
        ] += 1

    ledger = plans.advisory_daily_job(
        spark, write_source_tables(tmp_path / "pages", advisory_pages=pages)
    )

    assert row_multiset(ledger) == expected
