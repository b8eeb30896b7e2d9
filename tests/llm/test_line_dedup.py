from collections import Counter

import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents_df, generate_text
from tripmart.llm import corpus, plans
from tripmart.llm.line_dedup import drop_repeated_lines

COLUMNS = ("doc_id", "n_lines", "n_dropped", "text")


def test_applies_line_length_and_document_count_thresholds(spark):
    long = "é" * 39 + "a"
    short = "é" * 39
    rare = "r" * 40
    rows = [(n, f"{short}\n \t{long}\r\n{rare}\n{rare}\n{'é' * 39}A") for n in range(4)]
    rows += [(4, f"{long}\n{short}\n{'É' * 39}a"), (5, long)]
    actual = (
        drop_repeated_lines(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.n_dropped for row in actual] == [0, 2, 2, 2, 1, 1]
    assert [actual[n].text for n in (0, 1, 5)] == [
        rows[0][1],
        f"{short}\n{rare}\n{rare}",
        "",
    ]


@pytest.mark.parametrize(
    "keep, choose, limit", [("last", max, 1 << 20), ("first", min, 8)]
)
def test_edge_cases_with_large_and_saturated_bloom_filters(
    spark, monkeypatch, keep, choose, limit
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTE_LIMIT", limit)
    footer = generate_text(1, 20)
    duplicate_id_text = generate_text(2, 20)
    rows = corpora.edge_case_rows() + [
        (i, f"{text}\n{footer}\n") for i, text in corpora.edge_case_rows()
    ]
    rows += [(doc_id, duplicate_id_text) for doc_id in (1, 1, 1, 2, 3, None, None)]
    docs = corpora.with_conflicting_columns(make_documents_df(spark, rows))
    actual = drop_repeated_lines(docs, keep=keep, max_filter_bytes=limit).collect()
    assert corpora.row_multiset(actual, *COLUMNS) == brute_force.remove_repeated_lines(
        rows, choose
    )
    assert corpora.preserves_other_columns(actual, "n_lines")


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_repeated_lines(make_documents_df(spark, [])).select(*COLUMNS).collect()
        == []
    )


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError):
        drop_repeated_lines(make_documents_df(spark, []), min_documents=1)


def test_sample_report_matches_brute_force(spark, medium_dir):
    expected = brute_force.remove_repeated_lines(corpora.sample_documents(medium_dir))
    actual = plans.repeated_lines(spark, medium_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*r[:3], brute_force.digest(r[3])) for r in expected
    )
    assert any(row.n_dropped for row in actual)
