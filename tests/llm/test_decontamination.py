import random
from collections import Counter

import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents_df, generate_text
from tripmart.llm import corpus, plans
from tripmart.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_WORDS = [f"q{n}" for n in range(30)]


def report(spark, rows, items, window=13):
    docs = corpora.with_conflicting_columns(make_documents_df(spark, rows))
    return find_contamination(
        docs, make_documents_df(spark, items, "item_id"), window
    ).collect()


def assert_equals_brute_force(spark, rows, items, window=13):
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in report(spark, rows, items, window)
    )
    expected = corpora.expected_multiset(
        rows, lambda t: brute_force.compute_contamination(t, items, window)
    )
    assert actual == expected


def test_detects_13_word_overlap_but_not_12(spark):
    rows = [
        (1, " ".join(["pad"] * 3 + BENCHMARK_WORDS[5:18] + ["pad"] * 244)),
        (2, " ".join(["pad"] * 3 + BENCHMARK_WORDS[5:18] + ["pad"] * 245)),
        (3, " ".join(BENCHMARK_WORDS[:12] + ["gap"] + BENCHMARK_WORDS[12:24])),
        (4, "_,\n".join(BENCHMARK_WORDS).upper()),
    ]
    actual = sorted(report(spark, rows, [(7, " ".join(BENCHMARK_WORDS))]))
    assert [(row.n_hit, row.contaminated) for row in actual] == [
        (13, True),
        (13, False),
        (0, False),
        (30, True),
    ]
    assert [tuple(span) for span in actual[0].hit_spans] == [(3, 16)]


@pytest.mark.parametrize("window, broadcast_bytes", [(13, 1 << 20), (6, 0)])
def test_finds_all_shared_ngrams_in_repetitive_text(
    spark, monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTE_LIMIT", broadcast_bytes)
    rng = random.Random(window)
    items = [(n, " ".join(rng.choices("aab", k=n))) for n in range(3, 26)]
    rows = [
        (n, " ".join(rng.choices("aaabbc", k=rng.randint(0, 90)))) for n in range(60)
    ]
    assert_equals_brute_force(spark, rows + items, items, window)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        *[(1, None), (2, ""), (3, "?!"), (4, "one"), (5, "ÄÖ 😀😀"), (6, "äö 😀😀")],
        *[
            (7, "again " * 40),
            (8, generate_text(908)),
            (8, generate_text(908)),
            (8, generate_text(910, 20)),
        ],
        *[(None, generate_text(912, 15)), (10, generate_text(950, 13))],
    ]
    assert_equals_brute_force(spark, corpora.edge_case_rows(), items)


def test_handles_empty_inputs(spark):
    assert report(spark, [], [(1, "a b")]) == []
    assert_equals_brute_force(spark, [(1, "a b")], [])


def test_drops_only_contaminated_rows_among_duplicate_ids(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(2)),
        (None, generate_text(3)),
        (None, generate_text(3)),
    ]
    docs = corpora.with_conflicting_columns(make_documents_df(spark, rows))
    clean_df = drop_contaminated(
        docs, make_documents_df(spark, [(1, generate_text(2))], "item_id")
    )
    assert clean_df.columns == docs.columns
    assert corpora.row_multiset(clean_df.collect(), "doc_id", "text") == Counter(
        [rows[0], *rows[3:]]
    )


def test_sample_report_matches_brute_force(spark, small_dir):
    items = corpora.sample_documents(small_dir, "benchmark")

    def compute_expected(text):
        n_words, n_hit, ids, contaminated = brute_force.compute_contamination(
            text, items
        )
        joined_ids = ",".join(sorted(map(str, ids)))
        return n_words, n_hit, len(ids), brute_force.digest(joined_ids), contaminated

    actual = plans.benchmark_contamination(spark, small_dir).collect()
    rows = corpora.sample_documents(small_dir)
    assert Counter(map(tuple, actual)) == corpora.expected_multiset(
        rows, compute_expected
    )
    assert any(row.contaminated for row in actual)
