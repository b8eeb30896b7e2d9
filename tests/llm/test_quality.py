import math
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import sample_rows
from tripmart.llm import plans
from tripmart.llm.corpus import read_documents
from tripmart.llm.quality import fit_log_ratios, evaluate_quality

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def assert_metrics(actual, input_rows):
    expected = corpora.expected_multiset(input_rows, brute_force.quality_measures)
    assert corpora.row_multiset(actual, "doc_id", *METRIC_COLUMNS) == expected


def test_metrics_match_brute_force_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(5)
    fragments = ["a", "b", "A", "#é|", " ", " ", " ", "\n", "\r"]
    rows = corpora.edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    docs = corpora.with_conflicting_columns(make_documents_df(spark, rows))
    trusted_df = make_documents_df(spark, [(905,), (905,), (None,), (12345,)])
    actual = evaluate_quality(docs, fit_log_ratios(docs, trusted_df)).collect()
    assert_metrics(actual, rows)
    assert {(row.log_ratio, row.kept) for row in actual if not row.n_words} == {
        (None, False)
    }
    assert corpora.preserves_other_columns(actual, "Kept")


def test_heuristic_rules_at_threshold_boundaries(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(
            [f"r{n}" for n in range(n_repeated)] * 2
            + [f"s{n}" for n in range(n_unique)]
        )

    rows = list(
        enumerate(
            [make_text(0, 49), make_text(0, 50), make_text(15, 30), make_text(15, 29)]
        )
    )
    actual = (
        evaluate_quality(make_documents_df(spark, rows), [0.0])
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [False, True, True, False]


def test_score_is_mean_smoothed_log_ratio(spark):
    rows = [(1, "a b a c"), (2, "c c d"), (3, "b a")]
    docs = make_documents_df(spark, rows)
    ratios = fit_log_ratios(docs, docs.filter("doc_id = 1"))

    def extract_ngrams(text):
        return [*text.split(), *zip([None, *text.split()], text.split())]

    target_counts = Counter(extract_ngrams(rows[0][1]))
    raw_counts = Counter(g for _, text in rows for g in extract_ngrams(text))
    scale = target_counts.total() / raw_counts.total()
    expected = [
        mean(
            math.log((target_counts[ngram] + 8) / (raw_counts[ngram] * scale + 8))
            for ngram in extract_ngrams(text)
        )
        for _, text in rows
    ]
    actual = evaluate_quality(docs, ratios).orderBy("doc_id").collect()
    assert [row.log_ratio for row in actual] == pytest.approx(expected, abs=1e-4)


def test_keeps_unlabelled_clean_near_duplicates(spark):
    rows = [(n, generate_text(n, 200)) for n in range(200)]
    rows += [(n, f"{generate_text(-1000, 200)} {n % 2 * n}") for n in range(200, 300)]
    rows += [(n, generate_text(n, 200).replace(" ", " | ")) for n in range(300, 310)]
    docs = make_documents_df(spark, rows)
    scored_df = evaluate_quality(
        docs, fit_log_ratios(docs, docs.filter("doc_id < 200"), max_trusted=100)
    )
    assert sorted(row.doc_id for row in scored_df.filter("kept").collect()) == list(
        range(300)
    )


def test_falls_back_to_heuristic_rules_without_trusted_documents(spark):
    docs = make_documents_df(spark, [(1, generate_text(1))])
    empty_df = make_documents_df(spark, [])
    assert not any(fit_log_ratios(docs, empty_df))
    assert (
        evaluate_quality(empty_df, fit_log_ratios(empty_df, docs))
        .select("kept")
        .collect()
        == []
    )


def test_scoring_plan_has_no_python_udf_or_shuffle(spark):
    plan = corpora.physical_plan(
        evaluate_quality(make_documents_df(spark, [(1, "a")]), [0.0]).filter("kept")
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_accuracy_on_held_out_labels(spark, medium_dir):
    docs = read_documents(spark, medium_dir)
    trusted_df = plans.trusted_ids(spark, medium_dir).filter(col("doc_id") % 3 > 0)
    scored_df = evaluate_quality(docs, fit_log_ratios(docs, trusted_df))
    predictions = dict(scored_df.select("doc_id", "kept").collect())
    texts = dict(corpora.sample_documents(medium_dir))
    confusion_matrix = Counter(
        (label["quality"], predictions[label["doc_id"]])
        for label in sample_rows(medium_dir, "labels")
        if label["doc_id"] % 3 == 0
        and not brute_force.quality_measures(texts[label["doc_id"]])[-1]
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]


def test_sample_report_matches_brute_force(spark, small_dir):
    actual = plans.quality_verdicts(spark, small_dir).collect()
    assert_metrics(actual, corpora.sample_documents(small_dir))
    assert not any(row.kept and row.base_failed for row in actual)
