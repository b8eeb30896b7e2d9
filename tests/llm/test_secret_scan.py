"""Tests for secret scanning. All keys, tokens and passwords here are synthetic."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents_df
from tripmart.llm import plans, spans
from tripmart.llm.corpus import read_documents
from tripmart.llm.secret_scan import (
    find_secrets,
    fit_log_ratios,
    generate_training_samples,
)

IDENTIFIERS = """getUserAccountBalance AbstractSingletonProxyFactoryBean max_connection_pool_size
    DEFAULT_REQUEST_TIMEOUT_SECONDS internationalization src/main/resources/application
    continuous-integration-pipeline XMLHttpRequestUpload convert_utf8_to_base64 annual_report_2026
    Donaudampfschifffahrtsgesellschaft NSURLSessionConfiguration test_parse_ipv6_address""".split()


@pytest.fixture(scope="module")
def log_ratios(spark, small_dir):
    return fit_log_ratios(generate_training_samples(read_documents(spark, small_dir)))


def known_secret_spans(row):
    return tuple((s.kind, s.start, s.end) for s in row.secrets if s.kind != "random")


def test_known_patterns_match_brute_force_on_edge_case_and_adversarial_rows(
    spark, log_ratios
):
    rng = random.Random(6)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ":",
        '"',
        " ",
        "😀",
        "AKIA",
        "ABC1234",
    ]
    fragments += ["0123abcd", "f", "=", "\n"]
    rows = corpora.edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=60))) for n in range(300)
    ]
    rows += [
        (1, 'token=token="abcdefghijklmnop" secret=12345678901 secret=123456789012'),
        (2, f"AKIA{'A' * 13} AKIA{'A' * 14} {'a' * 15} {'a' * 16}"),
        (3, "0123456789abcdef " * 20_000),
        (4, "a1" * 100_000),
    ]
    docs = corpora.with_conflicting_columns(make_documents_df(spark, rows))
    actual = find_secrets(docs, log_ratios).collect()
    expected = corpora.expected_multiset(
        rows, lambda text: (brute_force.find_known_secrets(text),)
    )
    assert Counter((row.doc_id, known_secret_spans(row)) for row in actual) == expected
    assert corpora.preserves_other_columns(actual, "secrets")


def test_flags_unseen_random_strings_but_not_identifiers(spark, log_ratios):
    rng = random.Random(7)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        string.hexdigits[:16],
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    rows = [(n, f"see {token} here") for n, token in enumerate(keys + IDENTIFIERS)]
    actual = find_secrets(make_documents_df(spark, rows), log_ratios).collect()
    flagged = {
        r.text[s.start : s.end] for r in actual for s in r.secrets if s.kind == "random"
    }
    assert flagged <= set(keys)
    assert len(flagged) >= 0.95 * len(keys)


def test_trains_on_custom_labelled_samples(spark):
    labelled = [("abababab", True), ("aaaabbbb", False)] * 20
    edge_cases = [(None, True), ("", False), ("é😀", True), ("aaaa", None)]
    samples_df = spark.createDataFrame(
        labelled + edge_cases, "token string, is_random boolean"
    )
    ratios = fit_log_ratios(samples_df)
    scanned_df = find_secrets(
        make_documents_df(spark, [(1, f"{'ab' * 8} {'a' * 16}")]), ratios
    )
    random_spans = F.filter("secrets", lambda span: span["kind"] == "random")
    (masked,) = scanned_df.select(spans.redact(col("text"), random_spans, "#")).first()
    assert masked == "# " + "a" * 16


def test_empty_input_trains_neutral_model(spark):
    empty_df = make_documents_df(spark, [])
    ratios = fit_log_ratios(generate_training_samples(empty_df))
    assert not any(ratios)
    assert find_secrets(empty_df, ratios).select("secrets").collect() == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark, log_ratios):
    plan = corpora.physical_plan(
        find_secrets(make_documents_df(spark, [(1, "a")]), log_ratios)
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_sample_report_matches_brute_force(spark, medium_dir):
    texts = dict(corpora.sample_documents(medium_dir))
    actual = plans.secret_findings(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        expected = brute_force.find_known_secrets(texts[row.doc_id])
        kind_counts = Counter(kind for kind, _, _ in expected)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == brute_force.digest(brute_force.format_spans(expected))
        assert (
            row.n_assign <= row.spans.count("random:") <= max(row.n_assign, row.n_hex)
        )
