import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents_df, generate_text
from tripmart.llm import corpus, plans
from tripmart.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    build_spanning_edges,
)


def make_clustered_fingerprints() -> set[int]:
    """Return two dense clusters, a chain of two-bit flips, and isolated pairs 1-4 bits apart."""
    rng = random.Random(9)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    clustered = {
        flip_bits(centre, rng.randint(0, 4))
        for centre in (0, 2**64 - 1)
        for _ in range(300)
    }
    chain = [rng.getrandbits(64)]
    for _ in range(100):
        chain.append(flip_bits(chain[-1], 2))
    isolated = [rng.getrandbits(64) for _ in range(200)]
    return {
        *clustered,
        *chain,
        *isolated,
        *(flip_bits(value, rng.randint(1, 4)) for value in isolated),
    }


@pytest.mark.parametrize("max_distance, cell_limit", [(2, 4096), (2, 40), (3, 4096)])
def test_pivot_search_components_match_brute_force(spark, max_distance, cell_limit):
    fingerprints = make_clustered_fingerprints()
    table = pa.table(
        {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    try:
        edges = build_spanning_edges(
            spark.createDataFrame(table), max_distance, cell_limit
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    components = {value: frozenset([value]) for value in fingerprints}
    for src, dst in edges:
        merged = components[src % 2**64] | components[dst % 2**64]
        components |= dict.fromkeys(merged, merged)
    assert set(components.values()) == brute_force.cluster_fingerprints(
        fingerprints, max_distance
    )


def test_edge_cases_and_near_duplicates_match_brute_force_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTE_LIMIT", 0)
    rows = corpora.edge_case_rows() + [
        (n, f"{generate_text(n % 3, 150)} {generate_text(n, 2)}") for n in range(90)
    ]
    rows += [
        (100, "a b"),
        (101, "A\tB"),
        (102, "a b c d"),
        (103, generate_text(912).upper()),
    ]
    actual = group_near_duplicates(
        corpora.with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert brute_force.near_duplicate_groups(rows) == Counter(
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
        for row in actual
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 2000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (7, generate_text(2)),
        (7, generate_text(2)),
    ]
    rows += [
        (7, generate_text(3)),
        (None, generate_text(4)),
        (None, generate_text(4)),
        (9, None),
        (8, " "),
    ]
    docs = corpora.with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = Counter(rows[n] for n in (1, 3, 5, 6, 9))
    assert corpora.row_multiset(deduplicated_df.collect(), "doc_id", "text") == expected


def test_empty_input_has_no_groups(spark):
    assert (
        group_near_duplicates(make_documents_df(spark, []))
        .select("component_id")
        .collect()
        == []
    )


def test_sample_report_matches_brute_force(spark, small_dir):
    actual = plans.near_duplicate_groups(spark, small_dir).collect()
    expected = brute_force.near_duplicate_groups(corpora.sample_documents(small_dir))
    assert Counter(map(tuple, actual)) == expected
    assert any(row.doc_id != row.component_id for row in actual)
