import random
from collections import Counter
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from tests.llm.corpora import row_multiset, make_documents_df, physical_plan
from tripmart.llm import bloom, corpus, spans
from tripmart.llm.arrays import prefix_scan
from tripmart.llm.ordering import (
    assign_random_keys,
    random_sort_key,
    rank_by_random_key,
    file_order_key,
)


def test_prefix_scan_matches_itertools_accumulate(spark):
    arrays = [list(range(length)) for length in (0, 1, 2, 3, 8, 9, 100)]
    df = spark.createDataFrame([(array,) for array in arrays], "numbers array<int>")
    actual = [sums for (sums,) in df.select(prefix_scan(col("numbers"), add)).collect()]
    assert actual == [list(accumulate(array)) for array in arrays]


def test_finds_and_redacts_matches_by_code_point_across_chunks(spark):
    text = "😀" * 510 + " 12345 " + "é" * 1200 + "7"
    match_spans = spans.find_match_spans(col("text"), "[0-9]+")
    docs = make_documents_df(spark, [(1, text), (2, "none"), (3, "")])
    rows = docs.select(
        match_spans, spans.redact(col("text"), match_spans, "#")
    ).collect()
    assert [tuple(span) for span in rows[0][0]] == [
        (511, 516, "12345"),
        (1717, 1718, "7"),
    ]
    assert [redacted for _, redacted in rows] == [
        "😀" * 510 + " # " + "é" * 1200 + "#",
        "none",
        "",
    ]


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    unmerged = [(20, 21), (0, 10), (2, 3), (4, 12), (12, 14), (16, 18)]
    df = spark.createDataFrame(
        [(unmerged,), ([],)], "spans array<struct<start: int, end: int>>"
    )
    rows = df.select(spans.merge(col("spans"))).collect()
    merged = [list(map(tuple, row_spans)) for (row_spans,) in rows]
    assert merged == [[(0, 14), (16, 18), (20, 21)], []]


@pytest.mark.parametrize("seen, least", [("once", 1), ("twice", 2)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, seen, least
):
    values = np.random.default_rng(1).integers(-(2**63), 2**63, 30_000)
    counts = np.repeat([0, 1, 2, 3, 5_000], [10_000, 19_000, 500, 499, 1])
    hashes = np.random.default_rng(2).permutation(np.repeat(values, counts))
    bitset = bloom.build_filter(
        spark.createDataFrame(pa.table({"h": hashes})).repartition(5), seen
    )
    is_positive = bloom.may_contain(bitset, values)
    assert is_positive[counts >= least].all()
    assert is_positive[counts < least].mean() < 0.01


def test_bloom_filter_respects_max_bytes(spark):
    hashes_df = spark.range(5_000).select(xxhash64("id"))
    bitset = bloom.build_filter(hashes_df, "once", max_bytes=64)
    assert bitset.nbytes == 64
    assert bloom.may_contain(
        bitset, np.array([value for (value,) in hashes_df.collect()])
    ).all()


def test_ranks_are_contiguous_in_random_key_order_with_skewed_groups(spark):
    sources = random.Random(1).choices("abc", [10, 1, 1], k=600)
    docs = make_documents_df(
        spark, [(n, "same", source) for n, source in enumerate(sources)]
    )
    ranked_df = rank_by_random_key(docs, col("source"), random_sort_key(3), "rank")
    rows = ranked_df.withColumn("draw", random_sort_key(3)).orderBy("draw").collect()
    for source, size in Counter(sources).items():
        assert [row.rank for row in rows if row.source == source] == list(range(size))


def test_duplicate_rows_get_unique_random_keys_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, [(None, "same")] * 200 + [(n, "other") for n in range(400)]
    )

    def collect_keys(df):
        keyed_df, keys_df = assign_random_keys(df, 3, "lot", text=col("text"))
        actual = row_multiset(keyed_df.collect(), "lot", "text")
        assert actual == row_multiset(keys_df.collect(), "draw", "text")
        return actual

    baseline = collect_keys(docs)
    assert len(baseline) == 600 and baseline == collect_keys(docs.repartition(3))


def test_file_order_key_preserves_order_across_files_and_partitions(spark, tmp_path):
    docs = make_documents_df(spark, [(n, "text") for n in range(200)])
    path = str(tmp_path / "sorted")
    sorted_df = docs.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    sorted_df.withColumn("_metadata", lit(0)).write.option(
        "maxRecordsPerFile", 25
    ).parquet(path)
    stored_df = spark.read.parquet(path)
    actual = sorted(stored_df.select(file_order_key(stored_df), "doc_id").collect())
    assert [row.doc_id for row in actual] == list(range(200))
    assert docs.select(file_order_key(docs)).distinct().count() == 200


def test_sparse_results_are_broadcast_only_within_byte_limit(spark, monkeypatch):
    docs = make_documents_df(spark, [(1, "a"), (2, "b")])
    results_df = docs.select(
        corpus.row_key().alias("row_key"), lit("x" * 100).alias("note")
    )
    monkeypatch.setattr(corpus, "BROADCAST_BYTE_LIMIT", 200)

    def has_broadcast_hint(payload_bytes) -> bool:
        joined_df = corpus.join_sparse_results(docs, results_df, "left", payload_bytes)
        return "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(0) and not has_broadcast_hint(F.length("note"))


def test_filter_on_expanded_struct_does_not_reevaluate_udf(spark):
    length = struct(corpus.apply_text_udf(len, "int").alias("n"))
    filtered_df = corpus.expand_struct(
        make_documents_df(spark, [(1, "é"), (2, None)]), length
    ).filter("n > 0")
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert [row.n for row in filtered_df.collect()] == [2]
