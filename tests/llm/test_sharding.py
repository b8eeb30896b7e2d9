import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif

from tests.llm import corpora
from tests.llm.corpora import make_documents_df, generate_text
from tripmart.llm import plans
from tripmart.llm.sharding import (
    assign_shards,
    read_shard_map,
    rebalance_slots,
    write_shards,
)


def spread_of_bytes(rows, shards):
    """Return the skew in shard sizes as (max - min) / mean."""
    sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(shards)
    ]
    return (max(sizes) - min(sizes)) * shards / sum(sizes)


def has_no_gaps(rows, column="position"):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[column])
    return all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@given(st.lists(st.integers(0, 1000), min_size=8, max_size=200), st.integers(1, 8))
def test_initial_shard_imbalance_is_at_most_largest_slot_load(slot_loads, shards):
    owners = rebalance_slots([-1] * len(slot_loads), slot_loads, shards)
    shard_loads = [
        sum(load for load, o in zip(slot_loads, owners) if o == shard)
        for shard in range(shards)
    ]
    assert sum(shard_loads) == sum(slot_loads)
    assert max(shard_loads) - min(shard_loads) <= max(slot_loads)


def test_shard_map_is_reused_and_rebalanced_with_minimal_movement(spark, tmp_path):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 5 + n % 20)) for n in range(3000)]
    )

    def collect_assignments(shards):
        return (
            assign_shards(docs, shards, str(tmp_path), slots=1024)
            .orderBy("doc_id")
            .collect()
        )

    initial = collect_assignments(4)
    rerun = collect_assignments(4)
    scaled_up = collect_assignments(5)
    scaled_down = collect_assignments(3)
    assert initial == rerun
    assert [rows[0].map_version for rows in (initial, scaled_up, scaled_down)] == [
        1,
        2,
        3,
    ]
    assert {
        new.shard for old, new in zip(initial, scaled_up) if old.shard != new.shard
    } == {4}
    assert {
        old.shard for old, new in zip(scaled_up, scaled_down) if old.shard != new.shard
    } == {3, 4}
    assert (
        max(map(spread_of_bytes, (initial, scaled_up, scaled_down), (4, 5, 3))) < 0.01
    )
    initial_map = read_shard_map(spark, str(tmp_path), version=1)
    assert all(initial_map.owners[row.virtual_slot] == row.shard for row in initial)


def test_duplicate_texts_are_colocated_unless_they_exceed_shard_size(spark, tmp_path):
    rows = [
        (n, generate_text(0 if n % 3 == 0 else n % 400 + 1, 20)) for n in range(3000)
    ]
    actual = assign_shards(make_documents_df(spark, rows), 16, str(tmp_path)).collect()
    shards_per_text = Counter(
        text for text, _ in corpora.row_multiset(actual, "text", "shard")
    )
    assert shards_per_text.pop(generate_text(0, 20)) == 16
    assert set(shards_per_text.values()) == {1}
    assert spread_of_bytes(actual, 16) < 0.02 and has_no_gaps(actual)


def test_shards_stay_balanced_when_many_rows_share_id_and_text(spark, tmp_path):
    rows = [
        (n, generate_text(n, 20)) if n % 3 else (None, generate_text(0, 20))
        for n in range(3000)
    ]
    actual = assign_shards(make_documents_df(spark, rows), 16, str(tmp_path)).collect()
    assert corpora.row_multiset(actual, "doc_id", "text") == Counter(rows)
    assert spread_of_bytes(actual, 16) < 0.02 and has_no_gaps(actual)


def test_positions_follow_custom_order_when_sort_column_is_overwritten(spark, tmp_path):
    docs = make_documents_df(spark, [(n, generate_text(n, 5)) for n in range(300)])
    input_df = docs.withColumn("size", nullif(-col("doc_id"), lit(0)))
    sharded_df = assign_shards(input_df, 4, str(tmp_path), order=col("size"))
    actual = sharded_df.orderBy("shard", "position").collect()
    assert actual == sorted(actual, key=lambda row: (row.shard, -row.doc_id))
    assert len(actual) == 300 and has_no_gaps(actual)


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    docs = corpora.with_conflicting_columns(
        make_documents_df(spark, corpora.edge_case_rows())
    )
    write_shards(
        assign_shards(docs, 4, str(tmp_path / "map")), str(tmp_path / "shards")
    )
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert corpora.row_multiset(actual, "doc_id", "text") == Counter(
        corpora.edge_case_rows()
    )
    assert all(row.size == len((row.text or "").encode()) + 1 for row in actual)
    assert has_no_gaps(actual)
    assert corpora.preserves_other_columns(actual, "size", "shard", "position")
    for file in tmp_path.glob("shards/*/*.parquet"):
        positions = pq.read_table(file, columns=["position"])["position"].to_pylist()
        assert positions == sorted(positions)


def test_handles_empty_input_and_rejects_invalid_shard_count(spark, tmp_path):
    assert (
        assign_shards(make_documents_df(spark, []), 4, str(tmp_path))
        .select("shard")
        .collect()
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0, str(tmp_path))


def test_sample_manifest_is_complete_and_balanced(spark, medium_dir):
    actual = plans.shard_manifest(spark, medium_dir).collect()
    assert corpora.row_multiset(
        actual, "doc_id", "size", "text_crc32", "law"
    ) == corpora.expected_multiset(
        corpora.sample_documents(medium_dir),
        lambda text: (len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes"),
    )
    assert spread_of_bytes(actual, 16) < 0.01 and has_no_gaps(actual, "slot")
