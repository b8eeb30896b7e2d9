import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from tests.llm import corpora
from tests.llm.corpora import make_documents_df
from tripmart.llm import plans
from tripmart.llm.mixing import (
    Cohort,
    interleave,
    period_slots,
    pfair_period,
    tempered_weights,
)


def make_source_documents(spark, sizes):
    names = Counter(sizes).elements()
    return make_documents_df(
        spark, [(doc_id, "text", name) for doc_id, name in enumerate(names)]
    )


def earliest_deadline_first(weights, num_slots):
    """Return the source assigned to each slot by a sequential reference EDF scheduler."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    slot_counts, order = Counter(), []
    for slot in range(num_slots):
        released = [
            name
            for name in shares
            if math.floor(slot_counts[name] / shares[name]) <= slot
        ]
        order.append(
            min(released, key=lambda n: math.ceil((slot_counts[n] + 1) / shares[n]))
        )
        slot_counts[order[-1]] += 1
    return order


def largest_deviation(order, weights):
    counts = Counter()
    total = sum(weights.values())
    max_lag = 0
    for elapsed, source in enumerate(order, 1):
        counts[source] += 1
        lags = (
            counts[name] - Fraction(weight * elapsed, total)
            for name, weight in weights.items()
        )
        max_lag = max(max_lag, *map(abs, lags))
    return max_lag


@settings(deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=12).filter(any))
def test_pfair_lag_stays_below_one_block(weights):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(pfair_period(weights))
        for slot in slots
    }
    order = [source_by_slot[slot] for slot in range(sum(weights))]
    assert largest_deviation(order * 2, dict(enumerate(weights))) < 1


def test_blocks_follow_edf_schedule_until_source_is_exhausted(spark):
    weights = {"a": 14, "b": 4, "c": 2, "d": 2}
    docs = make_source_documents(spark, {"a": 300, "b": 90, "c": 18, "d": 60})
    rows = interleave(docs, weights, block_size=3).orderBy("position").collect()
    order = earliest_deadline_first(weights, 200)
    cutoff_slot = [slot for slot, name in enumerate(order) if name == "c"][6]
    mixed = [row for row in rows if row.in_mix]
    assert len(rows) == 468
    assert [row.source for row in mixed] == [
        name for name in order[:cutoff_slot] for _ in range(3)
    ]
    assert [row.position for row in mixed] == list(range(3 * cutoff_slot))
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_weights_apply_by_size_when_document_lengths_differ(spark):
    rows = [(n, "x" * (20 + n % 21), "long") for n in range(100)]
    rows += [(n, "x" * (n % 6) or None, "short") for n in range(100, 500)]
    mixed_df = interleave(
        make_documents_df(spark, rows), {"long": 2, "short": 1}, 25, size=length("text")
    )
    actual = mixed_df.orderBy("position").collect()
    assert len({row.position for row in actual}) == len(rows)
    char_counts = Counter()
    for row in (row for row in actual if row.in_mix):
        assert row.block == char_counts[row.source] // 25
        char_counts[row.source] += len(row.text or "x")
        assert abs(char_counts["short"] - char_counts.total() / 3) < 25 + 40
    assert char_counts["short"] == sum(len(text or "x") for _, text, _ in rows[100:])


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = make_source_documents(spark, {"a": 40, "b": 20})

    def get_ordered_ids(df, seed):
        mixed_df = interleave(df, {"a": 2, "b": 1}, seed=seed)
        return [row.doc_id for row in mixed_df.orderBy("position").collect()]

    assert (
        get_ordered_ids(docs, 1)
        == get_ordered_ids(docs.repartition(3), 1)
        != get_ordered_ids(docs, 2)
    )


def test_handles_edge_case_rows_and_unlisted_zero_weight_and_absent_sources(spark):
    names = ["a", None, "zero", "unnamed"] * 4
    rows = [(*row, name) for row, name in zip(corpora.edge_case_rows(), names)] * 2
    docs = corpora.with_conflicting_columns(make_documents_df(spark, rows))
    actual = interleave(docs, {"a": 1, None: 2, "zero": 0, "absent": 5}).collect()
    assert corpora.row_multiset(actual, "doc_id", "text", "source") == Counter(rows)
    assert {(row.position, row.in_mix) for row in actual if row.source == "zero"} == {
        (None, False)
    }
    assert sorted(row.position for row in actual if row.in_mix) == list(range(24))
    assert corpora.preserves_other_columns(actual, "position", "block")


def test_tempering_downweights_only_dominant_source(spark):
    sizes = {"hot": 400, "a": 88, "x": 4, "y": 4, None: 4}
    assert dict(
        tempered_weights(make_source_documents(spark, sizes)).collect()
    ) == sizes | {"hot": 200}


@pytest.mark.parametrize("stray", ["stray", None])
def test_mixture_includes_rare_source_in_large_corpus(spark, stray):
    docs = make_source_documents(
        spark, {"hot": 16_000, "a": 4_001, "": 3_998, stray: 1}
    )
    rows = interleave(docs, tempered_weights(docs)).collect()
    source_counts = Counter(row.source for row in rows if row.in_mix)
    assert [source_counts[name] for name in ("a", "", stray)] == [4_001, 3_998, 1]
    assert 0 <= source_counts["hot"] - math.ceil(math.sqrt(16_000 * 6_000)) <= 3
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_shares_are_exact_with_thousands_of_sources(spark):
    sizes = {f"s{n}": 1 + n % 7 for n in range(12_000)} | {"hot": 60_000}
    mean_size = sum(sizes.values()) / len(sizes)
    quotas = sizes | {"hot": math.ceil(math.sqrt(60_000 * mean_size))}
    total = sum(quotas.values())
    docs = make_source_documents(spark, sizes)
    rows = interleave(docs, tempered_weights(docs)).filter("in_mix").collect()
    assert Counter(row.source for row in rows if row.slot < total) == quotas
    assert sorted(row.position for row in rows) == list(range(len(rows)))
    for row in rows:
        share = Fraction(quotas[row.source], total)
        assert row.target_share == float(share)
        assert (
            math.floor(row.block / share)
            <= row.slot
            < math.ceil((row.block + 1) / share)
        )


@pytest.mark.parametrize(
    "pairs",
    [[(1, 1)], [(200, 1), (31, 3), (7, 2), (2, 5), (1, 9)], [(1, 40), (9, 2), (53, 1)]],
)
def test_segmented_schedule_matches_sequential_edf(spark, pairs):
    weights = {
        (n, m): weight
        for n, (weight, members) in enumerate(pairs)
        for m in range(members)
    }
    entry_sources = [
        (n, i % m) for n, (weight, m) in enumerate(pairs) for i in range(weight * m)
    ]
    slots = period_slots(
        spark, [Cohort(*pair) for pair in pairs], min_stretch=1
    ).collect()
    expected = list(enumerate(earliest_deadline_first(weights, len(entry_sources))))
    assert sorted((row.slot, entry_sources[row.entry]) for row in slots) == expected


@pytest.mark.parametrize("rows", ["('a', -1)", "('a', 0.5)", "('a', 1), ('a', 2)"])
def test_rejects_invalid_weights_table(spark, rows):
    weights = spark.sql(f"SELECT * FROM VALUES {rows} AS t(source, weight)")
    with pytest.raises(ValueError):
        interleave(make_source_documents(spark, {"a": 1}), weights)


def test_rare_source_does_not_truncate_mixture(spark):
    docs = make_source_documents(spark, {"a": 200, "b": 200, "c": 200, "stray": 1})
    mixed = interleave(docs, tempered_weights(docs)).filter("in_mix").collect()
    assert len(mixed) > 500 and "stray" in {row.source for row in mixed}


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    docs = make_documents_df(spark, [])
    assert interleave(docs, tempered_weights(docs)).select("position").collect() == []
    for weights in ({}, {"a": 0}, {"a": -1, "b": 2}, {"a": 1, "b": 10**9}):
        with pytest.raises(ValueError):
            interleave(docs, weights)


def test_schedules_every_sample_document(spark, small_dir):
    rows = plans.source_mixture(spark, small_dir).orderBy("position").collect()
    assert sorted(row.doc_id for row in rows) == [
        i for i, _ in corpora.sample_documents(small_dir)
    ]
    shares = {
        row.source: Fraction(row.target_share).limit_denominator() for row in rows
    }
    assert largest_deviation([row.source for row in rows if row.in_mix], shares) < 1
