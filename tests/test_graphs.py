"""Tests comparing connected components, similarity groups and PageRank with brute-force results."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations, product

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    row_multiset,
    entry,
    make_df,
    collect_by_key,
    write_source_tables,
    sample_rows,
    make_trip,
)
from tripmart.operators.advisory_networks import closure_corridors
from tripmart.operators.components import connected_components
from tripmart.operators.page_rank import page_rank
from tripmart.operators.similarity import similarity_groups
from tripmart.plans import advisories, cleaning, reporting
from tripmart.schemas import ADVISORY_ENTRIES

EDGE_SCHEMA = {"scope": "int", "src": "bigint", "dst": "bigint"}
ITEM_SCHEMA = "scope int, block int, is_left boolean, id string, words array<string>"


def partition(labels: dict) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in labels.items():
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("edges_per_task", [10_000, 60])
def test_components_match_brute_force(spark, edges_per_task):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(400), 400)
    chain = [(0, a, b) for a, b in zip(shuffled_nodes, shuffled_nodes[1:])]
    star = [(1, 0, leaf) for leaf in range(1, 150)]
    sparse = [
        (rng.randrange(1, 4), rng.randrange(300), rng.randrange(300))
        for _ in range(200)
    ]
    edges = chain + star + sparse + [(9, 1, 2), (9, 2, 1), (9, 5, 5)]
    edges_df = make_df(
        spark, (dict(zip(EDGE_SCHEMA, edge)) for edge in edges), EDGE_SCHEMA
    )

    labelled_nodes = connected_components(edges_df, edges_per_task).collect()

    scoped_edges = [((scope, a), (scope, b)) for scope, a, b in edges if a != b]
    expected = brute_force.components(
        {node for edge in scoped_edges for node in edge}, scoped_edges
    )
    assert len(labelled_nodes) == len(expected)
    labels = {
        (row.scope, row.node): (row.scope, row.component) for row in labelled_nodes
    }
    assert partition(labels) == set(expected.values())


def make_segment_entry(street, from_street, to_street, day="2026-03-01"):
    return entry(
        day, "closed", street_name=street, from_street=from_street, to_street=to_street
    )


def expected_corridors(entries):
    street_columns = ("street_name", "from_street", "to_street")
    intersections = {}
    for row in entries:
        if all(row[name] is not None for name in street_columns):
            street, *cross_streets = (
                row[name].strip(" ").lower() for name in street_columns
            )
            pairs = (
                frozenset([street, cross_street]) for cross_street in cross_streets
            )
            intersections[row["entry_id"]] = {
                (row["scrape_date"], pair) for pair in pairs
            }
    edges = (
        (a, b)
        for a, b in combinations(intersections, 2)
        if intersections[a] & intersections[b]
    )
    groups = brute_force.components(intersections, edges)
    return {member: (min(group), len(group)) for member, group in groups.items()}


@pytest.mark.parametrize("edges_per_task", [10_000, 8])
def test_corridors_connect_long_chains_by_shared_intersections(spark, edges_per_task):
    entries = [
        *(make_segment_entry("Long Blvd", f"{n} St", f"{n + 1} St") for n in range(30)),
        make_segment_entry(" 30 st", "LONG BLVD ", "Élm Way"),
        make_segment_entry("élm way", "30 St", "Ash Way"),
        make_segment_entry("Long Blvd", "0 St", "1 St"),
        make_segment_entry("Long Blvd", "0 St", "1 St", day="2026-03-02"),
        make_segment_entry("Loop", "Knot", "Knot"),
        make_segment_entry("a|b", "c", "d"),
        make_segment_entry("a", "b|c", ""),
        make_segment_entry("Half", None, "Way"),
    ]
    actual = closure_corridors(
        make_df(spark, entries, ADVISORY_ENTRIES), edges_per_task
    )
    corridors = collect_by_key(actual, "entry_id", "corridor_id", "corridor_entries")
    assert corridors == expected_corridors(entries)
    assert max(size for _, size in corridors.values()) == 33


def test_corridors_match_brute_force_on_sample_data(spark, small_dir):
    actual = advisories.closure_corridors(spark, small_dir)
    expected = expected_corridors(sample_rows(small_dir, "advisory_entries"))
    assert (
        collect_by_key(actual, "entry_id", "corridor_id", "corridor_entries")
        == expected
    )


@pytest.mark.parametrize(
    ("threshold", "direct_pair_limit"),
    [
        (Fraction(4, 5), 0),
        (Fraction(3, 5), 0),
        (Fraction(4, 5), 1000),
        (Fraction(4, 5), 10**6),
    ],
)
def test_similarity_groups_match_all_pairs(spark, threshold, direct_pair_limit):
    rng = random.Random(11)
    letters = "abcdefghijklmno"
    items = [
        (
            0,
            rng.randrange(2),
            rng.random() < 0.5,
            f"i{n}",
            rng.sample(letters, rng.randint(0, 11)),
        )
        for n in range(250)
    ]
    near_duplicates = [
        (1, 0, n % 2 == 0, f"c{n}", [*letters, f"no{n // 2}"]) for n in range(60)
    ]
    items += near_duplicates

    items_df = spark.createDataFrame(items, ITEM_SCHEMA)
    actual = similarity_groups(
        items_df, items_df["words"], threshold, direct_pair_limit
    )

    edges = [
        (a[3], b[3])
        for a, b in product(items, repeat=2)
        if a[:2] == b[:2] and a[2] and not b[2] and a[4]
        if Fraction(len({*a[4]} & {*b[4]}), len({*a[4], *b[4]})) >= threshold
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert partition(collect_by_key(actual, "id", "component")) == set(
        expected.values()
    )


def assert_chains_match_brute_force(spark, data_dir):
    rows = cleaning.clean_advisory_history(spark, data_dir).collect()
    history = {row.closure_bk: row for row in rows}
    scrape_dates = sorted(
        {row["scrape_date"] for row in sample_rows(data_dir, "advisory_entries")}
    )
    next_scrape_date = dict(zip(scrape_dates, scrape_dates[1:]))
    words = {
        row.closure_bk: set(re.findall(r"[^\W_]+", row.advisory_text.lower()))
        for row in rows
    }
    keys_by_location = defaultdict(list)
    for key, row in history.items():
        keys_by_location[row.section_id, row.location_name, row.detail_label].append(
            key
        )
    edges = [
        (a, b)
        for keys in keys_by_location.values()
        for a, b in permutations(keys, 2)
        if next_scrape_date.get(str(history[a].last_seen_scrape))
        == str(history[b].first_seen_scrape)
        if words[a] and 5 * len(words[a] & words[b]) >= 4 * len(words[a] | words[b])
    ]
    assert edges
    assert row_multiset(advisories.advisory_edit_chains(spark, data_dir)) == Counter(
        (
            key,
            min(chain),
            len(chain),
            min(history[member].first_seen_scrape for member in chain),
            max(history[member].last_seen_scrape for member in chain),
        )
        for key, chain in brute_force.components(history, edges).items()
    )


def test_edit_chains_match_brute_force_on_sample_data(spark, medium_dir):
    assert_chains_match_brute_force(spark, medium_dir)


def test_edit_chains_match_brute_force_on_edge_cases(spark, tmp_path):
    incremental_edits = [
        entry(f"2026-03-{day:02d}", " ".join(f"w{n}" for n in range(day, day + 40)))
        for day in range(1, 28, 2)
    ]
    edge_cases = [
        entry("2026-03-01", "one two three four"),
        entry("2026-03-03", "ONE, two_three; four five"),
        entry("2026-03-03", "one two three four!", detail_label="Route"),
        entry("2026-03-07", "one two three four five."),
        entry("2026-03-01", "..."),
        entry("2026-03-03", "?!"),
    ]
    assert_chains_match_brute_force(
        spark,
        write_source_tables(tmp_path, advisory_entries=incremental_edits + edge_cases),
    )


def compute_exact_pagerank(edge_weights):
    """Return the sorted nodes, their weighted adjacency matrix and their exact PageRank scores."""
    nodes = sorted({node for pair in edge_weights for node in pair})
    adjacency = np.array(
        [[edge_weights[a, b] for b in nodes] for a in nodes], dtype=float
    )
    transitions = np.where(adjacency.sum(axis=1, keepdims=True) > 0, adjacency, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return (
        nodes,
        adjacency,
        np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport),
    )


def assert_ranks_match_exact_pagerank(spark, data_dir):
    trips = sample_rows(data_dir, "green_trips")
    routes = ((row["pulocationid"], row["dolocationid"]) for row in trips)
    zones, trip_counts, scores = compute_exact_pagerank(
        Counter(pair for pair in routes if None not in pair)
    )

    ranks = reporting.zone_flow_rank(spark, data_dir).orderBy("location_id").collect()

    assert [row.location_id for row in ranks] == zones
    assert np.abs([row.flow_score for row in ranks] - scores).sum() < 1e-9
    assert [row.trips_out for row in ranks] == trip_counts.sum(axis=1).tolist()
    assert [row.trips_in for row in ranks] == trip_counts.sum(axis=0).tolist()


def test_page_rank_with_dangling_nodes_converges_within_tolerance(spark):
    rng = random.Random(4)
    edge_weights = Counter(
        (rng.randrange(40), rng.choice([0, rng.randrange(50)])) for _ in range(600)
    )
    rows = [(*pair, weight) for pair, weight in edge_weights.items()]
    edges_df = spark.createDataFrame(rows, "src bigint, dst bigint, weight bigint")
    actual = collect_by_key(page_rank(edges_df, tolerance=1e-5), "node", "score")
    nodes, _, scores = compute_exact_pagerank(edge_weights)
    assert np.abs([actual[node] for node in nodes] - scores).sum() < 1e-5


def test_zone_ranks_match_exact_page_rank_on_sample_data(spark, medium_dir):
    assert_ranks_match_exact_pagerank(spark, medium_dir)


def test_zone_ranks_handle_dangling_nodes_cycles_and_nulls(spark, tmp_path):
    routes = [(1, 2), (1, 2), (2, 1), (3, 3), (4, 1), (4, 999), (None, 1), (5, None)]
    trips = [
        make_trip(pulocationid=pickup, dolocationid=dropoff)
        for pickup, dropoff in routes
    ]
    assert_ranks_match_exact_pagerank(
        spark, write_source_tables(tmp_path, green_trips=trips)
    )
