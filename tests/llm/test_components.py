import random
from collections import defaultdict

from tests.brute_force import components
from tripmart.llm.components import label_components

EDGE_SCHEMA = "src bigint, dst bigint"


def test_chain_star_and_degenerate_edges_match_brute_force_across_batches(spark):
    rng = random.Random(3)
    valid_edges = [(n, n + 1) for n in range(100)] + [
        (-1, -leaf) for leaf in range(2, 100)
    ]
    valid_edges += [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(50)]
    valid_edges += [(2**63 - 1, -(2**63)), (-(2**63), 2**63 - 1), (0, 1)]
    edges = [*valid_edges, (500, 500), (501, None), (None, None)]
    rng.shuffle(edges)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        actual = label_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    nodes_by_component = defaultdict(set)
    for node, component in actual:
        nodes_by_component[component].add(node)
    expected = components(
        {endpoint for edge in valid_edges for endpoint in edge}, valid_edges
    )
    assert len(actual) == len(expected)
    assert all(
        nodes == expected[component] for component, nodes in nodes_by_component.items()
    )


def test_empty_edge_list_returns_no_labels(spark):
    assert (
        label_components(spark.createDataFrame([], EDGE_SCHEMA))
        .select("component")
        .collect()
        == []
    )
