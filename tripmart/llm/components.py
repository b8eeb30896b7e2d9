"""Connected components over 64-bit node ids, using the same algorithm for any graph size.

Each Arrow batch of edges is contracted locally into stars, each centred on the node with the lowest
random rank. A node in several stars adds edges between their centres. These edges form a smaller
graph, which is contracted recursively with new ranks. Even a path scattered across batches loses
about a third of its nodes per round, and no task keeps more than one batch in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from tripmart.llm.corpus import join_lookup
from tripmart.sources.scratch import materialize


def label_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``node`` in ``edges`` (``src``, ``dst``) with its ``component`` representative.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are
    ignored. The result is empty if no edges remain.
    """
    # Multiplying by an odd number is a bijection on 64-bit integers, so ranks are unique.
    multiplier = xxhash.xxh64_intdigest(b"rank", seed) >> 1 | 1

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nodes = np.concatenate([batch["src"].to_numpy(), batch["dst"].to_numpy()])
            ranks, indices, pairs = np.unique(
                nodes * multiplier, return_index=True, return_inverse=True
            )
            roots = union_pairs(np.arange(len(ranks)), pairs.reshape(2, -1))
            yield pa.record_batch(
                {
                    "node": nodes[indices],
                    "centre": nodes[indices[roots]],
                    "rank": ranks[roots],
                }
            )

    valid_edges = edges.select("src", "dst").filter("src <> dst")
    stars = materialize(
        valid_edges.mapInArrow(
            contract_to_stars, "node bigint, centre bigint, rank bigint"
        )
    )
    leaders = materialize(
        stars.groupBy("node").agg(min_by("centre", "rank").alias("leader"))
    )
    # Join skew is bounded: even a node on a third of all edges has only one row per batch here.
    overlaps = stars.join(leaders, "node").filter("centre <> leader")
    contracted_edges = materialize(
        overlaps.selectExpr("centre AS src", "leader AS dst").distinct()
    )
    if contracted_edges.isEmpty():
        return leaders.withColumnRenamed("leader", "component")
    leader_components = label_components(contracted_edges, seed + 1).withColumnRenamed(
        "node", "leader"
    )
    node_components = join_lookup(leaders, leader_components, "leader", "left")
    return node_components.select(
        "node", coalesce("component", "leader").alias("component")
    )


def union_pairs(parents: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Run union-find over ``pairs``. ``parents`` is fully path-compressed on input and output."""
    while (pairs := parents[pairs[:, parents[pairs[0]] != parents[pairs[1]]]]).size:
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
    return parents
