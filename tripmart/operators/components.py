"""Connected components of many independent graphs, any of which may be very large."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tripmart.operators.partitioning import broadcast_if_small, salted_join
from tripmart.operators.relational import sum_or_zero
from tripmart.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each node in ``edges`` (``scope``, ``src``, ``dst``) with a representative node.

    Edges connect nodes only within a ``scope``. The result has ``scope``, ``node`` and
    ``component`` columns; nodes with no edge to another node are omitted.

    Scopes with at most ``edges_per_task`` edges are each solved locally within a task. Larger ones
    are contracted across the cluster until they are small enough: every node merges into the
    neighbour with the lowest random rank, which roughly halves even a long chain. See Lacki,
    Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).
    """
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    edges = materialize(
        edges.filter(col("src") != col("dst")).select("scope", *endpoints).distinct()
    )
    scope_sizes = edges.groupBy("scope").count()
    is_large = col("count") > edges_per_task
    num_edges, num_large_scopes = scope_sizes.agg(
        sum_or_zero("count"), count_if(is_large)
    ).first()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(num_edges / edges_per_task))
    if not num_large_scopes:
        return _compute_local_components(edges, num_partitions)

    large_scopes = broadcast_if_small(scope_sizes.filter(is_large))
    large_scope_edges = edges.join(large_scopes, "scope", "left_semi")
    leaders = materialize(_choose_leaders(large_scope_edges, seed))
    contracted = large_scope_edges
    for endpoint in ("src", "dst"):
        with_leader = salted_join(
            contracted, leaders.withColumnRenamed("node", endpoint), ["scope", endpoint]
        )
        contracted = with_leader.drop(endpoint).withColumnRenamed("leader", endpoint)
    leader_labels = connected_components(contracted, edges_per_task, seed + 1)
    large_scope_labels = salted_join(
        leaders,
        leader_labels.withColumnRenamed("node", "leader"),
        ["scope", "leader"],
        "left",
    ).select("scope", "node", coalesce("component", "leader").alias("component"))
    small_scope_labels = _compute_local_components(
        edges.join(large_scopes, "scope", "left_anti"), num_partitions
    )
    return materialize(large_scope_labels.unionByName(small_scope_labels))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: the lowest-ranked node among itself and its neighbours."""
    ranked = [
        struct(xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("src", "dst")
    ]
    candidates = edges.select(
        "scope",
        explode(array("src", "dst")).alias("node"),
        least(*ranked).alias("offer"),
    )
    return candidates.groupBy("scope", "node").agg(
        F.min("offer")["node"].alias("leader")
    )


def _compute_local_components(edges: DataFrame, num_partitions: int) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Process edges sorted by scope, buffering only one batch and one incomplete scope."""
        pending = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending, batch])
            is_last_scope = pc.is_in(table["scope"], batch["scope"][-1:])
            yield from label_components(table.filter(pc.invert(is_last_scope)))
            pending = table.filter(is_last_scope).to_batches()
        if pending:
            yield from label_components(pa.Table.from_batches(pending))

    def label_components(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if not table.num_rows:
            return
        scopes = pa.chunked_array(table["scope"].chunks * 2)
        nodes = pa.chunked_array(table["src"].chunks + table["dst"].chunks)
        # Number nodes in sorted order so that labels are deterministic across task retries.
        scope_rank, node_rank = (
            pc.rank(c, tiebreaker="dense").to_numpy() for c in (scopes, nodes)
        )
        _, row_indices, node_ids = np.unique(
            scope_rank * len(nodes) + node_rank, return_index=True, return_inverse=True
        )
        edge_index = node_ids.reshape(2, -1)
        parent = np.arange(len(row_indices))
        while edge_index.size:
            np.minimum.at(parent, edge_index.max(axis=0), edge_index.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            edge_index = parent[edge_index]
            edge_index = edge_index[:, edge_index[0] != edge_index[1]]
        labelled = [
            scopes.take(row_indices),
            nodes.take(row_indices),
            nodes.take(row_indices[parent]),
        ]
        yield from pa.table(labelled, names=["scope", "node", "component"]).to_batches()

    schema = edges.selectExpr("scope", "src AS node", "dst AS component").schema
    by_scope = edges.repartition(num_partitions, "scope").sortWithinPartitions("scope")
    return by_scope.mapInArrow(process_partition, schema)
