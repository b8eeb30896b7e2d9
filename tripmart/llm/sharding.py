"""Size-balanced sharding using fixed virtual slots and a versioned shard map.

Each record hashes to one of a few thousand slots, and a small persisted map assigns slots to shards.
When the data or the shard count changes, the map is rebalanced and saved as a new version, so only
the records in reassigned slots move.

Records are hashed by text, so identical texts share a shard. A slot too large for any shard, for
example due to duplicates, is marked ``scattered``: its records are redistributed across all slots
by a deterministic random key.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tripmart.llm.arrays import array_literal
from tripmart.llm.corpus import text_or_empty
from tripmart.llm.ordering import assign_random_keys, rank_by_random_key
from tripmart.operators.relational import unique_column_name
from tripmart.sources import files

NUM_VIRTUAL_SLOTS = 8192
IMBALANCE_TOLERANCE = 0.01
_NO_SHARD = -1
_SEED = 1
_MAP_SCHEMA = pa.schema(
    {
        "version": pa.int32(),
        "shards": pa.int32(),
        "owners": pa.list_(pa.int32()),
        "scattered": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class ShardMap:
    """A versioned slot-to-shard mapping (``owners``) and its redistributed slots (``scattered``)."""

    version: int
    shards: int
    owners: list[int]
    scattered: list[int]

    def slot(self, text_hash: Column, random_key: Column) -> Column:
        hash_slot, random_slot = (
            pmod(value, lit(len(self.owners))) for value in (text_hash, random_key)
        )
        return (
            when(hash_slot.isin(self.scattered), random_slot)
            .otherwise(hash_slot)
            .cast("int")
        )

    def shard(self, slot: Column) -> Column:
        return array_literal(self.owners, "int")[slot]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    map_dir: str,
    slots: int = NUM_VIRTUAL_SLOTS,
    tolerance: float = IMBALANCE_TOLERANCE,
    order: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard``, ``map_version`` and ``position``.

    The size is the text's UTF-8 byte length plus one, so null text has size 1. Positions are
    zero-based and contiguous within each shard, and duplicate rows get distinct positions. They
    follow ``order``, a high-cardinality integer sort key such as the position in a mixture; nulls
    count as 0 and ties are broken arbitrarily. The default is a deterministic random order.

    The latest map in ``map_dir`` is reused while every shard is within ``tolerance`` of the mean
    size. Otherwise it is rebalanced, or created with ``slots`` slots, and saved as the next version.
    With fewer rows than shards, some shards stay empty, and empty input gives empty output. Null
    ids are assigned like any other, and existing columns with these names are overwritten.
    """
    stored_map = read_shard_map(docs.sparkSession, map_dir)
    shard_map = stored_map or ShardMap(0, num_shards, [_NO_SHARD] * slots, [])
    if not 1 <= num_shards <= len(shard_map.owners):
        raise ValueError(
            f"shards must be between 1 and the {len(shard_map.owners)} slots"
        )
    text_hash = xxhash64(text_or_empty())
    key_col = unique_column_name(docs, "lot")
    size = octet_length(text_or_empty()).cast("bigint") + 1
    order = col(key_col) if order is None else coalesce(order.cast("bigint"), lit(0))
    keyed_df, keys_df = assign_random_keys(
        docs, _SEED, key_col, text_hash=text_hash, size=size, order=order
    )

    slot_sizes = _bytes_per_slot(keys_df, shard_map)
    if oversized_slots := _find_oversized_slots(slot_sizes, num_shards, tolerance):
        shard_map = replace(
            shard_map, scattered=sorted({*shard_map.scattered, *oversized_slots})
        )
        slot_sizes = _bytes_per_slot(keys_df, shard_map)
    owners = rebalance_slots(shard_map.owners, slot_sizes, num_shards, tolerance)
    shard_map = replace(shard_map, shards=num_shards, owners=owners)
    if shard_map != stored_map:
        shard_map = replace(shard_map, version=shard_map.version + 1)
        map_table = pa.Table.from_pylist([asdict(shard_map)], _MAP_SCHEMA)
        docs.sparkSession.createDataFrame(map_table).coalesce(1).write.mode(
            "append"
        ).parquet(map_dir)

    slot = shard_map.slot(text_hash, col(key_col))
    slotted_df = keyed_df.withColumns(
        {"size": size, "virtual_slot": slot, key_col: order}
    )
    sharded_df = slotted_df.withColumns(
        {
            "shard": shard_map.shard(col("virtual_slot")),
            "map_version": lit(shard_map.version),
        }
    )
    shard = shard_map.shard(shard_map.slot(col("text_hash"), col("draw")))
    sort_keys_df = keys_df.select(shard, "order", lit(1)).toDF("group", "draw", "size")
    return rank_by_random_key(
        sharded_df, col("shard"), col(key_col), "position", sort_keys_df
    ).drop(key_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by shard and sorted by position."""
    partitioned_df = sharded_df.repartitionByRange("shard", "position")
    partitioned_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def read_shard_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> ShardMap | None:
    """Read the given version of the shard map (default: latest), or return None if it is missing."""
    if not files.find(spark, map_dir, "*.parquet"):
        return None
    maps_df = spark.read.parquet(files.escape_glob(map_dir))
    if version is not None:
        maps_df = maps_df.filter(col("version") == version)
    row = maps_df.orderBy(desc("version")).first()
    return ShardMap(**row.asDict()) if row else None


def rebalance_slots(
    owners: Sequence[int],
    slot_sizes: Sequence[int],
    num_shards: int,
    tolerance: float = IMBALANCE_TOLERANCE,
) -> list[int]:
    """Return slot owners balanced by byte size, moving little more than the shards' excess.

    Slots are unassigned from overloaded and removed shards, then reassigned largest first to the
    least loaded shard. Empty slots are assigned round-robin to spread future data.
    """
    target_size = sum(slot_sizes) / num_shards
    owners = [owner if owner < num_shards else _NO_SHARD for owner in owners]
    shard_sizes = [0] * num_shards
    for owner, size in zip(owners, slot_sizes):
        if owner != _NO_SHARD:
            shard_sizes[owner] += size
    slots_by_size_desc = sorted(
        range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]
    )
    if any(abs(size - target_size) > tolerance * target_size for size in shard_sizes):
        for slot in slots_by_size_desc:
            if (
                owners[slot] != _NO_SHARD
                and 0 < slot_sizes[slot] <= shard_sizes[owners[slot]] - target_size
            ):
                shard_sizes[owners[slot]] -= slot_sizes[slot]
                owners[slot] = _NO_SHARD

    shard_heap = sorted((size, shard) for shard, size in enumerate(shard_sizes))
    for slot in slots_by_size_desc:
        if owners[slot] == _NO_SHARD:
            size, shard = shard_heap[0]
            heapq.heapreplace(shard_heap, (size + slot_sizes[slot], shard))
            owners[slot] = shard if slot_sizes[slot] else slot % num_shards
    return owners


def _bytes_per_slot(keys_df: DataFrame, shard_map: ShardMap) -> list[int]:
    slot = shard_map.slot(col("text_hash"), col("draw"))
    size_by_slot = dict(keys_df.groupBy(slot).agg(F.sum("size")).collect())
    return [size_by_slot.get(slot_id, 0) for slot_id in range(len(shard_map.owners))]


def _find_oversized_slots(
    slot_sizes: Sequence[int], num_shards: int, tolerance: float
) -> list[int]:
    """Return the slots that overflow even the least loaded shard when assigned largest first."""
    capacity = sum(slot_sizes) / num_shards * (1 + tolerance)
    shard_heap, oversized_slots = [0] * num_shards, []
    for slot in sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]):
        if shard_heap[0] + slot_sizes[slot] > capacity:
            oversized_slots.append(slot)
        else:
            heapq.heapreplace(shard_heap, shard_heap[0] + slot_sizes[slot])
    return oversized_slots
