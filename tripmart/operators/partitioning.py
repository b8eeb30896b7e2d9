"""Join and partitioning strategies based on measured rather than assumed data sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from tripmart.operators.relational import all_of, unique_column_name
from tripmart.session import OPEN_FILE_WRITERS, set_default_conf
from tripmart.sources.scratch import materialize

BROADCAST_ROW_LIMIT = 500_000
# With more keys than this, the Bloom filter saturates and lets most rows through.
BLOOM_KEY_LIMIT = 150_000_000
# Sorting this many rows of a wide table uses about 150 MB per task.
SORT_ROW_LIMIT = 500_000
_MIN_HOT_KEY_FRACTION = 1e-4
_MIN_HOT_KEY_ROWS = 1_000
_BLOOM_WORDS = 1 << 22
_WORDS_PER_BLOCK = 16


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Materialize a narrow, derived table and broadcast it if it has at most ``row_limit`` rows.

    Spark cannot size an aggregate before running it and would shuffle the large side of the join
    as a precaution, so the table is materialized and counted first. Above the limit it is joined
    as a plain scan, which lets adaptive query execution (AQE) split skewed partitions.
    """
    materialized = materialize(df)
    return (
        broadcast(materialized) if materialized.count() <= row_limit else materialized
    )


def bloom_prefilter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Drop most ``rows`` whose keys are not in ``build_df``, without shuffling ``rows``.

    Each key in ``build_df`` sets four bits in one word of a Bloom filter, which is broadcast as a
    table of at most four million words, one block of words per row. Matching rows are never
    dropped, but the false positive rate climbs beyond about 30 million keys.
    """
    key_hash = xxhash64(*keys)
    block_index = pmod(shiftright(key_hash, 32), lit(_BLOOM_WORDS // _WORDS_PER_BLOCK))
    word_index = pmod(shiftright(key_hash, 24), lit(_WORDS_PER_BLOCK)).cast("int")
    bit_offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            call_function("shiftleft", lit(1).cast("bigint"), offset)
            for offset in bit_offsets
        ),
    )
    block_column = unique_column_name(rows, "block")
    bits_column = unique_column_name(rows, "bits")
    key_masks = build_df.select(
        block_index.alias(block_column), word_index.alias("word"), mask.alias("mask")
    )
    words = array(
        *(expr(f"bit_or(if(word = {n}, mask, 0L))") for n in range(_WORDS_PER_BLOCK))
    )
    blocks = key_masks.groupBy(block_column).agg(words.alias(bits_column))
    may_match = (block_index == col(block_column)) & (
        get(bits_column, word_index).bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(blocks), may_match, "left_semi")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` with few rows per key, using null-safe key matching.

    AQE detects skew by compressed size, so it misses duplicate rows that compress well. Rows of a
    hot key that would overfill a partition are salted by their input partition id, and the key's
    lookup rows are replicated for each salt. Without hot keys, this is a plain join.
    """
    salt_counts = compute_hot_key_salt_counts(rows, keys)
    salt_column = unique_column_name(rows, "salt")
    if salt_counts:
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
        )
        count = coalesce(
            try_element_at(expr(f"map({map_entries})"), xxhash64(*keys)), lit(1)
        )
        rows = rows.withColumn(salt_column, spark_partition_id() % count)
        lookup = lookup.withColumn(salt_column, explode(sequence(lit(0), count - 1)))
        keys = [*keys, salt_column]
        if how == "inner":
            # Repetitive rows compress so well that Spark could otherwise broadcast the wrong side.
            lookup = lookup.hint("merge")
    key_aliases = {name: unique_column_name(rows, f"lookup_{name}") for name in keys}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    joined = rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how)
    return joined.drop(salt_column, *key_aliases.values())


def compute_hot_key_salt_counts(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's ``xxhash64`` to the number of partitions its rows need.

    A frequent-items sketch finds at most 10,000 candidates, and a second pass counts them. Hash
    collisions are harmless: colliding keys share a salt count.
    """
    partition_count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes = rows.select(xxhash64(*keys).alias("key_hash"))
    candidates = hashes.freqItems(
        ["key_hash"], max(1 / partition_count, _MIN_HOT_KEY_FRACTION)
    ).first()[0]
    if not candidates:
        return {}
    is_candidate = expr(f"key_hash IN ({', '.join(map(str, candidates))})")
    counts = dict(hashes.groupBy(when(is_candidate, col("key_hash"))).count().collect())
    row_limit = max(sum(counts.values()) / partition_count, _MIN_HOT_KEY_ROWS)
    counts.pop(None, None)
    return {
        key_hash: math.ceil(n / row_limit)
        for key_hash, n in counts.items()
        if n > row_limit
    }


def prepare_partitioned_write(
    rows: DataFrame, partition_by: str, cardinality: int | None = None
) -> DataFrame:
    """Rebalance ``rows`` before a partitioned write if a task would otherwise sort a large split.

    A task that reaches the open file writer limit falls back to sorting all its remaining rows.
    If a large task would do so, rows are rebalanced by ``partition_by`` into AQE-sized partitions.
    Otherwise they are not shuffled. The check costs one pass over ``rows``, unless the caller
    passes a ``cardinality`` for ``partition_by`` that is below the writer limit.
    """
    set_default_conf(rows.sparkSession, OPEN_FILE_WRITERS)
    # Rebalancing cannot shrink a task that writes only one partition.
    writer_limit = max(int(rows.sparkSession.conf.get(OPEN_FILE_WRITERS)), 2)
    if cardinality is not None and cardinality < writer_limit:
        return rows
    task_column = unique_column_name(rows, "task")
    row_counts = rows.groupBy(
        spark_partition_id().alias(task_column), partition_by
    ).count()
    needs_large_sort = (F.count("*") >= writer_limit) & (
        F.sum("count") > SORT_ROW_LIMIT
    )
    large_tasks = (
        row_counts.groupBy(task_column)
        .agg(needs_large_sort.alias("sorts_much"))
        .filter("sorts_much")
    )
    return rows if large_tasks.isEmpty() else rows.hint("rebalance", partition_by)


def spread(df: DataFrame) -> DataFrame:
    """Repartition for expensive per-row work if ``df`` has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
