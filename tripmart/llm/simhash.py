"""Near-duplicate detection with SimHash and pivot-based distance filtering.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their Hamming distance. Candidate pairs whose bound exceeds the threshold for any
pivot are pruned, and the exact distance is computed only for the remaining pairs.

Pivot filtering prunes pairs but does not distribute the work. Fingerprints are therefore first
partitioned into cells of bounded size, such that every matching pair shares at least one cell.
There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
)

from tripmart.llm.arrays import array_literal
from tripmart.llm.components import label_components, union_pairs
from tripmart.llm.corpus import (
    join_sparse_results,
    join_lookup,
    apply_text_udf,
    row_key,
)
from tripmart.operators.partitioning import broadcast_if_small
from tripmart.operators.relational import dedupe_by_key, union_all
from tripmart.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
NUM_PIVOTS = 24
MAX_CELL_SIZE = 4096
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the ``text`` column as a signed integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes, so a tie gives 0. A text shorter than a
    shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_simhash, shingle_words=shingle_words), "bigint"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row, with ``doc_id``, ``row_key``, ``fingerprint``, ``component_id``
    and ``first_key``. The last two are the id and key of the group's first row, ordered by id
    (nulls last) and then by key. Null texts and texts with no words all fall in one group. Other
    input columns are ignored, and empty input produces no rows.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id",
            row_key().alias("row_key"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    edges = build_spanning_edges(distinct, max_distance, max_cell_size)
    labels = label_components(edges).withColumnRenamed("node", "fingerprint")
    duplicates = materialize(
        join_lookup(distinct, labels, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    first_rows = duplicates.groupBy("component").agg(F.min("first").alias("first"))
    members = join_lookup(
        duplicates.drop("first"), first_rows, "component", "inner"
    ).drop("component")
    first = coalesce("first", sort_key)
    return join_lookup(fingerprints, members, "fingerprint", "left").select(
        *fingerprints.columns,
        first["doc_id"].alias("component_id"),
        first["row_key"].alias("first_key"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one copy of each near-duplicate group's first row.

    All columns pass through unchanged.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    is_first = col("row_key") == col("first_key")
    key_counts = groups.groupBy("row_key", is_first.alias("is_first")).count()
    duplicate_keys = materialize(
        key_counts.filter(~col("is_first") | (col("count") > 1))
    )
    unique_docs = join_sparse_results(
        docs, duplicate_keys.select("row_key"), "left_anti"
    )
    repeated_first_keys = duplicate_keys.filter("is_first").select("row_key")
    if repeated_first_keys.isEmpty():
        return unique_docs
    repeated_docs = join_sparse_results(docs, repeated_first_keys, "left_semi")
    return unique_docs.union(
        dedupe_by_key(repeated_docs, [row_key()], [struct("*").cast("string")])
    )


def build_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
    num_pivots: int = NUM_PIVOTS,
) -> DataFrame:
    """Build (``src``, ``dst``) edges spanning each component of distinct ``fingerprint`` values.

    Each cell emits a spanning forest rather than every matching pair, which preserves connectivity
    while limiting a dense cluster to one edge per member.
    """
    if not 0 <= max_distance < max_cell_size.bit_length():
        raise ValueError(
            "max_distance must be 0 or more, and cell_limit at least 2**max_distance"
        )
    pivots = np.array(
        [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(num_pivots)],
        np.uint64,
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, values in _iter_complete_cells(batches):
            roots = np.arange(len(values))
            for pairs in _find_close_pairs(
                cell_ids, values.view(np.uint64), pivots, max_distance
            ):
                roots = union_pairs(roots, pairs)
            has_parent = roots != np.arange(len(values))
            yield pa.record_batch(
                {"src": values[has_parent], "dst": values[roots[has_parent]]}
            )

    cells = _partition_into_cells(
        fingerprints.select("fingerprint"), max_distance + 1, max_cell_size
    )
    sorted_cells = cells.repartition("mask", "bits").sortWithinPartitions(
        "mask", "bits"
    )
    return sorted_cells.mapInArrow(find_edges, "src bigint, dst bigint")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _partition_into_cells(
    fingerprints: DataFrame, num_bands: int, max_cell_size: int
) -> DataFrame:
    """Assign fingerprints to cells keyed by ``mask`` and ``bits``, capped at ``max_cell_size``.

    By the pigeonhole principle, if there are more bands than differing bits, two matching
    fingerprints agree on at least one band. Oversized cells are split again on the remaining bits.
    """
    pending, masks, cell_dfs = (
        fingerprints.withColumn("mask", lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        extended_masks = array(
            *(array_literal(_extend_mask(mask, num_bands), "bigint") for mask in masks)
        )
        child_masks = map_from_arrays(array_literal(masks, "bigint"), extended_masks)[
            col("mask")
        ]
        exploded = pending.select("fingerprint", explode(child_masks).alias("mask"))
        cells = exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        oversized = broadcast_if_small(
            cells.groupBy("mask", "bits").count().filter(col("count") > max_cell_size)
        )
        masks = oversized.agg(collect_set("mask")).first()[0]
        cell_dfs.append(cells.join(oversized, ["mask", "bits"], "left_anti"))
        pending = cells.join(oversized, ["mask", "bits"], "left_semi")
    return union_all(cell_dfs)


def _extend_mask(mask: int, num_bands: int) -> np.ndarray:
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    band_masks = np.array(
        [sum(free_bits[band::num_bands]) for band in range(num_bands)], np.uint64
    )
    return band_masks.view(np.int64) | mask


def _iter_complete_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield cell ids and fingerprints per batch, buffering the last cell as it may span batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        columns = [batch[name].to_numpy() for name in ("mask", "bits", "fingerprint")]
        buffer = np.hstack([buffer, columns])
        cell_ids = np.append(
            0, (buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0).cumsum()
        )
        is_complete = cell_ids < cell_ids[-1]
        yield cell_ids[is_complete], buffer[2, is_complete]
        buffer = buffer[:, ~is_complete]
    yield np.zeros_like(buffer[2]), buffer[2]


def _find_close_pairs(
    cell_ids: np.ndarray, values: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each cell's index pairs within ``max_distance``, at most ``len(values)`` at a time.

    Rows are sorted by distance to the first pivot, so each is paired only with later rows within
    that pivot's bound. The remaining pivots then prune the candidates, one pivot at a time.
    """
    pivot_distances = np.bitwise_count(values ^ pivots[:, None]).astype(np.int8)
    sort_keys = cell_ids * 256 + pivot_distances[0]
    order = np.argsort(sort_keys)
    window_ends = np.searchsorted(
        sort_keys[order], sort_keys[order] + max_distance, "right"
    )
    rows, offset = np.arange(len(values)), 1
    while (rows := rows[rows + offset < window_ends[rows]]).size:
        pairs = order[np.stack([rows, rows + offset])]
        for distances in pivot_distances[1:]:
            pairs = pairs[
                :, np.abs(distances[pairs[0]] - distances[pairs[1]]) <= max_distance
            ]
            if not pairs.size:
                break
        yield pairs[
            :, np.bitwise_count(values[pairs[0]] ^ values[pairs[1]]) <= max_distance
        ]
        offset += 1
