"""Distributed construction of blocked Bloom filters for hashes seen at least once or twice.

Each hash sets four bits in one 64-bit word. A bit is set in the second filter when it is already
set in the first, so partial filters can be merged in any order without false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_FILTER_BYTES = 64 << 20
_BYTES_PER_HASH = 4
_SEGMENT_WORDS = 4096
_BIT_INDEX_SHIFTS = np.array([[0], [6], [12], [18]], np.uint64)
_WORD_INDEX_SHIFT = 24
_PARTIAL_FILTER_COLUMNS = ("places", "once", "twice")


def build_filter(
    hashes: DataFrame,
    min_occurrences: Literal["once", "twice"],
    max_bytes: int = MAX_FILTER_BYTES,
) -> np.ndarray:
    """Build a Bloom filter of the hashes seen at least once or twice in a single-column DataFrame.

    The filter uses four bytes per row, capped at ``max_bytes``. Past the cap the false positive
    rate rises, but there are still no false negatives. Each task builds both filters for its
    partition and emits the non-zero words, which are then merged by segment.
    """
    num_bytes = min(hashes.count() * _BYTES_PER_HASH, max_bytes)
    num_words = max(1, num_bytes // 8)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, num_words), np.int64)
        for batch in batches:
            _set_bits(
                once,
                twice,
                *_merge_masks(*_get_indices_and_masks(batch[0].to_numpy(), num_words)),
            )
        for start in range(0, num_words, _SEGMENT_WORDS):
            indices = start + np.flatnonzero(once[start : start + _SEGMENT_WORDS])
            if indices.size:
                row = (start // _SEGMENT_WORDS, indices, once[indices], twice[indices])
                yield pa.record_batch(
                    [[value] for value in row], ["segment", *_PARTIAL_FILTER_COLUMNS]
                )

    def merge_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, _SEGMENT_WORDS), np.int64)
        for batch in batches:
            for indices, masks, twice_masks in zip(
                *(batch[name] for name in _PARTIAL_FILTER_COLUMNS)
            ):
                offsets = indices.values.to_numpy() % _SEGMENT_WORDS
                _set_bits(
                    once,
                    twice,
                    offsets,
                    masks.values.to_numpy(),
                    twice_masks.values.to_numpy(),
                )
        bits = (once if min_occurrences == "once" else twice).tobytes()
        yield pa.record_batch({"segment": batch["segment"][:1], "bits": [bits]})

    array_fields = ", ".join(
        f"{name} array<bigint>" for name in _PARTIAL_FILTER_COLUMNS
    )
    partial_filters = hashes.mapInArrow(
        build_partial_filters, f"segment bigint, {array_fields}"
    )
    segments = partial_filters.groupBy("segment").applyInArrow(
        merge_segment, "segment bigint, bits binary"
    )
    words = np.zeros((math.ceil(num_words / _SEGMENT_WORDS), _SEGMENT_WORDS), np.int64)
    for segment, bits in segments.collect():
        words[segment] = np.frombuffer(bits, np.int64)
    return words.ravel()[:num_words]


def may_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each 64-bit hash for membership. False means the hash is definitely absent."""
    indices, masks = _get_indices_and_masks(hashes, len(bloom_filter))
    return bloom_filter[indices] & masks == masks


def _get_indices_and_masks(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    unsigned = hashes.view(np.uint64)
    masks = np.bitwise_or.reduce(1 << (unsigned >> _BIT_INDEX_SHIFTS & 63))
    return ((unsigned >> _WORD_INDEX_SHIFT) % num_words).view(np.int64), masks.view(
        np.int64
    )


def _set_bits(
    once: np.ndarray,
    twice: np.ndarray,
    indices: np.ndarray,
    masks: np.ndarray,
    twice_masks: np.ndarray,
) -> None:
    """Set ``masks`` in place at unique ``indices``. ``twice_masks`` has bits already seen twice."""
    twice[indices] |= twice_masks | (once[indices] & masks)
    once[indices] |= masks


def _merge_masks(
    indices: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reduce masks pairwise. Return the unique indices with their seen-once and seen-twice bits."""
    order = np.argsort(indices)
    indices = indices[order]
    once = masks[order]
    twice = np.zeros_like(masks)
    while (
        is_right := (np.arange(len(indices)) - np.searchsorted(indices, indices)) % 2
        == 1
    ).any():
        right = np.flatnonzero(is_right)
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        indices = indices[~is_right]
        once = once[~is_right]
        twice = twice[~is_right]
    return indices, once, twice
