"""Detect benchmark contamination in a corpus using winnowing.

In every span of ``window`` words, the k-gram with the minimum hash is selected as a fingerprint.
Two texts that share such a span therefore share a fingerprint at the same offset within it; see
Schleimer, Wilkerson and Aiken, "Winnowing" (2003). Documents are joined to benchmark items on
fingerprint, and each match is extended word by word. Hashes only generate candidates, so the
result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    least,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    zip_with,
)

from tripmart.llm import bloom, spans
from tripmart.llm.corpus import (
    join_sparse_results,
    join_lookup,
    apply_text_udf,
    row_key,
)
from tripmart.sources.scratch import materialize

WINDOW = 13
MIN_HIT_PERCENT = 5

# Lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINNOWED_SCHEMA = """n_words bigint, anchors array<struct<
    fingerprint: bigint, guarantee: int, position: int, behind: binary, ahead: binary>>"""


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with benchmark ``items`` (``item_id``, ``text``).

    A word is a hit if it is in a span of ``window`` words shared with an item, or in a full match
    of a shorter item. Words are sequences of ASCII alphanumerics and non-ASCII characters.
    Matching is case-insensitive for ASCII only.

    Return one row per input row with ``doc_id``, ``row_key``, ``n_words``, ``n_hit``, ``hit_spans``
    (word offsets), sorted ``item_ids`` and ``contaminated``. A document is contaminated if it has
    at least one hit and at least ``min_hit_percent`` percent of its words are hits.

    Null texts have no words and match nothing. ``item_ids`` is deduplicated and excludes nulls,
    though hits from items with a null id still count. Documents with a null or duplicate id each
    get their own result. Other input columns are ignored, and either input may be empty.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    winnowed = apply_text_udf(partial(_winnow_item, window=window), _WINNOWED_SCHEMA)
    item_fingerprints = materialize(
        items.select("item_id", inline(array(winnowed)))
        .select(
            "item_id", least("n_words", lit(window)).alias("needed"), inline("anchors")
        )
        .drop("position")
        .withColumnsRenamed({"behind": "item_behind", "ahead": "item_ahead"})
        .distinct()
    )
    doc_fingerprints = materialize(_winnow_documents(docs, item_fingerprints, window))

    anchors = doc_fingerprints.select("row_key", inline("anchors")).drop("guarantee")
    context_bytes = octet_length("item_behind") + octet_length("item_ahead")
    candidates = join_lookup(
        anchors, item_fingerprints, "fingerprint", "inner", context_bytes
    )
    match_span = struct(
        (col("position") - _common_prefix_length("behind", "item_behind")).alias(
            "start"
        ),
        (col("position") + _common_prefix_length("ahead", "item_ahead")).alias("end"),
    )
    matches = (
        candidates.select(
            "row_key", "item_id", "needed", explode(array(match_span)).alias("run")
        )
        .filter(col("run.end") - col("run.start") >= col("needed"))
        .groupBy("row_key")
        .agg(collect_set("run").alias("runs"), collect_set("item_id").alias("ids"))
        .select("row_key", spans.merge(col("runs")).alias("runs"), "ids")
    )

    hit_spans = coalesce("runs", array())
    n_hit = aggregate(
        hit_spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    meets_threshold = 100 * col("n_hit") >= min_hit_percent * col("n_words")
    match_bytes = 32 * size("runs") + 8 * octet_length(col("ids").cast("string"))
    report = join_lookup(
        doc_fingerprints.drop("anchors"), matches, "row_key", "left", match_bytes
    ).select(
        "doc_id",
        "row_key",
        "n_words",
        n_hit.alias("n_hit"),
        hit_spans.alias("hit_spans"),
        sort_array(coalesce("ids", array())).alias("item_ids"),
    )
    return report.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated."""
    report = find_contamination(docs, items, window, min_hit_percent)
    contaminated_keys = report.filter("contaminated").select("row_key").distinct()
    return join_sparse_results(docs, contaminated_keys, "left_anti")


def _winnow_documents(
    docs: DataFrame, item_fingerprints: DataFrame, window: int
) -> DataFrame:
    """Fingerprint documents in one pass, pruning most non-matches map-side with a Bloom filter."""
    guarantee_thresholds = item_fingerprints.agg(collect_set("guarantee")).first()[0]
    bloom_filter = bloom.build_filter(item_fingerprints.select("fingerprint"), "once")
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def winnow(text: bytes) -> tuple:
        return _winnow(
            text.translate(_NORMALIZATION_TABLE).split(),
            guarantee_thresholds,
            window,
            broadcast_filter.value,
        )

    winnowed = inline(array(apply_text_udf(winnow, _WINNOWED_SCHEMA)))
    return docs.select("doc_id", row_key().alias("row_key"), winnowed)


def _winnow_item(text: bytes, window: int) -> tuple:
    """Fingerprint an item. Short items use power-of-two thresholds, so few distinct ones exist."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    guarantee_threshold = (
        window if len(words) >= window else 1 << (len(words) // 2).bit_length()
    )
    return _winnow(words, [guarantee_threshold], window)


def _winnow(
    words: list[bytes],
    guarantee_thresholds: Iterable[int],
    window: int,
    bloom_filter: np.ndarray | None = None,
) -> tuple[int, list[tuple]]:
    """Return the word count and each guarantee threshold's fingerprints with surrounding words."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    anchors = []
    for threshold in guarantee_thresholds:
        if len(words) < threshold:
            continue
        k = (threshold + 1) // 2
        kgram_hashes = np.full(len(words) - k + 1, threshold, np.uint64)
        for offset in range(k):
            kgram_hashes = (
                kgram_hashes * _HASH_MULTIPLIER
                + word_hashes[offset : offset + len(kgram_hashes)]
            )
        min_offsets = sliding_window_view(kgram_hashes, threshold - k + 1).argmin(
            axis=1
        )
        positions = np.flatnonzero(
            np.bincount(min_offsets + np.arange(len(min_offsets)))
        )
        if bloom_filter is not None:
            positions = positions[
                bloom.may_contain(bloom_filter, kgram_hashes[positions])
            ]
        for pos, fingerprint in zip(
            positions.tolist(), kgram_hashes[positions].view(np.int64).tolist()
        ):
            left_context = b" ".join(reversed(words[max(0, pos - window + 1) : pos]))
            anchors.append(
                (
                    fingerprint,
                    threshold,
                    pos,
                    left_context,
                    b" ".join(words[pos : pos + window]),
                )
            )
    return len(words), anchors


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length in words of the common prefix of two space-separated columns."""
    texts = (col(name).cast("string") for name in (left_col, right_col))
    words = (array_remove(split(text, " "), "") for text in texts)
    is_equal = zip_with(*words, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(is_equal, False), False).cast("int") - 1
