"""Deduplicate lines across documents, using Bloom filters to reduce shuffle volume.

Most lines are unique. Two Bloom filters, tracking hashes seen once and seen twice, filter those out
before the shuffle. Only candidate duplicates are shuffled, as SHA-256 digests, to compute exact
counts and select the document that keeps each line.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
)

from tripmart.llm import bloom
from tripmart.llm.arrays import let
from tripmart.llm.corpus import (
    join_sparse_results,
    join_lookup,
    apply_text_udf,
    row_key,
    text_or_empty,
    expand_struct,
)
from tripmart.operators.relational import unique_column_name
from tripmart.sources.scratch import materialize

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
_LINE_KEYS_SCHEMA = "array<struct<hash: bigint, digest: binary, numbers: array<int>>>"
_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at
    least ``min_length`` code points and appears in at least ``min_documents`` documents, its lines
    are removed from all but the document with the smallest id (``keep="first"``) or the largest
    (``keep="last"``).

    Null or empty text counts as one empty line and is returned as an empty string. Rows with the
    same id count as one document. Rows with a null id also count as one document, and never keep a
    duplicate line. Empty input returns an empty DataFrame, and existing ``n_lines`` and
    ``n_dropped`` columns are overwritten.
    """
    if min_documents < 2 or keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"min_documents must be at least 2, and keep one of {list(_KEEP_AGGREGATES)}"
        )
    keys = apply_text_udf(partial(_line_keys, min_length=min_length), _LINE_KEYS_SCHEMA)
    keyed = materialize(
        docs.select("doc_id", row_key().alias("row_key"), keys.alias("keys"))
    )
    candidates = materialize(_find_candidate_duplicates(keyed, max_filter_bytes))

    by_digest = candidates.select("digest", "doc_id").distinct().groupBy("digest")
    doc_counts = by_digest.agg(
        count("*").alias("n"), _KEEP_AGGREGATES[keep]("doc_id").alias("keeper")
    )
    duplicates = doc_counts.filter(col("n") >= min_documents).drop("n")
    dropped_col = unique_column_name(docs, "dropped")
    lines_to_drop = (
        join_lookup(
            candidates, duplicates, "digest", "inner", payload=octet_length("digest")
        )
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .select("row_key", explode("numbers").alias("number"))
        .groupBy("row_key")
        .agg(collect_set("number").alias(dropped_col))
    )

    def remove_lines(lines: Column) -> Column:
        drop_indices = coalesce(dropped_col, array())
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return struct(
            array_join(transform(keep_indices, lambda i: lines[i]), "\n").alias("text"),
            size(lines).cast("bigint").alias("n_lines"),
            size(drop_indices).cast("bigint").alias("n_dropped"),
        )

    joined = join_sparse_results(
        docs, lines_to_drop, "left", payload=4 * size(dropped_col)
    )
    return expand_struct(joined, let(split(text_or_empty(), "\n"), remove_lines)).drop(
        dropped_col
    )


def _line_keys(text: bytes, min_length: int) -> list[tuple[int, bytes, list[int]]]:
    """Return (hash, digest, line numbers) for each distinct key that meets ``min_length``."""
    line_numbers = {}
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= min_length and len(key.decode(errors="replace")) >= min_length:
            line_numbers.setdefault(sha256(key).digest(), []).append(line_number)
    return [
        (int.from_bytes(digest[:8], signed=True), digest, nums)
        for digest, nums in line_numbers.items()
    ]


def _find_candidate_duplicates(keyed: DataFrame, max_filter_bytes: int) -> DataFrame:
    bloom_filter = bloom.build_filter(
        keyed.select(explode("keys.hash")), "twice", max_filter_bytes
    )
    filter_bc = keyed.sparkSession.sparkContext.broadcast(bloom_filter)

    @arrow_udf("boolean")
    def may_be_duplicate(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom.may_contain(filter_bc.value, hashes.to_numpy()))

    lines = keyed.select("doc_id", "row_key", inline("keys"))
    return lines.filter(may_be_duplicate("hash")).drop("hash")
