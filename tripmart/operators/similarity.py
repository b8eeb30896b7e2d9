"""Exact clustering of token sets by Jaccard similarity, without an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tripmart.operators.components import connected_components
from tripmart.operators.partitioning import salted_join
from tripmart.operators.relational import union_all
from tripmart.sources.scratch import materialize

DIRECT_PAIR_LIMIT = 256
_TILE_SIZE = 1000
_SHAPE_PREFIX = "shape:"
_BLOCK_KEYS = ["scope", "block"]
_BUCKET_KEYS = [*_BLOCK_KEYS, "word"]


def similarity_groups(
    items: DataFrame,
    tokens: Column,
    threshold: Fraction,
    direct_pair_limit: int = DIRECT_PAIR_LIMIT,
) -> DataFrame:
    """Return the connected ``component`` of each ``scope`` and ``id`` with at least one match.

    ``items`` has ``scope``, ``block``, ``is_left`` and a string ``id``; ``tokens`` gives an item's
    distinct tokens. A left and a right item in the same block match if their similarity is at least
    ``threshold``. An id may appear in several blocks of its scope, linking them transitively.

    Candidate pairs are counted per block first. Most blocks have only one side and need no
    tokenization. Small blocks are compared pairwise, and larger ones use an inverted index.
    """
    pair_counts = (
        items.groupBy(*_BLOCK_KEYS)
        .agg(_pair_count().alias("pairs"))
        .filter("pairs > 0")
    )
    candidates = materialize(
        salted_join(items, pair_counts, _BLOCK_KEYS).select(
            *_BLOCK_KEYS, "is_left", "id", "pairs", tokens.alias("words")
        )
    )
    is_small_block = col("pairs") <= direct_pair_limit
    edges = _direct_edges(candidates.filter(is_small_block), threshold)
    large_block_items = candidates.filter(~is_small_block).drop("pairs")
    if not large_block_items.isEmpty():
        edges = edges.unionByName(_indexed_edges(large_block_items, threshold))
    components = connected_components(edges).withColumnRenamed("node", "id")
    return components.filter(~col("id").startswith(_SHAPE_PREFIX))


def _pair_count() -> Column:
    return count_if("is_left").cast("double") * count_if(~col("is_left"))


def _direct_edges(items: DataFrame, threshold: Fraction) -> DataFrame:
    signature = struct(
        col("id").alias("key"), array_size("words").alias("size"), "words"
    )
    non_empty_items = items.filter(array_size("words") > 0)
    left_items = non_empty_items.filter("is_left").select(
        *_BLOCK_KEYS, signature.alias("shape")
    )
    right_items = non_empty_items.filter("NOT is_left").select(
        *_BLOCK_KEYS, signature.alias("other_shape")
    )
    return _edges_from_similar_pairs(
        left_items.join(right_items, _BLOCK_KEYS), threshold
    )


def _indexed_edges(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Build edges that give the same components as an all-pairs comparison, at far lower cost.

    Items that compare identically share one signature (the ``shape`` column). Signatures are only
    compared within the buckets of their rarest tokens (prefix filtering: Chaudhuri, Ganti and
    Kaushik, 2006). Within a bucket, signatures connected by the first pass are not compared again,
    so the cost of a cluster of near-duplicates is linear in its size.
    """
    item_signatures = materialize(_build_shapes(items, threshold))
    postings = materialize(_prefix_postings(item_signatures, threshold))
    buckets = materialize(_build_buckets(postings))
    bucket_postings = salted_join(postings, buckets, _BUCKET_KEYS)

    pivot = when(col("is_left"), col("right_pivot")).otherwise(col("left_pivot"))
    edges = _edges_from_similar_pairs(
        bucket_postings.withColumn("other_shape", pivot), threshold
    )
    # If either side of a bucket has a single signature, the pivot pass already covered every pair.
    needs_second_pass = least("lefts", "rights") > 1
    if not buckets.filter(needs_second_pass).isEmpty():
        edges = materialize(edges)
        pairs = _remaining_candidate_pairs(
            bucket_postings.filter(needs_second_pass),
            connected_components(edges),
            threshold,
        )
        edges = edges.unionByName(_edges_from_similar_pairs(pairs, threshold))

    edges = materialize(edges)
    matched_keys = edges.select(explode(array("src", "dst")).alias("dst")).distinct()
    membership_edges = item_signatures.select(
        "scope", col("id").alias("src"), col("shape.key").alias("dst")
    )
    return edges.unionByName(
        salted_join(membership_edges, matched_keys, ["dst"], "left_semi")
    )


def _build_shapes(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each item's signature: its size and its tokens found on both sides, rarest first."""
    tokens = items.select(
        "*", array_size("words").alias("size"), explode("words").alias("word")
    ).drop("words")
    shared_tokens = (
        tokens.groupBy(*_BUCKET_KEYS)
        .agg(_pair_count().alias("pairs"))
        .filter("pairs > 0")
    )
    tokens_by_rarity = sort_array(collect_list(struct("pairs", "word")))["word"]
    pruned_items = (
        salted_join(tokens, shared_tokens, _BUCKET_KEYS)
        .groupBy("scope", "block", "is_left", "id", "size")
        .agg(tokens_by_rarity.alias("words"))
        .filter(array_size("words") >= _min_overlap(col("size"), threshold))
    )
    digest = sha2(to_json(struct("scope", "block", "is_left", "size", "words")), 256)
    signature = struct(concat(lit(_SHAPE_PREFIX), digest).alias("key"), "size", "words")
    return pruned_items.select(
        "scope", "block", "is_left", "id", signature.alias("shape")
    )


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    return ceil(size * threshold.numerator / threshold.denominator).cast("int")


def _prefix_postings(item_signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each signature by the shortest token prefix that similar signatures must overlap on."""
    tokens = col("shape.words")
    prefix_length = array_size(tokens) - _min_overlap(col("shape.size"), threshold) + 1
    return (
        item_signatures.drop("id")
        .distinct()
        .withColumn("word", explode(F.slice(tokens, 1, prefix_length)))
    )


def _build_buckets(postings: DataFrame) -> DataFrame:
    """Return the buckets with signatures on both sides, with a count and a pivot per side."""
    is_left = col("is_left")
    signature = col("shape")
    return (
        postings.groupBy(*_BUCKET_KEYS)
        .agg(
            count_if(is_left).alias("lefts"),
            count_if(~is_left).alias("rights"),
            F.min(when(is_left, signature)).alias("left_pivot"),
            F.min(when(~is_left, signature)).alias("right_pivot"),
        )
        .filter(least("lefts", "rights") > 0)
    )


def _remaining_candidate_pairs(
    bucket_postings: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate each bucket's candidate pairs, skipping those within its largest component.

    Large buckets are split into tiles to distribute their comparisons across tasks. Each token
    flips one bit of a 64-bit bitmap, so the Hamming distance is a lower bound on the number of
    differing tokens. This prunes most pairs without reading their tokens (Sandes, Teodoro and Melo,
    "Bitmap Filter", 2017).
    """
    bitmap_sql = "aggregate(shape.words, 0L, (bits, word) -> bits ^ shiftleft(1L, hash(word) & 63))"
    labelled_postings = materialize(
        bucket_postings.drop("left_pivot", "right_pivot")
        .withColumn("node", col("shape.key"))
        .withColumn("bits", expr(bitmap_sql))
        .withColumn("slack", _mismatch_budget(col("shape"), threshold))
        .join(components, ["scope", "node"], "left")
        .withColumn("component", coalesce("component", "node"))
    )
    largest_components = (
        labelled_postings.groupBy(*_BUCKET_KEYS, "component")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(F.max(struct("count", "component"))["component"].alias("largest"))
    )
    signatures = salted_join(
        labelled_postings, materialize(largest_components), _BUCKET_KEYS
    )
    is_left = col("is_left")
    is_outside_largest = col("component") != col("largest")
    join_keys = [*_BUCKET_KEYS, "tile"]

    def generate_pairs(
        probe_filter: Column, target_filter: Column, target_count_col: str
    ) -> DataFrame:
        num_tiles = ceil(col(target_count_col) / _TILE_SIZE)
        probe_tiles = explode(sequence(lit(0), num_tiles - 1)).alias("tile")
        target_tile = pmod(xxhash64("node"), num_tiles).alias("tile")
        comparison_cols = ["shape", "component", "bits", "slack"]
        probes = signatures.filter(probe_filter).select(
            *_BUCKET_KEYS, probe_tiles, *comparison_cols
        )
        target_cols = [col(name).alias(f"other_{name}") for name in comparison_cols]
        return (
            probes.join(
                signatures.filter(target_filter).select(
                    *_BUCKET_KEYS, target_tile, *target_cols
                ),
                join_keys,
            )
            .filter("bit_count(bits ^ other_bits) <= slack + other_slack")
            .filter("component <> other_component")
        )

    return union_all(
        [
            generate_pairs(is_left & is_outside_largest, ~is_left, "rights"),
            generate_pairs(
                ~is_left & is_outside_largest, is_left & ~is_outside_largest, "lefts"
            ),
        ]
    )


def _mismatch_budget(signature: Column, threshold: Fraction) -> Column:
    """Return a signature's slack. A similar pair differs by at most its total slack in tokens."""
    min_match_ratio = 2 * threshold / (1 + threshold)
    min_matches = floor(
        signature["size"] * min_match_ratio.numerator / min_match_ratio.denominator
    )
    return array_size(signature["words"]) - min_matches


def _edges_from_similar_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return an edge from ``shape`` to ``other_shape`` for each pair that meets ``threshold``."""
    signature = col("shape")
    other_signature = col("other_shape")
    overlap = array_size(array_intersect(signature["words"], other_signature["words"]))
    scaled_min_overlap = (
        signature["size"] + other_signature["size"]
    ) * threshold.numerator
    similar_pairs = pairs.filter(
        overlap * (threshold.numerator + threshold.denominator) >= scaled_min_overlap
    )
    return similar_pairs.select(
        "scope", signature["key"].alias("src"), other_signature["key"].alias("dst")
    )
