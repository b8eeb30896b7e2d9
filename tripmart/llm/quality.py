"""Quality filtering using heuristic text metrics and a hashed n-gram likelihood ratio.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets models trusted
documents and another the whole corpus. A document's score is the mean log-ratio of its n-grams, as
in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Everything
here runs as built-in Spark functions, and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    log,
    octet_length,
    pmod,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tripmart.llm.arrays import array_literal, let
from tripmart.llm.corpus import text_or_empty, expand_struct
from tripmart.operators.relational import attach_totals, alias_columns
from tripmart.sources.scratch import materialize

BUCKETS = 1 << 15
MAX_TRUSTED = 200_000
MIN_LOG_RATIO = -0.1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SYMBOLS = "[#*$%&|<>]"
# Sentinel preceding the first word. It cannot collide because words are never empty.
_START_TOKEN = ""
_PSEUDO_COUNT = 8
_PREFIX_LENGTH = 40
_MAX_DUPLICATE_GROUPS = 10_000
_FULL_WEIGHT = 4096
_POSITION_BITS = 32


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = BUCKETS,
    max_trusted: int = MAX_TRUSTED,
) -> list[float]:
    """Return ln(P(bucket | trusted text) / P(bucket | all of ``docs``)) for each bucket.

    The raw model is fit on every document. The target model is fit on those whose ``doc_id`` is in
    ``trusted_ids``, sampled by hash down to at most ``max_trusted`` ids. Both get the same additive
    smoothing at the target's scale, so low-count buckets have little influence. Without any trusted
    text, all log-ratios are zero.
    """
    ids_df = (
        trusted_ids.select("doc_id").distinct().orderBy(xxhash64("doc_id"), "doc_id")
    )
    trusted_df = ids_df.limit(max_trusted).withColumn("trusted", lit(True))
    weighted_df = _with_weights(docs).join(broadcast(trusted_df), "doc_id", "left")
    trusted_weight = (
        when(col("trusted"), col("weight")).otherwise(0).alias("trusted_weight")
    )
    weight_cols = ("weight", "trusted_weight")
    prev_bucket, word_bucket = (
        _hash_bucket(num_buckets, col(name)) for name in ("previous", "word")
    )
    ngrams_df = (
        weighted_df.select(
            "weight", trusted_weight, explode(array(_split_words())).alias("word")
        )
        .withColumn("previous", _shift_right(col("word"), _START_TOKEN))
        .select(*weight_cols, inline(arrays_zip("previous", "word")))
        .withColumn(
            "bucket",
            stack(
                lit(2), word_bucket, _hash_bucket(num_buckets, prev_bucket, word_bucket)
            ),
        )
    )
    counts_df = materialize(
        ngrams_df.groupBy("bucket").agg(
            (F.sum("weight") / _FULL_WEIGHT).alias("raw"),
            (F.sum("trusted_weight") / _FULL_WEIGHT).alias("target"),
        )
    )
    scale_df = counts_df.agg(try_divide(F.sum("target"), F.sum("raw")).alias("scale"))
    expected = col("raw") * col("scale")
    log_ratio = log((col("target") + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT))
    ratio_by_bucket = dict(
        attach_totals(counts_df, scale_df)
        .select("bucket", F.round(log_ratio, 4))
        .collect()
    )
    return [ratio_by_bucket.get(bucket, 0.0) for bucket in range(num_buckets)]


def evaluate_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add each document's metrics, score and filter flags. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their characters and ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``log_ratio``: the mean over unigrams and bigrams. Null for a text without words.
    - ``base_failed``: too few words, or too many repeated ones.
    - ``kept``: not failed, and a score of at least ``min_log_ratio``. The default leaves a margin
      below zero, because scores in a clean corpus are distributed around zero.

    Null or empty text has zero counts and is not kept. Rows are evaluated independently, regardless
    of id. Empty input gives empty output, and existing columns with these names are overwritten.
    """
    text = text_or_empty()
    ratios = array_literal(log_ratios, "double")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def hash_word(word: Column) -> Column:
        return _hash_bucket(len(log_ratios), word)

    def score_ngrams(prev_bucket: Column, word_bucket: Column) -> Column:
        return (
            ratios[word_bucket]
            + ratios[_hash_bucket(len(log_ratios), prev_bucket, word_bucket)]
        )

    def compute_metrics(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOLS)),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _repeated_trigram_words(words, hashes),
        }
        terms = zip_with(
            _shift_right(hashes, hash_word(lit(_START_TOKEN))), hashes, score_ngrams
        )
        total = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
        return struct(
            *alias_columns(
                {name: count.cast("bigint") for name, count in counts.items()}
            ),
            try_divide(total, 2.0 * size(words)).alias("log_ratio"),
        )

    metrics = let(
        _split_words(),
        lambda w: let(transform(w, hash_word), lambda h: compute_metrics(w, h)),
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    meets_threshold = coalesce(col("log_ratio") >= min_log_ratio, lit(False))
    filter_flags = {"base_failed": base_failed, "kept": ~base_failed & meets_threshold}
    return expand_struct(docs, metrics).withColumns(filter_flags)


def _split_words() -> Column:
    # Splitting on a single literal character bypasses the regex engine and is several times faster.
    return array_remove(
        split(regexp_replace(text_or_empty(), r"[\t-\r]", " "), " "), ""
    )


def _hash_bucket(num_buckets: int, *cols: Column) -> Column:
    """Return the hash bucket of a word, or of a bigram given as its two words' buckets."""
    return pmod(F.hash(*cols), lit(num_buckets))


def _shift_right(values: Column, fill_value: Column | str | int) -> Column:
    """Shift an array right by one, prepending ``fill_value`` and dropping the last element."""
    return F.slice(concat(array(lit(fill_value)), values), 1, size(values))


def _with_weights(docs: DataFrame) -> DataFrame:
    """Return each document's id and text with an n-gram ``weight`` that downweights duplicates.

    Heavily duplicated text would dominate the raw model and be rejected as a result. Duplicates and
    most near duplicates share the minimum hash of their sentence prefixes, so documents are grouped
    by it. Each group's total weight is capped at one document or 0.01% of the corpus, whichever is
    greater. Fewer than 10,000 groups can exceed the cap, so their counts are broadcast.
    """

    def hash_prefix(sentence: Column) -> Column:
        prefix = sentence.substr(1, _PREFIX_LENGTH)
        return when(octet_length(sentence) >= _PREFIX_LENGTH, xxhash64(prefix))

    sentences = split(replace(text_or_empty(), lit("\n"), lit(".")), r"\.")
    group_key = coalesce(array_min(transform(sentences, hash_prefix)), xxhash64("text"))
    keyed_df = docs.select("doc_id", "text", group_key.alias("crowd"))
    group_cap = max(1, docs.count() // _MAX_DUPLICATE_GROUPS)
    large_groups_df = materialize(
        keyed_df.groupBy("crowd").count().filter(col("count") > group_cap)
    )
    weight = ceil(_FULL_WEIGHT * group_cap / coalesce("count", lit(group_cap)))
    return keyed_df.join(broadcast(large_groups_df), "crowd", "left").withColumn(
        "weight", weight
    )


def _repeated_trigram_words(words: Column, hashes: Column) -> Column:
    """Count words in repeated trigrams: sort by hash, then verify hash matches by their words."""

    def sort_packed_trigrams(lag1_hashes: Column, lag2_hashes: Column) -> Column:
        def pack(word_hash: Column, pos: Column) -> Column:
            return (
                shiftleft(
                    xxhash64(lag2_hashes[pos], lag1_hashes[pos], word_hash),
                    _POSITION_BITS,
                )
                + pos
            )

        return sort_array(transform(hashes, pack))

    def find_adjacent_matches(
        sorted_values: Column, is_match: Callable[[Column, Column], Column]
    ) -> Column:
        next_values = F.slice(sorted_values, 2, size(sorted_values))
        pairs = zip_with(
            sorted_values, next_values, lambda a, b: when(is_match(a, b), array(a, b))
        )
        return flatten(array_compact(pairs))

    def has_same_hash(a: Column, b: Column) -> Column:
        return shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0

    def unpack_trigram(packed: Column) -> Column:
        # The partial trigrams ending at the first two words are too short to match any other.
        pos = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        trigram = concat_ws(" ", *(get(words, pos - lag) for lag in range(3)))
        return struct(trigram.alias("run"), pos.alias("at"))

    by_hash = let(
        _shift_right(hashes, -1),
        lambda a: let(_shift_right(a, -1), lambda b: sort_packed_trigrams(a, b)),
    )
    candidates = array_distinct(
        let(by_hash, lambda arr: find_adjacent_matches(arr, has_same_hash))
    )
    by_words = sort_array(transform(candidates, unpack_trigram))
    duplicates = let(
        by_words,
        lambda arr: find_adjacent_matches(arr, lambda a, b: a["run"] == b["run"]),
    )
    word_positions = transform(
        duplicates, lambda trigram: array(*(trigram["at"] - lag for lag in range(3)))
    )
    return size(array_distinct(flatten(word_positions)))
