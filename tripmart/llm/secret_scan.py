"""Secret detection using known credential patterns and character-level randomness scoring.

Two first-order character Markov models are trained from labelled strings, one on random strings and
one on ordinary identifiers. A long token is reported if it is clearly more likely under the first.
Counting and scanning run as built-in Spark functions, and scanning needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    initcap,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sha1,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    xxhash64,
)

from tripmart.llm import spans
from tripmart.llm.arrays import array_literal, let
from tripmart.llm.corpus import text_or_empty, expand_struct

MIN_TOKEN_LENGTH = 16
MIN_LOG_RATIO = 0.5
MAX_SAMPLE_DOCUMENTS = 500
MAX_SAMPLES = 20_000

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
SECRET_PATTERNS = {
    "assign": _ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

# Valid token characters, grouped by class.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_NUM_CHAR_CODES = 128


def generate_training_samples(
    docs: DataFrame,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_samples: int = MAX_SAMPLES,
) -> DataFrame:
    """Generate synthetic training samples (``token``, ``is_random``) from an unlabelled corpus.

    Up to ``max_samples`` word trigrams are sampled by hash from up to ``max_documents`` document
    ids. Each yields an identifier in a common naming convention and a random string, which is the
    trigram's digest in a common key encoding.
    """
    sampled_ids_df = (
        docs.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    ids = {doc_id for (doc_id,) in sampled_ids_df.collect()}
    # The IN predicate is pushed down to the scan, which can then skip most of the texts.
    is_sampled = col("doc_id").isin(ids - {None})
    sampled_df = docs.filter(
        is_sampled | isnull("doc_id") if None in ids else is_sampled
    )
    trigrams = regexp_extract_all(
        "text", lit(r"\b[A-Za-z]++ [A-Za-z]++ [A-Za-z]++\b"), 0
    )
    phrases_df = sampled_df.select(explode(trigrams).alias("run")).select(
        lower("run").alias("phrase")
    )
    sampled_phrases_df = (
        phrases_df.distinct().orderBy(xxhash64("phrase"), "phrase").limit(max_samples)
    )

    def pick_variant(variants: Sequence[Column], is_random: bool) -> Column:
        token = array(*variants)[crc32("phrase") % len(variants)]
        return struct(token.alias("token"), lit(is_random).alias("is_random"))

    phrase = col("phrase")
    pair = array(
        pick_variant(_generate_identifiers(phrase), False),
        pick_variant(_generate_random_strings(phrase), True),
    )
    return sampled_phrases_df.select(inline(pair))


def fit_log_ratios(samples: DataFrame) -> list[float]:
    """Train both models on ``samples`` (``token``, ``is_random``), ignoring rows with nulls.

    Entry 128 * a + b of the result is ln P(b | a, random) - ln P(b | a, ordinary) for the ASCII
    codes a and b. Without samples, all entries are zero.
    """
    bigrams_df = samples.select(
        "is_random", explode(_bigram_indices(col("token"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram_index, count in (
        bigrams_df.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][
            tuple(map(chr, divmod(bigram_index, _NUM_CHAR_CODES)))
        ] = count
    random_probs = _smoothed_transition_probs(counts[True])
    ordinary_probs = _smoothed_transition_probs(counts[False])
    return [
        (
            round(math.log(random_probs[pair] / ordinary_probs[pair]), 4)
            if pair in random_probs
            else 0.0
        )
        for pair in product(map(chr, range(_NUM_CHAR_CODES)), repeat=2)
    ]


def find_secrets(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_length: int = MIN_TOKEN_LENGTH,
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add ``secrets``: spans with ``kind`` and ``score``, sorted by start, then in the order below.

    - ``assign``: a name such as password or token, with an assigned value of 12 or more characters.
    - ``access``: an access key id of 18 or more characters.
    - ``hex``: 16 or more lower-case hexadecimal digits.
    - ``random``: a token of ``min_length`` or more whose score, the mean log-ratio of its character
      bigrams, is at least ``min_log_ratio``. The other kinds have a null score.

    Only spans of different kinds can overlap. Null or empty text yields no spans. Rows are scanned
    independently, empty input gives empty output, and an existing ``secrets`` column is
    overwritten. Use ``spans.redact`` to mask the spans.
    """
    text = text_or_empty()
    ratios = array_literal(log_ratios, "double")

    def score_token(token: Column) -> Column:
        total = aggregate(
            _bigram_indices(token), lit(0.0), lambda acc, index: acc + ratios[index]
        )
        return try_divide(total, length(token) - 1)

    def find_spans(kind: str, pattern: str) -> Column:
        matches = spans.find_match_spans(text, pattern)
        if kind == "assign":
            matches = F.filter(matches, _has_long_value)
        return transform(
            matches,
            lambda match: struct(
                match["start"].alias("start"),
                lit(SECRET_KINDS.index(kind)).alias("order"),
                match["end"].alias("end"),
                lit(kind).alias("kind"),
                (score_token(match["value"]) if kind == "random" else lit(None)).alias(
                    "score"
                ),
            ),
        )

    tokens = find_spans("random", f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
    all_spans = concat(
        *(find_spans(kind, pattern) for kind, pattern in SECRET_PATTERNS.items()),
        F.filter(tokens, lambda token: token["score"] >= min_log_ratio),
    )
    secrets = transform(sort_array(all_spans), lambda span: span.dropFields("order"))
    return expand_struct(docs, struct(secrets.alias("secrets")))


def _has_long_value(match: Column) -> Column:
    return (
        length(regexp_extract(match["value"], _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_LENGTH
    )


def _bigram_indices(token: Column) -> Column:
    """Encode each character bigram (a, b) as 128 * a + b, clamping non-ASCII codes to 127."""
    codes = transform(
        split(token, ""), lambda char: least(F.ascii(char), lit(_NUM_CHAR_CODES - 1))
    )

    def encode_bigrams(arr: Column) -> Column:
        return transform(
            F.slice(arr, 2, size(arr)), lambda b, i: arr[i] * _NUM_CHAR_CODES + b
        )

    return let(codes, encode_bigrams)


def _smoothed_transition_probs(
    counts: Mapping[tuple[str, str], int],
) -> dict[tuple[str, str], float]:
    """Estimate P(b | a) as the average of the character-level and character-class estimates.

    The class estimate keeps words in languages missing from the samples from scoring as random.
    """
    char_to_class = {char: members for members in _CHAR_CLASSES for char in members}
    class_pair_counts = Counter()
    char_totals = Counter()
    class_totals = Counter()
    for a, b in product(char_to_class, repeat=2):
        class_pair_counts[char_to_class[a], char_to_class[b]] += counts[a, b]
        char_totals[a] += counts[a, b]
        class_totals[char_to_class[a]] += counts[a, b]

    def estimate_prob(a: str, b: str) -> float:
        class_prob = (class_pair_counts[char_to_class[a], char_to_class[b]] + 1) / (
            class_totals[char_to_class[a]] + 4
        )
        prior = class_prob / len(char_to_class[b])
        return (prior + (counts[a, b] + prior) / (char_totals[a] + 1)) / 2

    return {pair: estimate_prob(*pair) for pair in product(char_to_class, repeat=2)}


def _generate_identifiers(phrase: Column) -> list[Column]:
    snake_case = translate(phrase, " ", "_")
    pascal_case = translate(initcap(phrase), " ", "")
    suffix = pmod(F.hash(phrase), lit(3000)).cast("string")
    return [
        snake_case,
        upper(snake_case),
        concat_ws("_", snake_case, suffix),
        pascal_case,
        overlay(pascal_case, phrase.substr(1, 1), 1),
        *(translate(phrase, " ", separator) for separator in ("-", "/", "")),
        upper(pascal_case),
    ]


def _generate_random_strings(phrase: Column) -> list[Column]:
    digest = sha1(phrase)
    base64 = F.base64(unhex(sha2(phrase, 256).substr(1, 60)))
    base62 = translate(base64, "+/", "")
    single_case = [upper(base62), lower(base62)]
    return [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        base62,
        *single_case,
    ]
