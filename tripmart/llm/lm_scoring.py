"""Score documents with a subword lattice language model and a baseline word unigram model.

Words are counted across the corpus, and each distinct word's lattice is scored once. A document's
score is the sum of its word scores. The most frequent words would be hot keys in a join, so they
are broadcast and looked up map-side. The rest are joined, so the lexicon can be any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    log2,
    octet_length,
)

from tripmart.llm.corpus import join_on_row_key, row_key, text_or_empty
from tripmart.llm.lattice import END, Lattices, Vocabulary
from tripmart.operators.relational import holds, sum_or_zero
from tripmart.sources.scratch import materialize

BROADCAST_WORDS = 400_000
_BROADCAST_BYTES_PER_WORD = 64
_PRIOR_COUNT = 1_000
_TEXT_BATCH_BYTES = 1 << 22
_WORD_BATCH_BYTES = 1 << 15
_SCORE_COLUMNS = ("base_score", "score", "vocabulary_score")
_SUM_COLUMNS = ("n_known", *_SCORE_COLUMNS)


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    adaptation_steps: int = 1,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Score every document, training only on rows where ``is_training`` is true.

    Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
    Null or empty text yields only the end token. Adds the following columns (scores are log10):

    - ``n_tokens``: the number of tokens in the document.
    - ``n_known``: the number of those tokens that appear in the training data.
    - ``train_tokens``: the total number of tokens in the training data.
    - ``vocabulary_score``: the text's probability, summed over all subword segmentations, using
      the vocabulary's original scores.
    - ``score``: the same probability after adapting the scores to the training data with
      ``adaptation_steps`` of expectation maximization (EM). The set of pieces is fixed.
    - ``base_score``: the text's probability under a word unigram model with add-half smoothing.

    Duplicate training rows are each counted. With no training rows, ``score`` equals
    ``vocabulary_score``. Rows with null or duplicate ids are scored individually. Empty input
    returns an empty DataFrame, and existing columns with these names are overwritten.
    """
    counts = materialize(_count_words(docs, is_training))
    n_train, n_distinct = counts.agg(
        sum_or_zero("seen"), count_if(col("seen") > 0)
    ).first()
    adapted_scores = vocabulary.scores
    for _ in range(adaptation_steps):
        adapted_scores = _run_em_step(
            counts.filter(col("seen") > 0), vocabulary, adapted_scores
        )
    unigram_cols = {
        "n_known": (col("seen") > 0).cast("double"),
        "base_score": log10((col("seen") + 0.5) / (n_train + 0.5 * (n_distinct + 1))),
    }
    lexicon = materialize(
        _with_lattice_scores(counts, vocabulary, adapted_scores).withColumns(
            unigram_cols
        )
    )

    frequent = lexicon.filter(
        col("uses") >= _min_broadcast_frequency(counts, broadcast_words)
    )
    partial_sums = materialize(
        _sum_frequent_words(docs, frequent.select("word", *_SUM_COLUMNS).toArrow())
    )
    rare = partial_sums.select("row_key", explode("rare").alias("word")).join(
        lexicon, "word", "left"
    )
    terms = partial_sums.drop("rare").unionByName(
        rare.select("row_key", *_SUM_COLUMNS), allowMissingColumns=True
    )
    n_copies = count("n_tokens")
    doc_scores = terms.groupBy("row_key").agg(
        F.max("n_tokens").alias("n_tokens"),
        (F.sum("n_known") / n_copies).cast("bigint").alias("n_known"),
        lit(n_train).cast("bigint").alias("train_tokens"),
        *((F.sum(name) / n_copies).alias(name) for name in _SCORE_COLUMNS),
    )
    return join_on_row_key(docs, doc_scores, "left")


def _count_words(docs: DataFrame, is_training: Column) -> DataFrame:
    """Count occurrences of each ``word`` in all rows (``uses``) and in training rows (``seen``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, "text", _TEXT_BATCH_BYTES):
            words, token_ids, row_ids = _tokenize(batch["text"])
            train_ids = token_ids[
                batch["training"].to_numpy(zero_copy_only=False)[row_ids]
            ]
            n_train, n_total = (
                np.bincount(ids, minlength=len(words)) for ids in (train_ids, token_ids)
            )
            yield pa.record_batch(
                {"word": words, "seen": n_train, "uses": n_total}
            ).filter(n_total > 0)

    texts = docs.select(
        text_or_empty().alias("text"), holds(is_training).alias("training")
    )
    partial_counts = texts.mapInArrow(
        count_partition, "word string, seen bigint, uses bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("uses").alias("uses")
    )


def _sum_frequent_words(docs: DataFrame, frequent_words: pa.Table) -> DataFrame:
    """Return each row's ``n_tokens``, sums over frequent words, and remaining ``rare`` words."""
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        frequent_words.combine_chunks()
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, "text", _TEXT_BATCH_BYTES):
            words, token_ids, row_ids = _tokenize(batch["text"])
            lookup_idx = pc.index_in(words, lookup_bc.value["word"])
            offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
            columns = {"row_key": batch["row_key"], "n_tokens": np.diff(offsets)}
            for name in _SUM_COLUMNS:
                values = lookup_bc.value[name].take(lookup_idx).fill_null(0).to_numpy()
                columns[name] = np.add.reduceat(values[token_ids], offsets[:-1])
            rare_idx = np.flatnonzero(
                lookup_idx.is_null().to_numpy(zero_copy_only=False)[token_ids]
            )
            rare_words = pa.ListArray.from_arrays(
                rare_idx.searchsorted(offsets), words.take(token_ids[rare_idx])
            )
            yield pa.record_batch(columns | {"rare": rare_words})

    sum_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        sum_partition,
        f"row_key binary, n_tokens bigint, {sum_fields}, rare array<string>",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and row index of each token in order."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = split.flatten().dictionary_encode()
    words = pa.concat_arrays([encoded.dictionary, pa.array([END], texts.type)])
    sizes = split.value_lengths().to_numpy()
    token_ids = np.insert(encoded.indices.to_numpy(), sizes.cumsum(), len(words) - 1)
    row_ids = np.repeat(np.arange(len(texts), dtype=np.int32), sizes + 1)
    is_word = token_ids != words.index("").as_py()
    return words, token_ids[is_word], row_ids[is_word]


def _min_broadcast_frequency(counts: DataFrame, budget: int) -> int:
    """Return the frequency cutoff that keeps words, weighted by length, in the broadcast budget."""
    bucket = ceil(4 * log2("uses")).alias("band")
    weight = ceil(octet_length("word") / _BROADCAST_BYTES_PER_WORD)
    histogram = counts.groupBy(bucket).agg(F.sum(weight), F.max("uses")).collect()
    for _, bucket_weight, max_frequency in sorted(histogram, reverse=True):
        budget -= bucket_weight
        if budget < 0:
            return max_frequency + 1
    return 0


def _run_em_step(
    counts: DataFrame, vocabulary: Vocabulary, scores: np.ndarray
) -> np.ndarray:
    """Run one EM step, using the vocabulary's original scores as the prior."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(scores))
        for batch, lattices in _with_lattices(batches, vocabulary):
            totals += lattices.expected_uses(scores, batch["seen"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(totals), "uses": totals[totals != 0]}
        )

    partial_counts = counts.select("word", "seen").mapInArrow(
        compute_expected_counts, "piece bigint, uses double"
    )
    piece_counts = _PRIOR_COUNT * np.exp(vocabulary.scores)
    for piece, expected in partial_counts.groupBy("piece").sum("uses").collect():
        piece_counts[piece] += expected
    return np.log(piece_counts / piece_counts.sum())


def _with_lattice_scores(
    counts: DataFrame, vocabulary: Vocabulary, adapted_scores: np.ndarray
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lattices in _with_lattices(batches, vocabulary):
            for name, scores in (
                ("score", adapted_scores),
                ("vocabulary_score", vocabulary.scores),
            ):
                log10_probs = lattices.log_probabilities(scores) / math.log(10)
                batch = batch.append_column(name, pa.array(log10_probs))
            yield batch

    schema = f"{counts.schema.toDDL()}, score double, vocabulary_score double"
    return counts.mapInArrow(score_partition, schema)


def _with_lattices(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, Lattices]]:
    for batch in _slice_batches(batches, "word", _WORD_BATCH_BYTES):
        words = batch["word"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        yield batch, Lattices(vocabulary, words)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``column``, not counting each slice's first row."""
    for batch in batches:
        cum_bytes = pc.binary_length(batch[column]).to_numpy().cumsum()
        _, offsets, lengths = np.unique(
            cum_bytes // max_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, lengths)
