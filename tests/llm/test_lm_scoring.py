import math
import os
import struct
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents_df
from tests.support import sample_rows
from tripmart.llm import plans
from tripmart.llm.lattice import Lattices, Vocabulary, read_piece_scores
from tripmart.llm.lm_scoring import score_documents

_WEIGHTS = {
    " ": 4,
    "a": 5,
    "b": 3,
    "ab": 2,
    "ba": 1,
    " a": 2,
    " ab": 1,
    "abab": 1,
    " \n": 1,
}
PIECES = {piece.encode(): math.log(weight / 20) for piece, weight in _WEIGHTS.items()}


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def public_pieces():
    return read_piece_scores(model_file())


def count_tokens(texts) -> Counter:
    tokenized = (
        brute_force.split_words(brute_force.lower(text or "")) for text in texts
    )
    return Counter(token for words in tokenized for token in [*words, None])


def assert_word_model_scores(scored_rows, rows, counts):
    columns = ("n_tokens", "n_known", "train_tokens", "base_score")
    expected = [
        (str(i), *brute_force.word_model_scores(text or "", counts)) for i, text in rows
    ]
    actual = [
        (str(row.doc_id), *(row[name] for name in columns)) for row in scored_rows
    ]
    assert sorted(actual) == [pytest.approx(row) for row in sorted(expected)]


def piece_record(piece, score, kind=1):
    """Serialize one SentencePiece model entry. ``kind`` is 1 for NORMAL or 2 for UNKNOWN."""
    encoded = piece.encode()
    fields = b"\x0a%c%s\x15%s\x18%c" % (
        len(encoded),
        encoded,
        struct.pack("<f", score),
        kind,
    )
    return b"\x0a%c%s" % (len(fields), fields)


def test_reading_unigram_model_preserves_probability_ratios(tmp_path):
    # Synthetic vocabulary for this test.
    scores = {"▁a": -1.25, "b": -2.5, "▁ab": -4.75}
    records = [
        piece_record("<unk>", 0, kind=2),
        *map(piece_record, scores, scores.values()),
    ]
    (tmp_path / "unigram.model").write_bytes(b"".join(records))
    pieces = read_piece_scores(str(tmp_path / "unigram.model"))
    log_ratios = [pieces[piece] - pieces[b" a"] for piece in (b"b", b" ab", b"z")]
    assert log_ratios == pytest.approx([-1.25, -3.5, -3.5])
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=9), min_size=1, max_size=6))
def test_lattices_match_brute_force_segmentation(words):
    vocabulary = Vocabulary(PIECES)
    lattices = Lattices(vocabulary, [word.encode() for word in words])
    log_probs, piece_counts = [], Counter()
    for count, word in enumerate(words, 1):
        paths = list(brute_force.segmentations(f" {word}".encode(), PIECES))
        weights = [math.exp(sum(PIECES[piece] for piece in path)) for path in paths]
        log_probs.append(math.log(sum(weights)))
        for path, weight in zip(paths, weights):
            for piece in path:
                piece_counts[piece] += count * weight / sum(weights)
    assert lattices.log_probabilities(vocabulary.scores) == pytest.approx(log_probs)
    actual = lattices.expected_uses(vocabulary.scores, np.arange(len(words)) + 1)
    assert actual == pytest.approx([piece_counts[piece] for piece in PIECES])


def test_converts_vocabulary_ranks_to_probabilities(public_pieces):
    assert sum(map(math.exp, public_pieces.values())) == pytest.approx(1)
    assert public_pieces[b" the"] > public_pieces[b" river"] > public_pieces[b"\xff"]


def test_reading_log_probability_scores_preserves_ratios(monkeypatch):
    def fake_get_score(model, piece_id):
        return -2.5 if model.id_to_piece(piece_id) == "▁river" else -9.25

    monkeypatch.setattr(SentencePieceProcessor, "get_score", fake_get_score)
    pieces = read_piece_scores(model_file())
    assert pieces[b" river"] - pieces[b" the"] == pytest.approx(6.75)


def test_document_score_marginalizes_over_all_segmentations(spark):
    rows = [(1, "abab AB"), (2, " a\tba\n\nb "), (3, ""), (4, None)]
    scored_df = score_documents(
        make_documents_df(spark, rows), Vocabulary(PIECES), lit(False)
    )
    actual = scored_df.orderBy("doc_id").collect()
    expected = [brute_force.marginal_log10(text or "", PIECES) for _, text in rows]
    assert [row.vocabulary_score for row in actual] == pytest.approx(expected)
    assert [row.score for row in actual] == pytest.approx(expected)
    assert {(row.train_tokens, row.n_known) for row in actual} == {(0, 0)}


def test_edge_case_scores_match_brute_force_with_low_broadcast_limit(
    spark, public_pieces
):
    rows = corpora.edge_case_rows()
    docs = corpora.with_conflicting_columns(make_documents_df(spark, rows))
    is_training = col("doc_id") != 909
    actual = score_documents(
        docs, Vocabulary(public_pieces), is_training, 1, 20
    ).collect()
    assert_word_model_scores(
        actual, rows, count_tokens(t for i, t in rows if i not in (909, None))
    )
    assert all(-math.inf < row.score < 0 for row in actual)
    assert corpora.preserves_other_columns(actual, "score")


def test_empty_input_returns_no_scores(spark):
    scored_df = score_documents(
        make_documents_df(spark, []), Vocabulary(PIECES), lit(True)
    )
    assert scored_df.select("score").collect() == []


def test_scores_full_sample_and_ranks_held_out_prose_above_spam(spark, small_dir):
    rows = corpora.sample_documents(small_dir)
    held_out_ids = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1}
    actual = plans.language_model_scores(spark, small_dir).collect()
    assert_word_model_scores(
        actual, rows, count_tokens(t for i, t in rows if i not in held_out_ids)
    )
    held_out_rows = [row for row in actual if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert all(row.score > row.vocabulary_score for row in held_out_rows)

    high_quality_ids = {
        label["doc_id"]
        for label in sample_rows(small_dir, "labels")
        if label["quality"]
    }
    spam_ids = {doc_id for doc_id, text in rows if "$$$" in text}
    score_per_token = {row.doc_id: row.score / row.n_tokens for row in actual}
    assert mean(score_per_token[i] for i in high_quality_ids & held_out_ids) > max(
        score_per_token[i] for i in spam_ids
    )
