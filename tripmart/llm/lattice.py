"""Unigram language model over a fixed subword vocabulary, with batched segmentation lattices.

Pieces are UTF-8 byte strings, and a leading space marks the start of a word. Pieces contain no
other spaces, so they never cross a word boundary. A text's probability is therefore the product of
its word probabilities, and each distinct word in a corpus needs only one lattice.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import sentencepiece

# End-of-text token. It is whitespace, so it cannot collide with a word.
END = "\n"
_END_PIECE = f" {END}".encode()
_USABLE_PIECE = re.compile(rb" ?[^\sA-Z]*")


def read_piece_scores(model_file: str) -> dict[bytes, float]:
    """Read natural-log piece probabilities for lowercased text from a SentencePiece model.

    Unigram scores are already log-probabilities. BPE scores are integer ranks and are converted to
    probabilities using Zipf's law. The end token and out-of-vocabulary bytes get the score of the
    rarest piece, so that every text has a segmentation.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    piece_scores = dict.fromkeys((bytes([byte]) for byte in range(256)), scores.min())
    piece_scores |= {
        model.id_to_piece(i).replace("▁", " ").encode(): s for i, s in zip(ids, scores)
    }
    usable_scores = {
        piece: score
        for piece, score in piece_scores.items()
        if _USABLE_PIECE.fullmatch(piece)
    }
    usable_scores[_END_PIECE] = scores.min()
    log_normalizer = np.logaddexp.reduce(list(usable_scores.values()))
    return {
        piece: float(score - log_normalizer) for piece, score in usable_scores.items()
    }


class Vocabulary:
    """Subword vocabulary with per-piece ``scores`` and a trie of the reversed pieces."""

    def __init__(self, scores: Mapping[bytes, float]) -> None:
        self.scores = np.array(list(scores.values()))
        paths = {
            piece[::-1][:length] for piece in scores for length in range(len(piece) + 1)
        }
        states = {
            path: i for i, path in enumerate(sorted(paths, key=lambda p: (len(p), p)))
        }
        self.piece_at = np.full(len(states), -1, np.int32)
        self.piece_at[[states[piece[::-1]] for piece in scores]] = np.arange(
            len(scores)
        )
        # Transition bitmap with one bit per (state, byte). The nth set bit leads to state n.
        transitions = np.array(
            [states[path[:-1]] << 8 | path[-1] for path in states if path], np.uint64
        )
        self._bits = np.zeros(4 * len(states), np.uint64)
        np.bitwise_or.at(self._bits, transitions >> 6, 1 << (transitions & 63))
        popcounts = np.bitwise_count(self._bits).astype(np.int64)
        self._earlier_bits = popcounts.cumsum() - popcounts

    def step(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by its byte of ``data``. Return matching indices and next states."""
        bitmap_indices = 4 * states + (data >> 6)
        prefix_bits = self._bits[bitmap_indices] << (63 - (data & 63))
        active = np.flatnonzero(prefix_bits.view(np.int64) < 0)
        next_states = self._earlier_bits[bitmap_indices[active]] + np.bitwise_count(
            prefix_bits[active]
        )
        return active, next_states


class Lattices:
    """Segmentation lattices for a batch of words. Every input byte must be a vocabulary piece.

    Nodes are byte boundaries and edges are pieces. Nodes are ordered by depth within their word and
    edges by target node, so each dynamic programming step is vectorized across all words.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]) -> None:
        # Each node is the position after a byte. No piece contains a tab, so tabs end trie matches.
        data = np.frombuffer(b"\t " + b"\t ".join(words), np.uint8)
        word_starts = np.flatnonzero(data == ord("\t"))
        node_counts = np.diff(word_starts, append=len(data))
        depths = np.arange(len(data)) - np.repeat(word_starts, node_counts)
        offsets = np.argsort(
            depths.astype(np.min_scalar_type(node_counts.max())), kind="stable"
        )
        node_by_offset = np.empty_like(offsets)
        node_by_offset[offsets] = np.arange(len(data))

        end_nodes = np.arange(len(data))
        states = np.zeros_like(offsets)
        matches = []
        while end_nodes.size:
            active, states = vocabulary.step(
                states, data[offsets[end_nodes] - len(matches)]
            )
            end_nodes = end_nodes[active]
            piece_ids = vocabulary.piece_at[states]
            matches.append((end_nodes[piece_ids >= 0], piece_ids[piece_ids >= 0]))
        targets, piece_ids = map(np.concatenate, zip(*matches))
        lengths = np.repeat(
            np.arange(len(matches)) + 1, [len(nodes) for nodes, _ in matches]
        )
        order = np.argsort(targets, kind="stable")
        self._targets = targets[order]
        self._pieces = piece_ids[order]
        self._sources = node_by_offset[offsets[self._targets] - lengths[order]]
        self._first_edge = np.append(
            0, np.bincount(targets, minlength=len(data)).cumsum()
        )
        self._depth_ends = np.bincount(depths).cumsum().tolist()
        self._lasts = node_by_offset[word_starts + node_counts - 1]

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's natural-log probability, marginalized over all segmentations."""
        return self._forward(scores)[self._lasts]

    def expected_uses(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the frequencies in ``word_counts``.

        The backward pass propagates counts from each word's final node, splitting them across
        incoming edges in proportion to their forward probability.
        """
        log_alpha = self._forward(scores)
        edge_counts = np.exp(
            log_alpha[self._sources] + scores[self._pieces] - log_alpha[self._targets]
        )
        node_counts = np.zeros(len(log_alpha))
        node_counts[self._lasts] = word_counts
        for end, start in pairwise(reversed(self._depth_ends)):
            edges = slice(self._first_edge[start], self._first_edge[end])
            edge_counts[edges] *= node_counts[self._targets[edges]]
            np.add.at(node_counts, self._sources[edges], edge_counts[edges])
        return np.bincount(self._pieces, edge_counts, len(scores))

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        """Return each node's forward log-probability over all paths from the start of its word."""
        weights = scores[self._pieces]
        log_alpha = np.zeros(len(self._first_edge) - 1)
        for start, end in pairwise(self._depth_ends):
            edge_offsets = self._first_edge[start:end]
            edges = slice(edge_offsets[0], self._first_edge[end])
            path_scores = log_alpha[self._sources[edges]] + weights[edges]
            log_alpha[start:end] = np.logaddexp.reduceat(
                path_scores, edge_offsets - edges.start
            )
        return log_alpha
