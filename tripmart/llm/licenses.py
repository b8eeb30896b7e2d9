"""Detect license texts and notices using the Dice coefficient of word bigrams.

A notice is usually a small part of a document, so every contiguous word sequence is a candidate
passage. A passage with a bigrams and a template with b bigrams can reach the threshold t only if
a / b lies between t / (2 - t) and its inverse. This length filter prunes the templates for each
passage and bounds the passage length. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, filterfalse, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tripmart.llm.corpus import apply_text_udf, expand_struct
from tripmart.llm.license_templates import TEMPLATES

MIN_DICE = 0.8
UNIDENTIFIED = "LicenseRef-Unidentified"
MAX_TEMPLATE_CHARACTERS = 4_000_000
_ROUNDING_SLACK = 1e-9

# Lowercases A-Z and replaces every byte except ASCII letters and digits with a space.
_NORMALIZATION_TABLE = bytes(
    b if bytes([b]).isalnum() else 32 for b in range(256)
).lower()
# Words that variants of the same notice often add or omit.
_STOP_WORDS = frozenset(b"a an the v version".split())
_VERSION_PREFIX = re.compile(rb"v(?=[0-9])")
_WORD = re.compile(rb"\S+")
_CLAUSE = re.compile(r"\S[^\n]*?(?:[.,!?;:|](?=\s)|$)", re.MULTILINE)
_KEY_PHRASE = re.compile(rb"\[\[(.*?)\]\]", re.DOTALL)
_MATCHES_SCHEMA = "array<struct<start: int, end: int, license: string, dice: double>>"


class _Template(NamedTuple):
    size: int
    license: str
    bigrams: Counter
    key_phrases: list[bytes]


class _Match(NamedTuple):
    start: int
    end: int
    license: str
    dice: float


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add ``licenses``: code point spans with ``license`` and ``dice``, sorted by start offset.

    ``templates`` are (identifier, text) pairs. They are serialized with each task, so their total
    size is capped. Documents and templates are normalized to lowercase ASCII words: articles are
    removed, "licence" becomes "license", and "v3" or "version 3" becomes "3". Bigrams are compared
    as multisets.

    A template may mark key phrases, such as a name and version, as ``[[MIT]]``. A similar passage
    that is missing a key phrase is assumed to refer to a different license and is reported as
    ``UNIDENTIFIED``.

    Overlaps are resolved by preferring identified matches, then those aligned to clause or line
    boundaries, then by highest score, longest span, earliest start and identifier. Null or empty
    texts and templates with fewer than two words never match. Rows are scanned independently,
    empty input returns an empty DataFrame, and an existing ``licenses`` column is overwritten.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters at a time"
        )
    matches = apply_text_udf(
        _Matcher(templates, min_dice).best_matches, _MATCHES_SCHEMA
    )
    return expand_struct(docs, struct(matches.alias("licenses")))


def _clean_text(text: bytes) -> bytes:
    """Normalize text to words and spaces, preserving word offsets."""
    return _VERSION_PREFIX.sub(
        b" ", text.translate(_NORMALIZATION_TABLE).replace(b"licence", b"license")
    )


def _tokenize(text: bytes) -> Iterator[bytes]:
    return filterfalse(_STOP_WORDS.__contains__, _clean_text(text).split())


def _join_padded(words: Iterable[bytes]) -> bytes:
    """Join and pad words with spaces so that substring searches match only whole words."""
    return b" ".join([b"", *words, b""])


def _parse_template(license_id: str, text: bytes) -> _Template:
    bigrams = Counter(pairwise(_tokenize(text)))
    key_phrases = [
        _join_padded(_tokenize(phrase)) for phrase in _KEY_PHRASE.findall(text)
    ]
    return _Template(bigrams.total(), license_id, bigrams, key_phrases)


def _match_sort_key(found: tuple[_Match, bool]) -> tuple:
    match, splits_clause = found
    return (
        match.license == UNIDENTIFIED,
        splits_clause,
        -match.dice,
        match.start - match.end,
        match,
    )


class _Matcher:
    def __init__(self, templates: Iterable[tuple[str, str]], min_dice: float) -> None:
        self._min_dice = min_dice
        self._ratio = min_dice / (2 - min_dice) * (1 - _ROUNDING_SLACK)
        self._templates = [
            _parse_template(name, text.encode()) for name, text in templates
        ]
        # Prefix filter: a match must contain one of any max_missing + 1 template bigrams. Index
        # only the longest as anchors, since they are rare in prose.
        self._signalled = defaultdict(set)
        for template_idx, template in enumerate(self._templates):
            max_missing = template.size - math.ceil(self._ratio * template.size)
            longest = sorted(
                template.bigrams.elements(), key=lambda pair: -len(b"".join(pair))
            )
            for pair in longest[: max_missing + 1]:
                self._signalled[pair].add(template_idx)

    def best_matches(self, data: bytes) -> list[_Match]:
        if self._signalled.keys().isdisjoint(pairwise(_tokenize(data))):
            return []
        text = data.decode(errors="replace")
        covered, selected = bytearray(len(text)), []
        for match, _ in sorted(self._matches(text), key=_match_sort_key):
            if covered.find(1, match.start, match.end) < 0:
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                selected.append(match)
        return sorted(selected)

    def _matches(self, text: str) -> Iterator[tuple[_Match, bool]]:
        """Yield (match, splits_clause) for similar passages around each template's anchors."""
        words, spans, bounds = _tokenize_with_spans(text)
        anchors_by_template = defaultdict(list)
        for pos, pair in enumerate(pairwise(words)):
            for template_idx in self._signalled.get(pair, ()):
                anchors_by_template[template_idx].append(pos)

        for template_idx, anchors in anchors_by_template.items():
            size, name, bigrams, key_phrases = self._templates[template_idx]
            min_len = math.ceil(size * self._ratio)
            max_len = int(size / self._ratio)
            # Mid-clause, trimming a first or last word that is not in the template raises the score.
            vocabulary = set().union(*bigrams)
            for start in _find_candidate_starts(
                words, anchors, bigrams, min_len, max_len
            ):
                if start not in bounds and words[start] not in vocabulary:
                    continue
                overlap = _cumulative_bigram_overlap(
                    words[start : start + max_len + 1], bigrams
                )
                for length in range(min_len, len(overlap)):
                    dice = 2 * overlap[length] / (length + size)
                    last = start + length
                    if dice >= self._min_dice and (
                        last + 1 in bounds or words[last] in vocabulary
                    ):
                        passage = (
                            _join_padded(words[start : last + 1])
                            if key_phrases
                            else b""
                        )
                        label = (
                            name
                            if all(key in passage for key in key_phrases)
                            else UNIDENTIFIED
                        )
                        splits_clause = start not in bounds or last + 1 not in bounds
                        yield _Match(
                            spans[start][0], spans[last][1], label, dice
                        ), splits_clause


def _tokenize_with_spans(text: str) -> tuple[list[bytes], list[list[int]], set[int]]:
    """Return the words, their spans, and the word indices of clause boundaries.

    The spans of a clause's first and last words are extended to include its punctuation.
    """
    cleaned = _clean_text(text.encode("ascii", errors="replace"))
    words, spans, bounds = [], [], {0}
    for clause in _CLAUSE.finditer(text):
        first = len(words)
        if tokens := [
            w
            for w in _WORD.finditer(cleaned, *clause.span())
            if w[0] not in _STOP_WORDS
        ]:
            words += (token[0] for token in tokens)
            spans += (list(token.span()) for token in tokens)
            spans[first][0], spans[-1][1] = clause.span()
            bounds.add(len(words))
    return words, spans, bounds


def _find_candidate_starts(
    words: Sequence[bytes],
    anchors: Iterable[int],
    bigrams: Counter,
    min_hits: int,
    max_len: int,
) -> Iterator[int]:
    """Yield the word indices at which a match could start.

    The next ``max_len`` bigrams must include an anchor and at least ``min_hits`` of ``bigrams``.
    """
    next_start = 0
    for pos in anchors:
        first, next_start = max(next_start, pos - max_len + 1), pos + 1
        in_template = (
            pair in bigrams for pair in pairwise(words[first : pos + max_len + 1])
        )
        hits = list(accumulate(in_template, initial=0))
        for i in range(next_start - first):
            if hits[min(i + max_len, len(hits) - 1)] - hits[i] >= min_hits:
                yield first + i


def _cumulative_bigram_overlap(words: Sequence[bytes], bigrams: Counter) -> list[int]:
    """For each n, count the multiset overlap of ``bigrams`` and the first n bigrams of ``words``."""
    remaining, overlap = dict(bigrams), [0]
    for pair in pairwise(words):
        remaining[pair] = remaining.get(pair, 0) - 1
        overlap.append(overlap[-1] + (remaining[pair] >= 0))
    return overlap
