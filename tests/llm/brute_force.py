"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from hashlib import sha256

import xxhash

from tests.llm.corpora import Rows

WHITESPACE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def split_words(text: str) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def ngrams(tokens: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def segmentations(data: bytes, pieces: Mapping[bytes, float]) -> Iterator[list[bytes]]:
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in pieces:
            yield from (
                [data[:end], *rest] for rest in segmentations(data[end:], pieces)
            )


def marginal_log10(text: str, pieces: Mapping[bytes, float]) -> float:
    """Return the log10 marginal probability, segmenting the whole text rather than each word."""
    data = "".join(f" {token}" for token in [*split_words(lower(text)), "\n"]).encode()
    paths = segmentations(data, pieces)
    return math.log10(
        sum(math.exp(sum(pieces[piece] for piece in path)) for path in paths)
    )


def word_model_scores(text: str, counts: Counter) -> tuple[int, int, int, float]:
    tokens = [*split_words(lower(text)), None]
    total = counts.total()
    score = sum(
        math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for t in tokens
    )
    return len(tokens), sum(counts[token] > 0 for token in tokens), total, score


def compute_contamination(
    text: str, items: Rows, window: int = 13
) -> tuple[int, int, tuple, bool]:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(value or ""))

    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        if item_words := tokenize(item_text):
            for ngram in ngrams(item_words, min(window, len(item_words))):
                item_ids_by_ngram[ngram].add(item_id)
    words, hits, ids = tokenize(text), set(), set()
    for length in set(map(len, item_ids_by_ngram)):
        for start, ngram in enumerate(ngrams(words, length)):
            if ngram in item_ids_by_ngram:
                hits.update(range(start, start + length))
                ids |= item_ids_by_ngram[ngram]
    return (
        len(words),
        len(hits),
        tuple(sorted(ids - {None})),
        bool(hits) and 20 * len(hits) >= len(words),
    )


def remove_repeated_lines(rows: Rows, select_id=max) -> Counter:
    def normalize(line: str) -> str:
        return lower(line.strip(WHITESPACE))

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(doc_id)
    duplicates = {
        key: ids for key, ids in ids_by_line.items() if len(key) >= 40 and len(ids) >= 5
    }
    canonical_ids = {key: select_id(ids - {None}) for key, ids in duplicates.items()}
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        result[doc_id, len(lines), len(lines) - len(retained), "\n".join(retained)] += 1
    return result


def quality_measures(text: str) -> tuple[int, int, int, int, int, bool]:
    words = split_words(text)
    trigram_counts = Counter(ngrams(words, 3))
    starts = [
        i for i, trigram in enumerate(ngrams(words, 3)) if trigram_counts[trigram] > 1
    ]
    n_repeated = len({start + offset for start in starts for offset in range(3)})
    lines = [line for line in text.split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def _find_spans(text: str, rules: list[tuple]) -> tuple[tuple[str, int, int], ...]:
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def find_known_secrets(text: str) -> tuple[tuple[str, int, int], ...]:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", assignment_pattern, lambda match: len(match[2]) >= 12),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 16),
    ]
    return _find_spans(text, rules)


def find_basic_pii(text: str) -> tuple[tuple[str, int, int], ...]:
    def get_digits(match: re.Match) -> list[int]:
        return [int(char) for char in match[0] if char.isdigit()]

    def is_card(match: re.Match) -> bool:
        luhn_digits = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(get_digits(match)[::-1])
        ]
        return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(get_digits(match)) <= 15,
        ),
    ]
    return _find_spans(text, rules)


def format_spans(spans: tuple[tuple[str, int, int], ...]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def simhash(text: str) -> int:
    words = split_words(lower(text))
    shingles = ngrams(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(
    fingerprints: set[int], max_distance: int = 2
) -> set[frozenset[int]]:
    unvisited, clusters = set(fingerprints), set()
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbors = {
                fp for fp in unvisited if (member ^ fp).bit_count() <= max_distance
            }
            unvisited -= neighbors
            cluster += neighbors
        clusters.add(frozenset(cluster))
    return clusters


def near_duplicate_groups(rows: Rows) -> Counter:
    fingerprints = [(doc_id, simhash(text or "")) for doc_id, text in rows]
    cluster_by_fp = {
        fp: c for c in cluster_fingerprints({h for _, h in fingerprints}) for fp in c
    }

    def min_doc_id(cluster: frozenset[int]) -> int | None:
        return min(
            (i for i, fp in fingerprints if fp in cluster and i is not None),
            default=None,
        )

    return Counter(
        (doc_id, f"{fp:016x}", min_doc_id(cluster_by_fp[fp]))
        for doc_id, fp in fingerprints
    )
