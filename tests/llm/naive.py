"""Unoptimized reference implementations of the corpus operators in plain Python."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np

BASE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    """Return the distinct word shingles, lowercasing ASCII letters only."""
    words = [word.lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> list[tuple]:
    """Cluster by Jaccard similarity and return (doc ID, shingle count, component, keep) rows."""
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and Fraction(overlap, len(shingles[left] | shingles[right]))
        >= Fraction(threshold)
    ]
    components = find_connected_components(list(shingles), edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    ]


def find_duplicate_word_positions(
    texts: dict[int, str | None], ngram_size: int
) -> dict[int, set[int]]:
    """Return the word positions covered by n-grams that also occur in a lower-ID document."""
    seen, duplicate_positions = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        starts = (start for start, ngram in enumerate(ngrams) if ngram in seen)
        duplicate_positions[doc_id] = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        seen.update(ngrams)
    return duplicate_positions


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each PII span that is detectable without context."""

    def is_valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(float(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in BASE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def normalize_text(text: str | None) -> str:
    """Normalize text to lowercase alphanumeric tokens separated by single spaces."""
    return " ".join(
        "".join(c.lower()[0] if c.isalnum() else " " for c in text or "").split()
    )


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from a passage to any substring, via the full DP matrix."""
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for passage_char in map(ord, passage):
        row = np.append(
            row[0] + 1,
            np.minimum(row[:-1] + (code_points != passage_char), row[1:] + 1),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for secrets matching known patterns, sorted by start offset."""
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            rf"""(?ai)({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def bm25_top_k(
    texts: dict, queries: dict, k: int = 10, k1: int = 8, b: int = 75
) -> list:
    """Return the top-k (query ID, rank, doc ID, score) rows per query using brute-force BM25."""

    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    docs = {
        doc_id: doc_terms
        for doc_id, text in texts.items()
        if (doc_terms := count_terms(text))
    }
    total_terms = sum(doc_terms.total() for doc_terms in docs.values())
    doc_freq = Counter(term for doc_terms in docs.values() for term in doc_terms)

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 100 - b + b * doc_terms.total() * len(docs) // total_terms
        return sum(
            query_freq
            * math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + k1 * length_norm))
            for term, query_freq in query_terms.items()
        )

    rows = []
    for query_id, query_terms in zip(queries, map(count_terms, queries.values())):
        top_k = sorted(
            (-score(query_terms, doc_terms), doc_id)
            for doc_id, doc_terms in docs.items()
        )[:k]
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows
