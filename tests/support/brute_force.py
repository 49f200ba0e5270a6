"""Brute-force reference search in plain Python that scans every document for each query.

Each search returns a dictionary mapping matching document IDs to their scores.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import product

import regex

Hits = dict[int, float]


def tokens(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{M}\p{N}_]+(?:['.][\p{L}\p{M}\p{N}_]+)*", (text or "").lower()
    )


def tokenize_unspaced(text: str | None) -> list[str]:
    parts = regex.split(r"([\p{Han}\p{Hiragana}]|[\p{Katakana}ー]+)", text or "")
    return [
        token
        for n, part in enumerate(parts)
        for token in ([part] if n % 2 else tokens(part))
    ]


def edit_distance(source: str, target: str, swaps: bool = False) -> int:
    rows = [list(range(len(target) + 1))]
    for i, a in enumerate(source, 1):
        prev_row, row = rows[-1], [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
            if swaps and min(i, j) > 1 and (a, b) == (target[j - 2], source[i - 2]):
                row[j] = min(row[j], rows[-2][j - 2] + 1)
        rows.append(row)
    return rows[-1][-1]


def min_slop(terms: list[str], words: list[str]) -> float:
    term_positions = [
        [i for i, word in enumerate(words) if word == term] for term in terms
    ]
    matches = (
        positions
        for positions in product(*term_positions)
        if len(set(positions)) == len(terms)
    )
    match_offsets = (
        [position - i for i, position in enumerate(match)] for match in matches
    )
    return min(
        (max(offsets) - min(offsets) for offsets in match_offsets if offsets),
        default=math.inf,
    )


def combine_boolean_hits(
    must: Sequence[Hits] = (),
    should: Sequence[Hits] = (),
    must_not: Sequence[Hits] = (),
) -> Hits:
    scoring_clauses = [*must, *should]
    return {
        doc: sum(hits.get(doc, 0) for hits in scoring_clauses)
        for doc in set().union(*scoring_clauses)
        if all(doc in hits for hits in must)
        and not any(doc in hits for hits in must_not)
    }


def boost_hits(hits: Hits, weight: float) -> Hits:
    return {doc: weight * score for doc, score in hits.items()}


def rank_hits(hits: Hits, k: int) -> list[tuple[int, int, float]]:
    """Return the rank, document ID and rounded score of the top k hits."""
    top_k = sorted((-round(score, 6), doc) for doc, score in hits.items())[:k]
    return [
        (rank, doc, float(abs(neg_score)))
        for rank, (neg_score, doc) in enumerate(top_k, 1)
    ]


class ReferenceField:
    """Reference search and BM25 scoring over a single field of all documents."""

    def __init__(self, texts: dict[int, str | None], tokenizer: Callable = tokens):
        self.words = {doc: tokenizer(text) for doc, text in texts.items()}
        self.df = Counter(term for words in self.words.values() for term in set(words))
        lengths = [len(words) for words in self.words.values() if words]
        self.n = len(lengths)
        self.avgdl = sum(lengths) / len(lengths)

    def _idf(self, term: str) -> float:
        return math.log(1 + (self.n - self.df[term] + 0.5) / (self.df[term] + 0.5))

    def _bm25(self, idf: float, compute_tf: Callable[[list[str]], int]) -> Hits:
        return {
            doc: idf * tf / (tf + 1.2 * (0.25 + 0.75 * len(words) / self.avgdl))
            for doc, words in self.words.items()
            if (tf := compute_tf(words))
        }

    def term(self, term: str) -> Hits:
        return self._bm25(self._idf(term), lambda words: words.count(term))

    def any_of(self, terms: Iterable[str]) -> Hits:
        return combine_boolean_hits(should=[self.term(term) for term in terms])

    def phrase(self, terms: list[str]) -> Hits:
        def count_occurrences(words: list[str]) -> int:
            return sum(words[i : i + len(terms)] == terms for i in range(len(words)))

        return self._bm25(sum(map(self._idf, terms)), count_occurrences)

    def near(self, terms: list[str], slop: int) -> Hits:
        hits = self.any_of(terms)
        return {
            doc: hits[doc] for doc in hits if min_slop(terms, self.words[doc]) <= slop
        }

    def tightest(self, terms: list[str], slop: int) -> tuple[Hits, dict[int, int]]:
        """Return phrase hits weighted by proximity, and the minimum slop of each."""

        def compute_sloppy_tf(words: list[str]) -> float:
            distance = min_slop(terms, words)
            return (distance <= slop) / (1 + distance)

        hits = self._bm25(sum(map(self._idf, terms)), compute_sloppy_tf)
        return hits, {doc: min_slop(terms, self.words[doc]) for doc in hits}

    def closest(self, word: str, max_edits: int) -> tuple[Hits, dict[int, int]]:
        """Return fuzzy hits weighted by similarity, and the minimum edit distance of each."""
        candidates = (
            term for term in self.df if len(set(word) ^ set(term)) <= 2 * max_edits
        )
        distances = {
            t: d
            for t in candidates
            if (d := edit_distance(word, t, swaps=True)) <= max_edits
        }
        weights = {
            t: max(0, 1 - d / min(len(word), len(t))) for t, d in distances.items()
        }
        top_terms = sorted(weights, key=lambda term: (-weights[term], term))[:50]
        idf = min(map(self._idf, top_terms), default=0)
        hits = combine_boolean_hits(
            should=[
                boost_hits(self.term(t), weights[t] * idf / self._idf(t))
                for t in top_terms
            ]
        )
        return hits, {
            doc: min(distances[t] for t in top_terms if t in self.words[doc])
            for doc in hits
        }

    def holding(self, predicate: Callable[[str], object]) -> Hits:
        return {
            doc: 1.0 for doc, words in self.words.items() if any(map(predicate, words))
        }

    def pattern(self, expression: str) -> Hits:
        return self.holding(regex.compile(expression).fullmatch)

    def fuzzy(self, word: str, max_edits: int) -> Hits:
        by_distance = sorted((edit_distance(word, term), term) for term in self.df)
        return self.any_of(
            term for distance, term in by_distance[:50] if distance <= max_edits
        )

    def everything(self) -> Hits:
        return dict.fromkeys(self.words, 1.0)
