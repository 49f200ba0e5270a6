"""Top-k query evaluation on one index segment, using the hybrid strategy of Fontoura et al. (2011).

Short posting lists are processed term-at-a-time and summed into accumulators. These form a single
list whose upper bound is the largest sum. That list and the long lists are then traversed
document-at-a-time with MaxScore: lists whose combined upper bounds cannot put a document in the top
``k`` are non-essential, and are only probed for candidates from the essential lists.
"""

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Long lists can reorder the top partial scores, so several candidates per hit are fully scored
# before the traversal to seed the threshold.
SEED_CANDIDATES_PER_HIT = 4


class Postings(NamedTuple):
    """A posting list: ascending segment ordinals (``places``), their impacts and the maximum impact."""

    places: np.ndarray
    impacts: np.ndarray
    best_impact: int


class TopKCollector:
    """Collects the top ``k`` documents with a positive score. Ties are broken by lowest id."""

    def __init__(self, k: int):
        self.k = k
        self._heap: list[tuple[int, int]] = []

    def score_needed(self, doc_id: int) -> int:
        """Return the minimum score a document with this id or higher needs to enter the top ``k``."""
        if len(self._heap) < self.k:
            return 1
        score, negated_id = self._heap[0]
        return score + (doc_id >= -negated_id)

    def offer(self, doc_id: int, score: int) -> None:
        """Add a document if the heap is not full or it outranks the lowest-ranked entry."""
        push = heapq.heappush if len(self._heap) < self.k else heapq.heappushpop
        push(self._heap, (score, -doc_id))

    def hits(self) -> list[tuple[int, int]]:
        """Return the ``(doc_id, score)`` pairs in arbitrary order."""
        return [(-negated_id, score) for score, negated_id in self._heap]


class _PostingsCursor:
    """A forward-only cursor over a weighted posting list.

    ``place`` is the current document ordinal, or ``end`` once the list is exhausted.
    """

    def __init__(self, weight: int, postings: Postings, end: int):
        self.places = memoryview(postings.places)
        self.impacts = memoryview(postings.impacts)
        self.weight = weight
        self.bound = weight * postings.best_impact
        self.end = end
        self.at, self.place = 0, -1
        self.skip_to(0)

    def skip_to(self, target: int) -> int:
        """Advance to the first document at or after ``target`` and return its ordinal."""
        if self.place < target:
            self.at = bisect_left(self.places, target, self.at)
            self.place = (
                self.places[self.at] if self.at < len(self.places) else self.end
            )
        return self.place


class _Accumulators(_PostingsCursor):
    """A cursor over the summed short lists that skips partial scores below ``hopeless_below``."""

    hopeless_below = 0

    def skip_to(self, target: int) -> int:
        if self.place < target:
            i = bisect_left(self.places, target, self.at)
            partial_scores = self.impacts
            while i < len(partial_scores) and partial_scores[i] < self.hopeless_below:
                i += 1
            self.at, self.place = i, (
                self.places[i] if i < len(partial_scores) else self.end
            )
        return self.place


def _traverse_postings(
    long_cursors: list[_PostingsCursor],
    accumulators: _Accumulators,
    doc_ids: Sequence[int],
    min_score: int,
    collector: TopKCollector,
) -> int:
    """Pass every competitive document to the collector and return the number of documents visited."""
    cursors = [*sorted(long_cursors, key=lambda cursor: cursor.bound), accumulators]
    cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
    scoring_order = list(zip(cursors, cumulative_bounds))[::-1]
    threshold, ordinal, num_visited = min_score, -1, 0
    essential_cursors = cursors[bisect_left(cumulative_bounds, threshold) :]
    while essential_cursors:
        ordinal = min([cursor.skip_to(ordinal + 1) for cursor in essential_cursors])
        if ordinal == len(doc_ids):
            break
        score, num_visited = 0, num_visited + 1
        for cursor, remaining_bound in scoring_order:
            if score + remaining_bound < threshold:
                break
            if cursor.skip_to(ordinal) == ordinal:
                score += cursor.weight * cursor.impacts[cursor.at]
        if score >= threshold:
            collector.offer(doc_ids[ordinal], score)
            threshold = max(min_score, collector.score_needed(doc_ids[ordinal]))
            essential_cursors = cursors[bisect_left(cumulative_bounds, threshold) :]
            accumulators.hopeless_below = threshold - (
                cumulative_bounds[-1] - accumulators.bound
            )
    return num_visited


def _compute_score_lower_bound(
    partial_scores: np.ndarray, long_lists: list[tuple[int, Postings]], k: int
) -> int:
    """Return a lower bound on the k-th best score by fully scoring the best partial matches."""
    if len(partial_scores) < k:
        return 0
    num_candidates = min(SEED_CANDIDATES_PER_HIT * k, len(partial_scores))
    ordinals = np.argpartition(partial_scores, -num_candidates)[-num_candidates:]
    scores = partial_scores[ordinals]
    for weight, postings in long_lists:
        indices = np.minimum(
            postings.places.searchsorted(ordinals), len(postings.places) - 1
        )
        scores += (
            weight * postings.impacts[indices] * (postings.places[indices] == ordinals)
        )
    return int(np.partition(scores, -k)[-k])


def search_segment(
    clauses: Sequence[tuple[int, Postings]],
    doc_ids: Sequence[int],
    max_short_length: int,
    collector: TopKCollector,
) -> int:
    """Search one segment, update the query's collector and return the number of documents visited.

    A document's score is the sum of weight times impact over ``clauses``. ``doc_ids`` must be in
    ascending order. A posting list is short if it has at most ``max_short_length`` entries.
    """
    end = len(doc_ids)
    partial_scores = np.zeros(end, np.int64)
    long_lists = []
    for weight, postings in clauses:
        if len(postings.places) <= max_short_length:
            partial_scores[postings.places] += weight * postings.impacts
        else:
            long_lists.append((weight, postings))

    cursors = [
        _PostingsCursor(weight, postings, end) for weight, postings in long_lists
    ]
    min_score = max(
        _compute_score_lower_bound(partial_scores, long_lists, collector.k),
        collector.score_needed(doc_ids[0]),
    )
    candidates = np.flatnonzero(
        partial_scores >= max(min_score - sum(cursor.bound for cursor in cursors), 1)
    )
    accumulators = _Accumulators(
        1,
        Postings(candidates, partial_scores[candidates], int(partial_scores.max())),
        end,
    )
    return _traverse_postings(cursors, accumulators, doc_ids, min_score, collector)
