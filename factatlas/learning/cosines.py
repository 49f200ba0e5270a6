"""Sparse matrix multiplication for one tile of term vectors. Depends only on NumPy and Arrow."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OUTPUT_COLUMNS = ["term", "related_term", "similarity", "shared_contexts"]


def _dictionary_encode(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct strings and each row's index into that dictionary."""
    dictionary = pc.unique(texts).sort()
    return dictionary, pc.index_in(texts, dictionary).to_numpy()


def _argsort_with_offsets(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``ids`` and the CSR-style offsets of each id's run."""
    return np.argsort(ids, kind="stable"), np.append(0, np.cumsum(np.bincount(ids)))


def closest_in_tile(
    others: pa.Table, queries: pa.Table, k: int, prior_count: float, scale: float
) -> pa.Table:
    """Return the ``k`` most similar terms in ``others`` per query term, breaking ties by term.

    Both tables have the columns ``term``, ``context`` and ``weight``, and every context in
    ``queries`` must occur in ``others``. Query terms are scored one at a time, so memory use is
    bounded by the size of the inputs.
    """
    candidate_terms, candidate_ids = _dictionary_encode(others["term"])
    contexts, context_ids = _dictionary_encode(others["context"])
    context_order, context_offsets = _argsort_with_offsets(context_ids)
    postings = candidate_ids[context_order]
    weights = others["weight"].to_numpy()[context_order]

    query_terms, query_ids = _dictionary_encode(queries["term"])
    query_order, query_offsets = _argsort_with_offsets(query_ids)
    query_contexts = pc.index_in(queries["context"], contexts).to_numpy()
    query_weights = queries["weight"].to_numpy()
    results = [
        [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64, np.int64)]
    ]
    for query_id, self_id in enumerate(
        pc.index_in(query_terms, candidate_terms).fill_null(-1).to_pylist()
    ):
        rows = query_order[query_offsets[query_id] : query_offsets[query_id + 1]]
        starts = context_offsets[query_contexts[rows]]
        sizes = context_offsets[query_contexts[rows] + 1] - starts
        positions = np.arange(sizes.sum()) + np.repeat(
            starts - (np.cumsum(sizes) - sizes), sizes
        )
        shared_counts = np.bincount(postings[positions])
        cosines = np.bincount(
            postings[positions],
            weights[positions] * np.repeat(query_weights[rows], sizes),
        )
        neighbors = np.flatnonzero(shared_counts)
        neighbors = neighbors[neighbors != self_id]
        confidence = shared_counts[neighbors] / (shared_counts[neighbors] + prior_count)
        scores = np.rint(cosines[neighbors] * confidence * scale)
        sort_keys = neighbors - scores.astype(np.int64) * len(candidate_terms)
        top_k = (
            np.argpartition(sort_keys, k)[:k]
            if len(neighbors) > k
            else np.arange(len(neighbors))
        )
        related_ids = neighbors[top_k]
        results.append(
            [
                np.full(len(top_k), query_id),
                related_ids,
                scores[top_k] / scale,
                shared_counts[related_ids],
            ]
        )
    term_ids, related_ids, similarity, shared_counts = map(
        np.concatenate, zip(*results)
    )
    return pa.table(
        [
            query_terms.take(term_ids),
            candidate_terms.take(related_ids),
            similarity,
            shared_counts,
        ],
        OUTPUT_COLUMNS,
    )
