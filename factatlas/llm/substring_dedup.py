"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Each document is indexed by its *anchors*: consecutive, non-overlapping blocks of half the minimum
repeat length. Any repeat therefore contains a complete anchor of the earlier document.

1. *Probe.* Look up the block starting at every word of every document among the anchors.
2. *Extend.* Expand both sides of a hit to all minimum-length windows around the block. A window
   that equals one in an earlier document is a duplicate, and overlapping duplicates are merged into
   maximal repeats. Grouping windows instead of pairing hits keeps the cost linear: a passage shared
   by a million documents produces a million records.
3. *Remove.* Delete the repeated spans from the texts.

Windows are identified by a 128-bit fingerprint. Blocks need only a short hash, since a false
positive simply fails to extend. In both steps, tasks resolve frequent keys locally to avoid skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.llm.arrays import mix64, reduce_over_runs, concat_ranges, find_runs
from factatlas.llm.batches import (
    Columns,
    map_batches,
    build_struct_lists,
    iter_text_chunks,
)
from factatlas.llm.packed_shuffle import (
    BITS_PER_PASS,
    Batches,
    PackedShuffle,
    choose_bucket_bits,
)
from factatlas.llm.tables import select_texts_with_id
from factatlas.llm.texts import HashedWords, strings_from_offsets
from factatlas.session import get_shuffle_partitions
from factatlas.sources.workspace import materialize, scratch_scope

# Blocks that occur more than this many times in a chunk are treated as hits without a lookup.
HOT_KEY_THRESHOLD = 8
# Extra hash bits, giving a false positive rate of one in 2 ** SPARE_KEY_BITS probes.
SPARE_KEY_BITS = 10
# Estimate used to size buckets. Shorter words only result in fuller buckets.
BYTES_PER_WORD = 5

# Anchors also act as probes. A STAND_IN record tells a hot key's bucket that all its blocks are hits.
PROBE, ANCHOR, STAND_IN, SETTLED = range(4)

POSITION_FIELDS = [("doc_id", np.int64), ("word", np.int32)]
BLOCK_DTYPE = np.dtype([("key", np.uint64), *POSITION_FIELDS, ("role", np.uint8)])
WINDOW_DTYPE = np.dtype(
    [("key", np.uint64), ("check", np.uint64), *POSITION_FIELDS, ("role", np.uint8)]
)

SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT>>"


def _make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    records = np.zeros(len(fields["doc_id"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _mark_resolved(records: np.ndarray, is_resolved: np.ndarray) -> None:
    """Mark records that need no lookup and rekey them by document ID for the shuffle."""
    records["role"][is_resolved] = SETTLED
    records["key"][is_resolved] = mix64(records["doc_id"][is_resolved])


def _hash_blocks(chunk: pa.RecordBatch, block_words: int, key_bits: int) -> np.ndarray:
    words = HashedWords.of(chunk["text"])
    counts = words.window_counts(block_words)
    keys = words.window_hashes(words.window_starts(block_words), block_words)
    offsets = concat_ranges(np.zeros_like(counts), counts)
    blocks = _make_records(
        BLOCK_DTYPE,
        key=keys >> (64 - key_bits) << (64 - key_bits),
        doc_id=np.repeat(chunk["doc_id"].to_numpy(), counts),
        word=offsets,
        role=np.where(offsets % block_words == 0, ANCHOR, PROBE),
    ).take(keys.argsort())
    run_starts, run_lengths = find_runs(blocks["key"])
    hot_key_markers = blocks.take(run_starts[run_lengths > HOT_KEY_THRESHOLD])
    hot_key_markers["role"] = STAND_IN
    _mark_resolved(blocks, np.repeat(run_lengths > HOT_KEY_THRESHOLD, run_lengths))
    return np.concatenate([blocks, hot_key_markers])


def _hits(blocks: np.ndarray) -> np.ndarray:
    """Return a bucket's blocks that match an earlier document's anchor, along with those anchors."""
    blocks = blocks.take(blocks["key"].argsort())
    _, run_lengths = find_runs(blocks["key"])
    blocks = blocks.compress(
        np.repeat(run_lengths > 1, run_lengths) | (blocks["role"] == SETTLED)
    )
    key_runs = find_runs(blocks["key"])
    doc_ids = blocks["doc_id"]
    roles = blocks["role"]
    anchor_doc_ids = np.where(roles == ANCHOR, doc_ids, np.iinfo(np.int64).max)
    is_hit = (
        (doc_ids > reduce_over_runs(np.minimum, anchor_doc_ids, *key_runs))
        | (anchor_doc_ids < reduce_over_runs(np.maximum, doc_ids, *key_runs))
        | (reduce_over_runs(np.maximum, roles, *key_runs) >= STAND_IN)
    )
    return blocks.compress(is_hit)


def _flag_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows sorted by fingerprint and a mask of those found in an earlier document."""
    windows = windows.take(np.lexsort((windows["check"], windows["key"])))
    doc_ids = windows["doc_id"]
    return windows, doc_ids > reduce_over_runs(
        np.minimum, doc_ids, *find_runs(windows["key"], windows["check"])
    )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of spans into arrays of row indices, starts and ends."""
    row_indices = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0)
    )
    return row_indices, *(field.to_numpy() for field in spans.flatten().flatten())


def _hash_windows_in_spans(chunk: pa.RecordBatch, min_words: int) -> np.ndarray:
    """Fingerprint the windows that start within each text's ``spans``."""
    words = HashedWords.of(chunk["text"])
    row_indices, starts, ends = _flatten_spans(chunk["spans"])
    counts = np.maximum(
        np.minimum(ends, words.window_counts(min_words)[row_indices]) - starts, 0
    )
    window_starts = concat_ranges(words.borders[row_indices] + starts, counts)
    windows, is_duplicate = _flag_duplicate_windows(
        _make_records(
            WINDOW_DTYPE,
            key=words.window_hashes(window_starts, min_words, seed=1),
            check=words.window_hashes(window_starts, min_words, seed=2),
            doc_id=np.repeat(chunk["doc_id"].to_numpy()[row_indices], counts),
            word=concat_ranges(starts, counts),
        )
    )
    _mark_resolved(windows, is_duplicate)
    windows["check"][is_duplicate] = 0
    return windows


def _select_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    is_resolved = windows["role"] == SETTLED
    unresolved_windows, is_duplicate = _flag_duplicate_windows(
        windows.compress(~is_resolved)
    )
    return np.concatenate(
        [windows.compress(is_resolved), unresolved_windows.compress(is_duplicate)]
    )


def _merge_spans(positions: np.ndarray, before: int, after: int) -> Columns:
    """Expand each position to ``[word - before, word + after)`` and merge the intervals per document."""
    order = np.lexsort((positions["word"], positions["doc_id"]))
    doc_ids = positions["doc_id"][order]
    word_offsets = positions["word"][order]
    is_span_start = np.ones(len(doc_ids) + 1, bool)
    is_span_start[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | (
        np.diff(word_offsets) > before + after
    )
    starts = np.maximum(word_offsets[is_span_start[:-1]] - before, 0)
    ends = word_offsets[is_span_start[1:]] + after
    doc_offsets, _ = find_runs(doc_ids[is_span_start[:-1]])
    return {
        "doc_id": doc_ids[is_span_start[:-1]][doc_offsets],
        "spans": build_struct_lists(
            np.append(doc_offsets, len(starts)), start=starts, end=ends
        ),
    }


def _find_matching_spans(
    df: DataFrame,
    key_shuffle: PackedShuffle,
    build_records: Callable[[pa.RecordBatch], np.ndarray],
    find_matches: Callable[[np.ndarray], np.ndarray],
    reach: tuple[int, int],
) -> DataFrame:
    """Map texts to records, shuffle by key to find matches, and merge the matches into spans."""
    doc_shuffle = replace(
        key_shuffle,
        layout=np.dtype(POSITION_FIELDS),
        route=lambda records: mix64(records["doc_id"]),
    )

    def emit_records(batches: Batches) -> Iterable[np.ndarray]:
        return map(build_records, iter_text_chunks(batches))

    def match_records(batches: Batches) -> Iterator[np.ndarray]:
        for matched in map(find_matches, key_shuffle.buckets(batches)):
            yield _make_records(
                doc_shuffle.layout, doc_id=matched["doc_id"], word=matched["word"]
            )

    def merge_matches(batches: Batches) -> Iterator[Columns]:
        return (
            _merge_spans(positions, *reach)
            for positions in doc_shuffle.buckets(batches)
        )

    # Sort so that task retries see identical chunks, which determine the records resolved locally.
    keyed_records = key_shuffle.send(df.sortWithinPartitions("doc_id"), emit_records)
    matches = doc_shuffle.send(keyed_records, match_records)
    return map_batches(matches, merge_matches, f"doc_id BIGINT, spans {SPANS_SCHEMA}")


def _find_repeated_spans(
    texts: DataFrame, min_words: int, hop_bits: int = BITS_PER_PASS
) -> DataFrame:
    """Run the probe step eagerly and materialize its hits, leaving the extend step to the caller's plan.

    If that plan joins the spans back to the same ``texts``, both joins reuse one shuffle of ``texts``.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    spark = texts.sparkSession
    block_words = (min_words + 1) // 2
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BYTES_PER_WORD
    bucket_bits = choose_bucket_bits(estimated_words, get_shuffle_partitions(spark))
    key_bits = min(
        max(
            math.ceil(estimated_words / block_words).bit_length() + SPARE_KEY_BITS,
            bucket_bits,
        ),
        64,
    )
    block_shuffle = PackedShuffle(
        BLOCK_DTYPE,
        itemgetter("key"),
        bucket_bits,
        get_shuffle_partitions(spark),
        hop_bits,
    )
    window_starts = _find_matching_spans(
        texts,
        block_shuffle,
        lambda chunk: _hash_blocks(chunk, block_words, key_bits),
        _hits,
        reach=(min_words - block_words, 1),
    )
    return _find_matching_spans(
        texts.join(materialize(window_starts), "doc_id"),
        replace(block_shuffle, layout=WINDOW_DTYPE),
        lambda chunk: _hash_windows_in_spans(chunk, min_words),
        _select_duplicate_windows,
        reach=(0, min_words),
    )


def find_repeats(
    docs: DataFrame, min_words: int = 50, hop_bits: int = BITS_PER_PASS
) -> DataFrame:
    """Return, per ``doc_id``, the maximal word ``spans`` duplicated from documents with smaller IDs.

    A word is a duplicate if it lies within ``min_words`` consecutive words that also occur in such a
    document. Spans are zero-based word offsets with exclusive ends. Documents without repeats are omitted.
    """
    with scratch_scope(docs.sparkSession) as keep_result:
        return keep_result(
            _find_repeated_spans(select_texts_with_id(docs), min_words, hop_bits)
        )


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    words = HashedWords.of(chunk["text"])
    row_indices, starts, ends = _flatten_spans(chunk["spans"])
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.borders[row_indices] + starts]
    byte_ends = np.minimum(
        word_starts[words.borders[row_indices] + ends],
        words.byte_borders[row_indices + 1],
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
    cumulative_bytes_removed = np.append(0, np.cumsum(byte_ends - byte_starts))[
        span_offsets
    ]
    remaining_bytes = np.delete(
        words.data, concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    return {
        "doc_id": chunk["doc_id"],
        "text": strings_from_offsets(
            remaining_bytes, words.byte_borders - cumulative_bytes_removed
        ),
        "n_words": words.counts,
        "n_removed": np.diff(np.append(0, np.cumsum(ends - starts))[span_offsets]),
        "spans": build_struct_lists(span_offsets, start=starts, end=ends),
    }


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the spans detected by ``find_repeats`` from each document.

    Returns ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed`` and the removed
    ``spans``. Words are split on ASCII whitespace and compared without normalization; removing a word
    also removes its trailing whitespace. Repeats are detected on the original input, not on the
    remaining text, and repetition within a single document is not removed.

    Texts are processed in full, and null texts are treated as empty. Rows with a null ID are dropped.
    Rows that share an ID must be exact duplicates; they are not matched against each other, and each
    produces an output row. Other columns are ignored. Empty input produces empty output.
    """

    def remove_from_batches(batches: Batches) -> Iterable[Columns]:
        return map(_remove_spans, iter_text_chunks(batches))

    texts = select_texts_with_id(docs)
    return map_batches(
        texts.join(_find_repeated_spans(texts, min_words), "doc_id", "left"),
        remove_from_batches,
        f"doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, spans {SPANS_SCHEMA}",
    )
