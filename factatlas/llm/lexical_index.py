"""Inverted index of a corpus, split into self-contained *segments* of a few thousand documents.

Each task inverts its own texts, so indexing does not shuffle them. A term that occurs in every
document has one posting list per segment, so frequent terms do not cause skew.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.llm.arrays import find_runs, slice_by_budget
from factatlas.llm.batches import Columns, map_batches
from factatlas.llm.tables import deduplicate_texts_by_id
from factatlas.llm.texts import to_bytes_and_offsets, strings_from_offsets
from factatlas.sources.workspace import materialize

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
# Maps each byte to its lowercase form, or to a space if it is a term delimiter.
CASE_FOLD_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

SEGMENT_BYTES = 8 << 20
# Capped so that a document's index within its segment fits in two bytes.
SEGMENT_DOCUMENTS = 1 << 16

POSTING_LISTS_SCHEMA = (
    "segment LONG, term STRING, documents LONG, occurrences LONG, entries BINARY"
)
POSTING_DTYPE = np.dtype([("place", "<u2"), ("tf", "<u4")])
# Sentinel term whose row holds the segment's document table, with one entry per document.
DOC_TABLE_TERM = ""
DOC_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<i8")])


@dataclass(frozen=True)
class LexicalIndex:
    """Posting lists with corpus statistics.

    Attributes:
        lists: The posting lists, with schema ``POSTING_LISTS_SCHEMA``.
        documents: The number of documents that contain at least one term.
        terms: The total number of term occurrences.
    """

    lists: DataFrame
    documents: int
    terms: int

    @classmethod
    def of(cls, posting_lists: DataFrame) -> Self:
        """Load an index from its saved ``lists`` table."""
        totals = (
            F.zeroifnull(F.sum(column)) for column in ("documents", "occurrences")
        )
        return cls(
            posting_lists,
            *posting_lists.where(F.col("term") == DOC_TABLE_TERM).agg(*totals).first()
        )


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text into an array of terms, preserving their order."""
    lowercased = F.translate(
        F.make_valid_utf8(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(TERM), 0)


def _rebatch_into_segments(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into segments of about ``max_bytes`` of text. A longer text gets its own."""
    min_cost = max_bytes // SEGMENT_DOCUMENTS + 1
    pending = []
    pending_cost = 0
    for batch in batches:
        costs = np.maximum(pc.binary_length(batch["text"]).to_numpy(), min_cost)
        for chunk in slice_by_budget(costs, max_bytes):
            if pending and pending_cost + costs[chunk].sum() > max_bytes:
                yield pa.concat_batches(pending)
                pending, pending_cost = [], 0
            pending.append(batch[chunk])
            pending_cost += costs[chunk].sum()
    if pending:
        yield pa.concat_batches(pending)


def _encode_term_occurrences(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the term id and document index of each occurrence."""
    data, offsets = to_bytes_and_offsets(texts)
    normalized = np.frombuffer(data.tobytes().translate(CASE_FOLD_TABLE), np.uint8)
    tokens = pc.ascii_split_whitespace(strings_from_offsets(normalized, offsets))
    is_term = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_term).dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).filter(is_term)
    return encoded.dictionary, encoded.indices.to_numpy(), doc_indices.to_numpy()


def _pack_records(dtype: np.dtype, starts: np.ndarray, *fields: np.ndarray) -> pa.Array:
    """Serialize records into one binary value per run, where runs begin at ``starts``."""
    records = np.rec.fromarrays(fields, dtype=dtype)
    offsets = np.append(starts, len(records)) * dtype.itemsize
    return strings_from_offsets(np.frombuffer(records, np.uint8), offsets).view(
        pa.large_binary()
    )


def _invert_segment(
    docs: pa.RecordBatch, only_terms: pa.Array | None
) -> Iterator[Columns]:
    """Yield the document table and the posting lists of one segment."""
    vocabulary, term_ids, doc_indices = _encode_term_occurrences(docs["text"])
    lengths = np.bincount(doc_indices, minlength=len(docs))
    yield {
        "term": [DOC_TABLE_TERM],
        "documents": [np.count_nonzero(lengths)],
        "occurrences": [len(doc_indices)],
        "entries": _pack_records(
            DOC_ENTRY_DTYPE, np.zeros(1, int), docs["doc_id"].to_numpy(), lengths
        ),
    }
    if only_terms is not None:
        is_indexed = pc.is_in(vocabulary, only_terms).to_numpy(zero_copy_only=False)[
            term_ids
        ]
        term_ids = term_ids[is_indexed]
        doc_indices = doc_indices[is_indexed]
    pairs, term_freqs = np.unique(
        term_ids.astype(np.int64) * len(docs) + doc_indices, return_counts=True
    )
    term_ids, doc_indices = np.divmod(pairs, len(docs))
    starts, doc_freqs = find_runs(term_ids)
    yield {
        "term": vocabulary.take(term_ids[starts]),
        "documents": doc_freqs,
        "occurrences": np.add.reduceat(term_freqs, starts),
        "entries": _pack_records(POSTING_DTYPE, starts, doc_indices, term_freqs),
    }


def build_lexical_index(
    docs: DataFrame,
    only_terms: pa.Array | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> LexicalIndex:
    """Index the full ``text`` of every ``doc_id`` and materialize the result in scratch space.

    If ``only_terms`` is given, only those terms get posting lists, but all terms still count
    towards document lengths. To persist an index, write its ``lists`` as Parquet and reload them
    with ``LexicalIndex.of``.

    A null text has no terms. Rows with a null id are dropped, rows with the same id are
    deduplicated by keeping the greatest text, and other columns are ignored.
    """
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(only_terms)

    def invert_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_id = TaskContext.get().partitionId() << 32
        for segment_id, segment in enumerate(
            _rebatch_into_segments(batches, segment_bytes), first_id
        ):
            for columns in _invert_segment(
                segment.sort_by("doc_id"), broadcast_terms.value
            ):
                yield {"segment": np.full(len(columns["term"]), segment_id), **columns}

    texts = deduplicate_texts_by_id(docs).withColumn("text", F.make_valid_utf8("text"))
    return LexicalIndex.of(
        materialize(map_batches(texts, invert_segments, POSTING_LISTS_SCHEMA))
    )
