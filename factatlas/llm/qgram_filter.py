"""Approximate passage search using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

An edit destroys at most ``q`` of a passage's q-grams. So a passage of ``n`` characters that occurs
with ``k`` edits shares at least ``n + 1 - q * (k + 1)`` q-grams with the text, and all of them lie
on ``k + 1`` adjacent diagonals. Shared q-grams are counted in bands of diagonals that overlap by
``k``, and only bands that reach the bound are aligned. The filter has no false negatives.
Shorter items use the same algorithm with fewer edits and, where needed, shorter q-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from factatlas.llm.arrays import (
    is_run_start,
    find_segment_indices,
    concat_ranges,
    slice_by_budget,
)
from factatlas.llm.texts import CodePoints

# Number of diagonals between the starts of consecutive bands.
BAND_STEP = 16
# Limits on the number of q-gram hits and alignments held in memory at once.
HIT_BATCH_SIZE = 1 << 20
ALIGNMENT_BATCH_SIZE = 1 << 13
ROWS_PER_REVIEW = 12

SPACE_CODE_POINT = ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class QGramFilter(NamedTuple):
    """Filter parameters for a range of passage lengths: max edits, q and minimum shared q-grams."""

    shortest: int
    longest: int
    max_edits: int
    q: int
    shared_grams: int


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching an item in a text.

    Attributes:
        passage_chars: Items are split into overlapping passages of this length, and match if any
            passage does. The default is about a dozen words.
        stride: Distance between consecutive passage starts. Values above 1 can miss excerpts.
        max_edits: Maximum insertions, deletions and substitutions per passage. A shorter item is
            a single passage, with an edit budget proportional to its length.
        q: Maximum q-gram length.
        min_chars: Shorter items have no passages and must match exactly, on word boundaries. By
            default these are the items whose edit budget rounds down to zero.
        proof_bytes: Shorter items, such as bare answers, are too common to be evidence of a leak.
    """

    passage_chars: int = 64
    stride: int = 1
    max_edits: int = 5
    q: int = 9
    min_chars: int = 13
    proof_bytes: int = 24

    def __post_init__(self) -> None:
        if (
            min(
                self.q,
                self.stride,
                self.min_chars,
                self.shared_grams(self.passage_chars),
            )
            < 1
        ):
            raise ValueError(
                "These lengths and edits leave no q-gram that must be shared."
            )

    def edits_for(self, length: np.ndarray | int) -> np.ndarray | int:
        """Return the edit budget for a passage of the given length."""
        return self.max_edits * length // self.passage_chars

    def shared_grams(self, length: int, q: int | None = None) -> int:
        """Return the q-gram lemma's lower bound on shared q-grams for the given passage length."""
        return length + 1 - (q or self.q) * (self.edits_for(length) + 1)

    def sieves(self) -> Iterator[QGramFilter]:
        """Yield one filter for full-length passages, then one for each halving of the length."""
        lengths = range(self.passage_chars, self.passage_chars + 1)
        while lengths:
            q = min(
                self.q, *(length // (self.edits_for(length) + 1) for length in lengths)
            )
            min_shared = min(self.shared_grams(length, q) for length in lengths)
            yield QGramFilter(
                lengths[0], lengths[-1], self.edits_for(lengths[-1]), q, min_shared
            )
            lengths = range(max(lengths[0] // 2, self.min_chars), lengths[0])


def _normalize_char(char: str) -> int:
    return ord(char.lower()[0]) if char.isalnum() else SPACE_CODE_POINT


class NormalizedTexts(NamedTuple):
    """Lowercased texts, with each run of separators between alphanumerics collapsed to one space.

    ``origins`` maps each symbol to its index in the original code points, where each text begins
    at its entry in ``text_starts``.
    """

    symbols: np.ndarray
    borders: np.ndarray
    origins: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Normalize an Arrow array of strings."""
        code_points = CodePoints.of(texts)
        symbols = code_points.mapped(_normalize_char, np.uint32)
        is_alnum = symbols != SPACE_CODE_POINT
        precedes_word = np.append(is_alnum, False)
        precedes_word[code_points.borders] = False
        origins = np.flatnonzero(is_alnum | precedes_word[1:])
        first_indices = np.searchsorted(origins, code_points.borders)
        first_indices = first_indices[first_indices < len(origins)]
        origins = np.delete(origins, first_indices[~is_alnum[origins[first_indices]]])
        boundaries = np.searchsorted(origins, code_points.borders)
        return cls(symbols.take(origins), boundaries, origins, code_points.borders)

    def offsets(self, texts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map normalized symbol positions to offsets in the original texts."""
        clipped = positions.clip(self.borders[texts], self.borders[texts + 1] - 1)
        return self.origins[clipped] - self.text_starts[texts]


def _hash_qgrams(symbols: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions can only inflate hit counts, not lose matches."""
    count = max(len(symbols) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for offset in range(q):
        hashes += symbols[offset : offset + count]
        hashes *= HASH_MULTIPLIER
    return hashes >> (32 - bits)


class PassageMatches(NamedTuple):
    """Passage matches as parallel arrays of text index, item index, text offsets and edit count."""

    texts: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edits: np.ndarray


def _banded_alignment(
    patterns: np.ndarray, targets: np.ndarray, lengths: np.ndarray, max_edits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's minimum edit distance to a substring, and its start and end diagonals.

    Each column of ``patterns`` is a passage and each column of ``targets`` is its text window. A DP
    cell encodes ``edits * band width + start diagonal``. Most candidates share only a common phrase
    and are pruned once all their cells exceed ``max_edits``.
    """
    width = len(targets) - len(patterns)
    active = np.arange(len(lengths))
    cells = np.arange(width, dtype=np.int32)[:, None].repeat(len(lengths), axis=1)
    cutoff = (max_edits + 1) * width
    final_cells = np.full_like(cells, cutoff)
    for row in range(len(patterns)):
        prev_cells = cells
        cells = cells + np.int32(width) * (targets[row : row + width] != patterns[row])
        np.minimum(cells[:-1], prev_cells[1:] + width, out=cells[:-1])
        for gap in (1 << power for power in range(max_edits.bit_length())):
            np.minimum(cells[gap:], cells[:-gap] + gap * width, out=cells[gap:])
        final_cells[:, active[lengths == row + 1]] = cells[:, lengths == row + 1]
        if (row + 1) % ROWS_PER_REVIEW == 0:
            is_viable, state = cells.min(axis=0) < cutoff, (
                active,
                lengths,
                patterns,
                targets,
                cells,
            )
            active, lengths, patterns, targets, cells = (
                x.compress(is_viable, axis=-1) for x in state
            )
    return *np.divmod(final_cells.min(axis=0), width), final_cells.argmin(axis=0)


class _QGramIndex:
    """Inverted index of q-gram positions for the passages covered by one ``QGramFilter``."""

    def __init__(
        self, items: NormalizedTexts, rule: MatchRule, qgram_filter: QGramFilter
    ):
        self.rule = rule
        self.sieve = qgram_filter
        lengths = np.diff(items.borders)
        passage_lengths = np.minimum(lengths, rule.passage_chars)
        in_range = (qgram_filter.shortest <= passage_lengths) & (
            passage_lengths <= qgram_filter.longest
        )
        self.symbols = items.symbols[in_range.repeat(lengths)]
        boundaries = np.append(0, np.cumsum(lengths * in_range))
        max_shifts = lengths - passage_lengths
        counts = np.where(in_range, 1 - max_shifts // -rule.stride, 0)
        self.items = np.repeat(np.arange(len(lengths)), counts)
        shifts = concat_ranges(np.zeros_like(counts), counts) * rule.stride
        self.starts = boundaries[self.items] + np.minimum(
            shifts, max_shifts[self.items]
        )
        self.lengths = passage_lengths[self.items]

        self.bits = min(len(self.symbols).bit_length() + 5, 23)
        buckets = _hash_qgrams(self.symbols, qgram_filter.q, self.bits)
        self.places = np.argsort(buckets, kind="stable")
        self.slot_borders = np.zeros((1 << self.bits) + 1, np.int32)
        np.add.at(self.slot_borders, buckets + 1, 1)
        self.is_used = self.slot_borders[1:] > 0
        self.slot_borders.cumsum(out=self.slot_borders)

    def _hits(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of matching q-gram hashes, in overlapping batches."""
        buckets = _hash_qgrams(symbols, self.sieve.q, self.bits)
        text_positions = np.flatnonzero(self.is_used.take(buckets))
        bucket_starts = self.slot_borders[buckets[text_positions]]
        counts = self.slot_borders[buckets[text_positions] + 1] - bucket_starts
        for batch in slice_by_budget(counts, HIT_BATCH_SIZE):
            batch = slice(
                batch.start, batch.stop + self.sieve.longest + self.sieve.max_edits
            )
            item_positions = self.places[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]
            yield np.repeat(text_positions[batch], counts[batch]), item_positions

    def _regions(
        self,
        normalized: NormalizedTexts,
        text_positions: np.ndarray,
        item_positions: np.ndarray,
    ) -> np.ndarray:
        """Return rows of text index, lowest diagonal and passage index for bands with enough hits."""
        qgram_filter = self.sieve
        extra_hits = self.sieve.shared_grams - 1
        bands, band_offsets = np.divmod(text_positions - item_positions, BAND_STEP)
        keys = bands << 32 | item_positions
        # A hit also counts toward any earlier bands that overlap its diagonal.
        overlap_keys = (
            keys[band_offsets + band_gap * BAND_STEP < qgram_filter.max_edits]
            - (band_gap + 1 << 32)
            for band_gap in range(1 + qgram_filter.max_edits // BAND_STEP)
        )
        keys = np.sort(np.concatenate([keys, *overlap_keys]))

        end_keys = keys[extra_hits:]
        dense_windows = np.flatnonzero(
            end_keys - keys[: len(end_keys)] <= qgram_filter.longest - qgram_filter.q
        )
        first_hit = keys[dense_windows] & 0xFFFFFFFF
        last_hit = end_keys[dense_windows] & 0xFFFFFFFF
        min_diagonals = (keys[dense_windows] >> 32) * BAND_STEP
        passage_lo = np.searchsorted(
            self.starts + self.lengths, last_hit + qgram_filter.q
        )
        passage_hi = np.searchsorted(self.starts, first_hit, side="right")
        # The first hit can be anywhere in the band, which may span several texts.
        band_extent = (0, BAND_STEP + qgram_filter.max_edits - 1)
        edges = (
            (first_hit + min_diagonals + shift).clip(0, len(normalized.symbols) - 1)
            for shift in band_extent
        )
        band = [
            *(find_segment_indices(normalized.borders, edge) for edge in edges),
            min_diagonals,
        ]
        # Adjacent hits in a band share most of their passages, so deduplicate the ranges.
        passage_lo = np.where(
            is_run_start(*band),
            passage_lo,
            np.maximum(passage_lo, np.roll(passage_hi, 1)),
        )
        ranges = np.stack([*band, passage_lo, passage_hi])[:, passage_lo < passage_hi]

        text_counts = ranges[1] - ranges[0] + 1
        texts = concat_ranges(ranges[0], text_counts)
        min_diagonals, passage_lo, passage_hi = ranges[2:].repeat(text_counts, axis=1)
        counts = passage_hi - passage_lo
        regions = np.stack(
            [
                texts.repeat(counts),
                min_diagonals.repeat(counts),
                concat_ranges(passage_lo, counts),
            ]
        )
        regions = regions[:, np.lexsort(regions)]
        return regions[:, is_run_start(*regions)]

    def _align(
        self,
        normalized: NormalizedTexts,
        texts: np.ndarray,
        min_diagonals: np.ndarray,
        passages: np.ndarray,
    ) -> PassageMatches:
        """Align candidate passages within their bands and return those within the edit budget."""
        width = BAND_STEP + self.sieve.max_edits
        num_rows = self.sieve.longest
        starts = self.starts[passages]
        lengths = self.lengths[passages]
        patterns = self.symbols.take(starts + np.arange(num_rows)[:, None], mode="clip")
        positions = starts + min_diagonals + np.arange(num_rows + width)[:, None]
        in_text = (positions >= normalized.borders[texts]) & (
            positions < normalized.borders[texts + 1]
        )
        targets = normalized.symbols.take(positions, mode="clip") * in_text

        edits, start_diagonals, end_diagonals = _banded_alignment(
            patterns, targets, lengths, self.sieve.max_edits
        )
        first_pos = positions[0] + start_diagonals
        last_pos = positions[0] + end_diagonals + lengths - 1
        spans = (
            normalized.offsets(texts, first_pos),
            normalized.offsets(texts, last_pos) + 1,
        )
        is_match = edits <= self.rule.edits_for(lengths)
        return PassageMatches(
            *(x[is_match] for x in (texts, self.items[passages], *spans, edits))
        )

    def search(self, normalized: NormalizedTexts) -> Iterator[PassageMatches]:
        for text_positions, item_positions in self._hits(normalized.symbols):
            regions = self._regions(normalized, text_positions, item_positions)
            for start in range(0, regions.shape[1], ALIGNMENT_BATCH_SIZE):
                yield self._align(
                    normalized, *regions[:, start : start + ALIGNMENT_BATCH_SIZE]
                )


class PassageIndex:
    """Index for approximate search over the passages of a set of items."""

    def __init__(self, items: pa.Array, rule: MatchRule):
        normalized = NormalizedTexts.of(items)
        indexes = (
            _QGramIndex(normalized, rule, qgram_filter)
            for qgram_filter in rule.sieves()
        )
        self.parts = [index for index in indexes if len(index.items)]

    def search(self, texts: pa.Array) -> Iterator[PassageMatches]:
        """Yield every matching passage at least once for each text that contains it."""
        normalized = NormalizedTexts.of(texts)
        for index in self.parts:
            yield from index.search(normalized)
