"""Exact matching for items that are too short to allow any edits.

A match must start and end on a word boundary. In scripts written without spaces, every character
has a boundary on both sides. Candidates from all boundaries are extended together, one symbol at a
time, for as long as their hash matches the hash of some item's prefix.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from factatlas.llm.arrays import find_segment_indices, concat_ranges, slice_by_budget
from factatlas.llm.qgram_filter import (
    SPACE_CODE_POINT,
    HASH_MULTIPLIER,
    NormalizedTexts,
    MatchRule,
    PassageMatches,
)

# Maximum number of candidates compared per batch.
COMPARISON_BATCH_SIZE = 1 << 15

# Unicode character name prefixes of scripts written without spaces.
UNSPACED_SCRIPTS = (
    *(
        "CJK",
        "IDEOGRAPHIC",
        "BOPOMOFO",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "YI ",
    ),
    *("THAI", "LAO", "KHMER", "MYANMAR", "TAI ", "NEW TAI", "JAVANESE", "BALINESE"),
)


def _is_word_delimiter(code_point: int) -> bool:
    return code_point == SPACE_CODE_POINT or unicodedata.name(
        chr(code_point), ""
    ).startswith(UNSPACED_SCRIPTS)


def _find_word_boundaries(normalized: NormalizedTexts) -> np.ndarray:
    """Return a word boundary mask with an entry before each symbol and one after the last."""
    counts = np.bincount(normalized.symbols)
    distinct_symbols = np.flatnonzero(counts)
    delimiter_lookup = np.zeros(len(counts), bool)
    delimiter_lookup[distinct_symbols] = [
        _is_word_delimiter(symbol) for symbol in distinct_symbols.tolist()
    ]
    is_delimiter = delimiter_lookup.take(normalized.symbols)
    is_boundary = np.append(is_delimiter, False) | np.append(False, is_delimiter)
    is_boundary[normalized.borders] = True
    return is_boundary


class ShortItemIndex:
    """Index, by length and hash, of items shorter than ``min_chars`` that contain a letter or digit."""

    def __init__(self, items: pa.Array, rule: MatchRule):
        self.symbols, self.borders, _, _ = NormalizedTexts.of(items)
        lengths = np.diff(self.borders)
        item_ids = np.flatnonzero((lengths > 0) & (lengths < rule.min_chars))
        self.shift = 32 - min(int(lengths[item_ids].sum()).bit_length() + 5, 23)
        self.is_beginning = np.zeros(1 << (32 - self.shift), bool)
        self.by_length: list[tuple[np.ndarray, np.ndarray]] = []
        hashes = np.zeros(len(item_ids), np.uint32)
        for offset in range(lengths[item_ids].max(initial=0)):
            hashes = (
                hashes + self.symbols[self.borders[item_ids] + offset]
            ) * HASH_MULTIPLIER
            self.is_beginning[hashes >> self.shift] = True
            is_complete = lengths[item_ids] == offset + 1
            order = np.argsort(hashes[is_complete])
            self.by_length.append(
                (hashes[is_complete][order], item_ids[is_complete][order])
            )
            item_ids = item_ids[~is_complete]
            hashes = hashes[~is_complete]

    def _compare(
        self,
        normalized: NormalizedTexts,
        starts: np.ndarray,
        item_ids: np.ndarray,
        length: int,
    ) -> PassageMatches:
        """Return the candidates that match their item exactly and lie within a single text."""
        text_ids = find_segment_indices(normalized.borders, starts)
        offsets = np.arange(length)[:, None]
        is_equal = (
            normalized.symbols[starts + offsets]
            == self.symbols[self.borders[item_ids] + offsets]
        )
        is_match = is_equal.all(axis=0) & (
            starts + length <= normalized.borders[text_ids + 1]
        )
        text_ids = text_ids[is_match]
        item_ids = item_ids[is_match]
        starts = starts[is_match]
        spans = (
            normalized.offsets(text_ids, starts),
            normalized.offsets(text_ids, starts + length - 1) + 1,
        )
        return PassageMatches(
            text_ids, item_ids, *spans, np.zeros(len(text_ids), np.int32)
        )

    def search(self, texts: pa.Array) -> Iterator[PassageMatches]:
        """Yield all occurrences of the indexed items in ``texts``, in batches."""
        if not self.by_length:
            return
        normalized = NormalizedTexts.of(texts)
        is_boundary = _find_word_boundaries(normalized)
        starts = np.flatnonzero(
            is_boundary[:-1] & (normalized.symbols != SPACE_CODE_POINT)
        )
        hashes = np.zeros(len(starts), np.uint32)
        for length, (item_hashes, item_ids) in enumerate(self.by_length, 1):
            hashes = (
                hashes + normalized.symbols.take(starts + length - 1, mode="clip")
            ) * HASH_MULTIPLIER
            in_bounds = starts + length <= len(normalized.symbols)
            matches_prefix = in_bounds & self.is_beginning[hashes >> self.shift]
            starts = starts[matches_prefix]
            hashes = hashes[matches_prefix]
            candidates = np.flatnonzero(is_boundary[starts + length])
            first_indices = np.searchsorted(item_hashes, hashes[candidates])
            counts = (
                np.searchsorted(item_hashes, hashes[candidates], side="right")
                - first_indices
            )
            for batch in slice_by_budget(counts, COMPARISON_BATCH_SIZE):
                positions = starts[candidates[batch]].repeat(counts[batch])
                yield self._compare(
                    normalized,
                    positions,
                    item_ids[concat_ranges(first_indices[batch], counts[batch])],
                    length,
                )
