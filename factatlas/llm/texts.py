"""Flat NumPy arrays of code points or words for a batch of texts. Nulls are treated as empty."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from factatlas.llm.arrays import (
    find_true_spans,
    mix64,
    random_odd_multipliers,
    concat_ranges,
)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its zero-based offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and their offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract strings from UTF-8 bytes. The spans must be sorted and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    return strings_from_offsets(data, offsets).take(np.arange(0, 2 * len(starts), 2))


@dataclass(frozen=True)
class CodePoints:
    """The Unicode code points of a batch of texts.

    Attributes:
        points: The concatenated code points of all texts.
        borders: Start offset of each text in ``points``, followed by the final end offset.
        data: The concatenated UTF-8 bytes of the texts.
        byte_offsets: Start offset of each code point in ``data``, followed by the final end offset.
    """

    points: np.ndarray
    borders: np.ndarray
    data: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Decode an Arrow array of strings."""
        data, text_offsets = to_bytes_and_offsets(texts)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return cls(
            points, np.searchsorted(byte_offsets, text_offsets), data, byte_offsets
        )

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it only once per distinct character."""
        lookup = np.zeros(self.points.max(initial=0) + 1, dtype)
        lookup[self.points] = 1
        distinct_points = np.flatnonzero(lookup)
        lookup[distinct_points] = [func(chr(point)) for point in distinct_points]
        return lookup.take(self.points)


@dataclass(frozen=True)
class HashedWords:
    """The hashed words of a batch of texts, split on ASCII whitespace.

    Attributes:
        hashes: The 64-bit hash of each word.
        borders: Index of each text's first word, followed by the total word count.
        data: The concatenated UTF-8 bytes of the texts.
        starts: Start offset of each word in ``data``.
        byte_borders: Start offset of each text in ``data``, followed by the final end offset.
    """

    hashes: np.ndarray
    borders: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    byte_borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_ascii: bool = False) -> Self:
        """Split an Arrow string array into hashed words, optionally lowercasing ASCII first."""
        data, text_offsets = to_bytes_and_offsets(texts)
        if lower_ascii:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        starts, ends = find_true_spans(~is_whitespace, text_offsets)
        words = extract_substrings(data, starts, ends).dictionary_encode()
        vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        word_offsets = np.searchsorted(starts, text_offsets)
        return cls(hashes.take(words.indices), word_offsets, data, starts, text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.borders)

    def window_counts(self, window_size: int) -> np.ndarray:
        """Return the number of sliding windows of ``window_size`` words in each text."""
        return np.maximum(self.counts - window_size + 1, 0)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the first word index of every window that does not cross a text boundary."""
        return concat_ranges(self.borders[:-1], self.window_counts(window_size))

    def window_hashes(
        self, start_indices: np.ndarray, window_size: int, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the window at each index. Each seed gives an independent hash."""
        weighted_sum = np.zeros(len(start_indices), np.uint64)
        for offset, multiplier in enumerate(random_odd_multipliers(window_size, seed)):
            weighted_sum += self.hashes[offset:].take(start_indices) * multiplier
        return mix64(weighted_sum)
