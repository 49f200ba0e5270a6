"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

The leading bits of a shingle's hash select one of ``NUM_REGISTERS`` buckets. Each register stores
its bucket's minimum hash in a floating-point encoding: six bits for the leading-zero count and ten
for the mantissa. That is a quarter of the size of a plain MinHash value. Different minima can round
to the same register value, so the expected number of collisions is subtracted from the estimate.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from factatlas.llm.arrays import (
    mix64,
    random_odd_multipliers,
    is_run_start,
    concat_ranges,
    find_runs,
)
from factatlas.llm.texts import HashedWords

BUCKET_BITS = 8
NUM_REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Number of hash bits used after the bucket bits; a double represents them exactly.
VALUE_BITS = 52
EMPTY_REGISTER = 0

# Maximum number of cells in the matrix used to compute exact intersections.
MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes of several texts, sorted per text and concatenated."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> Self:
        """Shingle the texts with A-Z lowercased. A text with too few words is a single shingle."""
        words = HashedWords.of(texts, lower_ascii=True)
        counts = np.maximum(words.window_counts(shingle_words), words.counts > 0)
        offsets = np.cumsum([0, *counts])
        hashes = np.empty(offsets[-1], np.uint64)
        lengths = np.minimum(words.counts, shingle_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            starts = concat_ranges(words.borders[rows], counts[rows])
            hashes[concat_ranges(offsets[rows], counts[rows])] = words.window_hashes(
                starts, length
            )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        text_ids = np.repeat(np.arange(len(counts)), counts)
        is_first = is_run_start(hashes, text_ids)
        return cls(
            hashes[is_first], np.bincount(text_ids[is_first], minlength=len(counts))
        )

    def each(self) -> list[np.ndarray]:
        """Return each set as a separate array."""
        return np.split(self.hashes, np.cumsum(self.sizes)[:-1])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set, used to detect identical sets."""
        return [xxhash.xxh3_128_digest(hashes) for hashes in self.each()]

    def registers(self) -> np.ndarray:
        """Return one row of 16-bit registers per set."""
        row_offsets = np.repeat(np.arange(len(self.sizes)) * NUM_REGISTERS, self.sizes)
        cells = row_offsets + (self.hashes >> (64 - BUCKET_BITS)).astype(np.int64)
        is_minimum = is_run_start(cells)
        values = self.hashes[is_minimum] << BUCKET_BITS >> (64 - VALUE_BITS) | 1
        fractions, exponents = np.frexp(values.astype(np.float64))
        mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        registers = np.full((len(self.sizes), NUM_REGISTERS), EMPTY_REGISTER, np.uint16)
        registers.flat[cells[is_minimum]] = (
            1 + VALUE_BITS - exponents
        ) << MANTISSA_BITS | mantissas
        return registers


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the widest LSH band that keeps misses at ``threshold`` within ``max_miss_rate``."""
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = (
        w for w in widths if (1 - threshold**w) ** (NUM_REGISTERS // w) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty register from the first non-empty one in its fixed random probe order.

    Otherwise short texts would collide on bands of empty registers (Shrivastava, 2017).
    """
    probe_orders = (
        mix64(np.arange(NUM_REGISTERS**2))
        .reshape(NUM_REGISTERS, NUM_REGISTERS)
        .argsort(axis=0)
    )
    dense = registers.copy()
    rows, columns = np.nonzero(
        (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    for source_columns in probe_orders:
        values = dense[rows, columns] = registers[rows, source_columns[columns]]
        rows = rows[values == EMPTY_REGISTER]
        columns = columns[values == EMPTY_REGISTER]
    return dense


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per band of ``width`` registers for each sketch."""
    num_bands = NUM_REGISTERS // width
    weighted = _densify(registers)[:, : num_bands * width] * random_odd_multipliers(
        num_bands * width
    )
    return mix64(weighted.reshape(-1, num_bands, width).sum(axis=2)).view(np.int64)


def expected_collisions(sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collisions for each pair of disjoint sets of these sizes."""
    # A minimum with z leading zeros lies between two powers of two, in one of the mantissa's steps.
    powers = 0.5 ** np.arange(VALUE_BITS + 1) / NUM_REGISTERS
    exponent_probs = np.diff(np.exp(sizes[:, None] * np.log1p(-powers)), axis=1)
    return exponent_probs @ exponent_probs.T * (NUM_REGISTERS / (1 << MANTISSA_BITS))


def estimate_similarities(
    registers: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard estimates for non-empty sets, and how many registers each uses."""
    is_empty = (registers == EMPTY_REGISTER).astype(np.float32)
    both_empty = is_empty @ is_empty.T
    chunks = np.array_split(
        registers, 1 + len(registers) * registers.size // MAX_MATRIX_CELLS
    )
    matches = np.concatenate(
        [(chunk[:, None] == registers).sum(2, np.uint16) for chunk in chunks]
    )
    num_used = NUM_REGISTERS - both_empty
    return (matches - both_empty - expected_collisions(sizes)) / num_used, num_used


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size for each pair of different sets.

    This is the product of the incidence matrix with its transpose. Only hashes that occur more than
    once need a column.
    """
    hashes = np.concatenate(sets)
    order = hashes.argsort(kind="stable")
    _, counts = find_runs(hashes[order])
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[
        order[np.repeat(counts > 1, counts)]
    ]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    width = max(min(MAX_MATRIX_CELLS // len(sets), len(counts)), 1)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(counts), width):
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
