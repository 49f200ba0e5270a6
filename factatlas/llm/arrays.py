"""Array idioms that the operators use within their tasks."""

from collections.abc import Iterator

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one-to-one, with the finaliser of the SplitMix64 generator."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def random_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Fixed pseudo-random odd 64-bit multipliers."""
    return mix64(np.arange(1, count + 1) + (seed << 32)) | 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def reduce_over_runs(
    reduction: np.ufunc, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """For each row, the reduction of the values of its run."""
    return np.repeat(reduction.reduceat(values, starts), lengths)


def find_true_spans(
    flags: np.ndarray, borders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true flags, none of which crosses a border."""
    continues = np.zeros(len(flags) + 1, bool)
    continues[1:-1] = flags[1:] & flags[:-1]
    continues[borders] = False
    return (
        np.flatnonzero(flags & ~continues[:-1]),
        np.flatnonzero(flags & ~continues[1:]) + 1,
    )


def find_segment_indices(borders: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the section between two borders that each position lies in."""
    return np.searchsorted(borders, positions, side="right") - 1


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive slices that fit a budget. A dearer item gets its own slice."""
    spent, start = np.cumsum(costs, dtype=np.int64), 0
    while start < len(costs):
        stop = np.searchsorted(
            spent, spent[start] - costs[start] + budget, side="right"
        )
        stop = max(int(stop), start + 1)
        yield slice(start, stop)
        start = stop
