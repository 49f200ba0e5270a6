"""Near-duplicate detection within *tiles*, which are bounded-size groups of documents.

Tiles are given as rows of ``tile``, ``doc_id`` and ``side``, and only documents on different sides
are compared. Sketch estimates prune most pairs. Texts are joined in only for the remaining
candidates, which are verified on their full shingle sets. Each tile emits a spanning forest rather
than all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factatlas.llm.arrays import is_run_start, find_runs
from factatlas.llm.batches import Columns, map_batches, iter_text_chunks, rebatch_by_key
from factatlas.llm.hyperminhash import (
    NUM_REGISTERS,
    ShingleSets,
    estimate_similarities,
    compute_intersection_sizes,
)
from factatlas.llm.texts import to_bytes_and_offsets
from factatlas.session import get_shuffle_partitions
from factatlas.skew.joins import prefilter_by_key_hash
from factatlas.sources.workspace import materialize

# Prune a pair if its estimated similarity is this many standard errors below the threshold.
STANDARD_ERRORS = 5


@dataclass(frozen=True)
class Similarity:
    """Criteria for linking two documents as near-duplicates.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        threshold: Minimum Jaccard similarity of the shingle sets, compared in exact arithmetic.
        miss_chance: Allowed probability that a pair exactly at the threshold shares no LSH band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies in (0, 1]."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete tiles, deduplicated on ``tile`` and ``doc_id``."""
    for batch in rebatch_by_key(batches, "tile"):
        yield batch.filter(
            is_run_start(batch["tile"].to_numpy(), batch["doc_id"].to_numpy())
        )


def _get_tile_slices(batch: pa.RecordBatch) -> list[slice]:
    starts, lengths = find_runs(batch["tile"].to_numpy())
    return list(map(slice, starts.tolist(), (starts + lengths).tolist()))


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    src, dst = np.nonzero(adjacency)
    roots = np.arange(len(adjacency))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _screen_candidates(batch: pa.RecordBatch, threshold: float) -> Columns:
    """Return candidate documents, each with a bitmask of possible matches in its tile.

    The bitmask has one bit per remaining candidate in the tile.
    """
    registers = (
        to_bytes_and_offsets(batch["registers"])[0]
        .view(np.uint16)
        .reshape(-1, NUM_REGISTERS)
    )
    sizes = batch["n_shingles"].to_numpy()
    sides = batch["side"].to_numpy()
    is_candidate = np.zeros(len(batch), bool)
    partner_masks = []
    for rows in _get_tile_slices(batch):
        estimates, used_registers = estimate_similarities(registers[rows], sizes[rows])
        # Allow one extra register so the margin stays positive even at a threshold of 1.
        margin = (
            STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / used_registers)
            + 1 / used_registers
        )
        may_match = (estimates + margin >= threshold) & (
            sides[rows, None] != sides[rows]
        )
        is_candidate[rows] = may_match.any(axis=1)
        partner_masks += map(
            bytes,
            np.packbits(may_match[is_candidate[rows]][:, is_candidate[rows]], axis=1),
        )
    candidates = batch.filter(is_candidate)
    return {
        "tile": candidates["tile"],
        "doc_id": candidates["doc_id"],
        "partners": partner_masks,
    }


def _verify_candidates(batch: pa.RecordBatch, similarity: Similarity) -> Columns:
    """Verify pairs by exact Jaccard similarity and map each non-root document to its root.

    The root is the smallest ``doc_id`` in the document's connected component within the tile.
    """
    numerator, denominator = similarity.ratio
    shingle_sets = [
        hashes
        for chunk in iter_text_chunks([batch])
        for hashes in ShingleSets.of(chunk["text"], similarity.shingle_words).each()
    ]
    ids = batch["doc_id"].to_numpy()
    sizes = np.array(list(map(len, shingle_sets)))
    roots, (mask_bytes, mask_offsets) = ids.copy(), to_bytes_and_offsets(
        batch["partners"]
    )
    for rows in _get_tile_slices(batch):
        overlap = compute_intersection_sizes(shingle_sets[rows])
        packed = mask_bytes[mask_offsets[rows.start] : mask_offsets[rows.stop]].reshape(
            len(overlap), -1
        )
        is_linked = np.unpackbits(packed, axis=1, count=len(overlap)).view(bool)
        is_linked &= denominator * overlap >= numerator * (
            sizes[rows, None] + sizes[rows] - overlap
        )
        roots[rows] = ids[rows][_label_connected_components(is_linked | is_linked.T)]
    return {"doc_id": ids[ids != roots], "root": roots[ids != roots]}


def _repartition_tiles(tiles: DataFrame, doc_data: DataFrame) -> DataFrame:
    """Join per-document data to the tiles, then repartition and sort by tile.

    The explicit partition count prevents coalescing, since tiles are more expensive to compare
    than their size in bytes suggests.
    """
    tiles = materialize(tiles)
    return (
        tiles.join(prefilter_by_key_hash(doc_data, tiles, ["doc_id"]), "doc_id")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
        .sortWithinPartitions("tile", "doc_id")
    )


def links_within(
    tiles: DataFrame, texts: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``doc_id`` to ``root`` edges spanning the near-duplicate components of each tile."""

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _screen_candidates(batch, similarity.threshold)
            for batch in _rebatch_by_tile(batches)
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _verify_candidates(batch, similarity)
            for batch in _rebatch_by_tile(iter_text_chunks(batches))
        )

    with_sketches = _repartition_tiles(
        tiles, sketches.select("doc_id", "n_shingles", "registers")
    )
    candidates = map_batches(
        with_sketches, screen_batches, "tile BIGINT, doc_id BIGINT, partners BINARY"
    )
    return map_batches(
        _repartition_tiles(candidates, texts),
        verify_batches,
        "doc_id BIGINT, root BIGINT",
    )
