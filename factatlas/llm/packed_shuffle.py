"""A compact shuffle for grouping tiny per-word records, at a few bytes each.

As Spark rows, these records would take several times the space of the text they describe. Instead,
each task hash-partitions its records into buckets and packs each bucket's records into a compressed
*block*. Spark then shuffles the blocks. The per-block overhead is only amortized while a task writes
to a limited number of buckets, so large bucket counts are reached in multiple passes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.llm.arrays import find_runs
from factatlas.llm.batches import Columns, map_batches

# Approximate number of records a task holds in memory, both before packing and per bucket.
RECORDS_PER_BATCH = 1 << 20
# Each pass splits a bucket into at most 2 ** BITS_PER_PASS sub-buckets.
BITS_PER_PASS = 11

PACKED_SCHEMA = "bucket BIGINT, records INT, packed BINARY"

Batches = Iterator[pa.RecordBatch]


def choose_bucket_bits(num_records: int, num_tasks: int) -> int:
    """Return the number of hash bits needed to bound bucket size and give every task a bucket."""
    return max(math.ceil(math.log2(max(num_records / RECORDS_PER_BATCH, num_tasks))), 1)


def _concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate records as raw bytes, since NumPy would otherwise copy them field by field."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def _coalesce_batches(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending, count = [], 0
    for chunk in chunks:
        if pending and count + len(chunk) > RECORDS_PER_BATCH:
            yield _concat_records(pending)
            pending, count = [], 0
        pending.append(chunk)
        count += len(chunk)
    if pending:
        yield _concat_records(pending)


@dataclass(frozen=True)
class PackedShuffle:
    """Groups records into buckets by the leading ``bits`` of their ``route`` hash.

    Attributes:
        layout: The NumPy dtype of the records.
        route: A function that returns a 64-bit hash for each record.
        tasks: The number of tasks that the buckets are distributed across.
    """

    layout: np.dtype
    route: Callable[[np.ndarray], np.ndarray]
    bits: int
    tasks: int
    hop_bits: int = BITS_PER_PASS

    def _pack(self, chunks: Iterable[np.ndarray], bits: int) -> Iterator[Columns]:
        """Pack records into per-bucket blocks, transposed into byte planes to compress better."""
        codec = pa.Codec("zstd", compression_level=1)
        for records in _coalesce_batches(chunks):
            buckets = (self.route(records) >> (64 - bits)).astype(
                np.min_scalar_type(2**bits - 1)
            )
            order = buckets.argsort(kind="stable")
            buckets = buckets[order]
            record_bytes = (
                records.take(order).view(np.uint8).reshape(-1, self.layout.itemsize)
            )
            starts, counts = find_runs(buckets)
            packed = [
                codec.compress(record_bytes[start:end].T.tobytes(), asbytes=True)
                for start, end in zip(starts, starts + counts)
            ]
            yield {"bucket": buckets[starts], "records": counts, "packed": packed}

    def _unpack(self, batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        codec = pa.Codec("zstd")
        record_size = self.layout.itemsize
        for batch in batches:
            header_columns = (
                batch[name].to_numpy().tolist() for name in ("bucket", "records")
            )
            for bucket, count, packed in zip(*header_columns, batch["packed"]):
                unpacked = codec.decompress(packed.as_buffer(), count * record_size)
                byte_planes = np.frombuffer(unpacked, np.uint8)
                yield bucket, byte_planes.reshape(record_size, count).T.ravel().view(
                    self.layout
                )

    def _hop(self, blocks: DataFrame, current_bits: int) -> DataFrame:
        """Split buckets into finer ones. While there are few, salt each across several tasks."""

        def repack(batches: Batches) -> Iterator[Columns]:
            chunks = (records for _, records in self._unpack(batches))
            return self._pack(chunks, min(current_bits + self.hop_bits, self.bits))

        salt = F.spark_partition_id() % math.ceil(4 * self.tasks / 2**current_bits)
        repartitioned = blocks.withColumn("lane", salt).repartition(
            self.tasks, "bucket", "lane"
        )
        return map_batches(
            repartitioned.sortWithinPartitions("bucket"), repack, PACKED_SCHEMA
        )

    def send(
        self, df: DataFrame, map_fn: Callable[[Batches], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Map ``df`` to records with ``map_fn`` and shuffle them as blocks for ``buckets`` to read."""

        def pack(batches: Batches) -> Iterator[Columns]:
            return self._pack(map_fn(batches), min(self.hop_bits, self.bits))

        pack.__name__ = map_fn.__name__
        blocks = map_batches(df, pack, PACKED_SCHEMA)
        for current_bits in range(self.hop_bits, self.bits, self.hop_bits):
            blocks = self._hop(blocks, current_bits)
        repartitioned = blocks.repartitionById(
            self.tasks, (F.col("bucket") % self.tasks).cast("int")
        )
        return repartitioned.sortWithinPartitions("bucket")

    def buckets(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield one array of records per bucket, given a partition of the output of ``send``."""
        for _, blocks in groupby(self._unpack(batches), key=lambda block: block[0]):
            yield _concat_records([records for _, records in blocks])
