"""Hot key detection and salted joins for skewed data.

A hot key's rows are spread over salt buckets, on one or both sides of a join. Each combination of
a left and a right bucket is a *salt pair*, which extends the join key. To match every pair of rows
exactly once, a row gets one salt of its own side and is replicated for all salts of the other.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.limits import HOT_KEY_ROWS
from factatlas.session import get_shuffle_partitions
from factatlas.skew.tasks import num_join_partitions
from factatlas.sources.tables import estimate_size_bytes, coalesce_if_small

log = logging.getLogger(__name__)

# Salt pairs per task. They are hash-partitioned, so the load balances only with several per task.
TILES_PER_TASK = 4
# Number of salt pairs for a key right at the hot key threshold.
TILES_AT_THRESHOLD = 8
# Minimum number of rows that justifies a separate salt pair.
MIN_TILE_ROWS = 64

KEY_HASH_COL = "_key_hash"


class SaltFactors(NamedTuple):
    """The number of salt buckets on each side of a join for one key."""

    left_parts: int
    right_parts: int


def _choose_salt_factors(
    num_pairs: int, left_rows: int, right_rows: int
) -> SaltFactors:
    """Choose factors that give both sides similar bucket sizes, which minimizes row replication."""
    left_salts = min(
        max(round(math.sqrt(num_pairs * left_rows / right_rows)), 1), num_pairs
    )
    return SaltFactors(left_salts, math.ceil(num_pairs / left_salts))


def _compute_salt_factors(
    key_counts: DataFrame, both_sides: bool
) -> dict[int, SaltFactors]:
    """Compute factors that split the hottest keys into salt pairs of roughly equal load.

    At most ``TILES_PER_TASK`` keys per task are collected, which also bounds the later broadcast.
    Every other key is smaller than those, and so holds less than one task's share of the rows.
    """
    spark = key_counts.sparkSession
    max_keys = TILES_PER_TASK * get_shuffle_partitions(spark)
    threshold = HOT_KEY_ROWS.of(spark)
    top_keys = (
        key_counts.withColumn(
            "load", F.col("left_rows").cast("double") * F.col("right_rows")
        )
        .where(F.col("load") > threshold)
        .orderBy(F.desc("load"))
        .take(max_keys)
    )
    target_load = max(
        threshold / TILES_AT_THRESHOLD, sum(key.load for key in top_keys) / max_keys
    )
    factors_by_key = {}
    for key in top_keys:
        num_pairs = math.ceil(key.load / target_load)
        if num_pairs > 1:
            factors = _choose_salt_factors(num_pairs, key.left_rows, key.right_rows)
            factors_by_key[key[KEY_HASH_COL]] = (
                factors if both_sides else SaltFactors(num_pairs, 1)
            )
    if factors_by_key:
        log.info(
            "Splitting %d hot keys; the hottest has %d rows.",
            len(factors_by_key),
            top_keys[0].load,
        )
    return factors_by_key


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of the key columns ``on``.

    Keys are identified by hash. A collision only causes a non-skewed key to be salted needlessly.

    Attributes:
        splits: The salt factors of each hot key, by key hash.
        multiplies: Whether the join fans out, producing more rows than it reads.
    """

    on: Sequence[str]
    splits: dict[int, SaltFactors]
    multiplies: bool

    @classmethod
    def among(
        cls,
        df: DataFrame,
        on: Sequence[str],
        max_matches: int = 1,
        counts: str | None = None,
    ) -> Self:
        """Detect hot keys in ``df``, where each row joins to at most ``max_matches`` rows.

        For pre-aggregated input, pass the name of its row count column as ``counts``.
        """
        # A distinct row takes more than a byte, so an input this small cannot contain a hot key.
        threshold = HOT_KEY_ROWS.of(df.sparkSession)
        if not counts and estimate_size_bytes(df) * max_matches <= threshold:
            return cls(on, {}, multiplies=False)
        left_rows = F.sum(counts) if counts else F.count("*")
        by_key = coalesce_if_small(df).groupBy(F.xxhash64(*on).alias(KEY_HASH_COL))
        key_counts = by_key.agg(
            left_rows.alias("left_rows"), F.lit(max_matches).alias("right_rows")
        )
        return cls(
            on,
            _compute_salt_factors(key_counts, both_sides=False),
            multiplies=max_matches > 1,
        )

    @classmethod
    def by_share(
        cls, df: DataFrame, on: Sequence[str], counts: str | None = None
    ) -> Self:
        """Like ``among``, but detect hot keys by their share of the rows, not an absolute count.

        Salt buckets are sized to give ``TILES_PER_TASK`` per task. The oversized keys are fewer
        than the buckets, which bounds what is collected and broadcast.
        """
        load = (F.sum(counts) if counts else F.count("*")).alias("load")
        key_counts = df.groupBy(F.xxhash64(*on).alias(KEY_HASH_COL)).agg(load)
        num_buckets = TILES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        target_load = key_counts.agg(
            F.greatest(F.sum("load") / num_buckets, F.lit(MIN_TILE_ROWS))
        ).scalar()
        factors = key_counts.select(
            KEY_HASH_COL, F.ceil(F.col("load") / target_load).alias("parts")
        )
        hot_keys = factors.where(F.col("parts") > 1).collect()
        return cls(
            on,
            {key_hash: SaltFactors(count, 1) for key_hash, count in hot_keys},
            multiplies=False,
        )

    @classmethod
    def of_sizes(cls, key_counts: DataFrame, on: Sequence[str]) -> Self:
        """Detect hot keys from ``left_rows`` and ``right_rows`` counts, given one row per key."""
        hashed = key_counts.select(
            F.xxhash64(*on).alias(KEY_HASH_COL), "left_rows", "right_rows"
        )
        return cls(on, _compute_salt_factors(hashed, both_sides=True), multiplies=True)

    def _join_splits(self, df: DataFrame, how: str) -> DataFrame:
        records = [
            {
                KEY_HASH_COL: key_hash,
                "_left_parts": left_salts,
                "_right_parts": right_salts,
            }
            for key_hash, (left_salts, right_salts) in self.splits.items()
        ]
        factors_df = df.sparkSession.createDataFrame(pa.Table.from_pylist(records))
        return df.join(
            F.broadcast(factors_df), F.xxhash64(*self.on) == F.col(KEY_HASH_COL), how
        )

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with and without a hot key. Requires at least one hot key."""
        return self._join_splits(df, "left_semi"), self._join_splits(df, "left_anti")

    def with_part(self, df: DataFrame, output_col: str, *row_id: str) -> DataFrame:
        """Add a salt column, which is null for rows without a hot key."""
        if not self.splits:
            return df.withColumn(output_col, F.lit(None).cast("long"))
        salt = F.pmod(F.xxhash64(*row_id), "_left_parts").alias(output_col)
        return self._join_splits(df, "left").select(*df.columns, salt)

    def _tiled(
        self, df: DataFrame, row_id: str | None, side: str, other: str
    ) -> DataFrame:
        """Add the salts ``_left_part`` and ``_right_part``. Non-skewed keys get one salt pair."""
        own_factor, other_factor = (
            F.coalesce(f"_{name}_parts", F.lit(1)) for name in (side, other)
        )
        # Salt by hash rather than at random, so that task retries are deterministic.
        own_salt = F.pmod(F.xxhash64(row_id) if row_id else F.lit(0), own_factor)
        other_salts = F.explode(F.sequence(F.lit(0), other_factor - 1))
        return self._join_splits(df, "left").select(
            *df.columns,
            own_salt.alias(f"_{side}_part"),
            other_salts.alias(f"_{other}_part"),
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        left_id: str,
        right_id: str | None = None,
        how: str = "inner",
        count: int = 0,
    ) -> DataFrame:
        """Join on the key columns, salting the rows of hot keys by their id columns.

        Keys detected by ``of_sizes`` require a ``right_id`` and an inner join; those detected by
        ``among`` also support a left join. Pass the join's row ``count`` to bound partition size.
        """
        validate_join_key_types(left, right, self.on)
        spark = left.sparkSession
        salt_cols = ["_left_part", "_right_part"] if self.splits else []
        if salt_cols:
            left = self._tiled(left, left_id, side="left", other="right")
            right = self._tiled(right, right_id, side="right", other="left")
        min_partitions = num_join_partitions(spark, count)
        if (
            salt_cols and self.multiplies
        ) or min_partitions > spark.sparkContext.defaultParallelism:
            # AQE sees only the small inputs, and would otherwise coalesce the salted partitions.
            num_partitions = max(get_shuffle_partitions(spark), min_partitions)
            left = left.repartition(num_partitions, *self.on, *salt_cols).hint("merge")
            right = right.repartition(num_partitions, *self.on, *salt_cols)
        return left.join(right, [*self.on, *salt_cols], how).drop(*salt_cols)


def validate_join_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> None:
    """Raise ``TypeError`` if a join key's type differs between the two sides.

    Equal values of different types hash differently, and would silently fail to match.
    """
    for column in on:
        if left.schema[column].dataType != right.schema[column].dataType:
            raise TypeError(
                f"The key {column!r} must have the same type on both sides."
            )
