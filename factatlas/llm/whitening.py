"""PCA whitening: centre embeddings and scale each principal component to unit variance.

The covariance matrix is never formed, since squaring would halve the precision of low-variance
components. Instead, a tall-skinny QR (TSQR) is used: each task reduces its centred rows, block by
block, to the triangular R factor, and the factors are merged in a tree reduction. Only the final
factor, a square matrix of about the vector dimension, is collected to the driver, where
``bidiagonal`` computes its SVD.

A vector is *valid* unless it is null, empty or contains a null or non-finite element.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.text import is_finite
from factatlas.llm import bidiagonal
from factatlas.llm.batches import Columns, map_batches

# Number of R factors that each task merges in the tree reduction.
FAN_IN = 32
# Maximum vector dimension, which caps the R factor and the model at 128 MiB each.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        count: Number of vectors the model was fitted on.
        mean: Mean of those vectors.
        directions: Principal components as unit columns, each signed so that its
            largest-magnitude element is positive.
        variances: Population variance along each component, in descending order.
        total_variance: Sum of the variances of all dimensions.
    """

    count: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


class _ScatterStats(NamedTuple):
    """Count, mean and covariance factor of vectors. The covariance is ``factor.T @ factor``."""

    count: int
    mean: np.ndarray
    factor: np.ndarray


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-empty and all its elements are finite. Never returns null."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, is_finite), F.lit(False))


def _as_matrix(vectors: pa.Array, num_cols: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_cols)


def _factorize_partitions(
    rows: DataFrame, num_cols: int, centre: np.ndarray | None = None
) -> DataFrame:
    """Reduce each partition's ``vector`` rows to their R factor, of at most ``num_cols`` rows.

    If ``centre`` is given, it is first subtracted from each vector and a column of ones is
    prepended.
    """

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = [np.zeros((0, num_cols))]
        for batch in batches:
            if centre is None:
                blocks.append(_as_matrix(batch["vector"], num_cols))
            else:
                centred = _as_matrix(batch["vector"], len(centre)) - centre
                blocks.append(np.insert(centred, 0, 1.0, axis=1))
            if sum(map(len, blocks)) >= 2 * num_cols:
                blocks = [np.linalg.qr(np.vstack(blocks), mode="r")]
        yield {"vector": list(np.linalg.qr(np.vstack(blocks), mode="r"))}

    return map_batches(rows.select("vector"), reduce_blocks, "vector ARRAY<DOUBLE>")


def _compute_scatter(vectors: DataFrame, centre: np.ndarray) -> _ScatterStats:
    """Compute the count, mean and covariance factor of ``vector``. Requires at least one row.

    ``centre`` should approximate the mean. The leading column of ones absorbs the difference, so
    the rest of the factor corresponds to exactly centred rows.
    """
    num_cols = len(centre) + 1
    num_partitions = vectors.rdd.getNumPartitions()
    rows = _factorize_partitions(vectors, num_cols, centre)
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        grouped = rows.withColumn("merger", F.spark_partition_id() % num_partitions)
        rows = _factorize_partitions(
            grouped.repartitionById(num_partitions, "merger"), num_cols
        )
    factor = np.linalg.qr(
        _as_matrix(rows.toArrow()["vector"].combine_chunks(), num_cols), mode="r"
    )
    sqrt_count = factor[0, 0]
    factor = np.pad(factor, ((0, num_cols - len(factor)), (0, 0))) / sqrt_count
    return _ScatterStats(round(sqrt_count**2), centre + factor[0, 1:], factor[1:, 1:])


def _select_valid_vectors(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return the valid vectors of the most common dimension as ``vector``, and that dimension.

    The dimension is 0 if there are no valid vectors.
    """
    vectors = rows.select(F.col(column).cast("ARRAY<DOUBLE>").alias("vector"))
    valid_vectors = vectors.where(is_valid_vector("vector"))
    dim_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dim, _ = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have at most {MAX_DIMENSIONS} entries, not {dim}."
        )
    return valid_vectors.where(F.size("vector") == dim), dim


def fit_whitening(
    rows: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit the top ``components`` principal components (all by default) of a numeric array column.

    All valid vectors are used, including duplicates. Only the most common dimension is kept (the
    smaller on a tie), since other vectors come from a different embedding space. Zero-variance
    directions cannot be whitened and are dropped, so empty or constant input yields no components.
    Components with equal variance get an arbitrary orthonormal basis of their subspace.
    """
    if components is not None and components < 1:
        raise ValueError("There must be at least one component.")
    vectors, dim = _select_valid_vectors(rows, column)
    if not dim:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    dim_means = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col"))
    count, mean, factor = _compute_scatter(
        vectors, np.array(sorted(dim_means.collect()))[:, 1]
    )

    scale = np.abs(factor).max() or 1.0
    bidiagonal_form = bidiagonal.bidiagonalise(factor / scale)
    singular_values = bidiagonal.compute_singular_values(bidiagonal_form)
    # Singular values below this tolerance are rounding error from the input or the reduction.
    tolerance = (
        bidiagonal.EPSILON
        * dim
        * (singular_values[0] * math.sqrt(count) + abs(mean).max() / scale)
    )
    top_values = singular_values[singular_values > tolerance][:components]
    directions = bidiagonal.compute_singular_vectors(bidiagonal_form, top_values)
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(top_values))]
    )
    return WhiteningModel(
        count, mean, directions, (scale * top_values) ** 2, float((factor**2).sum())
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: each vector centred, projected onto the components and standardized.

    The result is null for invalid vectors and those whose dimension differs from the model's. All
    rows and columns are preserved, except that an existing ``whitened`` column is overwritten.
    """
    dim, components = model.directions.shape
    if not dim:
        return rows.withColumn("whitened", F.lit(None).cast("ARRAY<DOUBLE>"))
    mean = model.mean
    sc = rows.sparkSession.sparkContext
    whitening_matrix = sc.broadcast(model.directions / np.sqrt(model.variances))

    def project(vectors: pa.Array) -> pa.Array:
        coordinates = (_as_matrix(vectors, dim) - mean) @ whitening_matrix.value
        ends = components * np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
        offsets = np.append(0, ends).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=vectors.is_null()
        )

    vector = F.col(column).cast("ARRAY<DOUBLE>")
    valid_vector = F.when(is_valid_vector(vector) & (F.size(vector) == dim), vector)
    return rows.withColumn(
        "whitened", F.arrow_udf(project, "ARRAY<DOUBLE>")(valid_vector)
    )


def identity_error(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training data and drift on new data. Returns 0 if nothing
    can be whitened.
    """
    components = len(model.variances)
    valid_rows = rows.where(
        is_valid_vector(column) & (F.size(column) == len(model.mean))
    )
    if not components or valid_rows.isEmpty():
        return 0.0
    whitened = whiten(valid_rows, model, column).select(
        F.col("whitened").alias("vector")
    )
    factor = _compute_scatter(whitened, np.zeros(components)).factor
    return float(np.abs(factor.T @ factor - np.eye(components)).max())
