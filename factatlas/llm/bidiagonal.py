"""Singular values and right singular vectors of a small square matrix.

Householder reflections reduce the matrix to bidiagonal form. The differential quotient-difference
algorithm with shifts, dqds (Fernando and Parlett, 1994), then computes all singular values to high
relative accuracy, and a twisted factorisation (Dhillon and Parlett, 2004) gives each vector.

Both operate on the *qd array*: the squared diagonal ``q`` and the squared superdiagonal ``e``.
"""

import math
from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(float).eps)
# Relative perturbation that moves a shift away from a cluster of numerically equal values.
CLUSTER_OFFSET = 64 * EPSILON


class Bidiagonal(NamedTuple):
    """The decomposition ``A = U @ B @ rotation.T``, where ``B`` is upper bidiagonal.

    ``diagonal`` and ``above`` hold the diagonal and superdiagonal of ``B``.
    """

    diagonal: np.ndarray
    above: np.ndarray
    rotation: np.ndarray


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit normal that reflects a vector onto the first axis, or zeros if already on it."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    normal = vector / np.abs(vector).max()
    normal[0] += math.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def bidiagonalise(matrix: np.ndarray) -> Bidiagonal:
    """Reduce a square matrix to bidiagonal form by alternating left and right reflections."""
    work = matrix.astype(float)
    rotation = np.eye(len(matrix))
    for step in range(len(work) - 1):
        left = _householder_vector(work[step:, step])
        work[step:, step:] -= 2 * np.outer(left, left @ work[step:, step:])
        right = _householder_vector(work[step, step + 1 :])
        for columns in (work[step:, step + 1 :], rotation[:, step + 1 :]):
            columns -= 2 * np.outer(columns @ right, right)
    return Bidiagonal(np.diag(work), np.diag(work, 1), rotation)


def _dqds_step(q: list, e: list, shift: float) -> tuple[list, list, float] | None:
    """Return the shifted qd array and an upper bound on its smallest eigenvalue.

    Returns None if the shift exceeds an eigenvalue. The shift is the only value ever subtracted,
    which preserves relative accuracy.
    """
    next_q, next_e = [], []
    pivot = min_pivot = q[0] - shift
    for off_diagonal, next_diagonal in zip(e, q[1:]):
        if pivot < 0:
            return None
        total = pivot + off_diagonal
        next_q.append(total)
        next_e.append(next_diagonal * (off_diagonal / total))
        pivot = next_diagonal * (pivot / total) - shift
        min_pivot = min(min_pivot, pivot)
    return None if pivot < 0 else ([*next_q, pivot], next_e, min_pivot)


def _find_deflation_point(q: list, e: list, total_shift: float) -> int | None:
    """Return an index at which splitting the qd array barely affects its eigenvalues, or None."""
    if e[-1] <= EPSILON**2 * (total_shift + q[-1]):
        return len(e) - 1
    min_e = min(e)
    return e.index(min_e) if min_e <= EPSILON**2 * total_shift else None


def compute_singular_values(bidiagonal: Bidiagonal) -> np.ndarray:
    """Return all singular values in descending order."""
    eigenvalues = []
    pending = [((bidiagonal.diagonal**2).tolist(), (bidiagonal.above**2).tolist(), 0.0)]
    while pending:
        q, e, total_shift = pending.pop()
        upper_bound = 0.0
        while e and (split := _find_deflation_point(q, e, total_shift)) is None:
            # The smaller the last off-diagonal entry, the tighter the bound on the eigenvalue.
            max_fraction = max(1 - 2 * math.sqrt(e[-1] / (q[-2] + e[-1])), 0.5)
            for fraction in (max_fraction, 0.25, 0.25 / len(q), 0.0):
                if result := _dqds_step(q, e, fraction * upper_bound):
                    break
            total_shift += fraction * upper_bound
            q, e, upper_bound = result
        if e:
            pending += [
                (q[: split + 1], e[:split], total_shift),
                (q[split + 1 :], e[split + 1 :], total_shift),
            ]
        else:
            eigenvalues.append(total_shift + q[0])
    return np.sqrt(sorted(eigenvalues, reverse=True))


class _TwistedFactorisation:
    """Top-down and bottom-up factorisations of ``B.T @ B - shift * I``.

    They can be joined at any row, the *twist index*. ``residuals`` holds the residual for each.
    """

    def __init__(self, bidiagonal: Bidiagonal, shift: float):
        q = bidiagonal.diagonal**2
        e = bidiagonal.above**2
        products = bidiagonal.diagonal[:-1] * bidiagonal.above
        top_down = np.full(len(q), -shift)
        bottom_up = np.full(len(q), q[-1] - shift)
        self.lower = np.zeros(len(e))
        self.upper = np.zeros(len(e))
        fallback_pivot = EPSILON * shift
        for row in range(len(e)):
            pivot = (q[row] + top_down[row]) or fallback_pivot
            self.lower[row] = products[row] / pivot
            top_down[row + 1] = top_down[row] / pivot * e[row] - shift
        for row in reversed(range(len(e))):
            pivot = (e[row] + bottom_up[row + 1]) or fallback_pivot
            self.upper[row] = products[row] / pivot
            bottom_up[row] = bottom_up[row + 1] / pivot * q[row] - shift
        self.residuals = np.maximum(
            np.abs(top_down + bottom_up + shift) / shift, EPSILON
        )

    def solution(self, twist: int) -> np.ndarray:
        """Return the vector that is 1 at index ``twist`` and satisfies every other row's equation."""
        above_twist = np.cumprod(-self.lower[:twist][::-1])[::-1]
        return np.concatenate([above_twist, [1.0], np.cumprod(-self.upper[twist:])])


def compute_singular_vectors(
    bidiagonal: Bidiagonal, singular_values: np.ndarray
) -> np.ndarray:
    """Return the original matrix's orthonormal right singular vectors as columns.

    ``singular_values`` must be positive. Numerically equal values would all get the same vector,
    so the later ones use the twist index whose solution has the largest component orthogonal to
    the vectors already computed.
    """
    basis = np.zeros((len(singular_values), len(bidiagonal.diagonal)))

    def orthogonalise(vectors: np.ndarray) -> np.ndarray:
        return vectors - vectors @ basis.T @ basis

    for i, value in enumerate(singular_values):
        factors = _TwistedFactorisation(bidiagonal, value**2)
        solution = factors.solution(factors.residuals.argmin())
        vector = orthogonalise(solution / np.linalg.norm(solution))
        if np.linalg.norm(vector) < 0.9:
            factors = _TwistedFactorisation(bidiagonal, value**2 * (1 + CLUSTER_OFFSET))
            solutions = np.array(
                [factors.solution(twist) for twist in range(len(vector))]
            )
            candidates = orthogonalise(solutions / factors.residuals[:, None])
            vector = orthogonalise(
                candidates[np.linalg.norm(candidates, axis=1).argmax()]
            )
        basis[i] = vector / np.linalg.norm(vector)
    return bidiagonal.rotation @ basis.T
