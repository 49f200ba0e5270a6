"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

The score of a labelling is the sum of the emission scores of its positive tokens, plus a
transition weight for each pair of adjacent positive tokens. With two labels, any transition matrix
reduces to that single weight. Sequences are concatenated into one array, with a transition weight
of zero at the first token of each.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from factatlas.llm.arrays import is_run_start

TOLERANCE = 1e-10
# Log-odds are clipped to avoid overflow in exp(). At this magnitude a label is effectively certain.
MAX_LOG_ODDS = 50.0
# Training processes whole sequences in batches of about this many tokens to limit memory use.
TOKENS_PER_BATCH = 1 << 16


class Posterior(NamedTuple):
    """Per-token marginal probabilities and the log partition function.

    ``marked`` is the probability that a token is positive, and ``both_marked`` the probability
    that both it and the previous token are.
    """

    marked: np.ndarray
    both_marked: np.ndarray
    log_partition: float


def _compute_forward_messages(
    odds: np.ndarray, transition_factors: np.ndarray
) -> np.ndarray:
    """Compute the forward messages: the factor by which earlier tokens scale each token's odds.

    The first sweep updates all tokens at once, and later sweeps only those whose predecessor
    changed. This converges to the result of the sequential recursion in a few sweeps, because a
    token's influence decays quickly with distance.
    """
    messages = np.ones(len(odds))
    stale = np.arange(1, len(odds))
    while len(stale):
        prev_odds = odds[stale - 1] * messages[stale - 1]
        updated = (1 + transition_factors[stale] * prev_odds) / (1 + prev_odds)
        changed = np.abs(updated - messages[stale]) > TOLERANCE * updated
        messages[stale] = updated
        stale = stale[changed & (stale + 1 < len(odds))] + 1
    return messages


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> Posterior:
    """Compute the exact marginals of all sequences from emission scores and transition weights."""
    odds = np.exp(scores.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS))
    factors = np.exp(transitions)
    forward = odds * _compute_forward_messages(odds, factors)
    posterior_odds = (
        forward * _compute_forward_messages(odds[::-1], np.roll(factors[::-1], 1))[::-1]
    )
    marginals = posterior_odds / (1 + posterior_odds)
    prev_odds = factors * np.roll(forward, 1)
    return Posterior(
        marginals, marginals * prev_odds / (1 + prev_odds), np.log1p(forward).sum()
    )


def _minimise_lbfgs(
    objective: Callable, x: np.ndarray, max_iter: int, history_size: int
) -> np.ndarray:
    """Minimise a convex objective using L-BFGS with a backtracking line search.

    ``objective`` must return both its value and its gradient.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    value, gradient = objective(x)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + abs(gradient).max())
        )
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        new_value, new_gradient = objective(x + direction)
        while new_value > value + 1e-4 * gradient @ direction:
            direction /= 2
            new_value, new_gradient = objective(x + direction)
        if value - new_value <= 1e-6 * abs(value):
            break
        history.append((direction, new_gradient - gradient))
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    has_previous: np.ndarray,
    l2_penalty: float,
    max_iter: int,
    initial_params: np.ndarray | None = None,
    history_size: int = 8,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and transition weight by regularised maximum likelihood.

    Args:
        features: Feature indices, with one row per template and one column per token.
        labels: The boolean label of each token.
        has_previous: Whether each token is in the same sequence as the previous token.
        l2_penalty: The L2 regularisation strength (a Gaussian prior on all parameters).
        max_iter: The maximum number of optimiser iterations.
        initial_params: The initial weights, bias and transition weight. Defaults to zeros.
        history_size: The number of L-BFGS updates to keep. Each stores two parameter-sized arrays.
    """
    pair_labels = labels & np.roll(labels, 1)
    sequence_starts = np.flatnonzero(~has_previous[1:]) + 1
    batch_offsets = [
        0,
        *sequence_starts[is_run_start(sequence_starts // TOKENS_PER_BATCH)],
        len(labels),
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, transition = params[-2:]
        loss = l2_penalty / 2 * (params @ params)
        gradient = l2_penalty * params
        for batch in map(slice, batch_offsets, batch_offsets[1:]):
            scores = (params[features[:, batch]].sum(axis=0) + bias).clip(
                -MAX_LOG_ODDS, MAX_LOG_ODDS
            )
            transitions = (
                np.clip(transition, -MAX_LOG_ODDS, MAX_LOG_ODDS) * has_previous[batch]
            )
            batch_labels = labels[batch]
            batch_pairs = pair_labels[batch]
            posterior = forward_backward(scores, transitions)
            loss += (
                posterior.log_partition
                - scores[batch_labels].sum()
                - transitions[batch_pairs].sum()
            )
            residuals = posterior.marked - batch_labels
            for row in features[:, batch]:
                np.add.at(gradient, row, residuals)
            gradient[-2:] += (
                residuals.sum(),
                (posterior.both_marked - batch_pairs)[has_previous[batch]].sum(),
            )
        return loss, gradient

    initial_params = (
        np.zeros(features.max() + 3) if initial_params is None else initial_params
    )
    params = _minimise_lbfgs(objective, initial_params, max_iter, history_size)
    return params[:-2], float(params[-2]), float(params[-1])
