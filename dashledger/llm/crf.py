"""A linear-chain conditional random field (CRF) with binary tags, over a ragged batch of sequences.

The weights are a single vector: six transition scores (from tag 0, tag 1 and the start state to each tag), followed
by one emission score for tag 1 per feature. Features are a matrix of feature indices with one column per token.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

NUM_TRANSITIONS = 6

_MAX_SCORE = 40.0


def compute_pairwise_marginals(
    weights: np.ndarray, features: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Run forward-backward. Entry ``[a, b, i]`` is the probability of tag ``a`` at token ``i - 1`` and ``b`` at ``i``.

    All sequences are processed as one chain. The potentials of a sequence's first token do not depend on the previous
    tag, which keeps the sequences independent.
    """
    potentials = _compute_potentials(weights, features, is_first)
    forward = _compute_prefix_products(potentials)[0]
    backward = _compute_prefix_products(potentials.transpose(1, 0, 2)[..., ::-1]).sum(
        axis=0
    )[:, ::-1]
    potentials[..., 1:] *= forward[:, None, :-1]
    potentials[..., :-1] *= backward[None, :, 1:]
    return potentials / potentials.sum(axis=(0, 1))


def _compute_potentials(
    weights: np.ndarray, features: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    transitions = np.exp(
        weights[:NUM_TRANSITIONS].clip(-_MAX_SCORE, _MAX_SCORE), dtype=np.float64
    ).reshape(3, 2)
    potentials = np.repeat(transitions[:2, :, None], len(is_first), axis=2)
    potentials[..., is_first] = transitions[2, :, None]
    potentials[:, 1] *= np.exp(
        weights[NUM_TRANSITIONS:][features].sum(axis=0).clip(-_MAX_SCORE, _MAX_SCORE)
    )
    return potentials


def _normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = np.einsum("abi,bci->aci", left, right)
    return product / product.sum(axis=(0, 1))


def _compute_prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute the prefix products of the matrices, each up to a scale factor, with a recursive scan in linear time."""
    count = matrices.shape[2]
    products = matrices.copy()
    if count > 1:
        products[..., 1::2] = pairs = _compute_prefix_products(
            _normalized_matmul(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 2::2] = _normalized_matmul(
            pairs[..., : (count - 1) // 2], matrices[..., 2::2]
        )
    return products


def loss_and_gradient(
    weights: np.ndarray,
    features: np.ndarray,
    is_first: np.ndarray,
    tags: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized negative log-likelihood of the tags and its gradient."""
    marginals = compute_pairwise_marginals(weights, features, is_first)
    positions = np.arange(len(tags))
    prev_tags = np.roll(tags, 1)
    # Given the features, the tags form a Markov chain, so their probability is a product of conditional marginals.
    transition_probs = marginals[prev_tags, :, positions]
    loss = -np.log(
        transition_probs[positions, tags] / transition_probs.sum(axis=1)
    ).sum()
    marginals[prev_tags, tags, positions] -= 1
    start_gradient = marginals[..., is_first].sum(axis=2)
    residuals = np.tile(marginals[:, 1].sum(axis=0), len(features))
    gradient = np.concatenate(
        [
            (marginals.sum(axis=2) - start_gradient).ravel(),
            start_gradient.sum(axis=0),
            np.bincount(
                features.ravel(), residuals, minlength=len(weights) - NUM_TRANSITIONS
            ),
        ]
    )
    return loss + penalty * (weights @ weights) / 2, gradient + penalty * weights


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns its value and gradient."""
    value, gradient = objective(x)
    history = deque(maxlen=6)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        step = -_compute_search_direction(gradient, history)
        while not (trial := objective(x + step))[0] <= value + 1e-4 * (gradient @ step):
            step /= 2
        if (curvature := step @ (trial[1] - gradient)) <= 0:
            break
        history.append((step, trial[1] - gradient, curvature))
        x, (value, gradient) = x + step, trial
    return x


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / (gradient_delta @ gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - gradient_delta @ direction / curvature) * step
    return direction
