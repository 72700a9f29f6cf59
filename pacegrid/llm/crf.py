"""A linear-chain conditional random field (CRF) that tags tokens as outside or inside a span.

All sequences in a batch are concatenated into one chain, whose state resets at the first token of
each sequence. The forward and backward recursions are products of 2 x 2 matrices, computed with a
parallel prefix scan: a batch takes O(log n) vectorized steps, regardless of its longest text.
"""

from typing import NamedTuple

import numpy as np

from pacegrid.llm.fitting import minimize

OUTSIDE, INSIDE, START = range(3)

# Emission scores are clipped to this magnitude so that the potentials cannot overflow.
_MAX_EMISSION_SCORE = 60.0


class Chain(NamedTuple):
    """Concatenated sequences. ``words`` indexes ``features``, the feature ids per distinct word."""

    words: np.ndarray
    features: np.ndarray
    is_first: np.ndarray


class CrfWeights(NamedTuple):
    """Feature weights for ``INSIDE``, and transition scores from each tag or ``START``."""

    features: np.ndarray
    transitions: np.ndarray


def _compute_potentials(chain: Chain, weights: CrfWeights) -> np.ndarray:
    """Return the potentials, indexed by previous tag, current tag and token position."""
    emissions = (
        weights.features[chain.features]
        .sum(axis=0)
        .clip(-_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE)
    )
    exp_transitions = np.exp(weights.transitions)
    potentials = np.repeat(exp_transitions[:START, :, None], len(chain.words), axis=2)
    potentials[:, :, chain.is_first] = exp_transitions[START, :, None]
    potentials[:, INSIDE] *= np.exp(emissions)[chain.words]
    return potentials


def _propagate_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the uniform initial tag distribution, followed by the distribution after each step."""
    num_steps = potentials.shape[2]
    messages = np.full((2, num_steps + 1), 0.5)
    if num_steps > 1:
        pair_products = np.einsum(
            "ijn,jkn->ikn", potentials[:, :, 0:-1:2], potentials[:, :, 1::2]
        )
        messages[:, ::2] = _propagate_messages(
            pair_products / pair_products.sum(axis=(0, 1))
        )
    unnormalized = np.einsum("in,ijn->jn", messages[:, :-1:2], potentials[:, :, ::2])
    messages[:, 1::2] = unnormalized / unnormalized.sum(axis=0)
    return messages


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward messages before and after each token, and its backward message."""
    backward = _propagate_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])
    return _propagate_messages(potentials), backward[:, ::-1][:, 1:]


def inside_marginals(chain: Chain, weights: CrfWeights) -> np.ndarray:
    """Return each token's marginal probability of being inside a span, given its sequence."""
    forward, backward = _forward_backward(_compute_potentials(chain, weights))
    joint = forward[:, 1:] * backward
    return joint[INSIDE] / joint.sum(axis=0)


def negative_log_likelihood(
    chain: Chain, tags: np.ndarray, weights: CrfWeights
) -> tuple[float, CrfWeights]:
    """Return the negative log-likelihood of the true ``tags`` and its gradient."""
    potentials = _compute_potentials(chain, weights)
    forward, backward = _forward_backward(potentials)
    forward_scores = forward[:, None, :-1] * potentials
    gold_path = np.roll(tags, 1), tags, np.arange(len(tags))
    loss = np.log(forward_scores.sum(axis=(0, 1)) / potentials[gold_path]).sum()

    residuals = forward_scores * backward
    residuals /= residuals.sum(axis=(0, 1))
    residuals[gold_path] -= 1
    start_grad = residuals[:, :, chain.is_first].sum(axis=2)
    transition_grad = np.vstack(
        [residuals.sum(axis=2) - start_grad, start_grad.sum(axis=0)]
    )
    word_grad = np.bincount(
        chain.words, residuals[:, INSIDE].sum(axis=0), chain.features.shape[1]
    )
    slot_grad = np.tile(word_grad, len(chain.features))
    feature_grad = np.bincount(chain.features.ravel(), slot_grad, len(weights.features))
    return loss, CrfWeights(feature_grad, transition_grad)


def fit(
    chain: Chain, tags: np.ndarray, feature_count: int, ridge: float, iterations: int
) -> CrfWeights:
    """Fit the maximum a posteriori weights for ``tags`` under a Gaussian prior (L2 penalty)."""
    # Frequent parameters have the highest curvature, so rescale them to speed up convergence.
    slot_counts = np.tile(
        np.bincount(chain.words, minlength=chain.features.shape[1]), len(chain.features)
    )
    frequency = np.r_[
        np.bincount(chain.features.ravel(), slot_counts, feature_count), [len(tags)] * 6
    ]
    scale = (1 + frequency) ** -0.25

    def unpack_weights(params: np.ndarray) -> CrfWeights:
        return CrfWeights((params * scale)[:-6], (params * scale)[-6:].reshape(3, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = negative_log_likelihood(chain, tags, unpack_weights(params))
        flat_grad = np.r_[grad.features, grad.transitions.ravel()]
        weights = params * scale
        return (
            loss + ridge * weights @ weights / 2,
            (flat_grad + ridge * weights) * scale,
        )

    return unpack_weights(
        minimize(objective, np.zeros(len(scale)), iterations, tolerance=1e-3)
    )
