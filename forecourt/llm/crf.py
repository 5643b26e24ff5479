"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated in flat arrays; ``is_start`` marks the first token of each. With two tags,
each message is a scalar, the odds of tag 1, so it cannot overflow regardless of sequence length.
"""

from typing import NamedTuple

import numpy as np

SLOT_BITS = 22
NO_FEATURE = 0

_CONVERGENCE_TOLERANCE = 1e-10


class ChainCrf(NamedTuple):
    """Binary linear-chain CRF.

    A token's unary score for tag 1 is ``bias`` plus the weights of its feature slots. ``transitions``
    holds the scores for pairs of adjacent tags.
    """

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        is_start: np.ndarray,
        l2_penalty: float = 0.3,
        n_steps: int = 60,
    ) -> "ChainCrf":
        """Maximise the L2-regularised log likelihood of ``tags`` using full-batch AdaGrad."""
        slots, slot_indices = np.unique(features, return_inverse=True)
        slot_indices = slot_indices.reshape(features.shape)
        has_transition = ~is_start[1:]
        observed_transitions = np.bincount(
            (2 * tags[:-1] + tags[1:])[has_transition], minlength=4
        )
        params = np.zeros(len(slots) + 5)
        squared_gradient_sum = np.ones(len(slots) + 5)
        weights = params[:-5]
        transitions = params[-5:-1].reshape(2, 2)
        params[-1] = np.log((tags.sum() + 0.001) / (len(tags) - tags.sum() + 1))
        for _ in range(n_steps):
            scores = weights[slot_indices].sum(axis=0) + params[-1]
            marginals, forward, backward = forward_backward(
                scores, is_start, transitions
            )
            residuals = tags - marginals
            weight_gradient = np.bincount(
                slot_indices.ravel(), np.tile(residuals, len(slot_indices)), len(slots)
            ) * (slots != NO_FEATURE)
            transition_gradient = observed_transitions - _expected_transition_counts(
                forward[:-1][has_transition], backward[1:][has_transition], transitions
            )
            gradient = np.append(
                np.concatenate([weight_gradient, transition_gradient])
                - l2_penalty * params[:-1],
                residuals.sum(),
            )
            squared_gradient_sum += gradient**2
            params += gradient / np.sqrt(squared_gradient_sum)
        return cls(
            slots, weights.astype(np.float32), float(params[-1]), transitions.copy()
        )

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1, conditioned on its whole sequence.

        ``features`` holds feature slots and has shape (n_features, n_tokens).
        """
        dense_weights = np.zeros(2**SLOT_BITS, np.float32)
        dense_weights[self.slots] = self.weights
        scores = sum(
            (dense_weights.take(slots) for slots in features),
            np.full(len(is_start), self.bias),
        )
        return forward_backward(scores, is_start, self.transitions)[0]


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each token's tag 1 marginal and its forward and backward odds, both including its own score."""
    unary_potentials = np.exp(np.clip(scores, -50, 50))
    pairwise_potentials = np.exp(transitions)
    starts = np.flatnonzero(is_start)
    forward_messages = _compute_messages(unary_potentials, starts, pairwise_potentials)
    backward_messages = _compute_messages(
        unary_potentials[::-1].copy(),
        len(unary_potentials) - starts[1:],
        pairwise_potentials.T,
    )[::-1]
    forward = unary_potentials * forward_messages
    odds = forward * backward_messages
    return odds / (1 + odds), forward, unary_potentials * backward_messages


def _compute_messages(
    unary_potentials: np.ndarray, starts: np.ndarray, pairwise_potentials: np.ndarray
) -> np.ndarray:
    """Compute the message to each token from the preceding tokens in its sequence.

    The forward recursion is vectorised over all tokens and iterated to a fixed point. Each iteration
    propagates messages by one token. Because the recursion is a contraction, it converges in a few
    iterations regardless of sequence length.
    """
    messages = np.ones(len(unary_potentials))
    while True:
        previous_odds = unary_potentials[:-1] * messages[:-1]
        updated = np.ones(len(unary_potentials))
        np.divide(
            pairwise_potentials[0, 1] + pairwise_potentials[1, 1] * previous_odds,
            pairwise_potentials[0, 0] + pairwise_potentials[1, 0] * previous_odds,
            out=updated[1:],
        )
        updated[starts] = 1
        messages /= updated
        if messages.max(initial=1) - messages.min(initial=1) < _CONVERGENCE_TOLERANCE:
            return updated
        messages = updated


def _expected_transition_counts(
    forward: np.ndarray, backward: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    joint = np.exp(transitions).reshape(4, 1) * [
        np.ones(len(forward)),
        backward,
        forward,
        forward * backward,
    ]
    return (joint / joint.sum(axis=0)).sum(axis=1)
