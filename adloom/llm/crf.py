"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

import numpy as np

from adloom.llm.words import offsets, concat_ranges


class SequenceBatch:
    """Variable-length sequences packed in time-major order, so each time step is vectorized over the batch."""

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        self.alive = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        self.steps = offsets(self.alive)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        self.places = self.steps[positions] + np.repeat(
            np.argsort(longest_first), lengths
        )

    def marginals(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each label at each word, given emission and transition scores."""
        _, forward, backward = self._sweep(emissions, np.exp(transitions))
        return _normalize_rows(forward * backward).take(self.places, axis=0)

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals and expected transition counts needed to compute the gradient."""
        exp_transitions = np.exp(transitions)
        potentials, forward, backward = self._sweep(emissions, exp_transitions)
        prev_forward = forward[concat_ranges(self.steps[:-2], self.alive[1:])]
        weighted_backward = (potentials * backward)[len(forward) - len(prev_forward) :]
        normalizers = (prev_forward @ exp_transitions * weighted_backward).sum(
            axis=1, keepdims=True
        )
        return _normalize_rows(forward * backward).take(
            self.places, axis=0
        ), exp_transitions * ((prev_forward / normalizers).T @ weighted_backward)

    def _sweep(
        self, emissions: np.ndarray, exp_transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward and backward passes, rescaling at every step to avoid underflow on long sequences."""
        potentials = np.empty_like(emissions)
        potentials[self.places] = np.exp(
            emissions - emissions.max(axis=1, keepdims=True)
        )
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        ones = np.ones_like(exp_transitions)
        steps = list(
            zip(self.steps.tolist(), self.steps[1:].tolist(), self.alive[1:].tolist())
        )
        for prev_start, start, size in steps:
            forward_message = forward[prev_start : prev_start + size].dot(
                exp_transitions
            )
            forward[start : start + size] *= forward_message / forward_message.dot(ones)
        for prev_start, start, size in reversed(steps):
            backward_message = (
                potentials[start : start + size] * backward[start : start + size]
            ).dot(exp_transitions.T)
            backward[prev_start : prev_start + size] = (
                backward_message / backward_message.dot(ones)
            )
        return potentials, forward, backward


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / (weights @ np.ones((weights.shape[1], 1), weights.dtype))
