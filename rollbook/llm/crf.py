"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Sequences are processed in batches: their items are concatenated, and `offsets` marks the start of
each sequence.
"""

from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import offsets_to_row_indices
from rollbook.llm.training import minimise

# Scores are clipped to this magnitude so that products of potentials don't underflow.
_MAX_SCORE = 100.0


@dataclass(frozen=True)
class ChainModel:
    """Parameters of a linear-chain CRF.

    The emission score of label 1 is the dot product of `weights` with the features of the previous,
    current and next items. `transitions[a, b]` is the score of label `b` following label `a`.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1 given its whole sequence."""
        scores = _compute_emission_scores(
            features, self.weights, _neighbour_indices(offsets)
        )
        return forward_backward(scores, self.transitions, offsets)[0]


def fit_chain(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> ChainModel:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood."""
    neighbours = _neighbour_indices(offsets)
    non_initial = np.flatnonzero(neighbours[0] != neighbours[1])
    observed_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _compute_emission_scores(
            features, params[4:].reshape(3, -1), neighbours
        )
        marginals, expected_counts, log_partition = forward_backward(
            scores, params[:4].reshape(2, 2), offsets
        )
        loss = log_partition - scores @ labels - params[:4] @ observed_counts
        loss += l2_penalty * params @ params / 2
        errors = np.stack(
            [np.bincount(idx, marginals - labels, len(labels)) for idx in neighbours]
        )
        return (
            loss,
            np.append(expected_counts.ravel() - observed_counts, errors @ features)
            + l2_penalty * params,
        )

    params = minimise(objective, 4 + 3 * features.shape[1])
    return ChainModel(params[4:].reshape(3, -1), params[:4].reshape(2, 2))


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return label 1 marginals, expected transition counts and the log partition function."""
    seq_indices = offsets_to_row_indices(offsets)
    positions = np.arange(len(scores)) - offsets[seq_indices]
    exp_emissions = np.stack([np.ones(len(scores)), np.exp(scores)])
    exp_transitions = np.exp(transitions)
    forward = _forward_pass(exp_emissions, exp_transitions, positions)
    reverse_positions = np.diff(offsets)[seq_indices] - 1 - positions
    backward = _forward_pass(
        exp_emissions[:, ::-1], exp_transitions.T, reverse_positions[::-1]
    )[:, ::-1]

    prev_forward = np.roll(forward, 1, axis=1) * (positions > 0)
    messages = np.where(positions > 0, exp_transitions.T @ prev_forward, 1)
    normaliser = (messages * backward).sum(0)
    expected_counts = exp_transitions * ((prev_forward / normaliser) @ backward.T)
    return (
        messages[1] * backward[1] / normaliser,
        expected_counts,
        np.log((messages * exp_emissions).sum(0)).sum(),
    )


def _forward_pass(
    exp_emissions: np.ndarray, exp_transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return each item's label distribution given its sequence up to and including that item.

    This is a cumulative product of 2 x 2 matrices, computed as a parallel prefix scan, so the
    number of vectorised steps is logarithmic in the sequence length.
    """
    products = np.where(positions > 0, exp_transitions[:, :, None], 1) * exp_emissions
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, 2)
        right = products.take(indices, 2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, indices] = combined / combined.sum((0, 1))
        stride *= 2
    return products[0] / products[0].sum(0)


def _neighbour_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the previous, current and next index for each item, clamped to its sequence."""
    seq_indices = offsets_to_row_indices(offsets)
    neighbours = np.arange(offsets[-1]) + np.array([[-1], [0], [1]])
    return neighbours.clip(offsets[seq_indices], offsets[seq_indices + 1] - 1)


def _compute_emission_scores(
    features: np.ndarray, weights: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    partial_scores = np.take_along_axis(weights @ features.T, neighbours, 1)
    return partial_scores.sum(0).clip(-_MAX_SCORE, _MAX_SCORE)
