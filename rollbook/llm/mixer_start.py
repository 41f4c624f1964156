"""Fit the mixer weights and calibration map used at the start of each document.

Both are logistic regressions over every bit of the training corpus, solved by Newton's method with
one Spark job per iteration. Each byte is predicted from leave-one-out counts. Otherwise a context
seen once would always predict correctly, and the mixer would overfit to rare contexts.
"""

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from rollbook.llm.arrays import flatten_bytes, run_offsets
from rollbook.llm.contexts import STEPS_PER_NAT
from rollbook.llm.tasks import Batches, Columns, iter_blocks, map_batches

NUM_GATES = 4
CONFIDENCE_LEVELS = 12

_PENALTY = 10.0
_TOLERANCE_NATS_PER_BIT = 1e-3
# Round results so that they don't depend on floating-point summation order.
_RESOLUTION = 1024

# For each bit: the coefficient set index, the feature vector and the base log odds.
_Terms = tuple[np.ndarray, np.ndarray, np.ndarray]


class InitialMixerParams(NamedTuple):
    """Weights indexed by predictor, nibble, gate and bit, and corrections by confidence level."""

    weights: np.ndarray
    corrections: np.ndarray


def compute_gate(cells: np.ndarray) -> np.ndarray:
    """Return a bitmask of which of the two longest contexts are frequent.

    The first axis of `cells` is the predictor.
    """
    return (cells[-2] & 1 | (cells[-1] & 1) << 1).astype(np.uint8)


def default_mixer_params(num_predictors: int) -> InitialMixerParams:
    """Return prior parameters that give the longest well-supported context most of the weight."""
    weights = np.empty((num_predictors, 2, NUM_GATES, 4))
    for gate in range(NUM_GATES):
        raw_weights = 5.0 ** np.arange(num_predictors)
        raw_weights[-2:] *= np.where([gate & 1, gate & 2], 1, 0.15)
        weights[:, :, gate] = (raw_weights / raw_weights.sum()).reshape(-1, 1, 1)
    return InitialMixerParams(weights, np.zeros(CONFIDENCE_LEVELS))


def fit_mixer_params(examples: DataFrame, num_predictors: int) -> InitialMixerParams:
    """Fit the weights, then the calibration map, on the output of `leave_one_out_cells`."""

    def build_mixer_terms(cells: np.ndarray) -> _Terms:
        cells = cells.reshape(-1, num_predictors, 2).transpose(1, 0, 2).copy()
        set_ids = (compute_gate(cells) + [0, NUM_GATES])[..., None] * 4 + np.arange(4)
        features = (
            cells.view(np.int8).reshape(num_predictors, -1).T.copy() / STEPS_PER_NAT
        )
        return set_ids.ravel(), features, np.zeros(len(features))

    def build_calibration_terms(cells: np.ndarray) -> _Terms:
        set_ids, features, _ = build_mixer_terms(cells)
        logits = np.einsum("ip,ip->i", features, weights.take(set_ids, axis=0))
        return (
            abs(logits).clip(0, CONFIDENCE_LEVELS - 1).astype(int),
            np.sign(logits)[:, None],
            logits,
        )

    prior = default_mixer_params(num_predictors)
    weights = _fit_logistic_regression(
        examples, build_mixer_terms, prior.weights.reshape(num_predictors, -1).T
    )
    corrections = _fit_logistic_regression(
        examples, build_calibration_terms, prior.corrections[:, None]
    )
    return InitialMixerParams(
        weights.T.reshape(prior.weights.shape), corrections.ravel()
    )


def _fit_logistic_regression(
    examples: DataFrame, build_terms: Callable[[np.ndarray], _Terms], prior: np.ndarray
) -> np.ndarray:
    """Fit each coefficient set with L2 regularization towards the prior.

    A Newton step that fails to reduce the loss is halved and retried.
    """
    best = prior.copy()
    best_loss = np.full(len(prior), np.inf)
    step = np.zeros(prior.shape)
    expected_gain = np.zeros(len(prior))
    while True:
        trial = best + step
        bit_counts, loss, neg_gradient, hessian = _aggregate_loss_stats(
            examples, build_terms, trial
        )
        loss += _PENALTY / 2 * np.square(trial - prior).sum(1)
        neg_gradient -= _PENALTY * (trial - prior)
        hessian += _PENALTY * np.eye(prior.shape[1])
        newton_step = np.linalg.solve(hessian, neg_gradient[..., None])[..., 0]
        improved = loss < best_loss
        best[improved], best_loss[improved] = trial[improved], loss[improved]
        step = np.where(improved[:, None], newton_step, step / 2)
        expected_gain = np.where(
            improved, (neg_gradient * newton_step).sum(1), expected_gain / 2
        )
        if (expected_gain <= _TOLERANCE_NATS_PER_BIT * bit_counts).all():
            return np.rint((best + step) * _RESOLUTION) / _RESOLUTION


def _aggregate_loss_stats(
    examples: DataFrame,
    build_terms: Callable[[np.ndarray], _Terms],
    coefficients: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the bit count, log loss in nats, negative gradient and Hessian per coefficient set."""
    num_features = coefficients.shape[1]
    shape = len(coefficients), 2 + num_features + num_features**2

    def aggregate_partition(batches: Batches) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for block in iter_blocks(batches, "cells"):
            set_ids, all_features, base_logits = build_terms(
                flatten_bytes(block["cells"])[0].view(np.uint32)
            )
            all_counts = flatten_bytes(block["counts"])[0].view(np.int64).astype(float)
            order = np.argsort(set_ids.astype(np.uint8), kind="stable")
            for start, end in itertools.pairwise(run_offsets(set_ids[order])):
                rows = order[start:end]
                set_id = set_ids[rows[0]]
                features = all_features.take(rows, 0)
                counts = all_counts[rows // 8]
                error_odds = np.exp(
                    -(base_logits[rows] + features @ coefficients[set_id]).clip(
                        -300, 300
                    )
                )
                error = error_odds / (1 + error_odds)
                hessian = features.T * (counts * error * (1 - error)) @ features
                loss = counts @ np.log1p(error_odds)
                neg_gradient = counts * error @ features
                sums[set_id] += [counts.sum(), loss, *neg_gradient, *hessian.flat]
        yield ([sums.tobytes()],)

    total = np.zeros(shape)
    for (partial_sums,) in map_batches(
        examples, aggregate_partition, "sums binary"
    ).collect():
        total += np.frombuffer(partial_sums).reshape(shape)
    neg_gradients, hessians = np.split(total[:, 2:], [num_features], axis=1)
    return (
        total[:, 0],
        total[:, 1],
        neg_gradients,
        hessians.reshape(-1, num_features, num_features),
    )
