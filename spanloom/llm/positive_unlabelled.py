"""Positive-unlabelled (PU) learning of a linear classifier, which needs no negative examples.

Each example is a feature row whose first value is the constant 1. `penalty` is the L2 penalty on the other weights.
"""

import math

import numpy as np

from spanloom.llm.optimize import minimize, sigmoid

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2


def _l2_gradient(weights: np.ndarray, penalty: float) -> np.ndarray:
    return np.append(0, penalty * weights[1:])


def estimate_prior(
    positives: np.ndarray, unlabelled: np.ndarray, penalty: float = 1e-2
) -> float:
    """Estimate the fraction of positives in the unlabelled examples by best-bin estimation (Garg et al., 2021).

    A classifier is trained to separate the two samples. In its top-scoring bin nearly all unlabelled examples are
    positive, so the ratio of the two samples' fractions in that bin is the prior. The bin with the lowest upper
    confidence bound is used.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_errors = sigmoid(positives @ -weights)
        unlabelled_errors = sigmoid(unlabelled @ weights)
        return (
            unlabelled_errors @ unlabelled / len(unlabelled)
            - positive_errors @ positives / len(positives)
            + _l2_gradient(weights, penalty)
        )

    weights = minimize(
        gradient, np.zeros_like(positives[0]), _TRAINING_STEPS // 2, _LEARNING_RATE
    )
    thresholds = np.sort(positives @ weights)
    positive_fraction, unlabelled_fraction = (
        1 - np.searchsorted(scores, thresholds) / len(scores)
        for scores in (thresholds, np.sort(unlabelled @ weights))
    )
    margin = sum(
        math.sqrt(math.log(40) / (2 * len(sample)))
        for sample in (positives, unlabelled)
    )
    best_bin = np.argmin((unlabelled_fraction + margin) / positive_fraction)
    return float(min(unlabelled_fraction[best_bin] / positive_fraction[best_bin], 1.0))


def fit_non_negative(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float = 1e-4
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk (Kiryo et al., 2017) under logistic loss.

    The loss on unlabelled examples minus the positives' contribution is an unbiased estimate of the loss on negatives.
    An estimate below zero can only result from overfitting, so it is clamped to zero.
    """
    mean_positive = positives.mean(axis=0)

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        positive_contribution = (
            prior * sigmoid(positive_logits) @ positives / len(positives)
        )
        negative_grad = (
            sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled)
            - positive_contribution
        )
        positive_grad = positive_contribution - prior * mean_positive
        return (
            positive_grad
            + (negative_grad if negative_risk >= 0 else 0)
            + _l2_gradient(weights, penalty)
        )

    return minimize(
        gradient, np.zeros_like(positives[0]), _TRAINING_STEPS, _LEARNING_RATE
    )
