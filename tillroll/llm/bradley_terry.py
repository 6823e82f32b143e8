"""Linear Bradley-Terry model: the log-odds of preferring a text equal the score difference."""

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ranker:
    """Linear ranker whose score (merit) is the dot product of ``weights`` and the features.

    Pairwise preferences determine only score differences. The other fields calibrate the score
    for estimating the low-quality fraction of a corpus: the log-odds that a text is high quality
    are ``slope * (merit - neutral_merit)``.
    """

    weights: tuple[float, ...]
    slope: float
    neutral_merit: float

    def merit(self, features: Column) -> Column:
        """Return the score of each feature array, or null for null input."""
        terms = F.zip_with(features, F.lit(list(self.weights)), operator.mul)
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def fit_ranker(
    chosen: np.ndarray, rejected: np.ndarray, negative_rate: float, ridge: float
) -> Ranker:
    """Fit a ranker on the features of chosen and rejected texts, one preference pair per row.

    ``negative_rate`` is the fraction of all labelled texts that belong to the rejected class.
    """
    features = np.vstack([chosen, rejected])
    scale = np.where(features.std(axis=0) > 1e-6, features.std(axis=0), np.inf)
    targets = np.ones(len(chosen))
    weights = (
        _fit_logistic_regression(
            (chosen - rejected) / scale, targets, targets / len(targets), ridge
        )
        / scale
    )

    # Platt scaling. Smoothed targets keep the slope finite when the classes are fully separable.
    pos_scores = np.unique(chosen @ weights)
    neg_scores = np.unique(rejected @ weights)
    class_sizes = [len(pos_scores), len(neg_scores)]
    scores = np.concatenate([pos_scores, neg_scores])
    slope, intercept = _fit_logistic_regression(
        np.column_stack([scores - scores.mean(), np.ones(len(scores))]),
        np.repeat(
            [(len(pos_scores) + 1) / (len(pos_scores) + 2), 1 / (len(neg_scores) + 2)],
            class_sizes,
        ),
        np.repeat(
            [(1 - negative_rate) / len(pos_scores), negative_rate / len(neg_scores)],
            class_sizes,
        ),
        ridge=1e-9,
    )
    slope = max(float(slope), 1e-6)
    return Ranker(
        tuple(weights.tolist()), slope, float(scores.mean() - intercept / slope)
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit coefficients that minimise weighted log loss plus an L2 penalty, using damped Newton."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        penalty = ridge / 2 * coefficients @ coefficients
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + ridge * coefficients
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(gradient)), gradient)
        if gradient @ step < 1e-14:
            break
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
    return coefficients
