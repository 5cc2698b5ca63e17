"""Convert classifier scores to calibrated probabilities."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out `logits` (Guo et al., 2017).

    Targets get about one row's worth of label smoothing. Without it, a perfectly classified sample
    would drive the temperature towards zero. Returns 1 for empty input.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    n_classes = logits.shape[1]
    targets = (1 - smoothing) * np.eye(n_classes)[labels] + smoothing / n_classes

    def loss(temperature: float) -> float:
        return -np.sum(targets * np.log(softmax(logits / temperature) + 1e-300))

    return float(min(np.geomspace(0.02, 50, 201), key=loss))


def fit_platt(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out `scores` to log odds (Platt, 1999)."""
    n_positive = np.sum(labels == 1)
    n_negative = np.sum(labels == 0)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack((scores, np.ones(len(scores))))
    identity_params, l2 = np.array([1.0, 0.0]), 1e-2

    def loss(params: np.ndarray) -> float:
        logits = inputs @ params
        penalty = l2 / 2 * np.sum((params - identity_params) ** 2)
        return np.sum(np.logaddexp(0, logits) - targets * logits) + penalty

    params = identity_params
    for _ in range(30):
        probabilities = sigmoid(inputs @ params)
        gradient = inputs.T @ (probabilities - targets) + l2 * (
            params - identity_params
        )
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + l2 * np.eye(2)
        newton_step = np.linalg.solve(hessian, gradient)
        params = min(
            (params - newton_step / 4**exponent for exponent in range(6)), key=loss
        )
    return float(params[0]), float(params[1])
