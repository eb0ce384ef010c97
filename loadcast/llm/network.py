"""A two-layer neural network for binary classification, with probabilities calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
CALIBRATION_FOLDS = 4

_STEPS = 1000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.003
_TEMPERATURES = np.geomspace(0.25, 16, 97)


@dataclass(frozen=True)
class Network:
    """Centres and scales features, applies one ReLU hidden layer, and divides the logit by ``temperature``."""

    centre: np.ndarray
    scale: float
    weights: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
        """Train on all rows and calibrate the temperature on out-of-fold logits.

        With fewer than two classes, training is skipped and the model always predicts the
        smoothed fraction of positive labels, or 0.5 if there are no rows.
        """
        network = cls._train(features, labels, seed)
        if len(np.unique(labels)) < 2:
            return network
        logits = np.empty(len(labels))
        folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
        for fold in range(CALIBRATION_FOLDS):
            logits[folds == fold] = cls._train(
                features[folds != fold], labels[folds != fold], seed
            ).logits(features[folds == fold])
        return replace(network, temperature=fit_temperature(logits, labels))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features.astype(np.float64)) / self.temperature)

    @classmethod
    def _train(cls, features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
        """Minimize cross-entropy with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        prior_logit = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        hidden_weights = rng.standard_normal((n_features, HIDDEN_UNITS)) / np.sqrt(
            n_features
        )
        weights = [
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.array([prior_logit]),
        ]
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(n_features), 1.0, weights)

        # Use one scale for all features to avoid amplifying noise in low-variance ones.
        centre = features.mean(axis=0)
        scale = float(np.sqrt(features.var(axis=0).mean())) or 1.0
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
        for step in range(1, _STEPS + 1):
            batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
            gradients = _gradients(
                weights, (features[batch_idx] - centre) / scale, labels[batch_idx]
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for param, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments, strict=True
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(centre, scale, weights)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes cross-entropy by grid search.

    Labels are smoothed as in Platt scaling to avoid overconfidence on small, perfectly classified samples.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    losses = [
        (np.logaddexp(0, logits / temperature) - targets * logits / temperature).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, _, output_weights, _ = weights
    hidden, logits = _forward(weights, inputs)
    error = (_sigmoid(logits) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ error + _WEIGHT_DECAY * output_weights,
        error.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
