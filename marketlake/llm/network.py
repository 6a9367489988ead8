"""A two-layer MLP for binary classification, with probabilities calibrated by temperature scaling.

See Guo et al., "On Calibration of Modern Neural Networks" (ICML 2017).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 3000
_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a logit divided by `temperature`."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        hidden = np.maximum(
            (features - self.mean) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, hidden_units: int = 32, seed: int = 0
) -> MLPClassifier:
    """Fit the weights on a stratified 80% split, and the temperature on the held-out 20%.

    If either class is missing, training is skipped and the model predicts the smoothed prior of label 1.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    network = MLPClassifier(
        mean=np.zeros(n_features),
        scale=np.ones(n_features),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.log([(len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)]),
    )
    if not all(map(len, class_indices)):
        return network

    is_holdout = np.zeros(len(labels), bool)
    is_holdout[np.concatenate([indices[4::5] for indices in class_indices])] = True
    train_features = features[~is_holdout].astype(float)
    network = replace(
        network,
        mean=train_features.mean(axis=0),
        scale=train_features.std(axis=0) + 1e-3,
    )
    _train_with_adam(
        network,
        (train_features - network.mean) / network.scale,
        labels[~is_holdout],
        rng,
    )
    if not is_holdout.any():
        return network
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid search for the temperature with the lowest log loss.

    Labels are smoothed with a pseudo-count of one to avoid overconfidence when every example is classified correctly.
    """
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


def _train_with_adam(
    network: MLPClassifier,
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train `network` in place on log loss with Adam, decaying the learning rate linearly to zero."""
    weights = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden = np.maximum(
            inputs[batch_indices] @ network.hidden_weights + network.hidden_bias, 0
        )
        error = (
            _sigmoid(hidden @ network.output_weights + network.output_bias)
            - labels[batch_indices]
        ) / _BATCH_ROWS
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ hidden_error
            + _WEIGHT_DECAY * network.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * network.output_weights,
            error.sum(),
        ]
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            weight -= _LEARNING_RATE * (1 - step / _STEPS) * direction


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
