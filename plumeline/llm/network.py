"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_HIDDEN_UNITS = 32
_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05
_TEMPERATURE_GRID = np.geomspace(0.25, 16, 97)


@dataclass
class NeuralNetwork:
    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, calibration_mask: np.ndarray
    ) -> NeuralNetwork:
        """Train on the rows outside `calibration_mask`, and fit the temperature on the held-out rows inside it."""
        rng = np.random.default_rng(0)
        n_features = features.shape[1]
        weights = [
            rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        ]
        if not len(features):
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
        calibration_mask = calibration_mask & ~calibration_mask.all()
        network._train(features[~calibration_mask], targets[~calibration_mask], rng)
        if calibration_mask.any():
            network.temperature = fit_temperature(
                network._forward(features[calibration_mask])[-1],
                targets[calibration_mask],
            )
        return network

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(features)[-1] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return inputs, hidden activations and logits. Unlike matmul, `einsum` rounds a row the same in any batch."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(
            np.einsum("ni,ih->nh", inputs, hidden_weights) + hidden_bias, 0
        )
        return inputs, hidden, (hidden * output_weights).sum(axis=1) + output_bias

    def _train(
        self, features: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise cross-entropy using Adam with weight decay and a learning rate that decays linearly to zero."""
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights
        ]
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.integers(len(features), size=_BATCH_SIZE)
            inputs, hidden, logits = self._forward(features[batch])
            output_error = (_sigmoid(logits) - targets[batch]) / _BATCH_SIZE
            hidden_error = np.outer(output_error, self.weights[2]) * (hidden > 0)
            gradients = (
                inputs.T @ hidden_error,
                hidden_error.sum(axis=0),
                output_error @ hidden,
                output_error.sum(),
            )
            learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
            for weight, gradient, (first_moment, second_moment) in zip(
                self.weights, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
                weight -= learning_rate * (update + _WEIGHT_DECAY * weight)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy (Guo et al., "On Calibration of Modern Neural Networks").

    Targets are Laplace-smoothed towards 0.5, so that a small sample with no errors does not cause overconfidence.
    """
    smoothed_targets = (targets * len(targets) + 1) / (len(targets) + 2)
    scaled_logits = logits / _TEMPERATURE_GRID[:, None]
    return float(
        _TEMPERATURE_GRID[
            np.argmin(
                (
                    np.logaddexp(0, scaled_logits) - smoothed_targets * scaled_logits
                ).mean(axis=1)
            )
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
