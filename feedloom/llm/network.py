"""A two-layer MLP for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_N_HIDDEN = 32
_N_STEPS = 2000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_CALIBRATION_SHARE = 0.2
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with centred and scaled inputs, one ReLU layer and one output logit. Each layer's last row is its bias."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> MLPClassifier:
        """Train the model and fit its temperature on a held-out calibration split. Labels must be in [0, 1].

        If the labels are empty or all equal, the model predicts the Laplace-smoothed base rate for every input.
        """
        n_rows, n_features = inputs.shape
        hidden = np.zeros((n_features + 1, _N_HIDDEN))
        output = np.zeros(_N_HIDDEN + 1)
        output[-1] = np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1))
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(n_features), 1.0, hidden, output)

        rng = np.random.default_rng(seed)
        hidden[:-1] = rng.normal(0, n_features**-0.5, (n_features, _N_HIDDEN))
        centre = inputs.mean(axis=0, dtype=np.float64)
        model = cls(
            centre, float(np.sqrt(inputs.var(axis=0).mean())) or 1.0, hidden, output
        )
        holdout_indices, train_indices = np.split(
            rng.permutation(n_rows), [int(n_rows * _CALIBRATION_SHARE)]
        )
        model._train(inputs[train_indices], labels[train_indices], rng)
        return replace(
            model,
            temperature=fit_temperature(
                model.logits(inputs[holdout_indices]), labels[holdout_indices]
            ),
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class."""
        return self._layers(inputs)[1] @ self.output

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(inputs) / self.temperature)

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled_inputs = _add_bias_column((inputs - self.centre) / self.scale)
        return scaled_inputs, _add_bias_column(
            np.maximum(scaled_inputs @ self.hidden, 0)
        )

    def _train(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Update the weights in place to minimise cross-entropy, using Adam with linear learning rate decay."""
        weights = (self.hidden, self.output)
        moments = [np.zeros((2, *layer.shape)) for layer in weights]
        for step in range(1, _N_STEPS + 1):
            batch_indices = rng.integers(len(inputs), size=_BATCH_SIZE)
            scaled_inputs, activations = self._layers(inputs[batch_indices])
            output_errors = (
                _sigmoid(activations @ self.output) - labels[batch_indices]
            ) / _BATCH_SIZE
            hidden_errors = np.outer(output_errors, self.output[:-1]) * (
                activations[:, :-1] > 0
            )
            gradients = (scaled_inputs.T @ hidden_errors, activations.T @ output_errors)
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / _N_STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for layer, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments, strict=True
            ):
                gradient += _WEIGHT_DECAY * layer
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy, or return 1 if either class is missing.

    Labels are smoothed as in Platt (1999), since perfectly separable data would drive the temperature to zero.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not (n_positive and n_negative):
        return 1.0
    targets = labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )
    losses = [
        np.sum(np.logaddexp(0, logits / temperature) - targets * logits / temperature)
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _add_bias_column(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
