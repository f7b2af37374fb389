"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_STEPS = 6000
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.001
_CALIBRATION_SHARE = 5
_FEATURE_LIMIT = 6


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss by grid search.

    Labels are smoothed as in Platt scaling; otherwise perfectly classified data would drive the temperature to zero.
    """
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    soft_labels = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    temperatures = np.geomspace(0.05, 20, 241)
    losses = [
        (np.logaddexp(0, logits / t) - soft_labels * logits / t).sum()
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        target_std: np.ndarray | float = 1,
        hidden_size: int = 32,
        seed: int = 0,
    ) -> "Network":
        """Train on 80% of the rows and calibrate on the rest, scaling features to standard deviation `target_std`.

        If either class is missing, training is skipped and the model always predicts the smoothed positive rate.
        """
        feature_count = features.shape[1]
        positives = labels.sum()
        prior_logit = np.array(
            [np.log((positives + 1) / (len(labels) - positives + 1))]
        )
        rng = np.random.default_rng(seed)
        weights = rng.normal(0, feature_count**-0.5, (feature_count, hidden_size))
        network = cls(
            np.zeros(feature_count),
            np.ones(feature_count),
            weights,
            np.zeros(hidden_size),
            np.zeros(hidden_size),
            prior_logit,
        )
        if positives in (0, len(labels)):
            return network
        network = replace(
            network,
            centre=features.mean(axis=0),
            scale=(features.std(axis=0) + 1e-6) / target_std,
        )
        calibration_indices, train_indices = np.split(
            rng.permutation(len(labels)), [len(labels) // _CALIBRATION_SHARE]
        )
        network._descend(
            network._standardised(features[train_indices]), labels[train_indices], rng
        )
        if not len(calibration_indices):
            return network
        logits = network._logits(features[calibration_indices])
        return replace(
            network, temperature=fit_temperature(logits, labels[calibration_indices])
        )

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.centre) / self.scale, -_FEATURE_LIMIT, _FEATURE_LIMIT
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return activations, activations @ self.output_weights + self.output_bias

    def _logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(self._standardised(features))[1]

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise log loss using mini-batch Adam with linear learning rate decay. Updates parameters in place."""
        parameters = (
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        )
        first_moments, second_moments = (
            [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            activations, logits = self._forward(inputs[batch_indices])
            error = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
            hidden_error = np.outer(error, self.output_weights) * (activations > 0)
            gradients = (
                inputs[batch_indices].T @ hidden_error
                + _WEIGHT_DECAY * self.hidden_weights,
                hidden_error.sum(axis=0),
                activations.T @ error + _WEIGHT_DECAY * self.output_weights,
                error.sum(),
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for parameter, gradient, first_moment, second_moment in zip(
                parameters, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self._logits(features) / self.temperature)
