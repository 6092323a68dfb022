"""A two-layer neural network for binary classification, calibrated by temperature scaling.

For the calibration method, see Guo et al., "On calibration of modern neural networks" (2017).
"""

from dataclasses import dataclass, replace

import numpy as np

from wardledger.llm.learning import Adam, sigmoid

_BATCH_SIZE = 128
_WEIGHT_DECAY = 1e-3
# Gaussian noise is added to the training inputs so that no single feature dominates.
_NOISE_SCALE = 0.5
_CALIBRATION_DIVISOR = 5
_TEMPERATURES = np.geomspace(0.1, 20, 400)


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardized inputs, one ReLU hidden layer and a sigmoid output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each row."""
        return self.layers((features - self.mean) / self.scale)[1]

    def layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass on standardized inputs and return hidden activations and logits."""
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 2000,
    seed: int = 0,
) -> Network:
    """Fit the weights on 80% of the rows and calibrate the temperature on the held-out 20%.

    With no training rows, the network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    network = Network(
        mean=features.mean(axis=0) if len(labels) else np.zeros(num_features),
        scale=features.std(axis=0) + 1e-3 if len(labels) else np.ones(num_features),
        hidden_weights=rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.zeros(1),
    )
    if not len(labels):
        return network
    holdout_indices, train_indices = np.split(
        rng.permutation(len(labels)), [len(labels) // _CALIBRATION_DIVISOR]
    )
    optimizer = Adam(
        [
            network.hidden_weights,
            network.hidden_bias,
            network.output_weights,
            network.output_bias,
        ],
        rate=0.01,
        steps=steps,
    )
    for _ in range(steps):
        batch_indices = rng.choice(train_indices, _BATCH_SIZE)
        inputs = rng.normal(
            (features[batch_indices] - network.mean) / network.scale, _NOISE_SCALE
        )
        optimizer.step(_compute_gradients(network, inputs, labels[batch_indices]))
    temperature = fit_temperature(
        network.logits(features[holdout_indices]), labels[holdout_indices]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes the log loss of the scaled `logits`.

    A weak prior centered on 1 prevents overconfidence on a small, perfectly classified sample.
    """
    margins = np.where(labels == 1, logits, -logits)
    losses = [
        np.logaddexp(0, -margins / temperature).sum() for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses + np.log(_TEMPERATURES) ** 2)])


def _compute_gradients(
    network: Network, inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden, logits = network.layers(inputs)
    output_errors = (sigmoid(logits) - labels) / len(labels)
    hidden_errors = np.outer(output_errors, network.output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors + _WEIGHT_DECAY * network.hidden_weights,
        hidden_errors.sum(axis=0),
        hidden.T @ output_errors + _WEIGHT_DECAY * network.output_weights,
        output_errors.sum(keepdims=True),
    ]
