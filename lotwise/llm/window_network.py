"""A small neural network that predicts a masked token's class from its left and right context.

Context embeddings are concatenated and passed through one hidden ReLU layer and a softmax. All
weights are stored in one flat vector, so replicas trained by different tasks are easy to average.
"""

import math
from dataclasses import dataclass

import numpy as np

from lotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. ``window`` is the number of context tokens on each side."""

    inputs: int
    window: int
    embedding: int
    hidden: int
    classes: int

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the flat vector into views: the embeddings, then each layer's weights and bias."""
        shapes = self._layer_shapes()
        parts = np.split(weights, np.cumsum(list(map(math.prod, shapes)))[:-1])
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights so that the network predicts the class priors for any context."""
        weights = np.zeros(sum(map(math.prod, self._layer_shapes())), np.float32)
        embeddings, hidden_weights, _, _, output_bias = self.layers(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, math.sqrt(2 / hidden_weights.shape[1]), hidden_weights.shape
        )
        output_bias[:, 0] = np.log(class_priors)
        return weights

    def _layer_shapes(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.embedding),
            (self.hidden, 2 * self.window * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]


class WindowNetwork:
    """A task-local replica of the network. ``contexts`` has one row of inputs per masked token."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights.copy()
        self._layers = shape.layers(self.weights)
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def log_probabilities(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the predicted log-probability of each token's class."""
        *_, logits = self._forward(contexts)
        label_logits = logits[labels, np.arange(len(labels))]
        return label_logits - np.log(
            np.exp(logits, out=logits).sum(axis=0, dtype=np.float64)
        )

    def gradient(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood by backpropagation."""
        embeddings, hidden_weights, _, output_weights, _ = self._layers
        inputs, hidden, logits = self._forward(contexts)
        grad_output = np.exp(logits, out=logits)
        grad_output /= grad_output.sum(axis=0)
        grad_output[labels, np.arange(len(labels))] -= 1
        grad_hidden = (output_weights.T @ grad_output) * (hidden > 0)
        # Input gradients have one row per embedding dimension and one column per context token.
        weights_by_dim = hidden_weights.T.reshape(
            -1, *embeddings.shape[1:], len(hidden)
        ).swapaxes(0, 1)
        grad_inputs = (weights_by_dim.reshape(-1, len(hidden)) @ grad_hidden).reshape(
            -1, contexts.size
        )
        context_ids = contexts.T.ravel()
        layer_grads = [
            np.transpose(
                [np.bincount(context_ids, row, len(embeddings)) for row in grad_inputs]
            ),
            grad_hidden @ inputs,
            grad_hidden.sum(axis=1),
            grad_output @ hidden.T,
            grad_output.sum(axis=1),
        ]
        return np.concatenate(layer_grads, axis=None, dtype=self.weights.dtype) / len(
            labels
        )

    def learn(
        self, contexts: np.ndarray, labels: np.ndarray, learning_rate: float
    ) -> None:
        """Run one Adam optimizer step."""
        # The epsilon keeps moment estimates of inactive weights out of the slow subnormal range.
        gradient = self.gradient(contexts, labels) + 1e-15
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            learning_rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-5)

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass with one column per token, so softmax vectorizes over long rows."""
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers
        )
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = hidden_weights @ inputs.T
        hidden += hidden_bias
        np.maximum(hidden, 0, out=hidden)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits
