"""A small network that scores bags of feature vectors using gated attention pooling.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018).
Instances are rows of a single matrix and `bounds` holds the bag offsets. Bags must be non-empty.
"""

from typing import NamedTuple

import numpy as np

from marketlens.llm.word_arrays import counts_to_bounds, concat_ranges

_BATCH_BAGS = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4


class ForwardPass(NamedTuple):
    """Forward pass activations. The first four are per instance and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Weights of the instance encoder, the attention layer and the bag classifier."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, instances: np.ndarray, bounds: np.ndarray) -> ForwardPass:
        bag_starts = bounds[:-1]
        bag_sizes = np.diff(bounds)
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = _sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.attention
        attention = np.exp(
            attn_logits
            - np.repeat(np.maximum.reduceat(attn_logits, bag_starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return ForwardPass(encoded, content, gate, attention, pooled, scores)

    def gradient(
        self, instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Return the gradient of the mean bag cross-entropy loss with respect to each weight."""
        encoded, content, gate, attention, pooled, scores = self.forward(
            instances, bounds
        )
        bag_ids = np.repeat(np.arange(len(labels)), np.diff(bounds))
        grad_logits = (scores - labels) / len(labels)
        grad_encoded = np.outer(attention * grad_logits[bag_ids], self.output)
        grad_attn_logits = ((encoded - pooled[bag_ids]) * grad_encoded).sum(axis=1)
        grad_gated = np.outer(grad_attn_logits, self.attention)
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded += grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return GatedAttention(
            encoder=instances.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=(content * gate).T @ grad_attn_logits,
            output=pooled.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )


def init_network(
    num_features: int, seed: int, hidden: int = 16, gates: int = 8
) -> GatedAttention:
    """Randomly initialize a network. The output layer starts at zero, so every bag scores 0.5."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return GatedAttention(
        encoder=init_weights(num_features, hidden),
        encoder_bias=np.zeros(hidden),
        content=init_weights(hidden, gates),
        gate=init_weights(hidden, gates),
        attention=init_weights(gates),
        output=np.zeros(hidden),
        output_bias=np.zeros(1),
    )


def train(
    instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> GatedAttention:
    """Fit a network to bag labels in [0, 1] using Adam on random mini-batches of bags."""
    network = init_network(instances.shape[1], seed)
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    rng = np.random.default_rng(seed)
    bag_sizes = np.diff(bounds)
    for step in range(1, steps + 1 if len(labels) else 0):
        bag_ids = rng.integers(len(labels), size=_BATCH_BAGS)
        batch = instances[concat_ranges(bounds[bag_ids], bag_sizes[bag_ids])].astype(
            np.float64
        )
        grads = network.gradient(
            batch, counts_to_bounds(bag_sizes[bag_ids]), labels[bag_ids]
        )
        lr = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad = grad + _WEIGHT_DECAY * weights
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
