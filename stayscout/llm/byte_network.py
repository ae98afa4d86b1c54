"""A small byte-level CNN text classifier implemented in NumPy.

The full text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution, global max pooling and a hidden layer to produce a logit. The text's probability is the
sigmoid of the mean logit. The mean is used because, unlike the maximum, it isn't biased by text
length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 256
FILTER_BYTES = 5
_STRIDE = CHUNK_BYTES - 2 * (FILTER_BYTES - 1)
_PADDING = 256
_EMBEDDING_SIZE = 8
_FILTERS = 32
_HIDDEN_UNITS = 32
_CHUNKS_AT_ONCE = 16

_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


class Network(NamedTuple):
    """Model weights, in layer order."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, content: bytes) -> float:
        """Return the predicted probability that a text has label 1."""
        chunks = split_into_chunks(content)
        logit_sum = 0.0
        for start in range(0, len(chunks), _CHUNKS_AT_ONCE):
            pooled = _convolve(self, chunks[start : start + _CHUNKS_AT_ONCE]).max(
                axis=0
            )
            logit_sum += float(_forward_head(self, pooled)[1].sum())
        return float(_sigmoid(logit_sum / len(chunks)))


def split_into_chunks(content: bytes) -> np.ndarray:
    """Split bytes into overlapping chunks that cover every filter window, padding short texts."""
    values = np.frombuffer(content, np.uint8)
    if len(values) < CHUNK_BYTES:
        return np.append(values, np.full(CHUNK_BYTES - len(values), _PADDING))[None]
    last_start = len(values) - CHUNK_BYTES
    return sliding_window_view(values, CHUNK_BYTES)[
        [*range(0, last_start, _STRIDE), last_start]
    ]


def init_network(rng: np.random.Generator) -> Network:
    """Initialize random weights with a zeroed output layer, so every initial prediction is 0.5."""

    def init_weights(rows: int, columns: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (rows, columns)).astype(np.float32)

    fan_in = FILTER_BYTES * _EMBEDDING_SIZE
    return Network(
        embedding=init_weights(_PADDING + 1, _EMBEDDING_SIZE, 0.5),
        filters=init_weights(fan_in, _FILTERS, fan_in**-0.5),
        hidden=init_weights(_FILTERS, _HIDDEN_UNITS, _FILTERS**-0.5),
        hidden_bias=np.zeros(_HIDDEN_UNITS, np.float32),
        output=np.zeros(_HIDDEN_UNITS, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def train(
    texts: Sequence[bytes], labels: Sequence[float], steps: int, seed: int
) -> Network:
    """Minimise cross-entropy with AdamW. Each step samples texts, then random chunks from each."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if not texts:
        return network
    text_chunks = [split_into_chunks(text) for text in texts]
    targets = np.array(labels, np.float32)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(texts), size=_TEXTS_PER_STEP)
        chunks = np.stack(
            [rng.choice(text_chunks[i], _CHUNKS_PER_TEXT) for i in batch_indices]
        )
        grads = compute_gradients(network, chunks, targets[batch_indices])
        learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def compute_gradients(
    network: Network, chunks: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute mean cross-entropy gradients for chunks of shape (texts, chunks per text, bytes)."""
    n_texts, chunks_per_text, _ = chunks.shape
    chunks = chunks.reshape(-1, CHUNK_BYTES)
    feature_maps = _convolve(network, chunks)
    pooled = feature_maps.max(axis=0)
    hidden, logits = _forward_head(network, pooled)

    errors = _sigmoid(logits.reshape(n_texts, chunks_per_text).mean(axis=1)) - labels
    d_logits = np.repeat(errors, chunks_per_text) / len(chunks)
    d_hidden = np.outer(d_logits, network.output) * (hidden > 0)
    d_pooled = d_hidden @ network.hidden.T

    # Max pooling propagates the gradient only through each filter's argmax window.
    positions = feature_maps.argmax(axis=0)[:, :, None] + np.arange(FILTER_BYTES)
    argmax_bytes = chunks[np.arange(len(chunks))[:, None, None], positions]
    windows = network.embedding[argmax_bytes].reshape(len(chunks), _FILTERS, -1)
    d_windows = d_pooled[:, :, None] * network.filters.T
    d_embedding = np.zeros_like(network.embedding)
    np.add.at(d_embedding, argmax_bytes.ravel(), d_windows.reshape(-1, _EMBEDDING_SIZE))
    return Network(
        embedding=d_embedding,
        filters=np.einsum("cfw,cf->wf", windows, d_pooled),
        hidden=pooled.T @ d_hidden,
        hidden_bias=d_hidden.sum(axis=0),
        output=hidden.T @ d_logits,
        output_bias=d_logits.sum(keepdims=True),
    )


def _convolve(network: Network, chunks: np.ndarray) -> np.ndarray:
    """Embed and convolve chunks, returning feature maps of shape (positions, chunks, filters)."""
    embedded = network.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, len(network.filters), axis=1)[
        :, ::_EMBEDDING_SIZE
    ]
    flat = np.ascontiguousarray(windows.swapaxes(0, 1)).reshape(
        -1, len(network.filters)
    )
    return (flat @ network.filters).reshape(-1, len(chunks), _FILTERS)


def _forward_head(
    network: Network, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and logit for each chunk."""
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    return hidden, hidden @ network.output + network.output_bias


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
