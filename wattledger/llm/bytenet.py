"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Every chunk goes through a 1D convolution, global max
pooling and a dense layer. The dense outputs are averaged over the text's chunks, and a logistic
unit converts the average into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wattledger.llm.batches import lengths_to_offsets, concat_ranges, text_bytes

CHUNK_BYTES = 256
CHUNK_STRIDE = 248
FILTER_WIDTH = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 32

# Pads texts shorter than a chunk. This is the first id after the 256 byte values.
_PADDING_ID = 256
_CONV_POSITIONS = CHUNK_BYTES - FILTER_WIDTH + 1

# Small enough for the activations of one batch to fit in the CPU cache.
_CHUNK_BATCH_SIZE = 16


class Network(NamedTuple):
    """The model weights, or their gradients."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_network(seed: int = 0) -> Network:
    """Initialize a network with random filters and a zero output layer, so it predicts 0.5 for every text."""
    rng = np.random.default_rng(seed)
    weights = (
        rng.normal(0, 0.3, (FILTER_WIDTH, _PADDING_ID + 1, NUM_FILTERS)),
        rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS + 1, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    return Network(*[param.astype(np.float32) for param in weights])


def predict_proba(network: Network, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    chunks, offsets = _chunk_texts(texts)
    pooled, _ = _conv_max_pool(network.filters, chunks, locate=False)
    return _forward_head(network, chunks, pooled, offsets)[-1]


def compute_gradient(network: Network, texts: pa.Array, labels: np.ndarray) -> Network:
    """Compute the gradient of the mean cross-entropy. It reaches a filter only through its argmax in each chunk."""
    chunks, offsets = _chunk_texts(texts)
    pooled, argmax = _conv_max_pool(network.filters, chunks, locate=True)
    features, hidden, mean_hidden, probs = _forward_head(
        network, chunks, pooled, offsets
    )

    d_logits = (probs - labels) / len(labels)
    chunk_counts = np.diff(offsets)
    d_hidden = np.outer(
        np.repeat(d_logits / chunk_counts, chunk_counts), network.output
    ) * (hidden > 0)
    d_pooled = (d_hidden @ network.hidden[:NUM_FILTERS].T).ravel()
    d_filters = np.empty_like(network.filters)
    for tap, d_tap in enumerate(d_filters):
        flat_indices = np.take_along_axis(
            chunks, argmax + tap, axis=1
        ) * NUM_FILTERS + np.arange(NUM_FILTERS)
        d_tap[:] = np.bincount(flat_indices.ravel(), d_pooled, d_tap.size).reshape(
            d_tap.shape
        )
    return Network(
        d_filters,
        features.T @ d_hidden,
        d_hidden.sum(0),
        mean_hidden.T @ d_logits,
        d_logits.sum(keepdims=True),
    )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    steps: int = 400,
    batch_size: int = 16,
    seed: int = 0,
) -> Network:
    """Train a network with Adam on shuffled mini-batches. Return it untrained if there are no examples."""
    network = init_network(seed)
    rng = np.random.default_rng(seed)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    remaining = np.empty(0, int)
    for step in range(1, steps + 1 if len(labels) else 0):
        if len(remaining) < batch_size:
            remaining = rng.permutation(len(labels))
        batch = remaining[:batch_size]
        remaining = remaining[batch_size:]
        learning_rate = 0.02 * min(1, 2 * (1 - (step - 1) / steps))
        grads = compute_gradient(network, texts.take(batch), labels[batch])
        for param, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= (
                learning_rate
                * (m / (1 - 0.9**step))
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks and each text's chunk offsets. A text's last chunk is shifted back to be full length."""
    data, byte_offsets = text_bytes(texts)
    lengths = np.diff(byte_offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE,
        np.repeat(last_starts, counts),
    )
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)]), CHUNK_BYTES
    )
    chunks = windows[starts + np.repeat(byte_offsets[:-1], counts)].astype(np.int16)
    offsets = lengths_to_offsets(counts)
    for text_idx in np.flatnonzero(lengths < CHUNK_BYTES):
        chunks[offsets[text_idx], lengths[text_idx] :] = _PADDING_ID
    return chunks, offsets


def _conv_max_pool(
    filters: np.ndarray, chunks: np.ndarray, locate: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum activation per chunk and, if ``locate`` is set, its position.

    A convolution over one-hot bytes reduces to a sum of table lookups, one per byte in the filter window.
    """
    pooled = np.empty((len(chunks), NUM_FILTERS), filters.dtype)
    argmax = np.zeros(pooled.shape, np.int16)
    positions = np.arange(_CONV_POSITIONS, dtype=np.uint8)[:, None, None]
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        batch = slice(start, start + _CHUNK_BATCH_SIZE)
        input_ids = np.ascontiguousarray(chunks[batch].T, np.intp)
        activations = filters[0].take(input_ids[:_CONV_POSITIONS], axis=0)
        for tap in range(1, FILTER_WIDTH):
            activations += filters[tap].take(
                input_ids[tap : tap + _CONV_POSITIONS], axis=0
            )
        pooled[batch] = activations.max(0)
        if locate:
            argmax[batch] = ((activations == pooled[batch]) * positions).max(0)
    return pooled, argmax


def _forward_head(
    network: Network, chunks: np.ndarray, pooled: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the layers after max pooling and return their outputs, with the probabilities last.

    The chunk's fill ratio is an extra feature, since a short text activates as few filters as a repetitive one.
    """
    log_fill_ratio = np.log1p(
        np.count_nonzero(chunks != _PADDING_ID, axis=1)
    ) - np.log1p(CHUNK_BYTES)
    features = np.column_stack([pooled - 1, log_fill_ratio])
    hidden = np.maximum(
        np.einsum("cf,fh->ch", features, network.hidden) + network.hidden_bias, 0
    )
    mean_hidden = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
    logits = (mean_hidden * network.output).sum(1) + network.output_bias
    return features, hidden, mean_hidden, 0.5 + 0.5 * np.tanh(logits / 2)
