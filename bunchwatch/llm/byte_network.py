"""A small byte-level convolutional text classifier, implemented and trained in NumPy.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution,
max pooling and a hidden layer to produce its logit. The text's logit is the mean over its chunks.
Narrow filters cannot detect repeated words, so a learned repeat embedding is added to each byte
that ends a recently seen n-gram.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bunchwatch.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

CHUNK, WIDTH = 128, 4
# Chunks overlap so that every window of WIDTH bytes is fully contained in a chunk.
STRIDE = CHUNK - WIDTH + 1

# The vocabulary is the 256 byte values plus padding. IDs offset by _ECHO mark a repeated n-gram.
_PADDING, _ECHO = 256, 257
_REPEAT_LOOKBACK = 24
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 32
_BATCH_TEXTS = 32
_BATCH_CHUNKS = 3
_LEARNING_RATE = 0.02

# Label smoothing stops the logits of easy examples from growing at the expense of hard ones.
_SMOOTHING = 0.05

# Number of chunks per forward pass, sized to fit in the CPU cache.
_BLOCK = 32


class ByteNetwork(NamedTuple):
    """Model weights, or their gradients with the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _Activations(NamedTuple):
    patches: np.ndarray
    responses: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def init_network(rng: np.random.Generator) -> ByteNetwork:
    """Initialise an untrained network, which outputs a logit of 0 for every text."""

    def init_weights(n_inputs: int, n_outputs: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (n_inputs, n_outputs)).astype(np.float32)

    return ByteNetwork(
        np.vstack(
            [init_weights(_ECHO, _EMBEDDING, 0.1), init_weights(1, _EMBEDDING, 0.5)]
        ),
        init_weights(WIDTH * _EMBEDDING, _FILTERS, (WIDTH * _EMBEDDING) ** -0.5),
        init_weights(_FILTERS, _HIDDEN, _FILTERS**-0.5),
        *(np.zeros(size, np.float32) for size in (_HIDDEN, _HIDDEN, 1)),
    )


def chunk_starts(texts: Ragged) -> Ragged:
    """Return the chunk start offsets within each text, aligning the last chunk with its end."""
    last_start = np.maximum(texts.sizes - CHUNK, 0)
    counts = -(-last_start // STRIDE) + 1
    starts = np.minimum(
        concat_ranges(0, counts) * STRIDE, np.repeat(last_start, counts)
    )
    return Ragged(starts, sizes_to_offsets(counts))


def split_into_chunks(texts: Ragged) -> Ragged:
    """Split each text into chunks of token IDs. Only texts shorter than one chunk are padded."""
    starts = chunk_starts(texts)
    data = np.concatenate([texts.values, np.zeros(CHUNK, np.uint8)])
    positions = starts.values + np.repeat(texts.offsets[:-1], starts.sizes)
    chunks = sliding_window_view(data, CHUNK)[positions].astype(np.int16)
    for block in np.array_split(chunks, len(chunks) // (16 * _BLOCK) + 1):
        block[:, 3:] += _flag_repeated_ngrams(block) * np.int16(_ECHO)
    short_idx = np.flatnonzero(texts.sizes < CHUNK)
    rows = starts.offsets[short_idx]
    padding_mask = np.arange(CHUNK) >= texts.sizes[short_idx, None]
    chunks[rows] = np.where(padding_mask, _PADDING, chunks[rows])
    return Ragged(chunks, starts.offsets)


def predict_logits(network: ByteNetwork, texts: Ragged) -> np.ndarray:
    """Return each text's logit, averaged over all of its chunks."""
    chunks, offsets = split_into_chunks(texts)
    logits = np.empty(len(chunks))
    for start in range(0, len(chunks), _BLOCK):
        logits[start : start + _BLOCK] = _forward(
            network, chunks[start : start + _BLOCK]
        ).logits
    return Ragged(logits, offsets).sums(np.float64) / np.diff(offsets)


def train_network(
    texts: Ragged, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network on binary labels with Adam, sampling a few chunks per text at each step.

    Batches use class-balanced sampling. The output layer is then calibrated on the full texts
    with Platt scaling, which restores the true class priors.
    """
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    class_counts = np.bincount(labels, minlength=2)
    chunks, offsets = split_into_chunks(texts)
    exp_avg, exp_avg_sq = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1 if class_counts.all() else 0):
        rows = rng.choice(len(labels), _BATCH_TEXTS, p=0.5 / class_counts[labels])
        chunk_idx = rng.integers(
            offsets[rows], offsets[rows + 1], (_BATCH_CHUNKS, len(rows))
        ).T
        gradients = loss_gradient(
            network, chunks[chunk_idx], abs(labels[rows] - _SMOOTHING)
        )
        lr = _LEARNING_RATE * min(step / 20, 1) * (1 - (step - 1) / steps)
        for weights, grad, m, v in zip(
            network, gradients, exp_avg, exp_avg_sq, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    scale, shift = _platt_scaling(predict_logits(network, texts), labels)
    return network._replace(
        output=network.output * scale, output_bias=network.output_bias * scale + shift
    )


def loss_gradient(
    network: ByteNetwork, chunks: np.ndarray, labels: np.ndarray
) -> ByteNetwork:
    """Compute the gradient of the mean cross-entropy. ``chunks[i]`` holds chunks of text ``i``."""
    chunks_per_text = chunks.shape[1]
    chunks = chunks.reshape(-1, CHUNK)
    activations = _forward(network, chunks)
    errors = (
        sigmoid(activations.logits.reshape(-1, chunks_per_text).mean(axis=1)) - labels
    )
    d_logits = (np.repeat(errors, chunks_per_text) / len(chunks)).astype(
        activations.logits.dtype
    )
    d_hidden = np.outer(d_logits, network.output) * (activations.hidden > 0)
    d_pooled = d_hidden @ network.hidden.T

    # Max pooling backpropagates only through each filter's argmax position.
    max_idx = activations.responses.argmax(axis=0)
    chunk_idx = np.arange(len(chunks))[:, None]
    d_filters = np.einsum(
        "cfp,cf->pf", activations.patches[max_idx, chunk_idx], d_pooled
    )
    d_patches = (d_pooled[:, :, None] * network.filters.T).reshape(-1, _EMBEDDING)
    tokens = sliding_window_view(chunks, WIDTH, axis=1)[chunk_idx, max_idx].ravel()
    d_tokens = np.column_stack(
        [np.bincount(tokens, column, 2 * _ECHO) for column in d_patches.T]
    )
    return ByteNetwork(
        np.vstack([d_tokens[:_ECHO] + d_tokens[_ECHO:], d_tokens[_ECHO:].sum(axis=0)]),
        d_filters,
        activations.pooled.T @ d_hidden,
        d_hidden.sum(axis=0),
        activations.hidden.T @ d_logits,
        d_logits.sum(keepdims=True),
    )


def _flag_repeated_ngrams(chunks: np.ndarray) -> np.ndarray:
    """Flag each byte 4-gram that already occurred within the lookback window in its chunk."""
    data = np.ascontiguousarray(chunks.T, np.uint32)
    ngrams = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    is_repeat = np.zeros(ngrams.shape, bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
    return is_repeat.T


def _forward(network: ByteNetwork, chunks: np.ndarray) -> _Activations:
    byte_emb = network.embedding[:_ECHO]
    repeat_emb = network.embedding[_ECHO]
    embedded = (
        np.vstack([byte_emb, byte_emb + repeat_emb])
        .take(chunks, axis=0)
        .reshape(len(chunks), -1)
    )
    windows = sliding_window_view(embedded, WIDTH * _EMBEDDING, axis=1)[:, ::_EMBEDDING]
    # Put the position axis first so pooling is an element-wise maximum over long contiguous rows.
    patches = np.ascontiguousarray(windows.transpose(1, 0, 2))
    responses = patches.reshape(-1, WIDTH * _EMBEDDING) @ network.filters
    responses = responses.reshape(STRIDE, len(chunks), _FILTERS)
    pooled = responses.max(axis=0)
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    logits = hidden @ network.output + network.output_bias
    return _Activations(patches, responses, pooled, hidden, logits)


def _platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate the logits, using damped Newton steps."""
    n_negative, n_positive = np.bincount(labels, minlength=2)
    # Platt's smoothed targets keep the coefficients finite when the classes are separable.
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefs = np.zeros(2)
    for _ in range(60):
        probs = sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefs -= 0.5 * np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])
