"""Document quality classifier: a small byte-level convolutional network over the full text.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution,
max pooling and a dense layer, and the mean and maximum of the chunk features are mapped to one
probability. Linear filters cannot detect that bytes repeat earlier ones, so a byte that only
continues a nearby repeat is replaced with a special symbol.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrank.functions.batches import to_numbers
from tillrank.llm.tables import checkpoint, repartition_texts
from tillrank.llm.texts import (
    sizes_to_offsets,
    flatten_to_bytes,
    concat_ranges,
    slice_by_bytes,
)

PADDING, ECHO, SYMBOLS = 256, 257, 258
REPEAT_LOOKBACK_BYTES = 24
EMBEDDING = 8
FILTER_BYTES = 8
FILTER_STEP = 2
FILTERS = 32
HIDDEN = 32
CHUNK_STRIDE = 96
CHUNK_BYTES = CHUNK_STRIDE + FILTER_BYTES - FILTER_STEP
CHUNKS_PER_BATCH = 48
QUALITY_THRESHOLD = 0.3

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and hyperparameters.

    The sample takes the first ``max_rows`` labelled documents ordered by a hash of their id,
    without truncation, skipping those that would exceed ``max_bytes`` in total. Each step uses
    ``batch_rows`` documents; for long ones, ``batch_chunks`` chunks are resampled from the full text.
    """

    max_rows: int = 8192
    max_bytes: int = 32 << 20
    steps: int = 500
    batch_rows: int = 32
    batch_chunks: int = 10
    learning_rate: float = 0.01
    seed: int = 1


def _mark_local_repeats(symbols: np.ndarray) -> None:
    """Set the last byte of each 4-gram seen within ``REPEAT_LOOKBACK_BYTES`` to ``ECHO``, in place."""
    bigrams = symbols[:-1] << 8 | symbols[1:] & 255
    fourgrams = bigrams[:-2].astype(np.uint32) << 16 | bigrams[2:]
    is_repeat = np.zeros(len(fourgrams), bool)
    for distance in range(1, REPEAT_LOOKBACK_BYTES + 1):
        is_repeat[distance:] |= fourgrams[distance:] == fourgrams[:-distance]
    symbols[3:][is_repeat & (symbols[3:] != PADDING) & (symbols[:-3] != PADDING)] = ECHO


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks covering every byte (at least one per text) and per-text offsets."""
    content, offsets = flatten_to_bytes(texts)
    chunk_counts = np.maximum(-(-np.diff(offsets) // CHUNK_STRIDE), 1)
    padded_offsets = sizes_to_offsets(chunk_counts + 1)
    padded = np.full(padded_offsets[-1] * CHUNK_STRIDE, PADDING, np.uint16)
    for padded_start, start, stop in zip(
        padded_offsets * CHUNK_STRIDE, offsets, offsets[1:]
    ):
        padded[padded_start : padded_start + stop - start] = content[start:stop]
    _mark_local_repeats(padded)
    chunks = sliding_window_view(padded, CHUNK_BYTES)[::CHUNK_STRIDE]
    return chunks[concat_ranges(padded_offsets[:-1], chunk_counts)], sizes_to_offsets(
        chunk_counts
    )


def _convolve(weights: Weights, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded windows and filter activations, both indexed by position and chunk."""
    embedded = weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING, axis=1)
    windows = np.ascontiguousarray(
        windows[:, :: FILTER_STEP * EMBEDDING].swapaxes(0, 1)
    )
    activations = windows.reshape(-1, windows.shape[2]) @ weights["filters"]
    return windows, activations.reshape(-1, len(chunks), FILTERS)


def _forward_head(
    weights: Weights, pooled: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute chunk features, text features and text probabilities from pooled activations."""
    hidden = np.maximum(pooled @ weights["dense"] + weights["dense_bias"], 0)
    means = (
        np.add.reduceat(hidden, offsets[:-1], dtype=np.float64)
        / np.diff(offsets)[:, None]
    )
    text_features = np.hstack([means, np.maximum.reduceat(hidden, offsets[:-1])])
    logits = text_features @ weights["output"] + weights["output_bias"]
    return hidden, text_features, (1 + np.tanh(logits / 2)) / 2


def compute_loss_gradients(
    weights: Weights, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the texts' mean log loss with respect to each weight."""
    windows, activations = _convolve(weights, chunks)
    pooled = activations.max(axis=0)
    hidden, text_features, probabilities = _forward_head(weights, pooled, offsets)

    chunk_counts = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(labels)), chunk_counts)
    grad_logits = (probabilities - labels) / len(labels)
    grad_mean, grad_max = np.hsplit(np.outer(grad_logits, weights["output"]), 2)
    is_max = hidden == text_features[text_indices, HIDDEN:]
    grad_max = grad_max / np.add.reduceat(is_max, offsets[:-1], dtype=int)
    grad_hidden = (
        (grad_mean / chunk_counts[:, None])[text_indices]
        + is_max * grad_max[text_indices]
    ) * (hidden > 0)
    grad_hidden = grad_hidden.astype(hidden.dtype)

    grad_unpooled = (activations == pooled).astype(hidden.dtype)
    grad_unpooled *= grad_hidden @ weights["dense"].T / grad_unpooled.sum(axis=0)
    grad_activations = grad_unpooled.reshape(-1, FILTERS)
    grad_windows = (grad_activations @ weights["filters"].T).reshape(windows.shape)
    grad_embedded = np.zeros((len(chunks), CHUNK_BYTES * EMBEDDING), hidden.dtype)
    for position, grad_window in enumerate(grad_windows):
        start = position * FILTER_STEP * EMBEDDING
        grad_embedded[:, start : start + grad_window.shape[1]] += grad_window
    symbols = chunks.ravel().astype(np.intp)
    grad_columns = grad_embedded.reshape(-1, EMBEDDING).T
    return {
        "embedding": np.column_stack(
            [np.bincount(symbols, c, SYMBOLS) for c in grad_columns]
        ),
        "filters": windows.reshape(len(grad_activations), -1).T @ grad_activations,
        "dense": pooled.T @ grad_hidden,
        "dense_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ text_features,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zero output layer, so every text initially scores 0.5."""
    fan_in = FILTER_BYTES * EMBEDDING
    weights = {
        "embedding": rng.normal(0, 0.5, (SYMBOLS, EMBEDDING)),
        "filters": rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
        "dense": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
        "dense_bias": np.zeros(HIDDEN),
        "output": np.zeros(2 * HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _fit_with_adam(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> Weights:
    """Train the network with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    weights = init_weights(rng)
    if not len(labels):
        return weights
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, config.steps + 1):
        rows = rng.integers(len(labels), size=config.batch_rows)
        chunks, offsets = chunk_texts(texts.take(rows))
        chunk_counts = np.diff(offsets)
        sample_sizes = np.minimum(chunk_counts, config.batch_chunks)
        stratified_positions = concat_ranges(
            np.zeros_like(sample_sizes), sample_sizes
        ) + rng.random(sample_sizes.sum())
        chunk_indices = offsets[:-1].repeat(sample_sizes) + (
            stratified_positions * (chunk_counts / sample_sizes).repeat(sample_sizes)
        ).astype(int)
        gradients = compute_loss_gradients(
            weights, chunks[chunk_indices], sizes_to_offsets(sample_sizes), labels[rows]
        )
        step_size = config.learning_rate * (1 - (step - 1) / config.steps)
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for name, gradient in gradients.items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier with a few thousand weights."""

    weights: Weights

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        probabilities = np.empty(len(texts))
        for rows in slice_by_bytes(texts):
            chunks, offsets = chunk_texts(texts[rows])
            batches = np.split(
                chunks, range(CHUNKS_PER_BATCH, len(chunks), CHUNKS_PER_BATCH)
            )
            pooled = np.vstack(
                [_convolve(self.weights, batch)[1].max(axis=0) for batch in batches]
            )
            probabilities[rows] = _forward_head(self.weights, pooled, offsets)[2]
        return probabilities

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for each untruncated text. Null is treated as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.chances(texts))

        return F.arrow_udf(score_batch, "double")(text.cast("binary"))

    def keep_good(
        self, documents: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Keep the rows whose ``text`` scores at least ``threshold``, preserving all columns."""
        return repartition_texts(documents).filter(
            self.score(F.col("text")) >= threshold
        )


def _collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    sample_key = F.xxhash64("doc_id", F.lit(config.seed))
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(config.max_rows)
    )
    sample = checkpoint(
        documents.select(
            "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
        )
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(sample_key.alias("draw"), "label")
        .agg(F.min("text").alias("text"))
    )
    remaining_bytes = config.max_bytes
    excluded_keys = []
    for key, size in sorted(sample.select("draw", F.length("text")).collect()):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            excluded_keys.append(key)
    return sample.filter(~F.col("draw").isin(excluded_keys)).toArrow().sort_by("draw")


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from ``documents.text`` on a bounded sample.

    The tables are joined on ``doc_id``. Null labels and labels with a null or unmatched id are
    ignored. For duplicate ids, labels are averaged and the lexicographically smallest text is
    used. With no labels, every text scores 0.5.
    """
    sample = _collect_labelled_sample(documents, labels, config)
    texts = sample["text"].combine_chunks()
    return QualityModel(_fit_with_adam(texts, to_numbers(sample["label"]), config))
