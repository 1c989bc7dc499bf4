"""A convolutional text classifier in numpy (after Kim, 2014).

A word vector is the sum of its hash bucket embeddings: one for the whole word and one for each of a
few prefixes, which inflected forms share. Convolution filters of several widths are applied to the
vectors, max-pooled over the whole text, and fed to a logistic output layer.

Embeddings are initialised from naive Bayes weights (after Li et al., 2017) rather than at random.
With few labels, this keeps the network from overfitting to rare words.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillwatch.llm.words import NON_ALPHANUMERIC, Words, combine_hashes
from tillwatch.llm.workers import (
    lengths_to_offsets,
    expand_run_indices,
    split_by_text_bytes,
)

_PREFIX_BYTES = (4, 6, 8)

# Number of positions convolved at once, which bounds memory use on long texts.
_POSITIONS_PER_BATCH = 8192

# The share of a discriminative bucket's occurrences that are in positive texts, and the prior log
# odds against any given bucket being discriminative.
_TELLING_SHARE, _PRIOR_LOG_ODDS = 0.95, 8.0

# Document frequency at which a bucket is initialised with half the configured noise.
_FREQUENT_TEXTS = 100


@dataclass(frozen=True)
class CnnSettings:
    """Model and training hyperparameters. There are ``dimension`` filters of each width."""

    dimension: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    bucket_bits: int = 32
    noise: float = 0.05
    steps: int = 300
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.002
    seed: int = 1


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _word_buckets(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash buckets per distinct word, each word's index into them, and text offsets."""
    words = Words.split(texts, NON_ALPHANUMERIC)
    word_ids, unique_hashes = pd.factorize(words.hashes())
    features = np.empty((len(unique_hashes), 1 + len(_PREFIX_BYTES)), np.uint64)
    features[:, 0] = unique_hashes
    for column, width in enumerate(_PREFIX_BYTES, 1):
        features[word_ids, column] = words.prefixes(width)
    feature_types = np.arange(features.shape[1], dtype=np.uint64)
    return (
        combine_hashes(features, feature_types) >> np.uint64(64 - bits),
        word_ids,
        words.offsets,
    )


def _word_buckets_in_slices(texts: pa.Array, bits: int):
    """Run :func:`_word_buckets` in chunks, keeping peak memory close to the size of the result."""
    chunks = [
        _word_buckets(texts[a:b], bits)
        for a, b in [(0, 0), *split_by_text_bytes(texts, 2**21)]
    ]
    buckets, word_ids, offsets = zip(*chunks)
    rows = np.vstack(buckets)
    _, first_rows, inverse = np.unique(
        rows[:, 0], return_index=True, return_inverse=True
    )
    id_mappings = np.split(inverse.astype(np.int32), np.cumsum(list(map(len, buckets))))
    word_ids = np.concatenate(list(map(np.take, id_mappings, word_ids)))
    return (
        rows[first_rows],
        word_ids,
        lengths_to_offsets(np.concatenate(list(map(np.diff, offsets)))),
    )


class _Adam:
    """The Adam optimiser, updating the given arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._moments = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to every parameter array."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)


class TextCnn:
    """A binary text classifier, trained on the given texts and labels.

    Only buckets that occur in two or more training texts have an embedding; all others are zero.
    """

    def __init__(
        self, texts: pa.Array, labels: np.ndarray, settings: CnnSettings = CnnSettings()
    ):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        buckets, word_ids, offsets = _word_buckets_in_slices(
            texts, settings.bucket_bits
        )
        self._start_embeddings(buckets, word_ids, offsets, labels, rng)
        self._start_layers(rng)
        if len(labels):
            self._train(self._rows_of(buckets), word_ids, offsets, labels, rng)

    def _start_embeddings(
        self, buckets, word_ids, offsets, labels, rng: np.random.Generator
    ):
        """Initialise each embedding with the probability that its bucket is discriminative.

        The probability goes on a single axis, so evidence from several such words adds up.
        Frequent buckets also get some noise, which lets the filters learn to distinguish phrases.
        """
        codes, unique_buckets = pd.factorize(buckets.ravel())
        codes = codes.reshape(buckets.shape)
        counts = np.zeros((2, len(unique_buckets)))
        for label, (start, end) in zip(labels.astype(int), pairwise(offsets)):
            np.add.at(counts[label], codes[pd.unique(word_ids[start:end])].ravel(), 1.0)
        base_rate = min((counts[1].sum() + 1) / (counts.sum() + 2), _TELLING_SHARE)
        weights = np.log(
            [(1 - _TELLING_SHARE) / (1 - base_rate), _TELLING_SHARE / base_rate]
        )
        vocab_codes = np.flatnonzero(counts.sum(axis=0) > 1)

        self._buckets = pd.Index(unique_buckets[vocab_codes])
        self._embeddings = np.zeros(
            (len(vocab_codes) + 1, self.settings.dimension), np.float32
        )
        axes = unique_buckets[vocab_codes] % np.uint64(self.settings.dimension)
        posteriors = _sigmoid(weights @ counts[:, vocab_codes] - _PRIOR_LOG_ODDS)
        doc_freqs = counts[:, vocab_codes].sum(axis=0)[:, None]
        noise = rng.normal(
            0, self.settings.noise, (len(vocab_codes), self.settings.dimension)
        )
        self._embeddings[:-1] = noise * doc_freqs / (doc_freqs + _FREQUENT_TEXTS)
        self._embeddings[np.arange(len(vocab_codes)), axes] += posteriors

    def _start_layers(self, rng: np.random.Generator) -> None:
        """Initialise filter n of each width as a noisy mean of axis n. Unused taps stay zero."""
        dimension = self.settings.dimension
        widths = np.array(self.settings.widths)
        taps = (np.arange(widths.max()) < widths[:, None]).astype(np.float32)
        self._taps = np.kron(taps, np.ones((dimension, dimension), np.float32))
        means = np.kron(taps / widths[:, None], np.eye(dimension))
        self._filters = (means + rng.normal(0, 0.02, means.shape)).astype(
            "f4"
        ) * self._taps
        self._filter_biases = np.zeros(len(means), np.float32)
        self._weights = np.full(len(means), 2, np.float32)
        self._bias = np.full(1, -3, np.float32)

    def _rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return each bucket's embedding row, or -1 (the all-zero row) for unknown buckets."""
        return self._buckets.get_indexer(buckets.ravel()).reshape(buckets.shape)

    def _laid_out(
        self, word_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of word ids, padded with -1 between texts, and text offsets."""
        width = max(self.settings.widths)
        offsets = lengths_to_offsets(lengths + width)
        padded = np.full(offsets[-1] + width - 1, -1)
        padded[expand_run_indices(offsets[:-1] + width - 1, lengths)] = word_ids
        return sliding_window_view(padded, width), offsets

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self._filter_biases, 0)
        return hidden, _sigmoid(hidden.astype(np.float64) @ self._weights + self._bias)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is positive. Null texts are treated as empty."""
        buckets, word_ids, offsets = _word_buckets(texts, self.settings.bucket_bits)
        rows = np.vstack([self._rows_of(buckets), np.full(buckets.shape[1], -1)])
        vectors = sum(self._embeddings.take(column, axis=0) for column in rows.T)
        windows, offsets = self._laid_out(word_ids, np.diff(offsets))
        pooled = np.full((len(self._filters), len(texts)), -np.inf, np.float32)
        for start in range(0, len(windows), _POSITIONS_PER_BATCH):
            batch = windows[start : start + _POSITIONS_PER_BATCH]
            responses = (
                self._filters @ vectors.take(batch, axis=0).reshape(len(batch), -1).T
            )
            first, last = (
                np.searchsorted(offsets, [start, start + len(batch) - 1], "right") - 1
            )
            starts = np.maximum(offsets[first : last + 1] - start, 0)
            running_max = pooled[:, first : last + 1]
            np.maximum(
                running_max,
                np.maximum.reduceat(responses, starts, axis=1),
                out=running_max,
            )
        return self._output(pooled.T)[1]

    def _gradients(self, rows: np.ndarray, lengths: np.ndarray, labels: np.ndarray):
        """Backpropagate the summed log loss.

        Returns the layer gradients, the embedding rows to update, and the gradients of those rows.
        """
        rows = np.vstack([rows, np.full(rows.shape[1], -1)])
        vectors = sum(self._embeddings.take(column, axis=0) for column in rows.T)
        windows, offsets = self._laid_out(np.arange(len(rows) - 1), lengths)
        inputs = vectors.take(windows, axis=0).reshape(len(windows), -1)
        responses = self._filters @ inputs.T
        argmax = np.array(
            [a + responses[:, a:b].argmax(axis=1) for a, b in pairwise(offsets)]
        )
        hidden, scores = self._output(responses[np.arange(len(responses)), argmax])

        errors = (scores - labels).astype(np.float32)
        pool_grads = np.outer(errors, self._weights) * (hidden > 0)
        filter_grads = np.einsum("tf,tfi->fi", pool_grads, inputs[argmax]) * self._taps
        layer_grads = [
            filter_grads,
            pool_grads.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]

        active_rows = rows[windows[argmax]]
        word_grads = (pool_grads[:, :, None] * self._filters).reshape(
            *active_rows.shape[:3], -1
        )
        text_index, filter_index, tap_index, _ = valid = np.nonzero(active_rows >= 0)
        return (
            layer_grads,
            active_rows[valid],
            word_grads[text_index, filter_index, tap_index],
        )

    def _train(self, rows, word_ids, offsets, labels, rng: np.random.Generator) -> None:
        """Train layers with Adam and embeddings with SGD, using linear learning rate decay."""
        settings = self.settings
        lengths = np.diff(offsets)
        optimiser = _Adam(
            [self._filters, self._filter_biases, self._weights, self._bias]
        )
        for decay in np.linspace(1, 0, settings.steps, endpoint=False).tolist():
            batch = rng.choice(
                len(labels), min(len(labels), settings.batch_texts), False
            )
            batch_rows = rows[
                word_ids[expand_run_indices(offsets[batch], lengths[batch])]
            ]
            layer_grads, active_rows, row_grads = self._gradients(
                batch_rows, lengths[batch], labels[batch]
            )
            optimiser.step(layer_grads, decay * settings.learning_rate)
            flat_indices = active_rows[:, None] * settings.dimension + np.arange(
                settings.dimension
            )
            updates = decay * settings.embedding_rate * row_grads
            np.subtract.at(
                self._embeddings.reshape(-1), flat_indices.ravel(), updates.ravel()
            )
