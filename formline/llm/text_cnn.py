"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

Each word vector is the mean of four hashed embeddings: two for the word and two for its prefix. This reduces the
impact of hash collisions and lets inflected forms share parameters. Convolution filters of several widths are
followed by global max pooling and a logistic output layer.

Weights are randomly initialized. Max pooling propagates gradients only to the words it selects, so early on it would
overfit to arbitrary ones. During training each filter therefore samples its window from a softmax over activations,
as in stochastic pooling (Zeiler and Fergus, 2013), so that only features shared by many texts become dominant.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from formline.llm.arrays import (
    TokenizedTexts,
    iter_text_chunks,
    normalize_case_and_punctuation,
    hash_strings,
    prefix_sums,
    concat_ranges,
    split_words,
    window_hashes,
)

# A nonzero slope for negative inputs preserves the ranking of texts with weak signal.
_LEAKY_RELU_SLOPE = 0.05

# Larger logits would make the probability round to exactly 1.
_MAX_LOGIT = 36

# After this fraction of the steps, the embeddings are frozen and the dense weights are fine-tuned with max pooling.
_EXPLORATION_FRACTION = 0.7


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters. The model takes about `4 * buckets * dimensions` bytes."""

    buckets: int = 2**18
    dimensions: int = 8
    stem_letters: int = 5
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 500
    batch_rows: int = 32
    learning_rate: float = 0.06
    embedding_rate: float = 0.6
    temperature: float = 0.4
    damping: float = 0.01
    seed: int = 0


class TextCnn:
    """A binary CNN text classifier. Train it with `fit` and score whole texts with `probabilities`."""

    def __init__(self, settings: CnnSettings = CnnSettings()):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.reach = max(settings.widths)
        # All filters are padded to the maximum width; `taps` masks out the padding of the narrower ones.
        self.taps = (
            np.arange(self.reach * settings.dimensions)
            < widths[:, None] * settings.dimensions
        )
        self.embeddings = 0.01 * rng.standard_normal(
            (settings.buckets, settings.dimensions), np.float32
        )
        self.filters = rng.normal(0, 0.2, self.taps.shape).astype(np.float32)
        self.filters *= self.taps
        self.biases = np.zeros(len(widths), np.float32)
        self.readout = np.full(len(widths), 0.3, np.float32)
        self.intercept = np.zeros(1, np.float32)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        words = split_words(normalize_case_and_punctuation(texts))
        vectors = self._embed(self._buckets(words)).take(words.codes, axis=0)
        windows, _, offsets = self._windows(vectors, words.lengths)
        return self._read_out(
            np.maximum.reduceat(self.filters @ windows.T, offsets[:-1], axis=1).T
        )[1]

    def fit(self, texts: pa.Array | pa.ChunkedArray, labels: np.ndarray) -> "TextCnn":
        """Minimize log loss on mini-batches, using Adam for the dense weights and sparse AdaGrad for the embeddings."""
        examples = []
        for chunk in iter_text_chunks(texts, 2**20):
            words = split_words(normalize_case_and_punctuation(chunk))
            bucket_table, codes = self._buckets(words), words.codes.astype(
                np.min_scalar_type(len(words.vocabulary))
            )
            examples += [
                _Example(bucket_table, codes[start:stop])
                for start, stop in pairwise(words.bounds)
            ]
        unique_indices = _deduplicate_examples(examples, labels)
        examples, labels = [examples[row] for row in unique_indices], labels[
            unique_indices
        ]
        if len(set(labels)) < 2:
            self.readout[:], self.intercept[:] = 0, 5 if labels.any() else -5
            return self

        rng = np.random.default_rng(self.settings.seed)
        class_indices = [np.flatnonzero(labels == n) for n in (0, 1)]
        adam = _Adam([self.filters, self.biases, self.readout, self.intercept])
        squared_grad_sums = np.full(
            self.settings.buckets, self.settings.damping**2, np.float32
        )
        for step in range(self.settings.steps):
            rows = np.concatenate(
                [
                    rng.choice(indices, self.settings.batch_rows // 2)
                    for indices in class_indices
                ]
            )
            batch = [examples[row].buckets() for row in rows]
            progress = step / self.settings.steps
            exploration = max(1 - progress / _EXPLORATION_FRACTION, 0)
            _, dense_grads, buckets, embedding_grads = self.gradients(
                batch, labels[rows], rng if exploration else None
            )
            # Warm up the dense learning rate, or the filters would become inactive before any embedding is learned.
            adam.step(
                dense_grads, self.settings.learning_rate * min(progress, 1 - progress)
            )
            np.add.at(
                squared_grad_sums,
                buckets,
                (embedding_grads**2).sum(axis=1, keepdims=True),
            )
            learning_rates = (
                self.settings.embedding_rate
                * exploration
                / np.sqrt(squared_grad_sums[buckets])
            )
            np.subtract.at(
                self.embeddings,
                buckets,
                learning_rates[..., None] * embedding_grads[:, None],
            )
        # Training batches are class-balanced, so correct the intercept for the actual class prior.
        self.intercept += np.log(len(class_indices[1]) / len(class_indices[0]))
        return self

    def gradients(
        self,
        batch: Sequence[np.ndarray],
        labels: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> tuple[float, list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the mean log loss, the dense gradients, and the buckets and embedding gradients of the pooled words.

        If `rng` is given, use stochastic pooling instead of max pooling.
        """
        buckets = np.concatenate(batch)
        windows, word_indices, offsets = self._windows(
            self._embed(buckets), np.array([len(text) for text in batch])
        )
        activations = self.filters @ windows.T
        scores = activations
        if rng is not None:
            # Gumbel-max trick: the argmax of the activations plus Gumbel noise is a sample from their softmax.
            noise_scale = self.settings.temperature * np.linalg.norm(
                self.filters, axis=1, keepdims=True
            )
            scores = activations - noise_scale * np.log(
                rng.standard_exponential(activations.shape, np.float32) + 1e-30
            )
        pool_indices = np.array(
            [
                start + scores[:, start:stop].argmax(axis=1)
                for start, stop in pairwise(offsets)
            ]
        )
        hidden, probs = self._read_out(
            np.take_along_axis(activations, pool_indices.T, axis=1).T
        )
        loss = -np.log(np.where(labels, probs, 1 - probs) + 1e-12).mean()

        logit_grads = (probs - labels) / len(labels)
        pooled_grads = (
            logit_grads[:, None]
            * self.readout
            * np.where(hidden > 0, 1, _LEAKY_RELU_SLOPE)
        )
        filter_grads = (
            np.einsum("bf,bfw->fw", pooled_grads, windows[pool_indices]) * self.taps
        )
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(keepdims=True),
        ]

        words = word_indices[pool_indices[..., None] + np.arange(self.reach)].ravel()
        embedding_grads = (pooled_grads[..., None] * self.filters).reshape(
            len(words), -1
        ) / buckets.shape[1]
        return (
            loss,
            dense_grads,
            buckets[words[words >= 0]],
            embedding_grads[words >= 0].astype(self.embeddings.dtype),
        )

    def _buckets(self, words: TokenizedTexts) -> np.ndarray:
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, self.settings.stem_letters
        ).dictionary_encode()
        stem_hashes = hash_strings(stems.dictionary)[stems.indices.to_numpy()] >> 32
        return (
            np.hstack([hash_strings(words.vocabulary), stem_hashes])
            % self.settings.buckets
        ).astype(np.int32)

    def _embed(self, buckets: np.ndarray) -> np.ndarray:
        return (
            sum(self.embeddings.take(column, axis=0) for column in buckets.T)
            / buckets.shape[1]
        )

    def _windows(
        self, vectors: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return zero-padded sliding windows, the word index per position (-1 for padding), and per-text offsets."""
        offsets = prefix_sums(lengths + self.reach)
        word_indices = np.full(offsets[-1] + self.reach, -1)
        word_indices[concat_ranges(offsets[:-1] + self.reach, lengths)] = np.arange(
            len(vectors)
        )
        padded = np.vstack([vectors, np.zeros_like(self.embeddings[:1])]).take(
            word_indices, axis=0
        )
        windows = sliding_window_view(padded.ravel(), self.filters.shape[1])[
            :: self.settings.dimensions
        ]
        return np.ascontiguousarray(windows), word_indices, offsets

    def _read_out(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            pooled + self.biases, _LEAKY_RELU_SLOPE * (pooled + self.biases)
        )
        logits = hidden.astype(np.float64) @ self.readout + self.intercept
        return hidden, 1 / (1 + np.exp(-logits.clip(-_MAX_LOGIT, _MAX_LOGIT)))


class _Example(NamedTuple):
    """A dictionary-encoded training text. Its codes index a bucket table shared by all texts in the same chunk."""

    table: np.ndarray
    codes: np.ndarray

    def buckets(self) -> np.ndarray:
        return self.table.take(self.codes, axis=0)


class _Adam:
    def __init__(self, weights: list[np.ndarray]):
        self.weights, self.steps = weights, 0
        self.means = [np.zeros_like(weight) for weight in weights]
        self.squares = [np.zeros_like(weight) for weight in weights]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for weight, first_moment, second_moment, gradient in zip(
            self.weights, self.means, self.squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _deduplicate_examples(examples: list[_Example], labels: np.ndarray) -> list[int]:
    """Return the indices left after dropping near duplicates, which would make their rare words look predictive."""
    seen, unique_indices = set(), []
    for row, (example, label) in enumerate(zip(examples, labels.tolist())):
        min_hashes = np.unique(
            window_hashes(example.buckets()[:, 0].astype(np.uint64), 4)
        )[:8]
        sketch = {(label, value) for value in min_hashes.tolist()}
        if 2 * len(sketch & seen) <= len(sketch):
            unique_indices.append(row)
        seen |= sketch
    return unique_indices
