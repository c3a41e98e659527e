"""A convolutional text classifier in NumPy (Kim, 2014), using hashed word embeddings.

A word's embedding is a sum over its forms: the word itself and its stems of several lengths
(following Bojanowski et al., 2017), so unseen inflections get embeddings similar to related words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyhour.llm.arrays import (
    lengths_to_bounds,
    get_parent_indices,
    concat_ranges,
    sigmoid,
)
from tallyhour.llm.characters import (
    RaggedArray,
    decode_code_points,
    hash_stems,
    hash_words,
)
from tallyhour.llm.learning import Adam

_STEM_LENGTHS = range(4, 9)

# Each form maps to two rows of the embedding table, so forms that collide on one stay distinguishable.
_ROW_BITS = 17
_ROW_SHIFTS = (0, 32 - _ROW_BITS)

_WORDS_AT_ONCE = 1 << 14

_FOLDS = 8
_BATCH_TEXTS = 16
_WORD_DROPOUT = 0.1
_FILTER_RATE = 0.01
_EMBEDDING_RATE = 0.0125


@dataclass(frozen=True)
class ConvNet:
    """A text CNN with embeddings, filters of several widths, global max pooling and a logistic output."""

    embeddings: np.ndarray
    # One array per filter width, with shape (width, embedding dimensions, filters).
    filters: Sequence[np.ndarray]
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, words: RaggedArray) -> np.ndarray:
        """Return the probability of class 1 for each text, given the output of `hash_word_forms`."""
        hashes, bounds = self._padded(words)
        pooled = np.full(
            (len(bounds) - 1, len(self.weights)), -np.inf, self.weights.dtype
        )
        for start in range(0, bounds[-1], _WORDS_AT_ONCE):
            stop = min(start + _WORDS_AT_ONCE, bounds[-1])
            text_slice = slice(
                np.searchsorted(bounds, start, side="right") - 1,
                np.searchsorted(bounds, stop),
            )
            feature_maps = np.vstack(
                self._responses(self._embedded(hashes[start : stop + self._widest]))
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(bounds[text_slice] - start, 0), axis=1
            )
            pooled[text_slice] = np.maximum(pooled[text_slice], chunk_max.T)
        return sigmoid(
            (np.maximum(pooled + self.filter_biases, 0) * self.weights).sum(
                axis=1, dtype=float
            )
            + self.bias
        )

    def gradients(
        self, words: RaggedArray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return mean log loss gradients as (`dense_parameters` gradients, word hashes, their embedding gradients).

        Only the window selected by max pooling for each filter receives a gradient.
        """
        hashes, bounds = self._padded(words)
        vectors = self._embedded(hashes)
        feature_maps = self._responses(vectors)
        argmax_starts = [
            np.array(
                [
                    start + fmap[:, start:stop].argmax(axis=1)
                    for start, stop in zip(bounds[:-1], bounds[1:])
                ]
            )
            for fmap in feature_maps
        ]
        pooled = np.hstack(
            [
                np.take_along_axis(fmap.T, start, 0)
                for fmap, start in zip(feature_maps, argmax_starts)
            ]
        )
        activations = np.maximum(pooled + self.filter_biases, 0)
        logit_grads = (sigmoid(activations @ self.weights + self.bias) - labels) / len(
            labels
        )
        pooled_grads = logit_grads[:, None] * self.weights * (activations > 0)

        filter_grads = []
        positions = []
        position_grads = []
        for kernel, start, output_grads in zip(
            self.filters, argmax_starts, np.hsplit(pooled_grads, len(self.filters))
        ):
            windows = start + np.arange(len(kernel))[:, None, None]
            filter_grads.append(
                np.einsum("wtfd,tf->wdf", vectors[windows], output_grads)
            )
            positions.append(windows.ravel())
            position_grads.append(
                np.einsum("wdf,tf->wtfd", kernel, output_grads).reshape(
                    windows.size, -1
                )
            )
        word_hashes = hashes[np.concatenate(positions)]
        word_grads = np.concatenate(position_grads)
        dense_grads = [
            *filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ activations,
            logit_grads.sum(keepdims=True),
        ]
        is_word = word_hashes[:, 0] != 0
        return dense_grads, word_hashes[is_word], word_grads[is_word]

    @property
    def dense_parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_biases, self.weights, self.bias]

    @property
    def _widest(self) -> int:
        return max(map(len, self.filters))

    def _padded(self, words: RaggedArray) -> RaggedArray:
        """Zero-pad both sides of each text and the end of the batch, so that no window spans two texts."""
        lengths = np.diff(words.bounds)
        bounds = lengths_to_bounds(lengths + 2 * self._widest)
        hashes = np.zeros((bounds[-1] + self._widest, words.values.shape[1]), np.uint32)
        hashes[concat_ranges(bounds[:-1] + self._widest, lengths)] = words.values
        return RaggedArray(hashes, bounds)

    def _embedded(self, hashes: np.ndarray) -> np.ndarray:
        vectors = np.zeros(
            (len(hashes), self.embeddings.shape[1]), self.embeddings.dtype
        )
        for rows in get_embedding_indices(hashes):
            vectors += self.embeddings.take(rows, axis=0)
        vectors[hashes[:, 0] == 0] = 0
        return vectors

    def _responses(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the convolution output for each filter width, with shape (filters, window start positions)."""
        num_windows = len(vectors) - self._widest
        return [
            sum(tap.T @ vectors[i : i + num_windows].T for i, tap in enumerate(kernel))
            for kernel in self.filters
        ]


def hash_word_forms(texts: Sequence[bytes]) -> RaggedArray:
    """Return a row of 32-bit hashes for each word in the UTF-8 texts: the word hash, then its stem hashes."""
    characters = decode_code_points(texts)
    words, bounds = hash_words(characters)
    return RaggedArray(
        np.stack(
            [words, *hash_stems(characters, _STEM_LENGTHS)], axis=1, dtype=np.uint32
        ),
        bounds,
    )


def get_embedding_indices(hashes: np.ndarray) -> np.ndarray:
    """Map word form hashes to embedding table row indices, with one column per word."""
    return np.vstack(
        [hashes.T >> shift & (1 << _ROW_BITS) - 1 for shift in _ROW_SHIFTS]
    )


def train_convnet(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    widths: Sequence[int] = (1, 2, 3),
    filters: int = 8,
    dimensions: int = 16,
    epochs: int = 3,
    min_steps: int = 400,
    seed: int = 0,
) -> ConvNet:
    """Train a network on texts encoded by `hash_word_forms` and their 0/1 labels, using class-balanced batches.

    Max pooling trains one window of a text at a time, so a random initialization would overfit to rare
    words. The first embedding dimension therefore holds each word's association with class 1. Each batch
    uses out-of-fold associations, since target leakage would make the network fit chance correlations.

    If either class has no examples, the network predicts the smoothed class 1 prior for every text.
    """
    rng = np.random.default_rng(seed)
    model = _init_convnet(widths, filters, dimensions, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.weights[:] = 0
        model.bias[:] = math.log(
            (len(class_indices[1]) + 0.5) / (len(class_indices[0]) + 1)
        )
        return model

    folds = np.empty(len(texts), int)
    for indices in class_indices:
        folds[indices] = np.arange(len(indices)) % min(_FOLDS, *map(len, class_indices))
    associations = _compute_class_log_ratios(texts, labels, folds)

    optimizer = Adam(model.dense_parameters)
    num_steps = max(epochs * len(texts) // _BATCH_TEXTS, min_steps)
    for step in range(num_steps):
        fold = step % len(associations)
        model.embeddings[:, 0] = associations[fold]
        batch_indices = np.concatenate(
            [
                rng.choice(idx[folds[idx] == fold], _BATCH_TEXTS // 2)
                for idx in class_indices
            ]
        )
        batch_texts = [
            texts[index][rng.random(len(texts[index])) >= _WORD_DROPOUT]
            for index in batch_indices
        ]
        batch = RaggedArray(
            np.concatenate(batch_texts),
            lengths_to_bounds([len(text) for text in batch_texts]),
        )
        dense_grads, word_hashes, word_grads = model.gradients(
            batch, labels[batch_indices]
        )
        decay = 1 - step / num_steps
        optimizer.step(dense_grads, _FILTER_RATE * decay)
        # NumPy scatter updates are much faster on a flat array of the same dtype.
        update = (_EMBEDDING_RATE * decay * word_grads).astype(np.float32).ravel()
        for rows in get_embedding_indices(word_hashes):
            np.subtract.at(
                model.embeddings.ravel(),
                (rows[:, None] * dimensions + np.arange(dimensions)).ravel(),
                update,
            )
    model.embeddings[:, 0] = associations.mean(axis=0)
    return model


def _init_convnet(
    widths: Sequence[int], filters: int, dimensions: int, rng: np.random.Generator
) -> ConvNet:
    """Initialize a network with its filters weighted towards the first embedding dimension."""
    # A larger standard deviation would let the filters memorize examples from the initialization noise.
    embeddings = rng.normal(0, 0.002, (1 << _ROW_BITS, dimensions)).astype(np.float32)
    kernels = [
        rng.normal(0, 0.2, (width, dimensions, filters)).astype(np.float32)
        for width in widths
    ]
    for kernel in kernels:
        kernel[:, 0] += 1 / len(kernel)
    num_features = filters * len(widths)
    return ConvNet(
        embeddings,
        kernels,
        np.zeros(num_features, np.float32),
        np.full(num_features, 0.1, np.float32),
        np.float32([-1]),
    )


def _compute_class_log_ratios(
    texts: Sequence[np.ndarray], labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """For each fold, compute an embedding dimension holding each word's out-of-fold association with class 1.

    A form's score is the log ratio of its relative document frequencies in classes 1 and 0, minus two
    standard errors and floored at 0. A word's association is the mean over its forms.
    """
    tables = np.zeros((folds.max() + 1, 1 << _ROW_BITS), np.float32)
    num_forms = 1 + len(_STEM_LENGTHS)
    for form in range(num_forms):
        pairs = np.sort(
            np.concatenate(
                [
                    text[:, form].astype(np.uint64) << 32 | i
                    for i, text in enumerate(texts)
                ]
            )
        )
        pairs = np.delete(pairs, np.flatnonzero(pairs[1:] == pairs[:-1]))
        hashes, counts = np.unique((pairs >> 32).astype(np.uint32), return_counts=True)
        hash_indices, text_indices = get_parent_indices(
            lengths_to_bounds(counts)
        ), pairs.astype(np.uint32).astype(int)
        for fold, table in enumerate(tables):
            class_masks = [(labels == label) & (folds != fold) for label in (0, 1)]
            neg_counts, pos_counts = (
                np.bincount(hash_indices, mask[text_indices]) + 0.5
                for mask in class_masks
            )
            log_ratio = np.log(pos_counts / (class_masks[1].sum() + 1)) - np.log(
                neg_counts / (class_masks[0].sum() + 1)
            )
            association = (
                np.maximum(log_ratio - 2 * np.sqrt(1 / pos_counts + 1 / neg_counts), 0)
                / 2
            )
            for rows in get_embedding_indices(hashes):
                table += np.bincount(rows, association, len(table))
    return tables / (num_forms * len(_ROW_SHIFTS))
