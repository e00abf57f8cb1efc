"""A gap-weighted subsequence kernel on words, and a support vector machine (SVM) that uses it.

Two words are similar if they contain the same characters in the same order, with or without gaps,
so ``idxiot`` stays close to ``idiot``. The kernel sums over their shared subsequences of
``SUBSEQUENCE_LENGTH`` characters, each weighted by ``DECAY`` per skipped character. Word boundaries
count as characters, and the sum is normalized so that a word has a similarity of 1 to itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from streamgauge.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    slices_by_size,
)
from streamgauge.llm.fitting import minimize

SUBSEQUENCE_LENGTH = 4
MAX_SKIPPED = 3
DECAY = 0.5

_HASH_BITS = 20
_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARACTERS = 16_384
_SUBSEQUENCE_OFFSETS = [
    (0, *offsets)
    for offsets in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPPED), SUBSEQUENCE_LENGTH - 1
    )
]


def word_margins(weights: np.ndarray, words: Sequence[str]) -> np.ndarray:
    """Return each word's SVM decision value, clipped to between -1 (negative) and 1 (positive)."""
    scores = np.zeros(len(words))
    for chunk in _chunks(words):
        encoded = _EncodedWords(words[chunk])
        position_scores = sum(
            weights.take(features) * values
            for features, values in encoded.subsequences()
        )
        scores[chunk] = np.add.reduceat(position_scores, encoded.bounds[:-1])
    # Normalization is expensive, so skip non-positive scores, which are clipped to -1 anyway.
    positive_indices = np.flatnonzero(scores > 0)
    positive_words = [words[index] for index in positive_indices]
    for chunk in _chunks(positive_words):
        scores[positive_indices[chunk]] /= _extract_sparse_features(
            positive_words[chunk]
        ).norms
    return np.clip(scores - 1, -1, 1)


def kernel(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Compute the kernel matrix of similarities between ``words`` and ``landmarks``."""
    landmark_features, landmark_ids, landmark_values, _ = _extract_sparse_features(
        landmarks
    )
    feature_offsets = sizes_to_offsets(
        np.bincount(landmark_features, minlength=2**_HASH_BITS)
    )
    result = np.zeros((len(words), len(landmarks)), np.float32)
    for chunk in _chunks(words):
        word_features, word_ids, word_values, _ = _extract_sparse_features(words[chunk])
        match_counts = (
            feature_offsets[word_features + 1] - feature_offsets[word_features]
        )
        match_indices = concat_ranges(feature_offsets[word_features], match_counts)
        flat_indices = (
            np.repeat(word_ids, match_counts) * len(landmarks)
            + landmark_ids[match_indices]
        )
        products = np.repeat(word_values, match_counts) * landmark_values[match_indices]
        result[chunk] = np.bincount(flat_indices, products, result[chunk].size).reshape(
            -1, len(landmarks)
        )
    return result


def fit_svm(
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> np.ndarray:
    """Fit a squared-hinge SVM on the Nyström features of words labelled 1 or -1.

    The features are the similarities to the landmarks, whitened by the landmark kernel matrix so
    that their inner products approximate the kernel. The bias is fixed at -1, so a word unlike any
    other is classified as negative. Returns one weight per subsequence, summed over the landmarks.
    """
    if not (labels > 0).any():
        return np.zeros(2**_HASH_BITS, np.float32)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel(landmarks, landmarks).astype(np.float64)
    )
    is_stable = eigenvalues > 1e-5 * eigenvalues.max()
    whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    similarities = kernel(words, landmarks)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        decision_values = similarities @ (whitening @ params).astype(np.float32) - 1
        slack = np.maximum(0, 1 - labels * decision_values)
        loss_gradient = (-2 * costs * slack * labels).astype(np.float32)
        return (
            params @ params / 2 + costs @ slack**2,
            params + (loss_gradient @ similarities) @ whitening,
        )

    landmark_weights = whitening @ minimize(
        objective, whitening.shape[1], iterations=100
    )
    features, landmark_ids, values, _ = _extract_sparse_features(landmarks)
    weights = np.bincount(
        features, landmark_weights[landmark_ids] * values, 2**_HASH_BITS
    )
    return weights.astype(np.float32)


class _SparseFeatures(NamedTuple):
    """Sparse unit vectors in COO format, sorted by feature, with each word's original L2 norm."""

    features: np.ndarray
    words: np.ndarray
    values: np.ndarray
    norms: np.ndarray


class _EncodedWords:
    """Words concatenated into one array of code points, each wrapped in start and end markers."""

    def __init__(self, words: Sequence[str]):
        self.sizes = np.fromiter(map(len, words), np.int64) + 2
        self.bounds = sizes_to_offsets(self.sizes)
        delimited = "^" + "$^".join(words) + "$" * (SUBSEQUENCE_LENGTH + MAX_SKIPPED)
        self.characters = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each gap pattern, yield the hash and weight of the subsequence at every start position."""
        n_chars = self.bounds[-1]
        remaining_chars = (
            np.repeat(self.bounds[1:], self.sizes) - np.arange(n_chars)
        ).astype(np.int32)
        for pattern in _SUBSEQUENCE_OFFSETS:
            hashes = np.zeros(n_chars, np.uint32)
            for offset in pattern:
                hashes += self.characters[offset : offset + n_chars]
                hashes *= _MULTIPLIER
            weight = np.float32(DECAY ** (pattern[-1] + 1 - SUBSEQUENCE_LENGTH))
            yield hashes >> (32 - _HASH_BITS), (remaining_chars > pattern[-1]) * weight


def _chunks(words: Sequence[str]) -> Iterator[slice]:
    return slices_by_size(np.fromiter(map(len, words), np.int64) + 2, _CHUNK_CHARACTERS)


def _extract_sparse_features(words: Sequence[str]) -> _SparseFeatures:
    encoded = _EncodedWords(words)
    features, values = (
        np.column_stack(arrays).ravel() for arrays in zip(*encoded.subsequences())
    )
    nonzero_indices = np.flatnonzero(values)
    sorted_keys = np.sort(
        features[nonzero_indices].astype(np.int64) << 40 | nonzero_indices
    )
    features = sorted_keys >> 40
    positions = sorted_keys & (2**40 - 1)
    word_ids = segment_ids(encoded.bounds)[positions // len(_SUBSEQUENCE_OFFSETS)]
    is_group_start = run_start_mask(features) | run_start_mask(word_ids)
    values = np.bincount(np.cumsum(is_group_start) - 1, values[positions])
    word_ids = word_ids[is_group_start]
    norms = np.sqrt(np.bincount(word_ids, values**2, len(words)))
    return _SparseFeatures(
        features[is_group_start], word_ids, values / norms[word_ids], norms
    )
