"""A linear-chain conditional random field that tags words as inside or outside a span.

The score of a tag sequence is the sum of the feature weights of its inside words, plus a transition
weight (``coupling``) for each adjacent pair of inside words. Sequences start and end in the outside
state, so with only two tags this single weight is equivalent to a full transition matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from rillwork.llm.fitting import minimize
from rillwork.llm.words import to_utf8_buffers, extend_hash, hash_strings

# Each word's features are the word itself and its prefixes and suffixes of these byte lengths.
_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
_SUFFIX_LENGTHS = (4,)

_MAX_ABS_SCORE = 30.0


@dataclass(frozen=True)
class LinearChainCRF:
    features: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        words: pa.Array,
        is_inside: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float = 0.3,
    ) -> LinearChainCRF:
        """Fit the model to tagged sequences by maximising the L2-regularised log-likelihood."""
        if not is_inside.any():
            return cls(pd.Index([], np.uint64), np.zeros(0), -_MAX_ABS_SCORE, 0.0)
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        feature_hashes = _hash_features(encoded.dictionary)
        features, feature_indices = np.unique(
            feature_hashes.ravel(), return_inverse=True
        )
        is_continuation = _continuation_mask(offsets)
        observed_pairs = np.sum(is_inside[1:] & is_inside[:-1] & is_continuation[1:])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, (bias, coupling) = params[:-2], params[-2:]
            scores = (
                weights[feature_indices]
                .reshape(feature_hashes.shape)
                .sum(axis=0)[word_ids]
                + bias
            )
            marginals, expected_pairs, log_partition = forward_backward(
                scores, coupling, is_continuation
            )
            residuals = np.bincount(word_ids, marginals - is_inside)
            weight_gradient = np.bincount(
                feature_indices, np.tile(residuals, len(feature_hashes))
            )
            gradient = np.append(
                weight_gradient, [residuals.sum(), expected_pairs - observed_pairs]
            )
            loss = (
                log_partition
                - _clip_scores(scores)[is_inside].sum()
                - _clip_scores(coupling) * observed_pairs
            )
            return (
                loss + l2_penalty * np.sum(params**2) / 2,
                gradient + l2_penalty * params,
            )

        params = minimize(objective, np.zeros(len(features) + 2))
        return cls(pd.Index(features), params[:-2], *params[-2:])

    def marginals(
        self, vocabulary: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability that each word in the sequences is inside a span."""
        feature_hashes = _hash_features(vocabulary)
        weights = np.append(self.weights, 0.0)[
            self.features.get_indexer(feature_hashes.ravel())
        ]
        scores = weights.reshape(feature_hashes.shape).sum(axis=0)[word_ids] + self.bias
        return forward_backward(scores, self.coupling, _continuation_mask(offsets))[0]


def forward_backward(
    scores: np.ndarray, coupling: float, is_continuation: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the marginals, expected count of adjacent inside pairs and log partition function.

    ``is_continuation`` is false for the first word of each sequence.
    """
    odds = np.exp(_clip_scores(scores))
    transitions = np.where(is_continuation, np.exp(_clip_scores(coupling)), 1.0)
    ones = np.ones_like(odds)
    forward = _mobius_prefix_scan(odds * transitions, odds, ones)
    backward = _mobius_prefix_scan(
        (odds * np.roll(transitions, -1))[::-1], odds[::-1], ones
    )[::-1]
    marginal_odds = forward * backward / odds
    pair_potentials = forward[:-1] * (transitions * is_continuation)[1:] * backward[1:]
    expected_pairs = np.sum(
        pair_potentials / (1 + forward[:-1] + backward[1:] + pair_potentials)
    )
    return marginal_odds / (1 + marginal_odds), expected_pairs, np.log1p(forward).sum()


def _mobius_prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return each term of the recurrence ``x = (a * x + b) / (c * x + 1)``, starting at ``x = 0``.

    Mobius transformations are closed under composition, so adjacent steps are combined recursively,
    halving the chain each time and avoiding a loop over words.
    """
    if len(a) < 2:
        return b.copy()
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    result = np.empty_like(b)
    result[odd] = _mobius_prefix_scan(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = np.append(0.0, result[1:-1:2])
    result[::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return result


def _clip_scores(scores):
    return np.clip(scores, -_MAX_ABS_SCORE, _MAX_ABS_SCORE)


def _continuation_mask(offsets: np.ndarray) -> np.ndarray:
    is_continuation = np.ones(offsets[-1] + 1, bool)
    is_continuation[offsets] = False
    return is_continuation[:-1]


def _hash_features(words: pa.Array) -> np.ndarray:
    """Return a matrix of feature hashes with one row per feature type and one column per word."""
    offsets, data = to_utf8_buffers(words)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    byte_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    feature_hashes = [hash_strings(words)]
    for feature_type, max_length in enumerate((*_PREFIX_LENGTHS, *_SUFFIX_LENGTHS), 1):
        lengths = np.minimum(np.diff(offsets), max_length)
        starts = (
            offsets[:-1]
            if feature_type <= len(_PREFIX_LENGTHS)
            else offsets[1:] - lengths
        )
        affixes = byte_windows[starts] << (64 - 8 * lengths).astype(np.uint64)
        feature_hashes.append(extend_hash(affixes, np.uint64(feature_type)))
    return np.array(feature_hashes)
