"""A byte-level Markov model that assigns a probability to any word, even out-of-vocabulary ones."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from caregrid.llm import blocks

WORD_HASH_CONFIG = blocks.build_translation_table(fold_case=True)

_WORD_BOUNDARY = ord(" ")
_PRIOR_COUNT = 0.5


def count_byte_pairs(words: bytes, word_counts: np.ndarray) -> np.ndarray:
    """Count how often byte b follows a, weighted by ``word_counts`` and indexed by ``256 * a + b``.

    ``words`` are joined by single spaces. A space also marks the start and end of each word.
    """
    pairs, word_starts = _extract_byte_pairs(words)
    weights = np.repeat(word_counts, np.diff(word_starts, append=len(pairs)))
    return np.bincount(pairs, weights, 256**2).astype(np.int64)


def fit_markov_chain(pair_counts: Sequence[int]) -> np.ndarray:
    """Return log10 transition probabilities. The probabilities of all possible words sum to one."""
    is_valid_byte = np.isin(np.arange(256), list(WORD_HASH_CONFIG))
    counts = (np.reshape(pair_counts, (256, 256)) + _PRIOR_COUNT) * is_valid_byte
    counts[_WORD_BOUNDARY, _WORD_BOUNDARY] = 0
    with np.errstate(divide="ignore"):
        return np.log10(counts / counts.sum(axis=1, keepdims=True)).ravel()


def log_probabilities(transition_log_probs: np.ndarray, words: bytes) -> np.ndarray:
    """Return each word's log10 probability, summed over its :func:`fit_markov_chain` transitions."""
    pairs, word_starts = _extract_byte_pairs(words)
    return np.add.reduceat(transition_log_probs[pairs], word_starts)


def _extract_byte_pairs(words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return all adjacent byte pairs and the index of each word's first pair."""
    data = np.frombuffer(b" %s " % words if words else b" ", np.uint8)
    return data[:-1].astype(np.uint16) << 8 | data[1:], np.flatnonzero(
        data[:-1] == _WORD_BOUNDARY
    )
