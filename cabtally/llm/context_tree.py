"""Byte-level prediction by partial matching (PPM) with static counts.

A byte is encoded in the longest context in which it was observed, after an escape from each longer
one. The escape count is the number of distinct bytes seen in the context (method C), and those bytes
are excluded from shorter contexts. See Cleary and Witten (1984) and Moffat (1990).

An n-gram packs a byte and its context into one integer, with the most recent byte least significant.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_ORDER = 6


def extract_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte. Texts are delimited by `offsets` and left-padded with zero bytes."""
    ngrams = data.astype(np.int64)
    for lag in range(1, order + 1):
        ngrams[lag:] |= np.left_shift(data[:-lag], 8 * lag, dtype=np.int64)
    for position in range(order):
        indices = offsets[:-1] + position
        ngrams[indices[indices < offsets[1:]]] &= _mask(position)
    return ngrams


class _Level(NamedTuple):
    """The sorted n-grams and contexts of one order, with their symbol and escape costs in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A PPM model of every order up to `order`, built from the `counts` of the highest-order `ngrams`."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_Level] = []
        for depth in range(order + 1):
            level_ngrams, ngram_idx = np.unique(
                ngrams & _mask(depth), return_inverse=True
            )
            level_counts = np.bincount(ngram_idx, counts)
            contexts, context_idx, escape_counts = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, level_counts) + escape_counts
            # A context's bytes are a subset of its parent's. Excluding them only renormalizes the
            # parent's remaining probabilities, so that factor is included in the escape cost.
            excluded_mass = np.bincount(
                context_idx, self._chances_in_parent(level_ngrams)
            )
            escape_bits = np.log2(totals / escape_counts * (1 - excluded_mass))
            self._levels.append(
                _Level(
                    level_ngrams,
                    np.log2(totals[context_idx] / level_counts),
                    contexts,
                    escape_bits,
                )
            )

    def _chances_in_parent(self, ngrams: np.ndarray) -> np.ndarray:
        if not self._levels:
            return np.full(len(ngrams), 1 / 256)
        parent = self._levels[-1]
        return np.exp2(
            -parent.gram_bits[
                np.searchsorted(parent.grams, ngrams & _mask(len(self._levels) - 1))
            ]
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            ngrams = ngrams & _mask(depth)
            indices, ngram_found = _find_sorted_keys(level.grams, ngrams)
            bits[pending[ngram_found]] += level.gram_bits[indices]
            pending = pending[~ngram_found]
            ngrams = ngrams[~ngram_found]
            indices, context_found = _find_sorted_keys(level.contexts, ngrams >> 8)
            bits[pending[context_found]] += level.escape_bits[indices]
        # Below order 0, fall back to a uniform distribution over all 256 bytes.
        bits[pending] += 8
        return bits


def _mask(order: int) -> int:
    return 256 ** (order + 1) - 1


def _find_sorted_keys(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `keys` in a sorted `table`, returning the matching table indices and a mask of the keys found."""
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    found = table[indices] == keys
    return indices[found], found
