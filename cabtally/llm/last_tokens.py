"""Byte-pair encoding by dynamic programming over prefixes, without replaying any merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that the pair's concatenated bytes encode to the same two tokens. Every prefix therefore has a
unique last token: the one that ends there and is compatible with the last token of the preceding
prefix. An Aho-Corasick automaton over the vocabulary lists the tokens that are suffixes of each prefix,
longest first.

Tokens are numbered here by rank: the 256 single bytes first, then one token per merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

# Minimum number of remaining words for the vectorized path. Below this, a scalar loop is faster.
FEWEST_TOGETHER = 48

_NUM_BYTE_VALUES = 256


class _KeyIndex:
    """Maps distinct integer keys to consecutive indices starting at `first`. Missing keys map to `first - 1`."""

    def __init__(self, keys: Sequence[int], first: int) -> None:
        self._keys = pd.Index(keys, np.int64)
        self._first = first

    def of_all(self, keys: np.ndarray) -> np.ndarray:
        return self._keys.get_indexer(keys) + self._first

    @cached_property
    def by_key(self) -> dict[int, int]:
        return {
            key: index for index, key in enumerate(self._keys.tolist(), self._first)
        }


class MergeTable:
    """Lookup tables for finding the last token of a prefix, built from (left, right) `merges` in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int]]) -> None:
        vocabulary = [bytes([byte]) for byte in range(_NUM_BYTE_VALUES)]
        for left, right in merges:
            vocabulary.append(vocabulary[left] + vocabulary[right])
        self._count = len(vocabulary)
        self._sizes = np.array([len(token_bytes) for token_bytes in vocabulary])
        self._left, self._right = np.array(
            [(0, 0)] * _NUM_BYTE_VALUES + list(merges)
        ).T.copy()
        self._merged = _KeyIndex(
            [left * self._count + right for left, right in merges], _NUM_BYTE_VALUES
        )

        # A token whose own bytes encode differently is unreachable, so exclude it from the automaton.
        is_reachable = self._compatible(self._left, self._right, np.arange(self._count))
        for token, (left, right) in enumerate(merges, _NUM_BYTE_VALUES):
            is_reachable[token] &= is_reachable[left] and is_reachable[right]
        self._build_automaton(
            {
                vocabulary[token]: token
                for token in np.flatnonzero(is_reachable).tolist()
            }
        )

    def _build_automaton(self, tokens: dict[bytes, int]) -> None:
        """Build the Aho-Corasick automaton.

        A state is the longest input suffix that is a token prefix; its failure link is the next longest.
        """
        prefixes = {
            token_bytes[:length]
            for token_bytes in tokens
            for length in range(len(token_bytes) + 1)
        }
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        edges, links, longest_match = [], [0], [-1]
        for prefix in list(states)[1:]:
            edges.append(states[prefix[:-1]] * _NUM_BYTE_VALUES + prefix[-1])
            links.append(
                next(
                    states[prefix[start:]]
                    for start in range(1, len(prefix) + 1)
                    if prefix[start:] in states
                )
            )
            longest_match.append(tokens.get(prefix, longest_match[links[-1]]))
        self._next_state, self._links, self._longest = (
            _KeyIndex(edges, 1),
            np.array(links),
            np.array(longest_match),
        )
        self._shorter = np.full(self._count, -1)
        self._shorter[list(tokens.values())] = [
            longest_match[links[states[token_bytes]]] for token_bytes in tokens
        ]

    def last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token of the prefix ending at each byte of the words delimited by `offsets`.

        The scan is vectorized across words, one byte per step. Adjacent words share the work for a
        common prefix, so sorted input is faster. Words must be non-empty.
        """
        result = np.empty(len(data), np.int64)
        positions, ends = offsets[:-1], offsets[1:]
        prefix_ids = np.zeros(len(positions), np.int64)
        states = np.zeros(1, np.int64)
        prefix_length = 0
        while len(positions) >= FEWEST_TOGETHER:
            prefix_length += 1
            is_new_prefix = (
                np.diff(prefix_ids * _NUM_BYTE_VALUES + data[positions], prepend=-1)
                != 0
            )
            prefix_ends = positions[is_new_prefix]
            states = self._advance(states[prefix_ids[is_new_prefix]], data[prefix_ends])
            tokens = self._longest[states]
            pending = np.flatnonzero(self._sizes[tokens] < prefix_length)
            # One candidate is always compatible, so the final one, a single byte, needs no check.
            while len(pending := pending[tokens[pending] >= _NUM_BYTE_VALUES]):
                candidates = tokens[pending]
                previous_tokens = result[prefix_ends[pending] - self._sizes[candidates]]
                pending = pending[
                    ~self._compatible(
                        previous_tokens,
                        candidates,
                        np.full(len(candidates), self._count),
                    )
                ]
                tokens[pending] = self._shorter[tokens[pending]]
            prefix_ids = np.cumsum(is_new_prefix) - 1
            result[positions] = tokens[prefix_ids]
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            prefix_ids = prefix_ids[has_next]
        for start, end in zip(positions - prefix_length, ends):
            result[start:end] = self._last_tokens_of_one(data[start:end].tobytes())
        return result

    def _advance(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        next_states = np.empty_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = targets = self._next_state.of_all(
                states * _NUM_BYTE_VALUES + data[pending]
            )
            pending = pending[targets == 0]
            states = self._links[states[targets == 0]]
        return next_states

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose boundary is not crossed by any merge earlier than `rank_limit`.

        Repeatedly split whichever boundary token was merged later. The two tokens that then meet at the
        boundary must not merge earlier than the split token did. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            merge_ranks = self._merged.of_all(left * self._count + right)
            crosses_boundary = (merge_ranks >= _NUM_BYTE_VALUES) & (
                merge_ranks < rank_limit
            )
            is_compatible[pair_idx[crosses_boundary]] = False
            pending = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= _NUM_BYTE_VALUES)
            )
            pair_idx = pair_idx[pending]
            left = left[pending]
            right = right[pending]
            split_left = left > right
            rank_limit = np.maximum(left, right + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
        return is_compatible

    @cached_property
    def _lists(self) -> list[list[int]]:
        tables = (
            self._links,
            self._longest,
            self._shorter,
            self._sizes,
            self._left,
            self._right,
        )
        return [table.tolist() for table in tables]

    def _last_tokens_of_one(self, word: bytes) -> list[int]:
        """Compute `last_tokens` with a scalar loop for a single, possibly very long, word."""
        links, longest_match, shorter_match, lengths, lefts, rights = self._lists
        transitions = self._next_state.by_key
        merge_ranks = self._merged.by_key

        def is_compatible(left: int, right: int, rank_limit: int = self._count) -> bool:
            while merge_ranks.get(left * self._count + right, rank_limit) >= rank_limit:
                if max(left, right) < _NUM_BYTE_VALUES:
                    return True
                left, right, rank_limit = (
                    (rights[left], right, left)
                    if left > right
                    else (left, lefts[right], right + 1)
                )
            return False

        result, state = [], 0
        for byte in word:
            while state * _NUM_BYTE_VALUES + byte not in transitions:
                state = links[state]
            state = transitions[state * _NUM_BYTE_VALUES + byte]
            token = longest_match[state]
            while 1 < lengths[token] <= len(result) and not is_compatible(
                result[-lengths[token]], token
            ):
                token = shorter_match[token]
            result.append(token)
        return result
