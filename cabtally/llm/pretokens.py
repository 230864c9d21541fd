r"""Batch pre-tokenization for byte-level BPE. Merges never cross pretoken boundaries.

This is a vectorized equivalent of splitting with the following regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that form a single pretoken with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One example of each character class: whitespace, letter, number and other.
_CHAR_CLASS_EXAMPLES = "\ta1!"
_WHITESPACE_CLASS = 0


def pretoken_offsets(
    data: np.ndarray, offsets: np.ndarray, added_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return pretoken start offsets, plus the final end offset, for the UTF-8 texts delimited by `offsets`.

    Each match from `added_tokens` is one pretoken, and the text on either side is split independently.
    """
    added_spans = _find_added_token_spans(data, offsets, added_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[np.array(added_spans, int)] = True

    classes = _classify_bytes(data)
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run if text follows. A plain space joins the next pretoken.
    is_whitespace = classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for lookahead, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + lookahead]]
            matches = matches[data[matches + lookahead] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    for start, end in added_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _find_added_token_spans(
    data: np.ndarray, offsets: np.ndarray, added_tokens: Sequence[bytes]
) -> list[tuple[int, int]]:
    buffer = data.tobytes()
    present_tokens = sorted(
        (token for token in added_tokens if token in buffer), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    return [
        match.span()
        for start, end in pairwise(offsets)
        for match in pattern.finditer(buffer, start, end)
    ]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    classes = _classify_code_points(range(256))[data]
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = _classify_code_points(distinct)[inverse][
        np.cumsum(data[non_ascii] >> 6 == 0b11) - 1
    ]
    return classes


def _classify_code_points(code_points: Iterable[int]) -> np.ndarray:
    """Classify each code point by the example `tokenizers` groups it with, to match that library's Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(code_point: int) -> int:
        return next(
            class_id
            for class_id, example in enumerate(_CHAR_CLASS_EXAMPLES)
            if len(pre_tokenize(example + chr(code_point))) == 1
        )

    return np.fromiter(map(classify, code_points), np.uint8)
