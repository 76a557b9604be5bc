"""Longest common subsequence (LCS) of two hash sequences in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def common_subsequence(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Return the ascending indices in ``own`` of an LCS with ``other``. Values must be unsigned."""
    common_values = set(own).intersection(other)
    indices = [index for index, value in enumerate(own) if value in common_values]
    own, other = [own[index] for index in indices], [
        value for value in other if value in common_values
    ]
    if own == other:
        return indices
    return [
        indices[index]
        for index in _align(np.array(own, np.uint64), np.array(other, np.uint64), 0)
    ]


def _align(own: np.ndarray, other: np.ndarray, offset: int) -> list[int]:
    prefix_len = _common_prefix_length(own, other)
    suffix_len = _common_prefix_length(own[prefix_len:][::-1], other[prefix_len:][::-1])
    prefix = range(offset, offset + prefix_len)
    suffix = range(offset + len(own) - suffix_len, offset + len(own))
    own = own[prefix_len : len(own) - suffix_len]
    other = other[prefix_len : len(other) - suffix_len]

    if len(own) <= 1 or len(other) == 0:
        middle = [prefix.stop] if len(own) and own[0] in other else []
    else:
        mid = len(own) // 2
        split = int(
            np.argmax(
                _lengths(own[:mid], other)
                + _lengths(own[mid:][::-1], other[::-1])[::-1]
            )
        )
        middle = _align(own[:mid], other[:split], prefix.stop) + _align(
            own[mid:], other[split:], prefix.stop + mid
        )
    return [*prefix, *middle, *suffix]


def _common_prefix_length(own: np.ndarray, other: np.ndarray) -> int:
    """Return the number of matching elements before the first mismatch."""
    min_len = min(len(own), len(other))
    return int(np.argmax(np.append(own[:min_len] != other[:min_len], True)))


def _lengths(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``own`` and each prefix of ``other``."""
    row = np.zeros(len(other) + 1, np.int32)
    for value in own:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (other == value))
        )
    return row
