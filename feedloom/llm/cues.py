"""Find the sliding windows of text in which an item's cues (weighted word n-grams) reach a score threshold.

A window starts at every word, and each cue counts at most once per window. N-grams are compared by hash, so false
positives are possible but false negatives are not.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from feedloom.llm.arrays import (
    lengths_to_offsets,
    opens_run,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from feedloom.llm.latent import HashedTerms

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SLOT_BITS = 20
_HITS_PER_BATCH = 1 << 16
# Allow for ratios being rounded before threshold checks, and for floating-point error in summed weights.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Cues:
    """An item's ``weights`` by n-gram of word hashes. A window of ``span`` words must score at least ``needed``."""

    weights: dict[tuple[int, ...], float]
    needed: float
    span: int


class CueIndex:
    """Index of the cues of multiple items, each identified by its position in the input sequence."""

    def __init__(self, items: Sequence[Cues]) -> None:
        ngrams = [ngram for item in items for ngram in item.weights]
        self._lengths = set(map(len, ngrams))
        self._keys, self._key_of = np.unique(
            np.array([_key(ngram) for ngram in ngrams], np.uint64), return_inverse=True
        )
        self._is_taken = np.zeros(1 << _SLOT_BITS, bool)
        self._is_taken[_slots(self._keys)] = True
        self._bounds = lengths_to_offsets([len(item.weights) for item in items])
        self._item_of = offsets_to_parent_indices(self._bounds)
        self._weights = np.array(
            [weight for item in items for weight in item.weights.values()], np.float64
        )
        self._needed = np.array(
            [max(item.needed - _TOLERANCE, _TOLERANCE) for item in items]
        )
        self._spans = np.array([item.span for item in items], np.int64)[self._item_of]

    def stretches(self, terms: HashedTerms) -> Iterator[tuple[int, int, range]]:
        """Yield ``(text_idx, item_idx, starts)`` for windows that reach the item's threshold.

        ``starts`` is a range of positions in ``terms``. Each item's highest-scoring windows come first.
        """
        if not self._lengths:
            return
        positions, key_offsets = self._occurrences(terms.hashes)
        text_indices = offsets_to_parent_indices(terms.bounds)
        hit_counts = np.diff(key_offsets)[self._key_of]
        batch_offsets = self._bounds[
            find_run_offsets(
                lengths_to_offsets(hit_counts)[self._bounds[:-1]] // _HITS_PER_BATCH
            )
        ]
        for batch_start, batch_stop in pairwise(batch_offsets.tolist()):
            cue_indices = np.repeat(
                np.arange(batch_start, batch_stop), hit_counts[batch_start:batch_stop]
            )
            hits = positions[
                concat_ranges(
                    key_offsets[self._key_of[batch_start:batch_stop]],
                    hit_counts[batch_start:batch_stop],
                )
            ]
            item_indices, starts, stops = self._heavy(
                cue_indices,
                hits,
                terms.bounds[text_indices[hits]],
                len(text_indices) + 1,
            )
            start_ranges = map(range, starts.tolist(), stops.tolist())
            yield from zip(
                text_indices[starts].tolist(),
                item_indices.tolist(),
                start_ranges,
                strict=True,
            )

    def _occurrences(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return match positions, grouped by distinct n-gram and ascending within each group, and the group offsets."""
        positions = []
        key_indices = []
        keys = hashes.copy()
        for length in range(1, max(self._lengths) + 1):
            if length in self._lengths:
                candidates = np.flatnonzero(self._is_taken.take(_slots(keys)))
                insertion_points = np.searchsorted(self._keys, keys[candidates])
                is_match = (
                    self._keys.take(insertion_points, mode="clip") == keys[candidates]
                )
                positions.append(candidates[is_match])
                key_indices.append(insertion_points[is_match])
            keys = keys[:-1]
            keys *= np.uint64(_HASH_MULTIPLIER)
            keys += hashes[length:]
        key_indices = np.concatenate(key_indices)
        order = np.argsort(
            key_indices.astype(np.min_scalar_type(len(self._keys))), kind="stable"
        )
        return np.concatenate(positions)[order], lengths_to_offsets(
            np.bincount(key_indices, minlength=len(self._keys))
        )

    def _heavy(
        self,
        cue_indices: np.ndarray,
        hits: np.ndarray,
        text_starts: np.ndarray,
        stride: int,
    ) -> tuple[np.ndarray, ...]:
        """Use a sweep line to find window starts that reach the threshold, counting a cue's first hit per window."""
        min_starts = np.maximum(hits - self._spans[cue_indices] + 1, text_starts)
        min_starts = np.maximum(
            min_starts, np.where(opens_run(cue_indices), 0, np.roll(hits, 1) + 1)
        )
        offsets = self._item_of[cue_indices] * stride
        weights = self._weights[cue_indices]
        endpoints = np.concatenate([offsets + min_starts, offsets + hits + 1])
        order = np.argsort(endpoints, kind="stable")
        endpoints = endpoints[order]
        scores = np.cumsum(np.concatenate([weights, -weights])[order])
        matches = np.flatnonzero(
            (scores >= self._needed[endpoints // stride])[:-1]
            & (np.diff(endpoints) > 0)
        )
        matches = matches[np.argsort(-scores[matches].round(6), kind="stable")]
        return *np.divmod(endpoints[matches], stride), endpoints[matches + 1] % stride


def _key(ngram: tuple[int, ...]) -> int:
    key = 0
    for word_hash in ngram:
        key = (key * _HASH_MULTIPLIER + word_hash) % (1 << 64)
    return key


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
