"""Similarity join between two blocks of weighted token sets, using PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008).

Each set's tokens are sorted by ascending frequency. Its prefix ends where the remaining weight is too small to reach
the threshold, so the prefixes of any two matching sets must share a token. All arithmetic is in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from feedloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

_N_SUFFIX_PARTS = 16


class SetBlock:
    """A block of sets with ``key``, ``size`` and ``tokens``, a non-empty ascending list of ``(token, weight)``."""

    def __init__(self, sets: pa.StructArray, threshold_pct: int) -> None:
        self.keys = sets.field("key").to_numpy()
        self.sizes = sets.field("size").to_numpy()
        self.lengths = sets.field("tokens").value_lengths().to_numpy()
        self.bounds = lengths_to_offsets(self.lengths)

        entries = sets.field("tokens").flatten()
        self.tokens = entries.field("token").to_numpy()
        self.weights = entries.field("weight").to_numpy()
        self.owners = offsets_to_parent_indices(self.bounds)
        cumulative_weights = lengths_to_offsets(self.weights)
        # Number of n-grams from each token (inclusive) to the end of its set.
        self.remaining = (
            cumulative_weights[self.bounds[1:]][self.owners] - cumulative_weights[:-1]
        )
        self.in_prefix = 100 * self.remaining >= threshold_pct * self.sizes[self.owners]

    def weights_by_part(self, partition_ids: np.ndarray) -> np.ndarray:
        """Return each set's n-gram count in each partition of the token order."""
        counts = np.bincount(
            self.owners * _N_SUFFIX_PARTS + partition_ids,
            self.weights,
            len(self.keys) * _N_SUFFIX_PARTS,
        )
        return counts.astype(np.int64).reshape(-1, _N_SUFFIX_PARTS)


def build_prefix_postings(sets: pa.RecordBatch, threshold_pct: int) -> pa.RecordBatch:
    """Build a posting per prefix token. ``reach`` is the maximum size of a match whose first shared token it is."""
    block = SetBlock(sets.to_struct_array(), threshold_pct)
    set_indices = block.owners[block.in_prefix]
    sizes = block.sizes[set_indices]
    max_match_sizes = (
        block.remaining[block.in_prefix] * (100 + threshold_pct) // threshold_pct
        - sizes
    )
    columns = {
        "token": block.tokens[block.in_prefix],
        "key": block.keys[set_indices],
        "size": sizes,
        "reach": max_match_sizes,
    }
    return pa.record_batch(columns)


class Tile:
    """A pair of blocks in which each left set probes an inverted index of the right block's prefixes."""

    def __init__(self, left: SetBlock, right: SetBlock, threshold_pct: int) -> None:
        self._left = left
        self._right = right
        self._percent = threshold_pct
        vocabulary, codes = np.unique(
            np.concatenate([left.tokens, right.tokens]), return_inverse=True
        )
        self._left_codes, self._right_codes = np.split(codes, [len(left.tokens)])
        self._own_weights = np.zeros(len(vocabulary), np.int64)

        prefix_entries = np.flatnonzero(right.in_prefix)
        self._index = prefix_entries[
            np.argsort(self._right_codes[prefix_entries], kind="stable")
        ]
        self._index_bounds = lengths_to_offsets(
            np.bincount(self._right_codes[prefix_entries], minlength=len(vocabulary))
        )

        self._left_parts, right_parts = np.split(
            codes * _N_SUFFIX_PARTS // len(vocabulary), [len(left.tokens)]
        )
        self._left_by_part = left.weights_by_part(self._left_parts)
        self._right_by_part = right.weights_by_part(right_parts)

    def partners(
        self, left_index: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of eligible right sets that match a left set, and the n-gram overlap with each."""
        left, right = self._left, self._right
        left_slice = slice(left.bounds[left_index], left.bounds[left_index + 1])
        candidates, left_entries, right_entries = self._first_meetings(
            left_slice, is_eligible
        )

        left_size = left.sizes[left_index]
        right_sizes = right.sizes[candidates]
        min_overlap = -(
            -self._percent * (left_size + right_sizes) // (100 + self._percent)
        )
        length_bound = np.minimum(left_size, right_sizes)
        positional_bound = np.minimum(
            left.remaining[left_entries], right.remaining[right_entries]
        )
        keep_mask = (length_bound >= min_overlap) & (positional_bound >= min_overlap)
        candidates = candidates[keep_mask]
        left_entries = left_entries[keep_mask]
        min_overlap = min_overlap[keep_mask]

        # Both suffixes are partitioned at the same pivots, so each partition's overlap is at most the smaller weight.
        in_suffix = np.arange(_N_SUFFIX_PARTS) >= self._left_parts[left_entries, None]
        suffix_bound = np.sum(
            np.minimum(self._left_by_part[left_index], self._right_by_part[candidates])
            * in_suffix,
            axis=1,
        )
        candidates = candidates[suffix_bound >= min_overlap]
        min_overlap = min_overlap[suffix_bound >= min_overlap]

        overlaps = self._count_common(left_slice, candidates)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _first_meetings(
        self, left_slice: slice, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct eligible right sets sharing a prefix token, and the rarest such token's index per side."""
        prefix_entries = left_slice.start + np.flatnonzero(
            self._left.in_prefix[left_slice]
        )
        starts = self._index_bounds[self._left_codes[prefix_entries]]
        lengths = self._index_bounds[self._left_codes[prefix_entries] + 1] - starts
        postings = self._index[concat_ranges(starts, lengths)]
        first_hits = np.full(len(is_eligible), len(postings))
        np.minimum.at(
            first_hits, self._right.owners[postings], np.arange(len(postings))
        )
        candidates = np.flatnonzero(is_eligible & (first_hits < len(postings)))
        return (
            candidates,
            np.repeat(prefix_entries, lengths)[first_hits[candidates]],
            postings[first_hits[candidates]],
        )

    def _count_common(self, left_slice: slice, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return candidates
        lengths = self._right.lengths[candidates]
        self._own_weights[self._left_codes[left_slice]] = self._left.weights[left_slice]
        shared_weights = self._own_weights[
            self._right_codes[concat_ranges(self._right.bounds[candidates], lengths)]
        ]
        self._own_weights[self._left_codes[left_slice]] = 0
        return np.add.reduceat(shared_weights, lengths_to_offsets(lengths)[:-1])


def find_tile_matches(
    left_sets: pa.StructArray,
    right_sets: pa.StructArray,
    threshold_pct: int,
    spanning: bool,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield both keys and the intersection and union sizes for each match between two blocks or within one.

    Each set also has a ``group`` and the key it was ``checked`` against. Same-group and already checked pairs are
    skipped. If ``spanning`` is set, each match merges its two groups, so there are never more matches than sets.
    """
    left = SetBlock(left_sets, threshold_pct)
    right = SetBlock(right_sets, threshold_pct)
    tile = Tile(left, right, threshold_pct)
    left_groups, right_groups = (
        sets.field("group").to_numpy().copy() for sets in (left_sets, right_sets)
    )
    left_checked, right_checked = (
        sets.field("checked").to_numpy() for sets in (left_sets, right_sets)
    )
    is_self_join = left.keys[0] == right.keys[0]

    for left_index, left_key in enumerate(left.keys):
        was_checked = (right.keys == left_checked[left_index]) | (
            right_checked == left_key
        )
        is_eligible = (right_groups != left_groups[left_index]) & ~was_checked
        if is_self_join:
            is_eligible[:left_index] = False
        if not is_eligible.any():
            continue
        match_indices, overlaps = tile.partners(left_index, is_eligible)
        if spanning and len(match_indices):
            matched_groups, first_indices = np.unique(
                right_groups[match_indices], return_index=True
            )
            match_indices = match_indices[first_indices]
            overlaps = overlaps[first_indices]
            for groups in (right_groups, left_groups):
                groups[np.isin(groups, matched_groups)] = left_groups[left_index]
        union_sizes = left.sizes[left_index] + right.sizes[match_indices] - overlaps
        for match in zip(right.keys[match_indices], overlaps, union_sizes, strict=True):
            yield left_key, *match
