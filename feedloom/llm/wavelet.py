"""A Huffman-shaped wavelet matrix (Claude et al., 2015) that stores a sequence of token ids as bit planes.

Plane n holds bit n of every id's Huffman code. Between planes the ids are stably partitioned, zeros before ones,
so equal ids end up contiguous. Codes are assigned so that ids with no remaining bits sort last and can be omitted
from the next plane. The total size of the planes is therefore close to the entropy of the ids. Rank queries traverse
the planes top-down, and select queries traverse them bottom-up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from feedloom.llm.arrays import lengths_to_offsets

_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES
_IDS_PER_BATCH = 1 << 15
_LOOKUPS_PER_BATCH = 1 << 13

# Row n is the bitmask for the first n bits of a block.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1)


def _plane_bytes(length: int) -> int:
    """Return a plane's size in bytes, padded to whole blocks with room for a rank query at position ``length``."""
    return (length // _BLOCK_BITS + 1) * _BLOCK_BYTES


class BitPlane:
    """A packed bit vector with a rank index: the cumulative popcount before each 512-bit block."""

    def __init__(self, packed: np.ndarray, length: int) -> None:
        self.packed = packed
        self.length = length
        self._blocks = packed.reshape(-1, _BLOCK_BYTES)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks.view(np.uint64)).sum(axis=1)
        )
        self.n_zeros = length - int(self._ones_before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.packed[positions >> 3] >> (7 - (positions & 7))) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = (self._blocks[blocks] & _PREFIX_MASKS[bit_offsets]).view(
            np.uint64
        )
        return self._ones_before[blocks] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        running_counts = np.cumsum(
            np.unpackbits(self._blocks[blocks], axis=1) == bit, axis=1, dtype=np.int16
        )
        return blocks * _BLOCK_BITS + np.argmax(
            running_counts > (ranks - block_ranks[blocks])[:, None], axis=1
        )

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, following the given bits."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


class WaveletMatrix:
    """A wavelet matrix with its planes concatenated in ``packed``. A lookup costs one rank or select per code bit.

    The three rows of ``alphabet`` are the distinct token ids, their counts and their code lengths, longest code first.
    This is also the order of the ids after each has been partitioned by its last plane.
    """

    def __init__(self, alphabet: np.ndarray, packed: np.ndarray) -> None:
        self.alphabet, self.packed = alphabet, packed
        self._tokens, self._counts, self._depths = alphabet
        self._final_bounds = lengths_to_offsets(self._counts)
        self.length = int(self._final_bounds[-1])
        lengths = _plane_lengths(self._counts, self._depths)
        planes = np.split(
            packed, lengths_to_offsets([_plane_bytes(length) for length in lengths])
        )[1:-1]
        self._planes = [
            BitPlane(plane, length)
            for plane, length in zip(planes, lengths, strict=True)
        ]

    @classmethod
    def of(cls, token_ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from a non-empty array of non-negative token ids."""
        vocab_size = int(token_ids.max()) + 1
        counts = sum(
            np.bincount(batch, minlength=vocab_size)
            for _, batch in _parts(token_ids, 16 * _IDS_PER_BATCH)
        )
        tokens = np.flatnonzero(counts)
        code_lengths = _huffman_code_lengths(counts[tokens])
        alphabet = np.array([tokens, counts[tokens], code_lengths]).take(
            np.argsort(-code_lengths, kind="stable"), axis=1
        )
        tokens, counts, code_lengths = alphabet

        codes = np.zeros(vocab_size, np.min_scalar_type(1 << int(code_lengths[0])))
        codes[tokens] = _assign_codes(code_lengths)
        encoded = np.concatenate(
            [codes.take(batch) for _, batch in _parts(token_ids, _IDS_PER_BATCH)]
        )
        planes = [
            _partition_by_bit(encoded[:length], level)
            for level, length in enumerate(_plane_lengths(counts, code_lengths))
        ]
        return cls(alphabet, np.concatenate([np.zeros(0, np.uint8), *planes]))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        mapped_positions = positions.astype(np.int64)
        for _, batch in _parts(mapped_positions, _LOOKUPS_PER_BATCH):
            for plane in self._planes:
                in_plane = batch < plane.length
                batch[in_plane] = plane.descend(
                    plane.bits(batch[in_plane]), batch[in_plane]
                )
        return self._tokens[
            np.searchsorted(self._final_bounds, mapped_positions, side="right") - 1
        ]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, stop)``, by default the whole sequence."""
        matches = np.flatnonzero(self._tokens == token)
        if not len(matches):
            return 0
        code = _assign_codes(self._depths)[matches[0]]
        bounds = np.array([start, self.length if stop is None else stop])
        for level, plane in enumerate(self._planes[: self._depths[matches[0]]]):
            bounds = plane.descend(code >> level & 1, bounds)
        return int(bounds[1] - bounds[0])

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        matches = np.flatnonzero(self._tokens == token)
        if not len(matches):
            return matches
        positions = np.arange(*self._final_bounds[matches[0] : matches[0] + 2])
        for _, batch in _parts(positions, _LOOKUPS_PER_BATCH):
            for plane in reversed(self._planes[: self._depths[matches[0]]]):
                bit = int(batch[0] >= plane.n_zeros)
                batch[:] = plane.select(bit, batch - bit * plane.n_zeros)
        return positions

    def to_array(self) -> np.ndarray:
        """Decode the whole sequence. Inverting each plane's permutation is far cheaper than per-position access."""
        token_ids = np.repeat(
            self._tokens.astype(np.min_scalar_type(self._tokens.max())), self._counts
        )
        restored = token_ids.copy()
        for plane in reversed(self._planes):
            read_offsets = [0, plane.n_zeros]
            for start, batch in _parts(restored[: plane.length], _IDS_PER_BATCH):
                bits = np.unpackbits(plane.packed[start // 8 :], count=len(batch))
                for bit in (0, 1):
                    indices = np.flatnonzero(bits == bit)
                    batch[indices] = token_ids[
                        read_offsets[bit] : read_offsets[bit] + len(indices)
                    ]
                    read_offsets[bit] += len(indices)
            token_ids, restored = restored, token_ids
        return token_ids


def _huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute the Huffman code length of each symbol from its count."""
    heap = sorted((count, node) for node, count in enumerate(counts.tolist()))
    parents = [0] * (2 * len(counts) - 1)
    for parent in range(len(counts), len(parents)):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = parent
        heapq.heappush(heap, (left_count + right_count, parent))
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.array(depths[: len(counts)])


def _assign_codes(code_lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first prefix codes for descending ``code_lengths``. Codes ending at a level take its last prefixes."""
    codes = np.zeros(len(code_lengths), np.int64)
    prefixes = np.zeros(1, np.int64)
    for level in range(code_lengths[0]):
        leaf_indices = np.flatnonzero(code_lengths == level + 1)
        prefixes = np.concatenate([prefixes, prefixes | 1 << level])
        prefixes, codes[leaf_indices] = np.split(
            prefixes, [len(prefixes) - len(leaf_indices)]
        )
    return codes


def _plane_lengths(counts: np.ndarray, code_lengths: np.ndarray) -> list[int]:
    return [int(counts[code_lengths > level].sum()) for level in range(code_lengths[0])]


def _partition_by_bit(codes: np.ndarray, level: int) -> np.ndarray:
    """Stably partition ``codes`` in place by bit ``level``, zeros first, and return that level's packed bit plane."""
    plane = np.zeros(_plane_bytes(len(codes)), np.uint8)
    ones = []
    n_zeros = 0
    for start, batch in _parts(codes, _IDS_PER_BATCH):
        is_one = (batch & (1 << level)) != 0
        plane[start // 8 : (start + len(batch) + 7) // 8] = np.packbits(is_one)
        ones.append(batch.compress(is_one))
        zeros = batch.compress(~is_one)
        codes[n_zeros : n_zeros + len(zeros)] = zeros
        n_zeros += len(zeros)
    np.concatenate(ones, out=codes[n_zeros:])
    return plane


def _parts(values: np.ndarray, batch_size: int) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(values), batch_size):
        yield start, values[start : start + batch_size]
