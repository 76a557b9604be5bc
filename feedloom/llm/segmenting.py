"""Split words into vocabulary pieces by a single-pass Viterbi search over an Aho-Corasick automaton."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from feedloom.llm.arrays import lengths_to_offsets, mix64

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 1 << 18
_PAIR_SLOTS = 1 << 21
_CHARACTER_BITS = 21
_PIECE_BITS = 30
_MAX_BATCHED_WORD_LENGTH = 32


class Segmenter:
    """Finds the segmentation that maximises the sum of ``scores``. An unknown character becomes its own piece.

    With ``merge_ranks``, scores are byte-pair encoding (BPE) merge ranks, and two pieces may be adjacent only if BPE
    splits their concatenation into the same two pieces. Exactly one segmentation satisfies this for every pair: the
    BPE encoding of the whole word (Berglund and van der Merwe, 2023). One search thus handles both unigram and BPE.
    """

    def __init__(self, scores: Mapping[str, float], merge_ranks: bool = False) -> None:
        self._scores = dict(scores)
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._may_follow = (
            lru_cache(_MAX_CACHED_PAIRS)(self._survives_merging)
            if merge_ranks
            else lambda *_: True
        )

        self._children: list[dict[str, int]] = [{}]
        self._pieces = [""]
        for piece in scores:
            self._insert(piece)
        # Failure links point to the longest proper suffix in the trie, output links to the longest one that is a piece.
        self._fallbacks = [0] * len(self._pieces)
        self._outputs = [0] * len(self._pieces)
        self._link_states()

    def segment(self, word: str) -> list[str]:
        """Split a word into pieces, breaking score ties in favour of the longer last piece."""
        children = self._children
        failure_links = self._fallbacks
        output_links = self._outputs
        pieces = self._pieces
        scores = self._scores
        may_follow = self._may_follow
        best_scores, last_pieces, state = [0.0], [""], 0
        for character in word:
            while state and character not in children[state]:
                state = failure_links[state]
            state = children[state].get(character, 0)

            best_score, best_piece = -math.inf, ""
            match = state if pieces[state] else output_links[state]
            while match:
                piece = pieces[match]
                score = best_scores[-len(piece)] + scores[piece]
                if score > best_score and may_follow(last_pieces[-len(piece)], piece):
                    best_score, best_piece = score, piece
                match = output_links[match]
            if character not in scores:
                score = best_scores[-1] + self._unknown_score
                if score > best_score and may_follow(last_pieces[-1], character):
                    best_score, best_piece = score, character
            best_scores.append(best_score)
            last_pieces.append(best_piece)

        path, end = [], len(word)
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]

    def _insert(self, piece: str) -> None:
        state = 0
        for character in piece:
            if character not in self._children[state]:
                self._children[state][character] = len(self._children)
                self._children.append({})
                self._pieces.append("")
            state = self._children[state][character]
        self._pieces[state] = piece

    def _link_states(self) -> None:
        queue = deque(self._children[0].values())
        while queue:
            parent = queue.popleft()
            for character, state in self._children[parent].items():
                suffix = self._fallbacks[parent]
                while suffix and character not in self._children[suffix]:
                    suffix = self._fallbacks[suffix]
                suffix = self._fallbacks[state] = self._children[suffix].get(
                    character, 0
                )
                self._outputs[state] = (
                    suffix if self._pieces[suffix] else self._outputs[suffix]
                )
                queue.append(state)

    def _survives_merging(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE (best pair first, leftmost on ties) reproduces these pieces from their concatenation."""
        parts = list(prev_piece + piece)
        while len(parts) > 1:
            ranks = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            best_index = ranks.index(max(ranks))
            if ranks[best_index] == -math.inf:
                break
            parts[best_index : best_index + 2] = [
                parts[best_index] + parts[best_index + 1]
            ]
        return parts == ([prev_piece, piece] if prev_piece else [piece])


class BatchSegmenter(Segmenter):
    """Vectorised ``Segmenter`` that processes one character from every word in each array operation.

    A piece's id is its automaton state; an unknown character's id is its code point plus the number of states.
    Long words are too rare to benefit from vectorisation, so they use the scalar search. Results are identical.
    """

    def __init__(self, scores: Mapping[str, float], merge_ranks: bool = False) -> None:
        super().__init__(scores, merge_ranks)
        self._merge_ranks = merge_ranks
        edges = np.full(len(self._pieces), -1)
        for parent, children in enumerate(self._children):
            for character, state in children.items():
                edges[state] = parent << _CHARACTER_BITS | ord(character)
        self._edge_into = pd.Index(edges)
        self._fallback_of, self._output_of = np.array(self._fallbacks), np.array(
            self._outputs
        )
        # All out-of-vocabulary characters share the last entry.
        self._length_of = np.array([*map(len, self._pieces), 1])
        self._score_of = np.array(
            [*(scores.get(piece, 0) for piece in self._pieces), self._unknown_score],
            np.float64,
        )
        self._is_piece = np.zeros(1 << _CHARACTER_BITS, bool)
        self._is_piece[[ord(piece) for piece in scores if len(piece) == 1]] = True
        self._judged_pairs = np.zeros(_PAIR_SLOTS, np.int64)

    def segment_all(self, words: list[str]) -> pa.ListArray:
        """Split each word into pieces."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # Each position represents a prefix and holds its last character. Each word gets one extra for the empty prefix.
        starts = lengths_to_offsets(lengths + 1)[:-1]
        code_points = np.frombuffer(
            "\0".join(["", *words]).encode("utf-32-le"), np.int32
        )
        is_short = lengths <= _MAX_BATCHED_WORD_LENGTH
        ends = (starts + lengths)[is_short]
        last_pieces = self._search(code_points, starts[is_short], ends)

        is_piece_end = np.zeros(len(code_points), bool)
        while len(ends := ends[last_pieces[ends] > 0]):
            is_piece_end[ends] = True
            ends = ends - self._length_of.take(last_pieces[ends], mode="clip")
        for i in np.flatnonzero(~is_short):
            is_piece_end[
                starts[i] + np.cumsum([len(piece) for piece in self.segment(words[i])])
            ] = True
        return _cut("".join(words), lengths, np.delete(is_piece_end, starts))

    def _search(
        self, code_points: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Run the Viterbi forward pass and return the last piece of the best path to each position."""
        best_scores = np.full(len(code_points), -np.inf)
        last_pieces = np.zeros(len(code_points), np.int64)
        best_scores[starts] = 0

        def relax(ends: np.ndarray, pieces: np.ndarray) -> None:
            piece_starts = ends - self._length_of.take(pieces, mode="clip")
            path_scores = best_scores[piece_starts] + self._score_of.take(
                pieces, mode="clip"
            )
            improved = np.flatnonzero(path_scores > best_scores[ends])
            if self._merge_ranks:
                improved = improved[
                    self._survive_merging(
                        last_pieces[piece_starts[improved]], pieces[improved]
                    )
                ]
            best_scores[ends[improved]], last_pieces[ends[improved]] = (
                path_scores[improved],
                pieces[improved],
            )

        positions, states = starts, np.zeros_like(starts)
        while len(active := np.flatnonzero(positions < stops)):
            positions = positions[active] + 1
            stops = stops[active]
            states = self._advance(states[active], code_points[positions])
            ends, matches = positions, np.where(
                self._length_of[states] > 0, states, self._output_of[states]
            )
            while len(found := np.flatnonzero(matches)):
                ends, matches = ends[found], matches[found]
                relax(ends, matches)
                matches = self._output_of[matches]
                if self._merge_ranks:
                    # Under BPE a prefix has only one valid last piece, so skip shorter matches once it is found.
                    matches[last_pieces[ends] > 0] = 0
            if len(
                unknown_positions := positions[~self._is_piece[code_points[positions]]]
            ):
                relax(
                    unknown_positions,
                    len(self._pieces) + code_points[unknown_positions],
                )
        return last_pieces

    def _advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next automaton states after consuming one character each."""
        next_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            children = self._edge_into.get_indexer(
                states << _CHARACTER_BITS | code_points[pending]
            )
            next_states[pending] = np.maximum(children, 0)
            unmatched = np.flatnonzero((children < 0) & (states > 0))
            pending = pending[unmatched]
            states = self._fallback_of[states[unmatched]]
        return next_states

    def _survive_merging(
        self, prev_pieces: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Check which pairs are valid under BPE. Each cache slot holds its latest pair, with the result in bit 0."""
        pairs = prev_pieces << _PIECE_BITS | pieces
        slots = mix64(pairs).view(np.int64) & (_PAIR_SLOTS - 1)
        cached = self._judged_pairs[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            texts = (
                map(self._text_of, divmod(pair, 1 << _PIECE_BITS))
                for pair in new_pairs.tolist()
            )
            is_valid = np.array(
                [
                    self._survives_merging(prev_piece, piece)
                    for prev_piece, piece in texts
                ]
            )
            self._judged_pairs[slots[misses]] = cached[misses] = (
                new_pairs << 1 | is_valid
            )[inverse]
        return cached & 1 == 1

    def _text_of(self, piece: int) -> str:
        return (
            self._pieces[piece]
            if piece < len(self._pieces)
            else chr(piece - len(self._pieces))
        )


def _cut(text: str, word_lengths: np.ndarray, is_piece_end: np.ndarray) -> pa.ListArray:
    """Split concatenated words after each character flagged in ``is_piece_end``, returning the pieces per word."""
    encoded = text.encode()
    character_offsets = np.append(
        np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80), len(encoded)
    )
    offsets = character_offsets[np.append(True, is_piece_end)]
    pieces = pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(encoded)],
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_piece_end)[lengths_to_offsets(word_lengths)].astype(
            np.int32
        ),
        pieces,
    )
