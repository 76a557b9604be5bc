"""Whole-phrase matching that ignores case, punctuation and extra whitespace."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.arrays import lengths_to_offsets
from feedloom.llm.cues import CueIndex, Cues
from feedloom.llm.latent import HashedTerms, split_normalised_words

# These scripts do not separate words with spaces, so a phrase may start or end at any character.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)
_PREFIX_UNITS = 16


def has_unspaced_script(texts: pa.Array) -> np.ndarray:
    """Check whether each text contains a script written without spaces between words."""
    return pc.match_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN).to_numpy(
        zero_copy_only=False
    )


class PhraseMatcher:
    """Match phrases as token sequences, where a token is a word or a single character of an unspaced script.

    Phrases with fewer than ``min_tokens`` tokens and fewer than ``min_characters`` alphanumeric characters are
    prone to false positives, so they must match the entire text. Phrases with no tokens never match.
    """

    def __init__(self, phrases: pa.Array, min_tokens: int, min_characters: int) -> None:
        tokens = HashedTerms.of(_pad_unspaced_chars(phrases))
        self._units = [
            tuple(tokens.hashes[start:stop].tolist())
            for start, stop in pairwise(tokens.bounds)
        ]
        n_characters = pc.count_substring_regex(phrases, r"[\pL\pM\pN]").to_numpy()
        self._is_telling = (np.diff(tokens.bounds) >= min_tokens) | (
            n_characters >= min_characters
        )
        self._openings = CueIndex(
            [
                Cues({phrase_hashes[:_PREFIX_UNITS]: 1} if phrase_hashes else {}, 1, 1)
                for phrase_hashes in self._units
            ]
        )

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_idx, phrase_idx, start, stop)`` for each match, with word offsets relative to the text."""
        if not self._units:
            return
        words = split_normalised_words(texts)
        tokens = (
            split_normalised_words(_pad_unspaced_chars(texts))
            if has_unspaced_script(texts).any()
            else words
        )
        hashed_tokens = HashedTerms(tokens.hashes(), tokens.bounds)
        word_ends, token_ends = (
            lengths_to_offsets(spans.stops - spans.starts)[1:]
            for spans in (words, tokens)
        )
        offsets = hashed_tokens.bounds.tolist()
        for text_idx, phrase_idx, starts in self._openings.stretches(hashed_tokens):
            phrase_hashes = self._units[phrase_idx]
            if (
                self._is_telling[phrase_idx]
                or len(phrase_hashes) == offsets[text_idx + 1] - offsets[text_idx]
            ):
                for start in starts:
                    stop = min(start + len(phrase_hashes), offsets[text_idx + 1])
                    if (
                        tuple(hashed_tokens.hashes[start:stop].tolist())
                        == phrase_hashes
                    ):
                        first_word, last_word = (
                            np.searchsorted(word_ends, token_ends[[start, stop - 1]])
                            - words.bounds[text_idx]
                        )
                        yield text_idx, phrase_idx, int(first_word), int(last_word) + 1


def _pad_unspaced_chars(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
