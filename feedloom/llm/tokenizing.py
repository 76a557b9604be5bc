"""Encode texts with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedloom.llm.words import (
    ID_LISTS,
    LETTER,
    WordCache,
    Words,
    classify_characters,
    to_utf8_bytes,
)

# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
# Below this code point, all Unicode versions in use agree on which characters are letters.
_STABLE_SCRIPTS_END = "\u0800"


class TextEncoder:
    """A caching encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges across the end of a run of letters, or between a visible character and
    a following space, so texts are split at those boundaries. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)
        self._can_cut = self._is_plain_byte_level()

        is_letter = np.array([chr(code_point).isalpha() for code_point in range(128)])
        self._parts_between = np.zeros((256, 256), bool)
        self._parts_between[:128, :128] = np.outer(is_letter, ~is_letter)
        self._parts_between[ord("!") : ord("~") + 1, ord(" ")] = True
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            for byte_pair in pairwise(added_token.content.encode()):
                self._parts_between[byte_pair] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        data, offsets = to_utf8_bytes(texts)
        is_word_start = np.zeros(len(data), bool)
        if self._can_cut:
            is_word_start[1:] = self._parts_between.take(
                data[:-1].astype(np.uint16) << 8 | data[1:]
            )
            is_word_start[1:] |= (classify_characters(data)[:-1] == LETTER) & (
                data[1:] == ord(" ")
            )
        return self._cache.encode(Words.cut(data, offsets, is_word_start))

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or " " in token.content
                for token in added_tokens
            )
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode each word. A run of letters is one pre-token, so it goes directly to the model at half the cost."""
        tokenize = self._tokenizer.model.tokenize
        encoded = []
        for word in words:
            is_single_pre_token = self._can_cut and word.removeprefix(" ").isalpha()
            if is_single_pre_token and (
                word.isascii() or max(word) < _STABLE_SCRIPTS_END
            ):
                encoded.append(
                    [
                        token.id
                        for token in tokenize(
                            word.encode()
                            .decode("latin-1")
                            .translate(_BYTE_TO_CODE_POINT)
                        )
                    ]
                )
            else:
                encoded.append(
                    self._tokenizer.encode(word, add_special_tokens=False).ids
                )
        return pa.array(encoded, ID_LISTS)
