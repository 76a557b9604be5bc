"""Split a batch of texts into words without allocating a Python object per word.

Words are hashed directly from the byte buffer. More expensive work runs once per distinct word, and the results are
gathered by index.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedloom.llm.arrays import lengths_to_offsets, opens_run, concat_ranges, mix64

SPACE, LETTER, DIGIT, SYMBOL = range(4)
ID_LISTS = pa.list_(pa.int32())

_CACHED_IDS = 1 << 23
_CACHE_ENTRY = np.dtype([("hash", np.uint64), ("start", np.int32), ("count", np.int32)])
_LONG_WORD_BYTES = 64
# Entry n is the bitmask for the first n bytes of a little-endian uint64.
_LEADING_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(character)[0], SYMBOL
    )


_ASCII_KINDS = bytes(_classify_character(chr(code)) for code in range(128)).ljust(
    256, b"\0"
)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data.data).translate(table), np.uint8)


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte of valid UTF-8: space, letter (including marks), digit or symbol."""
    char_classes = translate(data, _ASCII_KINDS)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    if len(non_ascii_indices):
        non_ascii_bytes = data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.int32
        )
        distinct_code_points = np.flatnonzero(np.bincount(code_points))
        table = np.zeros(distinct_code_points[-1] + 1, np.uint8)
        table[distinct_code_points] = [
            _classify_character(chr(code)) for code in distinct_code_points
        ]
        char_classes[non_ascii_indices] = table[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
    return char_classes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges in ``data``. Text ``n`` has words ``bounds[n]:bounds[n + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        is_word_start: np.ndarray,
        char_classes: np.ndarray | None = None,
    ) -> Words:
        """Split at text boundaries and wherever ``is_word_start`` is set. With ``char_classes``, drop whitespace."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[text_offsets] = True
        if char_classes is None:
            boundaries = np.flatnonzero(is_boundary)
            starts, stops = boundaries[:-1], boundaries[1:]
        else:
            in_word = char_classes != SPACE
            starts = np.flatnonzero(is_boundary[:-1] & in_word)
            stops = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(data, starts, stops, np.searchsorted(starts, text_offsets))

    @classmethod
    def runs(
        cls, texts: pa.Array, class_overrides: dict[int, int] | None = None
    ) -> Words:
        """Split into runs of letters, digits or symbols. ``class_overrides`` remaps classes, including to ``SPACE``."""
        data, offsets = to_utf8_bytes(texts)
        char_classes = classify_characters(data)
        if class_overrides:
            char_classes = translate(
                char_classes,
                bytes(
                    class_overrides.get(class_id, class_id) for class_id in range(256)
                ),
            )
        return cls.cut(data, offsets, opens_run(char_classes), char_classes)

    def texts(self, sorted_indices: np.ndarray) -> list[str]:
        """Return the words at the given indices as strings. Indices must be in ascending order."""
        return self._take(sorted_indices).to_numpy(zero_copy_only=False).tolist()

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self._take(slice(None)).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time and vectorised across words."""
        byte_windows = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        lengths = self.stops - self.starts
        seeds = mix64(np.arange(_LONG_WORD_BYTES + 1)).take(lengths, mode="clip")
        hashes = mix64(
            seeds
            ^ (byte_windows[self.starts] & _LEADING_BYTES.take(lengths, mode="clip"))
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            n_remaining = lengths[pending] - offset
            next_bytes = byte_windows[
                self.starts[pending] + offset
            ] & _LEADING_BYTES.take(n_remaining, mode="clip")
            hashes[pending] = mix64(hashes[pending] ^ next_bytes)
            pending = pending[n_remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.stops[index]]
            )
        return hashes

    def _take(self, sorted_indices: np.ndarray | slice) -> pa.Array:
        offsets = np.append(
            np.column_stack([self.starts[sorted_indices], self.stops[sorted_indices]]),
            len(self.data),
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


class WordCache:
    """Encodes words as token ids through a fixed-size, direct-mapped cache keyed by word hash.

    Each slot stores a word's hash and the range of its token ids in a shared buffer. A new word evicts any existing
    entry in its slot, and the whole cache is cleared when the buffer is full.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], pa.ListArray], batch_size: int = 1024
    ) -> None:
        self._encode_words = encode_words
        self._words_at_once = batch_size
        self._forget()

    def encode(self, words: Words) -> pa.ListArray:
        """Return the token ids of each text, encoding only the words that miss the cache."""
        hashes = words.hashes()
        slots = (hashes & np.uint64(len(self._slots) - 1)).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse_indices = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_indices = np.sort(misses[first_indices])
        self._slots[slots[new_indices]] = entries[new_indices] = self._learn(
            words.texts(new_indices), hashes[new_indices]
        )
        entries[misses] = entries.take(misses[first_indices][inverse_indices])

        counts = entries["count"].astype(np.int64)
        token_ids = self._ids.take(concat_ranges(entries["start"], counts))
        if self._n_ids > _CACHED_IDS:
            self._forget()
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts)[words.bounds].astype(np.int32), token_ids
        )

    def _forget(self) -> None:
        self._slots = np.zeros(_CACHED_IDS // 4, _CACHE_ENTRY)
        self._ids = np.empty(_CACHED_IDS, np.int32)
        self._n_ids = 0

    def _learn(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        entries = np.empty(len(words), _CACHE_ENTRY)
        entries["hash"] = hashes
        for start in range(0, len(words), self._words_at_once):
            batch_slice = slice(start, start + self._words_at_once)
            id_lists = self._encode_words(words[batch_slice])
            offsets = self._n_ids + id_lists.offsets.to_numpy()
            if offsets[-1] > len(self._ids):
                self._ids = np.pad(
                    self._ids, (0, offsets[-1] - len(self._ids) + len(self._ids) // 8)
                )
            self._ids[offsets[0] : offsets[-1]] = id_lists.values
            self._n_ids = int(offsets[-1])
            entries["start"][batch_slice], entries["count"][batch_slice] = offsets[
                :-1
            ], np.diff(offsets)
        return entries
