"""Encode text to SentencePiece token ids and decode ids back to text.

Only normalisation is delegated to the SentencePiece library. Text is then split at boundaries that no piece can
span, so the ids match the library's, and each distinct chunk is tokenised once per worker.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedloom.llm.arrays import lengths_to_offsets
from feedloom.llm.segmenting import BatchSegmenter
from feedloom.llm.tasks import (
    column,
    broadcast_per_worker,
    make_text_udf,
    sanitise_text,
    with_struct_fields,
)
from feedloom.llm.words import ID_LISTS, WordCache, Words, to_utf8_bytes

# SentencePiece's whitespace marker and the decoded text of the unknown piece.
_SPACE_MARK, _UNKNOWN_TEXT = "▁", " ⁇ "
# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_ADDS_LEADING_SPACE = 3
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_UNIGRAM, _BYTE_PAIR = 1, 2

_DECODE_BATCH_SIZE = 512
_SEGMENT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE SentencePiece model. ``pieces`` holds ``(text, score, type)`` tuples indexed by id."""

    serialised: bytes
    pieces: list[tuple[str, float, int]]
    is_byte_pair: bool
    adds_leading_space: bool

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        """Load a ``.model`` file on the driver. Raise ``ValueError`` for models that would encode incorrectly."""
        serialised = Path(path).read_bytes()
        fields = list(_read_fields(serialised))
        trainer_spec, normaliser_spec = (
            dict(_read_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER)
        )
        pieces = [
            _read_piece(value)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BYTE_PAIR) or trainer_spec.get(
            _SPACE_AS_SUFFIX
        ):
            raise ValueError(
                "Only unigram and byte-pair models that put spaces before words are supported."
            )
        if any(piece_type in (_USER_DEFINED, _UNUSED) for _, _, piece_type in pieces):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        return cls(
            serialised,
            pieces,
            model_type == _BYTE_PAIR,
            bool(normaliser_spec.get(_ADDS_LEADING_SPACE, True)),
        )

    def encode(self, docs_df: DataFrame, text_column: str = "text") -> DataFrame:
        """Tokenise each text in full, adding its ``ids``, their count ``n_pieces`` and a ``round_trips`` flag.

        Null or empty text produces no ids. Out-of-vocabulary characters use byte fallback if the model supports it,
        and the unknown piece otherwise. A text does not round-trip if the unknown piece or normalisation changes it,
        or if it contains the model's whitespace marker, which decodes as a space.
        """
        codec = broadcast_per_worker(docs_df.sparkSession, _Codec, self)
        schema = "struct<ids: array<int>, n_pieces: int, round_trips: boolean>"
        encode_udf = make_text_udf(lambda texts: codec.value.describe(texts), schema)
        return with_struct_fields(docs_df, encode_udf(sanitise_text(text_column)))

    def decode(self, docs_df: DataFrame, ids_column: str = "ids") -> DataFrame:
        """Decode each list of ids into a ``text`` column.

        Null lists are treated as empty. Control pieces are skipped, null or out-of-vocabulary ids decode as the
        unknown piece, and invalid UTF-8 bytes become replacement characters.
        """
        codec = broadcast_per_worker(docs_df.sparkSession, _Codec, self)

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                    yield codec.value.decode(
                        id_lists[start : start + _DECODE_BATCH_SIZE]
                    )

        text = F.arrow_udf(decode_batches, "string")(
            column(ids_column).cast("array<long>")
        )
        return with_struct_fields(docs_df, F.struct(text.alias("text")))


class _Codec:
    """Per-worker encoder and decoder that holds a model's lookup tables."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normaliser = SentencePieceProcessor(model_proto=model.serialised)
        self._ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for piece_id, (piece, score, piece_type) in enumerate(model.pieces):
            text = piece.replace(_SPACE_MARK, " ")
            surface = b""
            if piece_type == _NORMAL:
                self._ids[text], scores[text], surface = piece_id, score, text.encode()
            elif piece_type == _BYTE:
                surface = bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                self._byte_ids[surface[0]] = piece_id
            elif piece_type == _UNKNOWN:
                self._unknown_id = piece_id
                surface = _UNKNOWN_TEXT.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._segmenter = BatchSegmenter(scores, model.is_byte_pair)
        self._cache = WordCache(self._encode_words, _SEGMENT_BATCH_SIZE)

        self._parts_between = np.ones((256, 256), bool)
        self._parts_between[:, 0x80:0xC0] = False
        for pair in {pair for text in scores for pair in pairwise(text.encode())}:
            self._parts_between[pair] = False

    def describe(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        fields = [ids, ids.value_lengths(), pc.equal(self.decode(ids), texts)]
        return pa.StructArray.from_arrays(fields, ["ids", "n_pieces", "round_trips"])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [
            self._normaliser.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = to_utf8_bytes(pa.array(normalised, pa.large_string()))
        is_word_start = np.zeros(len(data), bool)
        is_word_start[1:] = self._parts_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        ids = self._cache.encode(Words.cut(data, offsets, is_word_start))
        return ids if self._byte_ids else self._fuse_unknowns(ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        )
        data, piece_offsets = to_utf8_bytes(surfaces)
        text_offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        dummy_prefix = " " if self._model.adds_leading_space else ""
        texts = (
            data[start:stop].tobytes().decode(errors="replace")
            for start, stop in pairwise(text_offsets)
        )
        return pa.array(
            [text.removeprefix(dummy_prefix) for text in texts], pa.string()
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        segmented = self._segmenter.segment_all(words)
        pieces = segmented.values.dictionary_encode()
        ids = pa.array(map(self._ids_of, pieces.dictionary.to_pylist()), ID_LISTS).take(
            pieces.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(segmented.offsets), ids.values)

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        return [self._byte_ids.get(byte, self._unknown_id) for byte in piece.encode()]

    def _fuse_unknowns(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids within each list into one."""
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown_id) | (ids[:-1] != self._unknown_id)
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets].astype(np.int32), ids[keep_mask[:-1]]
        )


def _read_piece(message: bytes) -> tuple[str, float, int]:
    fields = dict(_read_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return fields[_PIECE_TEXT].decode(), score, fields.get(_PIECE_TYPE, _NORMAL)


def _read_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message. Non-varint values are left as raw bytes."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, start = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            value = message[start : start + size]
            position = start + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    stop = start + 1
    while message[stop - 1] & 0x80:
        stop += 1
    return (
        sum(
            (byte & 0x7F) << 7 * index for index, byte in enumerate(message[start:stop])
        ),
        stop,
    )
