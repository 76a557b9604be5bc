"""Store a tokenized corpus as wavelet-matrix shards that support lookup, counting and search without full decoding.

A store is a directory. ``shards`` holds one file per shard, and ``manifest`` is a Parquet table with one row per file.
The manifest is written last, so its presence marks the store as complete. A shard file consists of:

- a 256-byte header: one JSON object, padded with spaces;
- one Zstandard frame with a checksum. It holds the matrix's alphabet and the document ids and lengths as
  little-endian 64-bit integers, then the bit planes, then a null mask for the document ids (one byte each);
- a line feed.

Spark's text writer passes these bytes through unchanged, so shards are written with Spark's commit protocol on any
file system that Spark supports.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from feedloom.llm.tasks import (
    column,
    limit_arrow_batch_size,
    broadcast_per_worker,
    slice_batches,
    sanitise_text,
)
from feedloom.llm.tokenizing import TextEncoder
from feedloom.llm.wavelet import WaveletMatrix
from feedloom.operators.joins import join_on
from feedloom.operators.ordered import add_running_aggregates, total
from feedloom.workspace import written

FORMAT = "wavelet-tokens-1"

_HEADER_BYTES = 256
_HEADER_SCHEMA = "part long, number long, n_docs long, n_tokens long, min_doc_id long, max_doc_id long"
_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Shard:
    """A contiguous range of documents. Document ``n`` spans positions ``bounds[n]:bounds[n + 1]`` of the matrix."""

    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self, partition_id: int, shard_index: int) -> bytes:
        """Serialise the shard, recording its range partition and its index within that partition in the header."""
        doc_id_range = pc.min_max(self.doc_ids).as_py()
        header = {
            "format": FORMAT,
            "part": partition_id,
            "number": shard_index,
            "n_docs": len(self.doc_ids),
            "n_tokens": self.matrix.length,
            "n_distinct": self.matrix.alphabet.shape[1],
            "min_doc_id": doc_id_range["min"],
            "max_doc_id": doc_id_range["max"],
        }
        doc_metadata = np.array(
            [self.doc_ids.fill_null(0).to_numpy(), np.diff(self.bounds)], "<i8"
        )
        is_null = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        sections = (
            self.matrix.alphabet.astype("<i8"),
            doc_metadata,
            self.matrix.packed,
            is_null,
        )
        body = b"".join(section.data for section in sections)
        frame = zstandard.ZstdCompressor(level=1, write_checksum=True).compress(body)
        return json.dumps(header).encode().ljust(_HEADER_BYTES) + frame

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialise a shard file, raising an error if it is corrupt or in another format."""
        header = json.loads(content[:_HEADER_BYTES])
        if header.get("format") != FORMAT:
            raise ValueError(f"Not a file of the format {FORMAT}.")
        body = zstandard.ZstdDecompressor().decompress(
            memoryview(content)[_HEADER_BYTES:]
        )
        n_docs = header["n_docs"]
        alphabet = np.frombuffer(body, "<i8", 3 * header["n_distinct"]).reshape(3, -1)
        doc_ids, lengths = np.frombuffer(
            body, "<i8", 2 * n_docs, alphabet.nbytes
        ).reshape(2, -1)
        planes, is_null = np.split(
            np.frombuffer(body, np.uint8, offset=alphabet.nbytes + 16 * n_docs),
            [-n_docs],
        )
        return cls(
            pa.array(doc_ids, mask=is_null.view(bool)),
            lengths_to_offsets(lengths),
            WaveletMatrix(alphabet, planes),
        )


class TokenStore:
    """A sharded, tokenized corpus. Shards are processed in parallel, with each task holding one at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = path

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        tokenizer_file: str,
        eos_token_id: int = 0,
        shard_tokens: int = 1 << 24,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> TokenStore:
        """Tokenize whole documents, append ``eos_token_id`` to each, and write them to a new directory in id order.

        A null text is treated as empty and stored as just the EOS token. Ids sort ascending, nulls first. Rows with
        duplicate ids are all kept and ordered by a hash of their text. A shard holds at most ``shard_tokens`` tokens
        unless a single document is longer. Empty input produces a store with no shards.
        """
        spark = docs_df.sparkSession
        encoder = broadcast_per_worker(
            spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded = (
                (batch["doc_id"], encoder.value.encode(batch["text"]))
                for batch in slice_batches(batches)
            )
            for shard_index, shard in enumerate(
                _pack_shards(encoded, eos_token_id, shard_tokens)
            ):
                yield pa.record_batch(
                    {
                        "content": [
                            shard.to_bytes(TaskContext.get().partitionId(), shard_index)
                        ]
                    }
                )

        texts_df = docs_df.select(
            column(id_column).cast("long").alias("doc_id"),
            sanitise_text(text_column).alias("text"),
        )
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        sorted_df = (
            limit_arrow_batch_size(texts_df)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        files_df = sorted_df.mapInArrow(encode_partition, "content binary")
        files_df.select(F.col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(f"{path}/shards", compression="none")

        store = cls(spark, path)
        header = F.from_json(
            F.substring("content", 1, _HEADER_BYTES).cast("string"), _HEADER_SCHEMA
        )
        headers_df = written(
            store._files()
            .select("file", header.alias("header"))
            .select("file", "header.*")
        )
        offsets_df = add_running_aggregates(
            headers_df, [], ["part", "number"], stop=total("n_tokens")
        )
        offsets_df.withColumn("start", F.expr("stop - n_tokens")).drop(
            "stop"
        ).write.parquet(f"{path}/manifest")
        return store

    def manifest(self) -> DataFrame:
        """Return one row per ``file`` with its counts, document id range and ``start`` token offset in the corpus."""
        return self._spark.read.parquet(f"{self._folder}/manifest")

    def documents(self) -> DataFrame:
        """Return the ``doc_id`` and token ``ids`` of every document, including the EOS token."""

        def read_documents(shard: Shard) -> Iterator[dict]:
            token_ids = shard.matrix.to_array()
            for start, stop in pairwise(
                find_run_offsets(shard.bounds[:-1] // _IDS_PER_BATCH)
            ):
                offsets = shard.bounds[start : stop + 1]
                id_lists = _to_id_lists(
                    offsets - offsets[0], token_ids[offsets[0] : offsets[-1]]
                )
                yield {"doc_id": shard.doc_ids[start:stop], "ids": id_lists}

        return _map_shards(
            self._files(), read_documents, "doc_id long, ids array<int>"
        ).drop("file")

    def checksums(self) -> DataFrame:
        """Return each document's ``start`` offset in the corpus, ``n_tokens`` and CRC-32 of its 32-bit token ids."""

        def compute_checksums(shard: Shard) -> Iterator[dict]:
            token_ids = shard.matrix.to_array()
            yield {
                "doc_id": shard.doc_ids,
                "offset": shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids_crc32": [
                    zlib.crc32(token_ids[start:stop].astype("<u4"))
                    for start, stop in pairwise(shard.bounds)
                ],
            }

        checksums_df = _map_shards(
            self._files(),
            compute_checksums,
            "doc_id long, offset long, n_tokens long, ids_crc32 long",
        )
        joined_df = join_on(
            checksums_df, self.manifest().select("file", "start"), ["file"]
        )
        return joined_df.selectExpr(
            "doc_id", "start + offset AS start", "n_tokens", "ids_crc32"
        )

    def lookup(self, doc_id: int) -> DataFrame:
        """Return the token ``ids`` of each document with this id, pruning files by the manifest's id ranges."""

        def read_matches(shard: Shard) -> Iterator[dict]:
            indices = np.flatnonzero(
                pc.equal(shard.doc_ids, doc_id)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            lengths = np.diff(shard.bounds)[indices]
            yield {
                "ids": _to_id_lists(
                    lengths_to_offsets(lengths),
                    shard.matrix.access(concat_ranges(shard.bounds[indices], lengths)),
                )
            }

        candidates_df = self.manifest().filter(
            F.lit(doc_id).between(F.col("min_doc_id"), F.col("max_doc_id"))
        )
        files_df = self._files().filter(
            F.col("file").isin([shard.file for shard in candidates_df.collect()])
        )
        return _map_shards(files_df, read_matches, "ids array<int>").drop("file")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus frequency of each ``token`` as ``n_occurrences``, using only rank queries."""
        distinct_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard) -> Iterator[dict]:
            counts = [shard.matrix.count(token) for token in distinct_tokens]
            yield {
                "token": np.array(distinct_tokens, np.int32),
                "n": np.array(counts, np.int64),
            }

        shard_counts_df = _map_shards(self._files(), count_tokens, "token int, n long")
        return shard_counts_df.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id`` and in-document ``position`` of every occurrence of a token, using select queries."""

        def find_occurrences(shard: Shard) -> Iterator[dict]:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            yield {
                "doc_id": shard.doc_ids.take(doc_indices),
                "position": positions - shard.bounds[doc_indices],
            }

        return _map_shards(
            self._files(), find_occurrences, "doc_id long, position long"
        ).drop("file")

    def _files(self) -> DataFrame:
        files_df = self._spark.read.format("binaryFile").load(f"{self._folder}/shards")
        return files_df.select(F.col("_metadata.file_name").alias("file"), "content")


def _pack_shards(
    encoded: Iterator[tuple[pa.Array, pa.ListArray]], eos_token_id: int, max_tokens: int
) -> Iterator[Shard]:
    """Pack documents into shards in input order, starting a new shard when the next document does not fit."""
    doc_ids = []
    lengths = []
    token_arrays = []
    n_tokens = 0

    def flush_shard() -> Shard:
        shard = Shard(
            pa.array(doc_ids, pa.int64()),
            lengths_to_offsets(lengths),
            WaveletMatrix.of(np.concatenate(token_arrays)),
        )
        for buffer in (doc_ids, lengths, token_arrays):
            buffer.clear()
        return shard

    for batch_doc_ids, id_lists in encoded:
        offsets = id_lists.offsets.to_numpy()
        token_ids = np.insert(id_lists.values.to_numpy(), offsets[1:], eos_token_id)
        token_ids = token_ids.astype(np.min_scalar_type(token_ids.max()))
        offsets_with_eos = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, (start, stop) in zip(
            batch_doc_ids.to_pylist(), pairwise(offsets_with_eos), strict=True
        ):
            if doc_ids and n_tokens + stop - start > max_tokens:
                yield flush_shard()
                n_tokens = 0
            doc_ids.append(doc_id)
            lengths.append(stop - start)
            token_arrays.append(token_ids[start:stop])
            n_tokens += stop - start
    if doc_ids:
        yield flush_shard()


def _map_shards(
    files_df: DataFrame, process_shard: Callable[[Shard], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``process_shard`` to each shard and return the columns it yields, plus the source ``file`` name."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file"], batch["content"], strict=True):
                for columns in process_shard(Shard.from_bytes(content.as_py())):
                    output_batch = pa.record_batch(columns)
                    yield output_batch.append_column(
                        "file", pa.repeat(file_name, len(output_batch))
                    )

    return files_df.mapInArrow(process_partition, f"{schema}, file string")


def _to_id_lists(offsets: np.ndarray, token_ids: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), token_ids.astype(np.int32)
    )
