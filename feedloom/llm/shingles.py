"""Convert texts to sets of word n-grams (shingles), and order the corpus's n-grams by ascending document frequency.

Each n-gram is identified by a 64-bit fingerprint. A hash collision can only affect a result if it occurs within a
single pair of documents, and that probability does not grow with the corpus.

Most n-grams occur in only one document. They sort first and can never match, so only their count is kept. N-grams
that occur in exactly the same documents are interchangeable and are merged into one ``token`` with a ``weight``.
A token's high bits increase with its document frequency, so sorting tokens puts the rarest first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import opens_run, find_run_offsets, mix64
from feedloom.llm.tasks import (
    limit_arrow_batch_size,
    compress_array,
    slice_batches,
    decompress_array,
)
from feedloom.llm.words import LETTER, SPACE, Words, translate, to_utf8_bytes
from feedloom.workspace import written

_LOWERCASE_TABLE = bytes(range(256)).lower()
_BYTE_CLASSES = bytes(
    SPACE if code in b" \t\n\v\f\r" else LETTER for code in range(256)
)
_ODD_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_RARITY_SHIFT = 56
_MAX_HOT_NGRAMS = 1 << 20

_SHINGLE_STATS_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "fingerprint": pa.int64(),
        "n_docs": pa.int64(),
    }
)
_PACKED_OCCURRENCES_SCHEMA = "bucket int, fingerprints binary, key_steps binary"

# Parallel arrays of n-gram fingerprints and the keys of the documents that contain them.
_Occurrences = tuple[np.ndarray, np.ndarray]


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct fingerprints of each text's n-grams of ``width`` words.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than ``width`` produces a
    single n-gram of all its words, and a text with no words produces none.
    """
    data, bounds = to_utf8_bytes(texts)
    byte_classes = translate(data, _BYTE_CLASSES)
    words = Words.cut(
        translate(data, _LOWERCASE_TABLE), bounds, opens_run(byte_classes), byte_classes
    )

    # Pad each text with zeros so that n-grams do not cross document boundaries.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    rolling_hashes = padded.copy()
    for offset in range(1, width):
        rolling_hashes[:-offset] = (
            rolling_hashes[:-offset] * _ODD_MULTIPLIER + padded[offset:]
        )
    fingerprints = mix64(rolling_hashes).view(np.int64)

    lengths = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(lengths - width + 1, lengths > 0)
    ordered = (
        np.sort(fingerprints[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    )
    return [shingles[opens_run(shingles)] for shingles in ordered]


@dataclass(frozen=True)
class Shingler:
    """Builds n-grams of ``width`` words. The other settings tune partitioning and do not affect results.

    N-grams are counted in buckets of about ``bucket_size`` occurrences. An n-gram in at least ``hot_from`` documents
    is a hot key: its count is pre-aggregated from partial sums, and its occurrences are salted across all buckets.

    Occurrences are shuffled in packed chunks. To keep chunks from shrinking as the corpus grows, each task writes to
    at most about ``fan_out`` buckets, and extra shuffle stages route occurrences on to their final bucket. With the
    default settings, one extra stage is enough for hundreds of terabytes.
    """

    width: int = 5
    bucket_size: int = 1 << 20
    hot_from: int = 2000
    fan_out: int = 1 << 13

    def __post_init__(self) -> None:
        if min(self.width, self.bucket_size) < 1 or self.fan_out < 2:
            raise ValueError(
                "The width and the bucket size must be positive, and the fan-out at least 2."
            )

    def tokenise(self, texts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Shingle a DataFrame of ``key`` and ``text``, returning two DataFrames and the number of buckets used.

        The first has the ``size`` and ``digest`` of each key's shingle set. The second has ``key``, ``token`` and
        partial ``weight`` of the shared n-grams, for the minimum key per digest and possibly some of its duplicates.
        """
        schema = "key long, size long, digest binary, fingerprint long, n_docs long"
        stats = written(
            limit_arrow_batch_size(texts).mapInArrow(self._take_census, schema)
        )
        doc_freqs = (
            stats.filter("key IS NULL")
            .groupBy("fingerprint")
            .agg(F.sum("n_docs").alias("n_docs"))
        )
        hot_ngrams = doc_freqs.filter(F.col("n_docs") >= self.hot_from).orderBy(
            F.desc("n_docs"), "fingerprint"
        )
        hot_table = hot_ngrams.limit(_MAX_HOT_NGRAMS).toArrow().sort_by("fingerprint")
        fingerprints = hot_table["fingerprint"].to_numpy()
        sc = texts.sparkSession.sparkContext
        hot = sc.broadcast(
            (fingerprints, _tokens(hot_table["n_docs"].to_numpy(), fingerprints))
        )

        n_occurrences = stats.agg(F.sum("size")).first()[0] or 0
        n_buckets = max(sc.defaultParallelism, -(-n_occurrences // self.bucket_size))
        shared_ngrams = self._deliver(texts, n_buckets, hot).mapInArrow(
            lambda batches: (
                batch
                for bucket in _iter_bucket_occurrences(batches)
                for batch in _find_shared_ngrams(*bucket, *hot.value)
            ),
            "key long, token long, weight long",
        )
        return (
            stats.filter("key IS NOT NULL").select("key", "size", "digest"),
            shared_ngrams,
            n_buckets,
        )

    def _take_census(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a stats row per document, and a count row per n-gram shared by distinct shingle sets in a slice."""
        for batch in slice_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], self.width)
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            yield _build_stats_batch(
                key=batch["key"],
                size=[len(shingles) for shingles in shingle_sets],
                digest=digests,
            )
            fingerprints = np.sort(
                np.concatenate(
                    list(dict(zip(digests, shingle_sets, strict=True)).values())
                )
            )
            duplicates = fingerprints[~opens_run(fingerprints)]
            bounds = find_run_offsets(duplicates)
            yield _build_stats_batch(
                fingerprint=duplicates[bounds[:-1]], n_docs=np.diff(bounds) + 1
            )

    def _deliver(self, texts: DataFrame, n_buckets: int, hot: Broadcast) -> DataFrame:
        """Shuffle packed occurrences so that each bucket's chunks are contiguous within a single partition."""
        n_shuffle_partitions = int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = min(n_buckets, max(n_shuffle_partitions, self.fan_out))
        df = texts
        read_occurrences = self._by_slice
        span = n_buckets
        while True:
            span = -(-span // self.fan_out)
            df = df.mapInArrow(
                partial(_send, read_occurrences, n_buckets, span, hot),
                _PACKED_OCCURRENCES_SCHEMA,
            )
            df = df.repartitionById(n_partitions, "bucket")
            if n_partitions < n_buckets or span > 1:
                df = df.sortWithinPartitions("bucket")
            if span == 1:
                return df
            read_occurrences = _iter_bucket_occurrences

    def _by_slice(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Occurrences]:
        """Yield the occurrences in each batch slice, deduplicating identical shingle sets to the minimum key."""
        for batch in slice_batches(batches):
            keyed_sets = zip(
                batch["key"].to_pylist(),
                compute_shingle_sets(batch["text"], self.width),
                strict=True,
            )
            by_digest = {}
            for key, shingles in sorted(keyed_sets, key=lambda entry: entry[0]):
                by_digest.setdefault(xxhash.xxh3_128_digest(shingles), (key, shingles))
            keys, shingle_sets = zip(*by_digest.values(), strict=True)
            yield np.concatenate(shingle_sets), np.repeat(
                keys, [len(shingles) for shingles in shingle_sets]
            )


def _build_stats_batch(**columns: object) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _SHINGLE_STATS_SCHEMA
        ],
        schema=_SHINGLE_STATS_SCHEMA,
    )


def _send(
    read_occurrences: Callable[[Iterator[pa.RecordBatch]], Iterator[_Occurrences]],
    n_buckets: int,
    span: int,
    hot: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack occurrences into one chunk per group of ``span`` consecutive buckets, assigned to a bucket in that group.

    The partition id determines which bucket, so routing is deterministic across task retries.
    """
    bucket_offset = TaskContext.get().partitionId() % span
    for fingerprints, keys in read_occurrences(batches):
        routing_hashes = fingerprints.astype(np.uint64)
        salted_indices = _lookup_fingerprints(hot.value[0], fingerprints)[0]
        routing_hashes[salted_indices] = mix64(keys[salted_indices])
        group_ids = (routing_hashes % np.uint64(n_buckets)).astype(
            np.min_scalar_type(n_buckets)
        ) // span
        order = np.argsort(group_ids, kind="stable")
        bounds = find_run_offsets(group_ids[order])
        chunks = [order[start:stop] for start, stop in pairwise(bounds)]
        columns = {
            "bucket": group_ids[order[bounds[:-1]]].astype(np.int32) * span
            + bucket_offset,
            "fingerprints": pa.array(
                [fingerprints[chunk].tobytes() for chunk in chunks], pa.binary()
            ),
            "key_steps": pa.array(
                [compress_array(np.diff(keys[chunk], prepend=0)) for chunk in chunks],
                pa.binary(),
            ),
        }
        yield pa.record_batch(columns)


def _iter_bucket_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_Occurrences]:
    """Lazily unpack the occurrences of each bucket, so that only one bucket is in memory at a time."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    return (
        _unpack_occurrences(list(bucket_chunks))
        for _, bucket_chunks in groupby(chunks, itemgetter("bucket"))
    )


def _unpack_occurrences(chunks: list[dict]) -> _Occurrences:
    fingerprints = np.concatenate(
        [np.frombuffer(chunk.pop("fingerprints"), np.int64) for chunk in chunks]
    )
    return fingerprints, np.concatenate(
        [np.cumsum(decompress_array(chunk["key_steps"], np.int64)) for chunk in chunks]
    )


def _find_shared_ngrams(
    fingerprints: np.ndarray, keys: np.ndarray, hot: np.ndarray, hot_tokens: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield weighted tokens for one bucket's n-grams, dropping n-grams that occur in only one document."""
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    keys = keys[order]

    is_run_start = opens_run(fingerprints)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    is_shared[_lookup_fingerprints(hot, fingerprints)[0]] = True
    fingerprints = fingerprints[is_shared]
    keys = keys[is_shared]
    if not len(keys):
        return

    bounds = find_run_offsets(fingerprints)
    n_docs = np.diff(bounds)
    tokens = np.repeat(
        _tokens(n_docs, np.add.reduceat(mix64(keys), bounds[:-1])), n_docs
    )
    salted_indices, hot_positions = _lookup_fingerprints(hot, fingerprints)
    tokens[salted_indices] = hot_tokens[hot_positions]
    grouped = pa.table({"key": keys, "token": tokens}).group_by(
        ["key", "token"], use_threads=False
    )
    yield from grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "weight"}
    ).to_batches()


def _tokens(n_docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Build positive token ids that sort by document frequency, in log-scale bins about a factor of 1.4 apart."""
    frequency_bins = (2 * np.log2(n_docs)).astype(np.int64)
    return frequency_bins << _RARITY_SHIFT | hashes.view(np.int64) & (
        (1 << _RARITY_SHIFT) - 1
    )


def _lookup_fingerprints(
    known: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``fingerprints`` and in sorted ``known``. A low-bit filter skips most misses."""
    mask = (16 << len(known).bit_length()) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[known & mask] = True
    candidates = np.flatnonzero(prefilter[fingerprints & mask])
    positions = np.searchsorted(known, fingerprints[candidates]).clip(
        max=len(known) - 1
    )
    is_known = known[positions] == fingerprints[candidates]
    return candidates[is_known], positions[is_known]
