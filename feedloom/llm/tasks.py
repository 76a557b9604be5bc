"""Helpers for running array operations in Spark tasks on size-bounded batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from feedloom.operators.frames import quoted
from feedloom.workspace import written

ROW_KEY = "_feedloom_row_key"
SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_FIELDS_COLUMN = "_feedloom_fields"
_CELLS_PER_CHUNK = 1 << 15
_PARTITIONS_PER_SUMMARY = 8
_CHUNK_SCHEMA = "name string, start long, cells binary"


class _BuildOnUnpickle:
    """Unpickles to the result of ``build()``. The callable is serialised by value, so executors need not import it."""

    def __init__(self, build: Callable[[], object]) -> None:
        self._build = build

    def __reduce__(self) -> tuple:
        return self._build, ()


def broadcast_per_worker(
    spark: SparkSession, build: Callable[..., object], *args: object
) -> Broadcast:
    """Return a broadcast whose ``value`` is ``build(*args)``, built once per worker and reused across tasks."""
    pickled_builder = cloudpickle.dumps(_BuildOnUnpickle(partial(build, *args)))
    return spark.sparkContext.broadcast(
        _BuildOnUnpickle(partial(pickle.loads, pickled_builder))
    )


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def sanitise_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def with_row_key(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``ROW_KEY``, a unique numeric key that is stable across task retries.

    Unique, non-null integer ids are reused. Otherwise a surrogate key is generated and the result is materialised.
    """
    if isinstance(df.select(column(id_column)).schema[0].dataType, IntegralType):
        n_rows, n_distinct_ids = df.agg(
            F.count("*"), F.count_distinct(column(id_column))
        ).first()
        if n_rows == n_distinct_ids:
            return df.withColumn(ROW_KEY, column(id_column).cast("long"))
    return written(df.withColumn(ROW_KEY, F.monotonically_increasing_id()))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size just below ``SLICE_BYTES``, unless it is already configured.

    This does not affect results. With Spark's default, every task holds several copies of a 64 MiB batch.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES * 7 // 8)
    return df


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names.

    The ``explode`` stops Catalyst from inlining an expensive expression into a downstream filter.
    """
    with_struct_df = limit_arrow_batch_size(df).withColumn(
        _FIELDS_COLUMN, F.explode(F.array(struct_column))
    )
    field_names = with_struct_df.schema[_FIELDS_COLUMN].dataType.names
    return (
        with_struct_df.drop(*field_names)
        .select("*", f"{_FIELDS_COLUMN}.*")
        .drop(_FIELDS_COLUMN)
    )


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes``. Texts are never split, and even empty ones add some overhead."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 64, dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(end_offsets, end_offsets[start] + max_bytes))
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slices(batch["text"], max_bytes):
            yield batch[row_slice]


def make_text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to slices of about ``max_bytes``. Texts must be non-null."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(texts, max_bytes):
                yield function(texts[row_slice])

    return F.arrow_udf(apply, return_type)


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array's raw bytes with Zstandard."""
    return zstandard.compress(values.tobytes(), 1)


def decompress_array(compressed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat array of ``dtype``."""
    return np.frombuffer(zstandard.decompress(compressed), dtype)


def sum_arrays(
    df: DataFrame,
    accumulate: Callable[[dict[str, np.ndarray], pa.RecordBatch], None],
    dtype: type,
) -> dict[str, np.ndarray]:
    """Sum named fixed-size arrays over all rows and return them flattened. ``df`` must have a ``text`` column.

    ``accumulate`` adds one batch to a task's partial sums. These are split into chunks and reduced by chunk across
    the cluster, so the driver receives each element once. Input partitions are coalesced when there are enough of
    them, because a task's partial sums are the same size regardless of how much it reads.
    """

    def serialise_chunk(name: str, start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "name": [name],
                "start": [start],
                "cells": [compress_array(values.astype(dtype))],
            }
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in slice_batches(batches):
            accumulate(totals, batch)
        for name, total in totals.items():
            for start in range(0, total.size, _CELLS_PER_CHUNK):
                yield serialise_chunk(
                    name, start, total.reshape(-1)[start : start + _CELLS_PER_CHUNK]
                )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for name, start, compressed in zip(*batch.columns, strict=True):
                chunk_key = name.as_py(), start.as_py()
                totals[chunk_key] = totals.get(
                    chunk_key, np.int64(0)
                ) + decompress_array(compressed.as_py(), dtype)
        for chunk_key, total in totals.items():
            yield serialise_chunk(*chunk_key, total)

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, df.rdd.getNumPartitions() // _PARTITIONS_PER_SUMMARY)
    chunks_df = (
        limit_arrow_batch_size(df)
        .coalesce(n_tasks)
        .mapInArrow(compute_partial_sums, _CHUNK_SCHEMA)
        .repartition("name", "start")
    )
    chunks_by_name = {}
    for name, _, compressed in sorted(
        chunks_df.mapInArrow(merge_partial_sums, _CHUNK_SCHEMA).collect()
    ):
        chunks_by_name.setdefault(name, []).append(decompress_array(compressed, dtype))
    return {name: np.concatenate(chunks) for name, chunks in chunks_by_name.items()}
