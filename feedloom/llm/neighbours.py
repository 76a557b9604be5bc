"""Exact k-nearest-neighbour search using a block matrix join over int8-quantised vectors.

Queries and corpus rows are partitioned into bounded blocks, and each pair of blocks forms a tile. Within a tile, int8
dot products approximate each distance to within the two vectors' quantisation errors. Pairs whose lower bound exceeds
the query's k-th smallest upper bound are pruned. The remaining candidates are rescored on the original vectors, and
the per-tile top-k lists are heap-merged. The bounds always hold, so the result matches a brute-force search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
)
from feedloom.llm.tasks import column

_MAX_CODE = 127
# Up to this many dimensions, dot products of codes are exact in float32, which has fast BLAS routines.
_MAX_FLOAT32_DIMENSIONS = (1 << 24) // _MAX_CODE**2
# Tolerance for float64 rounding error, relative to the vector norm.
_ROUNDING_TOLERANCE = 1e-6
_CELLS_PER_BATCH = 1 << 19
_MIN_BLOCK_ROWS = 1024
_ROWS_PER_BATCH = 1 << 14
_RESULT_FIELDS = {
    "query_id": pa.int64(),
    "rank": pa.int32(),
    "vec_id": pa.int64(),
    "score": pa.float64(),
}


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors approximated as ``scales * codes``, with each approximation's squared norm and error bound."""

    codes: np.ndarray
    scales: np.ndarray
    squared_lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _MAX_CODE, np.finfo(np.float64).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        norms = np.linalg.norm(dequantised, axis=1)
        return cls(
            codes,
            scales,
            norms**2,
            np.linalg.norm(vectors - dequantised, axis=1) + _ROUNDING_TOLERANCE * norms,
        )

    def distance_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise distances between these vectors and ``other``."""
        dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_FLOAT32_DIMENSIONS else np.float64
        )
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        squared_norm_sums = self.squared_lengths[:, None] + other.squared_lengths
        distances = np.sqrt(
            np.maximum(
                squared_norm_sums
                - 2 * self.scales[:, None] * other.scales * dot_products,
                0,
            )
        )
        errors = self.errors[:, None] + other.errors
        return distances - errors, distances + errors


def find_nearest_neighbours(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int = 10,
    block_cells: int = 1 << 21,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` nearest corpus rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision Euclidean distance, with ties broken by ascending id. A query never matches a
    row with the same id or a different dimensionality. Null ids, null or zero vectors, and vectors with null or
    non-finite components are dropped. Duplicate corpus rows are separate candidates, queries are deduplicated, and
    empty input returns no rows. Each block holds about ``block_cells`` vector components.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    n_cores = corpus_df.sparkSession.sparkContext.defaultParallelism
    queries_df = _filter_valid_vectors(queries_df, id_column, vector_column).distinct()
    corpus_df = _filter_valid_vectors(corpus_df, id_column, vector_column)
    n_query_blocks = _choose_block_count(queries_df, block_cells, 1)
    n_row_blocks = _choose_block_count(
        corpus_df, block_cells, -(-2 * n_cores // n_query_blocks)
    )

    def assign_tiles(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        replica_column: str,
        n_replicas: int,
    ) -> DataFrame:
        blocked_df = df.withColumn(
            block_column, F.pmod(F.hash("id", "vector"), F.lit(n_blocks))
        )
        return blocked_df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    tile_keys = ["dimensions", "query_block", "row_block"]
    query_tiles_df = assign_tiles(
        queries_df, "query_block", n_query_blocks, "row_block", n_row_blocks
    )
    corpus_tiles_df = assign_tiles(
        corpus_df, "row_block", n_row_blocks, "query_block", n_query_blocks
    )
    tiles = (
        query_tiles_df.withColumn("digest", F.xxhash64("vector"))
        .groupBy(*tile_keys)
        .cogroup(corpus_tiles_df.groupBy(*tile_keys))
    )
    tile_top_k_df = tiles.applyInArrow(
        lambda query_table, corpus_table: _search_tile(query_table, corpus_table, k),
        "query_id long, digest long, scores array<double>, ids array<long>",
    )
    sorted_df = tile_top_k_df.repartition("query_id", "digest").sortWithinPartitions(
        "query_id", "digest"
    )
    return sorted_df.mapInArrow(
        lambda batches: _merge_top_k(batches, k),
        "query_id long, rank int, vec_id long, score double",
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    # Spark sorts NaN above infinity, so the maximum absolute component is enough to detect zero and non-finite vectors.
    max_abs = F.greatest(
        F.abs(F.array_max("vector").cast("double")),
        F.abs(F.array_min("vector").cast("double")),
    )
    is_valid = (
        F.forall("vector", F.isnotnull) & (max_abs > 0) & (max_abs < float("inf"))
    )
    return vectors_df.filter(F.isnotnull("id") & is_valid).withColumn(
        "dimensions", F.size("vector")
    )


def _choose_block_count(
    vectors_df: DataFrame, block_cells: int, target_blocks: int
) -> int:
    """Return a count that bounds block size, raised towards ``target_blocks`` while blocks still justify a task."""
    n_rows, n_cells = vectors_df.agg(
        F.count("*"), F.zeroifnull(F.sum("dimensions"))
    ).first()
    return max(
        1, -(-n_cells // block_cells), min(target_blocks, n_rows // _MIN_BLOCK_ROWS)
    )


def _search_tile(query_table: pa.Table, corpus_table: pa.Table, k: int) -> pa.Table:
    """Return each query's top-k neighbours within one tile, as lists sorted by ascending distance."""
    neighbour_counts = [np.zeros(0, np.int64)]
    scores = [np.zeros(0)]
    neighbour_ids = [np.zeros(0, np.int64)]
    if len(query_table) and len(corpus_table):
        query_ids, queries = _to_numpy(query_table)
        ids, vectors = _drop_excess_duplicates(*_to_numpy(corpus_table), k)
        # Centring preserves distances, and quantisation is most precise near the origin.
        centre = np.median(vectors, axis=0)
        quantised = QuantisedVectors.of(vectors - centre)
        batch_size = max(_CELLS_PER_BATCH // len(ids), 16)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            is_self_match = query_ids[start : start + batch_size, None] == ids
            query_indices, row_indices = _find_candidate_pairs(
                *QuantisedVectors.of(batch - centre).distance_bounds(quantised),
                is_self_match,
                k,
            )
            distances = _compute_distances(batch, query_indices, vectors, row_indices)
            counts = np.bincount(query_indices, minlength=len(batch))
            order = np.lexsort((ids[row_indices], distances, query_indices))
            top_k = order[
                concat_ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))
            ]
            neighbour_counts.append(np.minimum(counts, k))
            scores.append(distances[top_k])
            neighbour_ids.append(ids[row_indices[top_k]])

    offsets = lengths_to_offsets(np.concatenate(neighbour_counts)).astype(np.int32)
    searched_queries = query_table.slice(0, len(offsets) - 1)
    list_columns = [
        pa.ListArray.from_arrays(offsets, np.concatenate(values))
        for values in (scores, neighbour_ids)
    ]
    return pa.table(
        [searched_queries["id"], searched_queries["digest"], *list_columns],
        ["query_id", "digest", "scores", "ids"],
    )


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = (
        table["vector"].combine_chunks().flatten().cast(pa.float64(), safe=False)
    )
    return table["id"].to_numpy(), components.to_numpy().reshape(len(table), -1)


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``k + 1`` smallest ids among identical vectors. The extra id allows for an excluded self-match."""
    digests = mix64(
        vectors.view(np.uint64) + np.arange(vectors.shape[1], dtype=np.uint64)
    ).sum(axis=1)
    order = np.lexsort((ids, digests))
    ids, vectors = ids[order], vectors[order]
    offsets = find_run_offsets(
        np.cumsum(np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1)))
    )
    id_ranks = np.cumsum(np.append(True, ids[1:] != ids[:-1]))
    keep_mask = id_ranks - np.repeat(id_ranks[offsets[:-1]], np.diff(offsets)) <= k
    return ids[keep_mask], vectors[keep_mask]


def _find_candidate_pairs(
    lower: np.ndarray, upper: np.ndarray, is_self_match: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of pairs not pruned by the distance bounds, excluding self-matches."""
    upper[is_self_match] = np.inf
    kth = min(k, upper.shape[1]) - 1
    thresholds = np.partition(upper, kth, axis=1)[:, kth, None]
    return np.divmod(
        np.flatnonzero(~((lower > thresholds) | is_self_match)), upper.shape[1]
    )


def _compute_distances(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    row_indices: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(row_indices))
    batch_size = max(_CELLS_PER_BATCH // vectors.shape[1], 1)
    for start in range(0, len(row_indices), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.sqrt(
            np.square(queries[query_indices[batch]] - vectors[row_indices[batch]]).sum(
                axis=1
            )
        )
    return distances


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile top-k lists in a streaming pass, a bounded number of lists at a time."""

    def iter_ranked_rows() -> Iterator[tuple]:
        tile_rows = (row for batch in batches for row in batch.to_pylist())
        for (query_id, _), group in groupby(
            tile_rows, key=lambda row: (row["query_id"], row["digest"])
        ):
            top_k = []
            for sorted_lists in batched(
                (zip(row["scores"], row["ids"], strict=True) for row in group), 256
            ):
                top_k = list(islice(heapq.merge(top_k, *sorted_lists), k))
            yield from (
                (query_id, rank, vec_id, score)
                for rank, (score, vec_id) in enumerate(top_k, 1)
            )

    for rows in batched(iter_ranked_rows(), _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(zip(*rows, strict=True)), schema=pa.schema(_RESULT_FIELDS)
        )
