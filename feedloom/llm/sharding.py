"""Assign rows to shards by jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions.

A key's shard depends only on the key and the shard count, so no lookup table is needed. When shards are added, a row
either keeps its shard or moves to a new one, and only the minimum number of rows needed to rebalance is moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.tasks import column
from feedloom.operators.ordered import add_row_number

# Multiplier of the algorithm's 64-bit linear congruential generator (LCG).
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = (1 << 32) - 1
# Split into halves of magnitude below 2**31, so multiplying by a 32-bit half of the state cannot overflow.
_LCG_MULTIPLIER_LOW = (_LCG_MULTIPLIER & _LOW_32_MASK) - (1 << 32)
_LCG_MULTIPLIER_HIGH = (_LCG_MULTIPLIER >> 32) + 1

# A key needs about ln(n) jumps. Even with 2**31 shards, fewer than one key in 10**50 would exceed this limit.
_MAX_JUMPS = 128


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit key, matching the published algorithm exactly."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def jump(state: Column, _: Column) -> Column:
        low_product = state.low * _LCG_MULTIPLIER_LOW + 1
        cross_terms = _low_32_bits(state.high * _LCG_MULTIPLIER_LOW) + _low_32_bits(
            state.low * _LCG_MULTIPLIER_HIGH
        )
        high = _low_32_bits(F.shiftright(low_product, 32) + cross_terms)
        target = F.floor(
            (state.target + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
        )
        next_state = _build_jump_state(
            high, _low_32_bits(low_product), state.target, target
        )
        return F.when(state.target < n_shards, next_state).otherwise(state)

    zero = F.lit(0).cast("long")
    initial_state = _build_jump_state(
        F.shiftrightunsigned(key, 32), _low_32_bits(key), zero, zero
    )
    jumps = F.sequence(F.lit(1), F.lit(min(n_shards, _MAX_JUMPS)))
    return F.aggregate(
        jumps, initial_state, jump, lambda state: state.shard.cast("int")
    )


def shard_for_key(key_column: str, n_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening an integer column moves no rows.

    Equal keys map to the same shard, as do all null keys.
    """
    return jump_hash(F.xxhash64(column(key_column).cast("string")), n_shards)


def with_shards(
    df: DataFrame, n_shards: int, key_column: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard, ordered by key and then by ``ties``.

    Null keys sort first. Fully tied rows get consecutive slots in arbitrary order, and empty input gives empty output.
    Rows are numbered in blocks, so a shard need not fit in a single task; the sort columns are scanned several times.
    """
    sort_columns = {
        f"order_{i}": column(name) for i, name in enumerate([key_column, *ties])
    }
    payload = F.struct(*[column(name) for name in df.drop("shard", "slot").columns])
    keyed = df.select(
        payload, shard_for_key(key_column, n_shards), *sort_columns.values()
    ).toDF("others", "shard", *sort_columns)
    return add_row_number(keyed, ["shard"], list(sort_columns), "place").selectExpr(
        "others.*", "shard", "place - 1 AS slot"
    )


def find_reassigned_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Return rows that move from ``shard`` to ``grown_shard`` when scaling to ``new_n_shards``, without a shuffle."""
    shards = {
        "shard": shard_for_key(key_column, n_shards),
        "grown_shard": shard_for_key(key_column, new_n_shards),
    }
    return df.withColumns(shards).filter("shard <> grown_shard")


def write_shards(
    df: DataFrame, output_dir: str, n_shards: int, key_column: str = "doc_id"
) -> None:
    """Write Parquet files to a new directory, partitioned by ``shard``. Large shards are split across tasks."""
    sharded = df.withColumn("shard", shard_for_key(key_column, n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(_LOW_32_MASK)


def _build_jump_state(
    high: Column, low: Column, shard: Column, target: Column
) -> Column:
    return F.struct(
        high.alias("high"),
        low.alias("low"),
        shard.alias("shard"),
        target.alias("target"),
    )
