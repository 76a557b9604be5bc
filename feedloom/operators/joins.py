"""Helpers for skewed joins, hot key isolation and matching incremental batches against a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from feedloom.workspace import checkpoint

# Matches the default number of rows per key that a window holds before switching to a spillable buffer.
HOT_KEY_ROWS = 4096
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_HASHED_ROW = 32


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, in a form that supports Spark's skew join optimisation.

    Adaptive query execution splits a skewed partition only if both inputs come directly from a shuffle. A plain
    join with an aggregate grouped by the same keys reuses that aggregate's partitioning, sending all rows of
    a hot key to one task. Null-safe keys hash differently, which forces a separate shuffle of each input.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], share: float | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with regular keys, each small enough for one task, and rows with hot keys.

    A key is hot if it has more than ``HOT_KEY_ROWS`` rows or, if ``share`` is set, more than that fraction of all
    rows. Only the ``MAX_HOT_KEYS`` largest are selected, so they can be broadcast regardless of input size; any
    key excluded by this limit has at most ``1 / MAX_HOT_KEYS`` of all rows. ``df`` is read several times, so it
    should be materialised.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_n_rows"))
    threshold = (
        HOT_KEY_ROWS
        if share is None
        else key_counts.agg(F.sum("_n_rows") * share).scalar()
    )
    candidates = key_counts.filter(F.col("_n_rows") > threshold)
    hot_keys = F.broadcast(
        checkpoint(
            candidates.orderBy(F.desc("_n_rows")).limit(MAX_HOT_KEYS).select(*keys)
        )
    )
    return join_on(df, hot_keys, keys, "left_anti"), join_on(
        df, hot_keys, keys, "left_semi"
    )


class KeySet:
    """The join keys of an incremental batch, with statistics computed once for lookups in a much larger table.

    Keys that fit in ``MAX_BROADCAST_BYTES`` are broadcast to avoid shuffling the table; larger sets use a shuffle
    join. The range of the leading key column is pushed down to the table scan, which skips old files as long as
    IDs increase over time. ``df`` is read several times, so it should be materialised.
    """

    def __init__(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        self._names = list(key_cols)
        self._rows = df
        self.leading = leading_key = self._names[0]
        supports_range = isinstance(
            df.schema[leading_key].dataType, (LongType, StringType)
        )
        string_keys_sql = ", ".join(f"CAST({name} AS STRING)" for name in self._names)
        stats = df.selectExpr(
            "count(*) AS n_rows",
            f"coalesce(sum(octet_length(concat_ws('', {string_keys_sql}))), 0) AS n_bytes",
            f"count({leading_key}) AS n_filled",
            *(
                [f"min({leading_key}) AS low", f"max({leading_key}) AS high"]
                if supports_range
                else []
            ),
        ).first()
        self.is_empty = stats.n_rows == 0
        self._is_small = (
            stats.n_bytes + stats.n_rows * _BYTES_PER_HASHED_ROW <= MAX_BROADCAST_BYTES
        )
        self._in_range = F.lit(True)
        if supports_range and stats.n_filled == stats.n_rows:
            self._in_range = F.col(leading_key).between(stats.low, stats.high)

    def within_range(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to the range of the leading key column, if a range is available."""
        return table.filter(self._in_range)

    def matching(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is in this set."""
        return join_on(self.within_range(table), self._keys(), self._names, "left_semi")

    def not_matching(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is not in this set."""
        return join_on(table, self._keys(), self._names, "left_anti")

    def known_in(self, table: DataFrame) -> DataFrame:
        """Return distinct keys of ``table`` for an anti-join, including at least all those shared with the batch."""
        existing_keys = table.select(*self._names)
        if self._is_small:
            return F.broadcast(self.matching(existing_keys).distinct())
        return self.within_range(existing_keys).distinct()

    def _keys(self) -> DataFrame:
        keys = self._rows.select(*self._names)
        return F.broadcast(keys) if self._is_small else keys.distinct()
