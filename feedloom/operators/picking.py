"""Select the first, last or top N rows per key.

Each task reduces its own rows before the shuffle, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.frames import with_partition_group

_SMALL_TOP_N_LIMIT = 10


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _pick(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return _pick(df, keys, order_by, F.max_by)


def get_latest_deliveries(responses_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id``, ``delivery_id`` and the given columns from the latest delivery of each response."""
    return last_per_key(
        responses_df.select("id", "delivery_id", *columns), ["id"], ["delivery_id"]
    )


def get_earliest_deliveries(
    responses_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``id``, ``delivery_id`` and the given columns from the earliest delivery of each response."""
    return first_per_key(
        responses_df.select("id", "delivery_id", *columns), ["id"], ["delivery_id"]
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark applies the limit before the shuffle as long as it does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default. Large limits are applied in two stages,
    because the partial results from all tasks would still add up to a large number of rows.
    """

    def take_top_n(candidates_df: DataFrame, *group_cols: str) -> DataFrame:
        ranked_df = candidates_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(F.col(rank_col) <= limit)

    if limit > _SMALL_TOP_N_LIMIT:
        df = take_top_n(with_partition_group(df), *keys, "lane").drop("lane")
    return take_top_n(df, *keys)


def _pick(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order_by)).alias("_picked")
    )
    return deduplicated_df.selectExpr(
        *[name if name in keys else f"_picked.{name}" for name in df.columns]
    )
