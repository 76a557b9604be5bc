"""Running totals, row numbers and consecutive runs over groups that are too large for one task.

A window sends all rows of a key to one task. These operators range-partition the rows into blocks using randomly
sampled boundaries, so a hot key is spread over many blocks. Each block is scanned independently, and the
contribution of preceding blocks with the same key comes from one summary row per block. Sampling only affects
load balancing: any set of boundaries gives the same result.

Only a key that contains a boundary can span blocks, so there are at most two summary rows per boundary
regardless of input size. This bound makes the summaries safe to broadcast.

``order_by`` is ascending with nulls first. The input is read several times, so checkpoint it if it is expensive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedloom.operators.joins import join_on

_BLOCKS_PER_PARTITION = 16
_MAX_BLOCKS = 16_384


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over two row ranges can be combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum that treats nulls as zero."""
    return RunningAggregate(
        value, F.sum, lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def descending_sort_keys(column: Column | str) -> list[Column]:
    """Return sort keys that put an integer column in descending order, with nulls last."""
    return [F.isnull(column), F.bitwise_not(column)]


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over each key's rows up to and including the current row."""
    block_keys = [*keys, "_block"]
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    blocks_df = _assign_blocks(df, keys, order_by)
    prefix_aggs_df = (
        blocks_df.filter("_may_span")
        .groupBy(*block_keys)
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        .select(
            *block_keys,
            *[
                agg.aggregate(name).over(preceding_blocks_window).alias(f"_{name}")
                for name, agg in aggregates.items()
            ],
        )
    )
    local_aggs_df = blocks_df.withColumns(
        {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in aggregates.items()
        }
    )
    return join_on(
        local_aggs_df, F.broadcast(prefix_aggs_df), block_keys, "left"
    ).select(
        *df.columns,
        *[
            agg.combine(F.col(f"_{name}"), F.col(name)).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a consecutive, 1-based row number within each key."""
    return add_running_aggregates(df, keys, order_by, **{output_col: total(F.lit(1))})


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    *aggregates: Column,
    allow_gaps: bool = False,
) -> DataFrame:
    """Return one row per consecutive run of equal ``value_cols`` within a key, using null-safe equality.

    The result contains the keys, ``run`` (the 1-based run number within the key), the value columns and the
    ``aggregates`` over the run's rows. Rows that tie on ``order_by`` must have equal values.

    With ``allow_gaps``, run numbers still increase but may not be consecutive. This avoids counting each
    block's runs up front, so the rows are shuffled once instead of twice.
    """
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")

    value = F.struct(*value_cols)
    unsorted_df = _assign_blocks(df, keys, order_by)
    running_changes = F.count_if("_changed").over(running_window)
    flagged_df = unsorted_df.withColumn(
        "_changed", F.lag(value).over(block_window) != value
    )
    if allow_gaps:
        # Use the block's row count as the offset of its last change, so later blocks can derive it without a sort.
        after_last_change = (running_changes > 0) & (
            running_changes == F.count_if("_changed").over(full_block_window)
        )
        blocks_df = flagged_df.withColumn(
            "_changes",
            F.when(after_last_change, F.count("*").over(full_block_window)).otherwise(
                running_changes
            ),
        )
        summary_input_df = unsorted_df
        sort_key = F.struct(*order_by)
        total_changes = F.when(F.min(value) != F.max(value), F.count("*")).otherwise(0)
    else:
        blocks_df = flagged_df.withColumn("_changes", running_changes)
        summary_input_df = blocks_df
        sort_key = F.col("_changes")
        total_changes = F.max("_changes")

    starts_new_run = ~F.col("first_value").eqNullSafe(
        F.lag("last_value").over(cross_block_window)
    )
    cumulative_runs = F.sum(F.expr("changes + INT(opens_run)")).over(cross_block_window)
    first_runs_df = (
        summary_input_df.filter("_may_span")
        .groupBy(*block_keys)
        .agg(
            F.min_by(value, sort_key).alias("first_value"),
            F.max_by(value, sort_key).alias("last_value"),
            total_changes.alias("changes"),
        )
        .withColumn("opens_run", starts_new_run)
        .select(*block_keys, (cumulative_runs - F.col("changes")).alias("_first_run"))
    )
    return (
        join_on(blocks_df, F.broadcast(first_runs_df), block_keys, "left")
        .groupBy(
            *keys, F.expr("coalesce(_first_run, 1) + _changes AS run"), *value_cols
        )
        .agg(*aggregates)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys and an equal or earlier ``time_col``.

    The struct column ``output_col`` holds the matched row's time and ``value_cols``; ties go to the greatest
    values. Both sides are unioned and scanned in order, so candidate row pairs are never materialized.
    """
    candidates_df = right.filter(F.isnotnull(time_col)).select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_offer")
    )
    combined_df = left.unionByName(candidates_df, allowMissingColumns=True)
    matched_df = add_running_aggregates(
        combined_df,
        keys,
        [time_col, F.isnull("_offer")],
        **{output_col: running_max("_offer")},
    )
    return matched_df.filter("_offer IS NULL").drop("_offer")


def get_num_boundaries(spark: SparkSession) -> int:
    """Return the number of boundaries to sample, enough to balance randomly sized blocks across shuffle tasks."""
    return (
        min(
            _BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
            _MAX_BLOCKS,
        )
        - 1
    )


def _sample_boundaries(sort_keys_df: DataFrame) -> list[str]:
    """Return up to ``get_num_boundaries`` random rows, sorted, as JSON. Rows are downsampled before collection."""
    num_boundaries = get_num_boundaries(sort_keys_df.sparkSession)
    sampled_df = sort_keys_df.sample(
        min(2 * num_boundaries / max(sort_keys_df.count(), 1), 1.0), seed=0
    )
    boundaries_df = sampled_df.orderBy(F.rand(seed=1 << 40)).limit(num_boundaries)
    return boundaries_df.selectExpr(
        "transform(sort_array(collect_list(struct(*))), cut -> to_json(cut))"
    ).first()[0]


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's ``_block`` and a ``_may_span`` flag for keys that may span multiple blocks.

    Blocks are assigned by binary search, written as one projection per level of the search tree so that it
    compiles to plain comparisons. Rows with the same key can only be split by a boundary with that key.
    """
    sort_keys_df = df.select(*keys, *order_by).toDF(
        *[f"part_{i}" for i in range(len(keys) + len(order_by))]
    )
    boundaries = _sample_boundaries(sort_keys_df)

    at_or_after_boundary = F.expr("INT((_cut <= _place) IS TRUE)")
    same_key = " AND ".join(
        [
            "_cut IS NOT NULL",
            *[f"_cut.part_{i} <=> {key}" for i, key in enumerate(keys)],
        ]
    )
    search_step = {
        "_block": F.col("_block") * 2 + at_or_after_boundary,
        "_may_span": F.expr(f"_may_span OR ({same_key})"),
    }
    sort_key = F.struct(*keys, *order_by).cast(sort_keys_df.schema.toNullable())
    search_df = df.withColumns(
        {"_place": sort_key, "_block": F.lit(0), "_may_span": F.lit(False)}
    )
    for stride in (
        1 << power for power in reversed(range(len(boundaries).bit_length()))
    ):
        level_boundaries = F.from_json(
            F.lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"),
            ArrayType(sort_keys_df.schema),
        )
        search_df = search_df.withColumn(
            "_cut", F.get(level_boundaries, "_block")
        ).withColumns(search_step)
    # The generator blocks predicate pushdown, which would double the filter expression's size at each projection.
    return search_df.selectExpr(*df.columns, "inline(array(struct(_block, _may_span)))")
