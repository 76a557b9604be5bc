"""Exact quantiles and ranks, computed from value counts instead of individual rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.joins import join_on
from feedloom.operators.ordered import add_running_aggregates, total
from feedloom.workspace import checkpoint


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, **percents: int
) -> DataFrame:
    """Compute ``n_rows``, ``n_values`` (the non-null count) and one column per named percentile for each key.

    Uses the nearest-rank method: the smallest value whose cumulative share reaches the given percentage,
    without interpolation. Percentiles are null for keys with only null values.
    """
    counts = checkpoint(
        df.groupBy(*keys, value).agg(
            F.count("*").alias("n"), F.count(value).alias("filled")
        )
    )
    group_sizes = counts.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"), F.sum("filled").alias("n_values")
    )
    cumulative = add_running_aggregates(
        counts, keys, [value], at_or_below=total("filled")
    )
    percentiles = [
        F.expr(
            f"min({value}) FILTER (WHERE at_or_below * 100 >= n_values * {percent:d}) AS {name}"
        )
        for name, percent in percents.items()
    ]
    return (
        join_on(cumulative, group_sizes, keys)
        .groupBy(*keys, "n_rows", "n_values")
        .agg(*percentiles)
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add the descending rank of ``value`` within each key. Ties share a rank and leave gaps, as in SQL ``RANK``.

    Only each key's distinct values are sorted. This suits counts and ratios of counts, which have low
    cardinality even in very large datasets.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(value))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.zeroifnull(F.sum("count").over(preceding)) + 1
    ranks = (
        df.groupBy(*keys, value)
        .count()
        .select(*keys, value, rank.cast("int").alias(output_col))
    )
    return join_on(df, ranks, [*keys, value])
