"""Compute weights that make months comparable despite different country and weekday distributions.

Uses raking (iterative proportional fitting): each month's weights are scaled alternately to its country and
weekday targets. The fit runs on aggregated counts, with at most seven cells per month and country.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import day_of, month_of
from feedloom.operators.joins import join_on
from feedloom.plans.ratings import read_distinct_ratings, rating_counts
from feedloom.schemas import DATE, DOUBLE, INT, LONG, TEXT, struct
from feedloom.workspace import checkpoint, written

MAX_CELLS_PER_TASK = 100_000
_MARGINS = ("country", "weekday")
_WEIGHTS_SCHEMA = struct(
    month=DATE, country=TEXT, weekday=INT, n_ratings=LONG, n_bad=LONG, weight=DOUBLE
)


def raking_weights(
    spark: SparkSession,
    data_dir: str,
    n_passes: int = 20,
    max_cells_per_task: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Weight each month's ratings to match the overall country and weekday distributions.

    Each month is fitted in a single task, unless any month has more than ``max_cells_per_task`` cells.
    """
    weekday = F.weekday(day_of("mscw_dttm")) + 1
    counts = checkpoint(
        read_distinct_ratings(spark, data_dir, "country", "mscw_dttm")
        .groupBy(
            month_of("mscw_dttm").alias("month"), "country", weekday.alias("weekday")
        )
        .agg(*rating_counts())
    )
    cells = counts
    for margin in _MARGINS:
        cells = join_on(
            cells,
            counts.groupBy(margin).agg(F.sum("n_ratings").alias(f"{margin}_total")),
            [margin],
        )
    within_task_limit = (
        counts.groupBy("month")
        .count()
        .where(F.col("count") > max_cells_per_task)
        .isEmpty()
    )
    return (
        _rake_with_pandas(cells, n_passes)
        if within_task_limit
        else _rake_with_joins(cells, n_passes)
    )


def _rake_with_pandas(cells: DataFrame, n_passes: int) -> DataFrame:
    def rake_month(month_pdf: pd.DataFrame) -> pd.DataFrame:
        counts = month_pdf["n_ratings"].to_numpy(dtype=float)
        margins = []
        for margin in _MARGINS:
            _, first_indices, levels = np.unique(
                month_pdf[margin], return_index=True, return_inverse=True
            )
            totals = month_pdf[f"{margin}_total"].to_numpy(dtype=float)[first_indices]
            margins.append((levels, counts.sum() * totals / totals.sum()))
        weights = np.ones(len(month_pdf))
        for levels, targets in margins * n_passes:
            weights *= (targets / np.bincount(levels, weights * counts))[levels]
        return month_pdf.assign(weight=weights)[_WEIGHTS_SCHEMA.names]

    return cells.groupBy("month").applyInPandas(rake_month, _WEIGHTS_SCHEMA)


def _rake_with_joins(cells: DataFrame, n_passes: int) -> DataFrame:
    weighted = cells.withColumn("weight", F.lit(1.0))
    for margin in _MARGINS:
        levels = cells.groupBy("month", margin, f"{margin}_total").agg(
            F.sum("n_ratings").alias("n")
        )
        rates = levels.groupBy("month").agg(
            F.expr(f"sum(n) / sum({margin}_total) AS {margin}_rate")
        )
        weighted = join_on(weighted, rates, ["month"])
    for margin in _MARGINS * n_passes:
        weighted = written(weighted)
        marginals = weighted.groupBy("month", margin).agg(
            F.expr("sum(weight * n_ratings) AS reached")
        )
        scaled_weight = F.expr(f"weight * {margin}_total * {margin}_rate / reached")
        weighted = (
            join_on(weighted, marginals, ["month", margin])
            .withColumn("weight", scaled_weight)
            .drop("reached")
        )
    return weighted.select(*_WEIGHTS_SCHEMA.names)


QUERIES = (raking_weights,)
