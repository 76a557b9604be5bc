"""Separate agent effects from country effects on the share of bad ratings.

The model is a ridge regression with one effect per agent and one per country. Given the country effects, each
agent's effect has a closed form, so only a system with one equation per country is left to solve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.joins import join_on
from feedloom.plans.ratings import read_distinct_ratings, rating_counts
from feedloom.workspace import checkpoint, written

MAX_DIRECT_COUNTRIES = 512
_TOLERANCE = 1e-11


def adjusted_agent_scores(
    spark: SparkSession,
    data_dir: str,
    penalty: float = 10.0,
    max_direct_countries: int = MAX_DIRECT_COUNTRIES,
) -> DataFrame:
    """Estimate each agent's country-adjusted share of bad ratings, shrinking small samples toward the mean.

    The system is solved directly for up to ``max_direct_countries`` countries, and iteratively beyond that.
    """
    ratings = read_distinct_ratings(spark, data_dir, "agent_name", "country")
    counts = checkpoint(ratings.groupBy("agent_name", "country").agg(*rating_counts()))
    mean, n_countries = counts.selectExpr(
        "coalesce(sum(n_bad) / sum(n_ratings), 0)", "count(DISTINCT country)"
    ).first()
    cells = counts.withColumn("excess", F.col("n_bad") - F.col("n_ratings") * mean)
    solve = (
        _solve_directly
        if 0 < n_countries <= max_direct_countries
        else _solve_iteratively
    )
    agent_effect = F.expr("sum(excess - n_ratings * effect)") / (
        F.sum("n_ratings") + penalty
    )
    return (
        join_on(cells, solve(cells, penalty), ["country"])
        .groupBy("agent_name")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.expr("sum(n_bad) / sum(n_ratings) AS raw_share"),
            (agent_effect + mean).alias("adjusted_share"),
        )
    )


def _solve_directly(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve for each country's ``effect`` on the driver, using a small dense system summed across partitions."""
    countries = sorted(
        row.country for row in cells.select("country").distinct().collect()
    )
    size = len(countries)

    def build_partial_system(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        system = np.zeros((size, size + 1))
        for batch in batches:
            records = batch["served"].flatten()
            idx = pc.list_parent_indices(batch["served"]), pc.index_in(
                records.field("country"), pa.array(countries)
            )
            counts, excess = np.zeros((2, len(batch), size))
            counts[idx], excess[idx] = records.field("n_ratings"), records.field(
                "excess"
            )
            weights = counts / (counts.sum(axis=1, keepdims=True) + penalty)
            system[:, :size] += np.diag(counts.sum(axis=0)) - weights.T @ counts
            system[:, size] += excess.sum(axis=0) - weights.T @ excess.sum(axis=1)
        nonzero_idx = np.flatnonzero(system)
        yield pa.record_batch({"place": nonzero_idx, "value": system.flat[nonzero_idx]})

    entries = (
        cells.groupBy("agent_name")
        .agg(F.collect_list(F.struct("country", "n_ratings", "excess")).alias("served"))
        .mapInArrow(build_partial_system, "place bigint, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    augmented_matrix = np.zeros((size, size + 1))
    for flat_idx, value in entries.collect():
        augmented_matrix.flat[flat_idx] = value
    effects = np.linalg.solve(
        augmented_matrix[:, :size] + penalty * np.eye(size), augmented_matrix[:, size]
    )
    return cells.sparkSession.createDataFrame(
        pa.table({"country": countries, "effect": effects})
    )


def _solve_iteratively(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve for the country effects by preconditioned conjugate gradients, keeping all vectors in DataFrames."""

    def partial_out_agents(amounts: DataFrame, output_col: str) -> DataFrame:
        """Sum ``amount`` per country after subtracting the agent effects."""
        effects = amounts.groupBy("agent_name").agg(
            (F.sum("amount") / (F.sum("n_ratings") + penalty)).alias("taken")
        )
        adjusted_sum = F.expr(f"sum(amount - n_ratings * taken) AS {output_col}")
        return (
            join_on(amounts, effects, ["agent_name"])
            .groupBy("country")
            .agg(adjusted_sum)
        )

    def compute_residual_error(vectors: DataFrame) -> float:
        return vectors.selectExpr(
            "coalesce(sum(residual * residual / scale), 0)"
        ).first()[0]

    scales = cells.groupBy("country").agg((F.sum("n_ratings") + penalty).alias("scale"))
    state = partial_out_agents(
        cells.withColumnRenamed("excess", "amount"), "residual"
    ).join(scales, "country")
    state = checkpoint(
        state.selectExpr("*", "0D AS effect", "residual / scale AS direction")
    )
    error = initial_error = compute_residual_error(state)
    while error > _TOLERANCE**2 * initial_error:
        with_direction = join_on(
            cells, state.select("country", "direction"), ["country"]
        )
        responses = partial_out_agents(
            with_direction.selectExpr("*", "n_ratings * direction AS amount"),
            "response",
        )
        penalised = F.col("response") + F.col("direction") * penalty
        state = written(
            join_on(state, responses, ["country"]).withColumn("response", penalised)
        )
        step_size = error / state.selectExpr("sum(direction * response)").first()[0]
        state = state.withColumns(
            {
                "effect": F.col("effect") + F.col("direction") * step_size,
                "residual": F.col("residual") - F.col("response") * step_size,
            }
        ).drop("response")
        previous_error = error
        error = compute_residual_error(state)
        scaled_direction = F.col("direction") * (error / previous_error)
        state = state.withColumn(
            "direction", F.expr("residual / scale") + scaled_direction
        )
    return state.select("country", "effect")


QUERIES = (adjusted_agent_scores,)
