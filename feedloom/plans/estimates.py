"""Approximate queries using mergeable sketches that each task builds independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import month_of
from feedloom.operators.frames import with_partition_group
from feedloom.plans.fieldwork import completion_seconds
from feedloom.plans.ratings import read_non_null_ratings
from feedloom.sinks.exports import export_parquet
from feedloom.sources.tables import read_table
from feedloom.workspace import new_temp_path

# 2^14 registers take at most 16 KiB and give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# The count error is at most 3.5 / _TRACKED_PHRASES of all occurrences.
_TRACKED_PHRASES = 10_000


def approx_distinct_tickets(
    spark: SparkSession, data_dir: str, sketches_dir: str | None = None
) -> DataFrame:
    """Estimate distinct rated tickets by country and month, with totals marked by null grouping columns.

    One HyperLogLog sketch per country and month is stored in ``sketches_dir``. The totals are unions of the
    stored sketches, so a ticket that appears in several groups is counted once.
    """
    sketches_df = (
        read_non_null_ratings(spark, data_dir, "country", "mscw_dttm")
        .filter("ticket_id <> ''")
        .groupBy("country", month_of("mscw_dttm").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("ticket_id", _HLL_PRECISION).alias("tickets"),
        )
    )
    stored_sketches_df = export_parquet(
        sketches_df, sketches_dir or new_temp_path(spark, "ticket-sketches")
    )
    return stored_sketches_df.cube("country", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("tickets")).alias("approx_tickets"),
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 completion times per survey and overall (null ``survey_id``)."""
    durations_df = (
        read_table(spark, data_dir, "answer_store")
        .filter("finish_date >= start_date")
        .select("survey_id", "id", "start_date", "finish_date")
        .distinct()
        .select("survey_id", completion_seconds())
    )
    quantiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        durations_df.rollup("survey_id")
        .agg(F.count("*").alias("n_durations"), quantiles.alias("q"))
        .selectExpr(
            "survey_id",
            "n_durations",
            "q[0] AS p50_seconds",
            "q[1] AS p90_seconds",
            "q[2] AS p99_seconds",
        )
    )


def approx_frequent_answers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find frequent phrases that make up at least ``min_share`` of the free-text answers.

    A frequent-items sketch avoids shuffling rare answers by phrase. The threshold is ``min_share`` minus
    the sketch's maximum error, which prevents false negatives.
    """
    threshold = max(min_share - 3.5 / _TRACKED_PHRASES, 1 / _TRACKED_PHRASES)
    occurrences_df = (
        read_table(spark, data_dir, "answer_store")
        .filter("trim(answer_text) <> ''")
        .selectExpr("id", "question_id", "lower(trim(answer_text)) AS phrase")
        .distinct()
    )
    # Merge sketches in two stages so that no single task has to merge them all.
    sketch = F.expr(f"approx_top_k_accumulate(phrase, {_TRACKED_PHRASES}) AS sketch")
    sketches_df = (
        with_partition_group(occurrences_df)
        .groupBy("lane")
        .agg(sketch, F.count("*").alias("n"))
    )
    merged_sketch_sql = f"approx_top_k_combine(sketch, {_TRACKED_PHRASES})"
    return (
        # Spark cannot combine zero sketches; grouping by a constant skips the aggregation on empty input.
        sketches_df.groupBy(F.lit("all"))
        .agg(
            F.expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {int(1 / threshold)}) AS top"
            ),
            F.sum("n").alias("n"),
        )
        .selectExpr("n", "inline(top) AS (phrase, approx_count)")
        .filter(F.col("approx_count") >= F.col("n") * threshold)
        .drop("n")
    )


QUERIES = (approx_distinct_tickets, approx_duration_quantiles, approx_frequent_answers)
