"""Streaming counts that are corrected when a response is edited."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.records import (
    RATING_QUESTION,
    get_answer,
    is_bad,
    is_complete,
    get_selected_option_names,
)
from feedloom.functions.times import desk_time, hour_of
from feedloom.operators.joins import KeySet
from feedloom.operators.picking import get_latest_deliveries
from feedloom.sinks.table import ParquetTable
from feedloom.streaming.job import StreamJob
from feedloom.streaming.replay import Replay
from feedloom.workspace import staged


def build_counts_job(
    deliveries: DataFrame, contributions: Column, keys: Sequence[str], folder: str
) -> StreamJob:
    """Build a job that maintains sums over the latest version of each response, regardless of arrival order.

    ``contributions`` is what one version adds: an array of structs holding the ``keys`` and then the measures, the
    first of which counts the response. A ledger records each response's contributions. Each batch looks up its
    responses there, retracts the contributions of superseded versions, and updates only the affected counts.
    """
    spark = deliveries.sparkSession
    versions = deliveries.select("id", "delivery_id", contributions.alias("tallies"))
    ledger = ParquetTable(spark, f"{folder}/ledger", versions.schema, compacted_by="id")
    counts_schema = versions.schema["tallies"].dataType.elementType
    counts = ParquetTable(
        spark, f"{folder}/counts", counts_schema, compacted_by=keys[0]
    )
    measures = [name for name in counts.schema.names if name not in keys]
    sums = [F.sum(name).alias(name) for name in measures]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        history = (
            ledger.read()
            if ledger.is_empty()
            else KeySet(batch, ["id"]).matching(ledger.read())
        )
        previous = get_latest_deliveries(history, "tallies").toDF(
            "id", "old_delivery_id", "old_tallies"
        )
        joined = get_latest_deliveries(batch, "tallies").join(previous, "id", "left")
        with staged(
            spark,
            joined.filter("old_delivery_id IS NULL OR delivery_id > old_delivery_id"),
        ) as updates:
            if not counts.has_batch(batch_id):
                retractions = updates.select(F.inline("old_tallies")).selectExpr(
                    *keys, *[f"-{n}" for n in measures]
                )
                deltas = updates.select(F.inline("tallies")).union(retractions)
                affected_keys = KeySet(deltas, keys)
                new_counts = (
                    affected_keys.matching(counts.read())
                    .unionByName(deltas)
                    .groupBy(*keys)
                    .agg(*sums)
                )
                counts.merge(
                    new_counts.filter(f"{measures[0]} > 0"), affected_keys, batch_id
                )
            # Write the ledger last so that a batch retried before this point recomputes the same deltas.
            ledger.append(updates)

    return StreamJob(versions, process_batch, counts, folder)


def keep_hourly_ratings(deliveries: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains total and bad rating counts per hour and country."""
    rating = get_answer(RATING_QUESTION)
    hour_start = hour_of(desk_time("date_submitted"))
    contribution = F.struct(
        hour_start.alias("hour_start"),
        "country",
        F.expr("1L AS n_ratings"),
        is_bad(rating).cast("long").alias("n_bad"),
    )
    is_valid = is_complete() & rating.isNotNull() & hour_start.isNotNull()
    return build_counts_job(
        deliveries,
        F.when(is_valid, F.array(contribution)),
        ["hour_start", "country"],
        folder,
    )


def keep_option_counts(deliveries: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains vote counts per survey option, both overall and for finished responses."""

    def build_votes(entry: Column) -> Column:
        return F.transform(
            F.array_compact(get_selected_option_names(entry)),
            lambda name: F.struct(
                "survey_id",
                entry["question_id"].alias("question_id"),
                name.alias("option_name"),
                F.lit(1).cast("long").alias("n_votes"),
                F.isnotnull("finish_date").cast("long").alias("n_finished"),
            ),
        )

    entries = F.filter("answer", lambda entry: entry["question_id"].isNotNull())
    contributions = F.array_distinct(
        F.flatten(F.array_compact(F.transform(entries, build_votes)))
    )
    return build_counts_job(
        deliveries, contributions, ["survey_id", "question_id", "option_name"], folder
    )


def stream_hourly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating forms into hourly counts per country, and return the final counts."""
    replay = Replay(spark, data_dir)
    return replay.run(
        keep_hourly_ratings(replay.stream("keyed_responses"), replay.folder)
    )


def stream_option_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the questionnaires into vote counts per option, and return the final counts."""
    replay = Replay(spark, data_dir)
    return replay.run(
        keep_option_counts(replay.stream("nested_responses"), replay.folder)
    )


QUERIES = (stream_hourly_ratings, stream_option_counts)
