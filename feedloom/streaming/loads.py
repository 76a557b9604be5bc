"""Streaming loads. The checkpoint replaces the cursor, so late-arriving responses are also loaded."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.loading.load import Load
from feedloom.loading.mappings import (
    AnswerMapping,
    RatingMapping,
    RecordMapping,
    ReportMapping,
)
from feedloom.operators.frames import repartition_if_needed
from feedloom.plans.loads import RUN_DATE, create_load_on_copy
from feedloom.schemas import REPORT_SCHEMA
from feedloom.streaming.job import StreamJob
from feedloom.streaming.replay import Replay


def build_load_job(stream: DataFrame, load: Load) -> StreamJob:
    """Build an idempotent job that appends each batch's responses that are not yet in the target.

    The first version of a response is kept, so a batch must not hold rows that arrived before the previous batch's.
    """
    unbounded_load = replace(load, lookback_seconds=None)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        unbounded_load.append_new(
            repartition_if_needed(batch, "fetch_id")
            if "body" in batch.columns
            else batch
        )

    return StreamJob(stream, process_batch, load.target, load.folder)


def stream_response_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream keyed pages into a copy of the rating table, and return the appended rows."""
    return replay_load(spark, data_dir, "keyed_pages", RatingMapping())


def stream_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream nested pages into a copy of the long-format answer table, and return the appended rows."""
    return replay_load(spark, data_dir, "nested_pages", AnswerMapping())


def stream_negative_feedback(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream deduplicated bad ratings into a copy of the cumulative report, and return the appended rows."""
    appended = replay_load(
        spark, data_dir, "keyed_responses", ReportMapping(run_date, needs_time=False)
    )
    return appended.select(*REPORT_SCHEMA.names)


def replay_load(
    spark: SparkSession, data_dir: str, source_table: str, mapping: RecordMapping
) -> DataFrame:
    """Replay a table of pages or deliveries into a copy of the mapping's target, and return the appended rows."""
    load = create_load_on_copy(spark, data_dir, mapping)
    initial_version = load.target.version()
    replay = Replay(spark, data_dir)
    replay.run(build_load_job(replay.stream(source_table), load))
    return load.target.appended_since(initial_version)


QUERIES = (stream_response_facts, stream_answers_long, stream_negative_feedback)
