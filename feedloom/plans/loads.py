"""Load jobs exposed as queries.

Each query runs against an isolated copy of its target in the shared directory and returns the rows it wrote, so it
is safe to run on any data directory. ``feedloom load`` runs the same loads against persistent targets.
"""

from __future__ import annotations

import uuid
from contextlib import closing, nullcontext
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import (
    DESK_SHIFT_HOURS,
    epoch_to_timestamp,
    format_cursor,
    shift_hours,
    null_if_out_of_range,
)
from feedloom.loading.cursors import last_line_time
from feedloom.loading.jobs import RunContext, Targets, run_jobs
from feedloom.loading.load import Load
from feedloom.loading.mappings import (
    AnswerMapping,
    RatingMapping,
    RecordMapping,
    ReportMapping,
)
from feedloom.operators.checks import split_rejects, build_length_checks
from feedloom.operators.frames import union_batches
from feedloom.operators.joins import join_on
from feedloom.schemas import (
    ANSWER_STORE,
    KEYED_FEED,
    NESTED_FEED,
    RATING_STORE,
    REPORT_LOG,
)
from feedloom.sinks.database import DatabaseTable, embedded_database
from feedloom.sources.pages import read_pages
from feedloom.sources.tables import read_table
from feedloom.workspace import checkpoint, new_temp_path

# A fixed run date keeps the query results deterministic.
RUN_DATE = date(2025, 1, 1)
WEEK_SECONDS = 7 * 24 * 3600


def create_load_on_copy(
    spark: SparkSession,
    data_dir: str,
    mapping: RecordMapping,
    lookback_seconds: int | None = 0,
) -> Load:
    """Create a load whose target starts as a copy of the table in ``data_dir``."""
    targets = Targets(spark, new_temp_path(spark, "targets")).start_from(
        data_dir, mapping.layout
    )
    return targets.load(mapping, lookback_seconds)


def negative_feedback_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append new negative ratings from landed pages to the report log, resuming from its last line."""
    load = create_load_on_copy(spark, data_dir, ReportMapping(run_date))
    return load.append_new(read_pages(spark, data_dir, KEYED_FEED))


def response_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new completed ratings from landed pages to the rating table, resuming from its latest timestamp."""
    return create_load_on_copy(spark, data_dir, RatingMapping()).append_new(
        read_pages(spark, data_dir, KEYED_FEED)
    )


def answers_long_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new responses from landed pages to the long-format answer table, resuming from its latest start time."""
    return create_load_on_copy(spark, data_dir, AnswerMapping()).append_new(
        read_pages(spark, data_dir, NESTED_FEED)
    )


def response_facts_plain_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all completed deliveries at or after the cursor, keeping duplicates so the rating table is a full log."""
    deliveries = read_table(spark, data_dir, "keyed_responses")
    return create_load_on_copy(spark, data_dir, RatingMapping()).append_all(deliveries)


def response_facts_first_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Create the rating table, partitioned by day, from all deliveries.

    With ``strict``, any invalid record fails the load before anything is published.
    """
    load = Targets(spark, new_temp_path(spark, "targets")).load(
        RatingMapping(), strict=strict
    )
    return load.append_new(read_table(spark, data_dir, "keyed_responses"))


def answers_long_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an answer table load after its newest half, resume it, and return the rows both attempts added.

    The first attempt advances the table's latest start time past the older half. The second resumes from the
    lower bound recorded by the first, so no response is skipped or duplicated.
    """
    load = create_load_on_copy(spark, data_dir, AnswerMapping())
    deliveries = read_table(spark, data_dir, "nested_responses")
    with closing(load.append_in_slices(deliveries, n_slices=2)) as first_attempt:
        newest_half = next(first_attempt)
    return newest_half.unionByName(load.append_new(deliveries))


def response_facts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and edited ratings into the rating table and return it with each row's ``origin``."""
    load = create_load_on_copy(spark, data_dir, RatingMapping(), lookback_seconds=None)
    return _merge_and_label(load, read_table(spark, data_dir, "keyed_responses"))


def answers_long_lookback_merge(
    spark: SparkSession, data_dir: str, lookback_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Upsert responses into the answer table using a lookback window and return it with each row's ``origin``.

    The cursor tracks start time, so responses finished or edited late would be missed without the lookback.
    """
    load = create_load_on_copy(spark, data_dir, AnswerMapping(), lookback_seconds)
    return _merge_and_label(load, read_table(spark, data_dir, "nested_responses"))


def scheduled_load_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run all four loads twice on the same input and report how many rows each run added.

    The second run reparses every page, so it adds no rows only if the loads are idempotent.
    """
    targets = Targets(spark, new_temp_path(spark, "targets"))
    context = RunContext(
        data_dir,
        targets.start_from(data_dir, REPORT_LOG, RATING_STORE, ANSWER_STORE),
        run_date,
    )
    run_jobs(context)
    run_jobs(replace(context, rereads=True))
    return (
        targets.job_runs.read()
        .groupBy("job")
        .agg(
            F.expr("min_by(rows_before, started_at) AS rows_before"),
            F.expr("min_by(rows_after - rows_before, started_at) AS rows_added"),
            F.expr("max_by(rows_after - rows_before, started_at) AS rows_added_again"),
            F.expr("max_by(rows_after, started_at) AS rows_after"),
        )
    )


def load_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's cursor in its feed's time zone, as a timestamp and formatted for the next API request."""
    cursors = [
        (REPORT_LOG, last_line_time(), "+"),
        (RATING_STORE, shift_hours(F.max("mscw_dttm"), -DESK_SHIFT_HOURS), "+"),
        (ANSWER_STORE, epoch_to_timestamp(F.max("start_date")), " "),
    ]
    return union_batches(
        read_table(spark, data_dir, layout.name).agg(
            F.lit(layout.name).alias("target"),
            F.count("*").alias("n_rows"),
            null_if_out_of_range(cursor_time).alias("cursor_time"),
            format_cursor(cursor_time, separator).alias("date_from"),
        )
        for layout, cursor_time, separator in cursors
    )


def database_append_and_query(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    first_load_before: str = "2024-06-01",
) -> DataFrame:
    """Append the ratings to a database table in two batches and read them back with the table's load cursor.

    A new table named ``ratings_`` plus eight random characters is always created, so no existing table is modified.
    Without a ``url``, an embedded in-process database is used, which only works with a local Spark session.
    """
    valid, rejected = split_rejects(
        read_table(spark, data_dir, "rating_store"),
        build_length_checks(RATING_STORE.widths),
    )
    rejected.write.parquet(new_temp_path(spark, "database-rejects"))
    in_first_load = (
        F.col("mscw_dttm") < F.lit(first_load_before).cast("timestamp_ntz")
    ).eqNullSafe(True)
    with nullcontext(url) if url else embedded_database(spark) as database_url:
        table = DatabaseTable(
            spark, database_url, f"ratings_{uuid.uuid4().hex[:8]}", RATING_STORE
        )
        table.append(valid.filter(in_first_load))
        table.append(valid.filter(~in_first_load))
        cursor = F.lit(table.greatest("mscw_dttm")).cast("timestamp_ntz")
        return checkpoint(table.read()).withColumn("cursor_dttm", cursor)


def _merge_and_label(load: Load, deliveries: DataFrame) -> DataFrame:
    """Merge ``deliveries`` into the target and label each row's ``origin`` as 'updated', 'inserted' or 'kept'."""
    existing_ids = (
        load.target.read()
        .select("id")
        .distinct()
        .withColumn("origin", F.lit("updated"))
    )
    changed = (
        load.merge(deliveries)
        .join(existing_ids, "id", "left")
        .fillna({"origin": "inserted"})
    )
    return join_on(load.target.read(), changed, ["id"], "left").fillna(
        {"origin": "kept"}
    )


QUERIES = (
    negative_feedback_report,
    response_facts_load,
    answers_long_load,
    response_facts_plain_append,
    response_facts_first_load,
    answers_long_restart,
    response_facts_upsert,
    answers_long_lookback_merge,
    scheduled_load_run,
    load_cursors,
    database_append_and_query,
)
