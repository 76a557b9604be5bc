"""Individual load steps exposed as queries, for inspecting intermediate results when debugging a load."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import records, text, times
from feedloom.loading import cursors
from feedloom.loading.files import get_file_status
from feedloom.loading.jobs import RunContext, Targets
from feedloom.loading.mappings import AnswerMapping, RatingMapping, ReportMapping
from feedloom.operators import frames, unnest
from feedloom.operators.checks import reject_reason, split_rejects, build_length_checks
from feedloom.operators.joins import join_on
from feedloom.operators.ordered import add_row_number
from feedloom.operators.picking import first_per_key
from feedloom.plans.loads import RUN_DATE, WEEK_SECONDS, create_load_on_copy
from feedloom.plans.reshaping import JOIN_FLAT_TABLES_SQL, split_responses
from feedloom.schemas import (
    FEEDS,
    KEYED_FEED,
    REPORT_SORT_KEYS,
    NESTED_FEED,
    RATING_STORE,
    REPORT_SCHEMA,
    Feed,
)
from feedloom.sinks.database import DatabaseTable, embedded_database
from feedloom.sources import pages
from feedloom.sources.files import compute_download_metadata
from feedloom.sources.tables import read_table
from feedloom.streaming.loads import replay_load
from feedloom.workspace import checkpoint, new_temp_path

MONTHLY_RATINGS_SQL = """
    SELECT YEAR(mscw_dttm) AS load_year, MONTH(mscw_dttm) AS load_month, COUNT(*) AS n_rows, MAX(mscw_dttm) AS newest
    FROM rating_store WHERE mscw_dttm IS NOT NULL GROUP BY YEAR(mscw_dttm), MONTH(mscw_dttm)
"""


def _read_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_responses")


def _read_questionnaires(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nested_responses")


def _read_question_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return unnest.explode_answers(_read_questionnaires(spark, data_dir), "delivery_id")


def _read_landed_records(
    spark: SparkSession, data_dir: str, feed: Feed, *fields: str
) -> DataFrame:
    decoded = pages.decode_pages(
        pages.read_pages(spark, data_dir, feed), feed, fields or None
    )
    return pages.explode_records(decoded, "fetch_id")


def _select_with_derived(df: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    return df.select(*columns, *[expr.alias(name) for name, expr in derived.items()])


# Cursor lookup


def max_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum cursor value of the rating table and of the answer table, as strings."""
    return frames.union_batches(
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS target", f"STRING(max({column})) AS dttm"
        )
        for name, column in (
            ("rating_store", "mscw_dttm"),
            ("answer_store", "start_date"),
        )
    )


def last_row_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the report log's last row alongside the log's maximum timestamp."""
    max_timestamp = F.max(times.source_time("date_submitted"))
    return _select_with_derived(
        read_table(spark, data_dir, "report_log"),
        dttm=cursors.last_line_time(),
        newest=max_timestamp,
    )


def report_log_scan(
    spark: SparkSession, data_dir: str, column: str = "date_submitted"
) -> DataFrame:
    """Read one column of the report log with line numbers."""
    report_log = add_row_number(
        read_table(spark, data_dir, "report_log"), [], REPORT_SORT_KEYS, "line_number"
    )
    return report_log.select("line_number", column)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report log rows per batch."""
    return (
        read_table(spark, data_dir, "report_log")
        .groupBy("batch_id")
        .agg(F.count("*").alias("n"))
    )


def jdbc_query_scan(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    statement: str = MONTHLY_RATINGS_SQL,
) -> DataFrame:
    """Run a SQL query against the rating table over JDBC.

    The database at ``url`` is never modified. Without a URL, the ratings are first copied into an embedded database.
    """
    with nullcontext(url) if url else embedded_database(spark) as jdbc_url:
        table = DatabaseTable(spark, jdbc_url, RATING_STORE.name, RATING_STORE)
        if not url:
            valid_ratings, _ = split_rejects(
                read_table(spark, data_dir, "rating_store"),
                build_length_checks(RATING_STORE.widths),
            )
            table.append(valid_ratings)
        result = table.query(statement)
        return checkpoint(result.toDF(*map(str.lower, result.columns)))


# Timestamp parsing and formatting


def slice_cursor_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report log row's timestamp string for use in a request URL."""
    report_log = read_table(spark, data_dir, "report_log")
    return _select_with_derived(
        report_log,
        *REPORT_SORT_KEYS,
        date_from=times.format_cursor_text("date_submitted"),
    )


def format_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each survey's latest stored start time for a request body and for a request URL."""
    latest_start = times.epoch_to_timestamp(F.max("start_date"))
    cursor_columns = times.format_cursor(latest_start, " ").alias(
        "in_body"
    ), times.format_cursor(latest_start, "+").alias("in_url")
    return (
        read_table(spark, data_dir, "answer_store")
        .groupBy("survey_id")
        .agg(*cursor_columns)
    )


def date_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored rating's timestamp into date and time of day."""
    date_part, time_part = times.split_date_time("mscw_dttm")
    return _select_with_derived(
        read_table(spark, data_dir, "rating_store"),
        "id",
        day=date_part,
        clock=time_part,
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each questionnaire's start and finish from epoch values to UTC timestamps."""
    started_at, finished_at = map(
        times.epoch_to_timestamp, ("start_date", "finish_date")
    )
    return _select_with_derived(
        _read_questionnaires(spark, data_dir),
        "delivery_id",
        started_at=started_at,
        finished_at=finished_at,
    )


def split_timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each form's timestamp string into date, time and time zone without validating it."""
    date_part, time_part, zone_part = times.split_timestamp_text("date_submitted")
    return _select_with_derived(
        _read_forms(spark, data_dir),
        "delivery_id",
        day=date_part,
        clock=time_part,
        zone=zone_part,
    )


def compose_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each form's date and time into a timestamp, or null if they are invalid."""
    parts = split_timestamp_text(spark, data_dir)
    return _select_with_derived(
        parts, "delivery_id", submitted_at=times.compose_timestamp("day", "clock")
    )


def shift_hours(
    spark: SparkSession, data_dir: str, hours: int = times.DESK_SHIFT_HOURS
) -> DataFrame:
    """Shift each form's timestamp to the help desk's local time."""
    return compose_timestamp(spark, data_dir).withColumn(
        "mscw_dttm", times.shift_hours("submitted_at", hours)
    )


# Page parsing


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported total, record count and any parse error for each landed page of both feeds."""
    return frames.union_batches(
        pages.decode_pages(
            pages.read_pages(spark, data_dir, feed), feed, ["id"]
        ).selectExpr(
            f"'{feed.name}' AS feed", "fetch_id", "total", "n_records", "fault"
        )
        for feed in FEEDS
    )


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed pages into one row per questionnaire, with its fetch ID and position."""
    return _read_landed_records(
        spark,
        data_dir,
        NESTED_FEED,
        "id",
        "survey_id",
        "start_date",
        "finish_date",
        "status",
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the forms from landed pages with those delivered individually."""
    fields = ("id", "status", "date_submitted")
    delivered = _read_forms(spark, data_dir).select("delivery_id", *fields)
    return frames.union_batches(
        [_read_landed_records(spark, data_dir, KEYED_FEED, *fields), delivered]
    )


def order_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the delivered questionnaires newest first, matching the source API's order."""
    questionnaires = _read_questionnaires(spark, data_dir).select(
        "start_date", "id", "delivery_id", "survey_id"
    )
    return questionnaires.orderBy(F.desc("start_date"), F.desc("id"), "delivery_id")


# Filtering and transforming rating forms


def select_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-level and nested form fields that the loads use."""
    answers = {
        f"q{number}": records.get_answer(number) for number in ("22", "28", "31", "30")
    }
    top_level_columns = (
        "delivery_id",
        "id",
        "status",
        "date_submitted",
        "country",
        "city",
    )
    return _select_with_derived(
        _read_forms(spark, data_dir),
        *top_level_columns,
        ticket=records.get_ticket_variable(),
        **answers,
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected form fields with descriptive names for the answer columns."""
    column_mapping = {
        "q22": "survey",
        "q28": "reason",
        "q31": "solved",
        "q30": "comment",
    }
    return select_paths(spark, data_dir).withColumnsRenamed(column_mapping)


def filter_completed(
    spark: SparkSession, data_dir: str, status: str = records.COMPLETE
) -> DataFrame:
    """Filter to completed forms."""
    return select_paths(spark, data_dir).filter(records.is_complete(status))


def filter_answer(
    spark: SparkSession, data_dir: str, rating: str = records.BAD_RATING
) -> DataFrame:
    """Filter to forms that exactly match the given rating."""
    return select_paths(spark, data_dir).filter(F.col("q22") == rating)


def filter_since(
    spark: SparkSession, data_dir: str, inclusive: bool = True
) -> DataFrame:
    """Filter to forms submitted since the rating table's cursor."""
    cursor = (
        read_table(spark, data_dir, "rating_store")
        .selectExpr("STRING(max(mscw_dttm))")
        .first()[0]
    )
    return cursors.filter_since(
        shift_hours(spark, data_dir), "mscw_dttm", cursor, inclusive=inclusive
    )


def split_ticket_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticket variable on every underscore, as the report load does."""
    ticket, agent = text.split_ticket_tokens("ticket")
    return _select_with_derived(
        select_paths(spark, data_dir),
        "delivery_id",
        "ticket",
        ticket_number=ticket,
        agent=agent,
    )


def split_ticket_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticket variable on the first underscore, as the rating load does."""
    ticket, agent = text.split_ticket_once("ticket")
    return _select_with_derived(
        select_paths(spark, data_dir),
        "delivery_id",
        "ticket",
        ticket_id=ticket,
        agent_name=agent,
    )


def stamp_load_date(
    spark: SparkSession, data_dir: str, run_date: date | None = RUN_DATE
) -> DataFrame:
    """Add the run date to the bad ratings as ``load_date``."""
    return filter_answer(spark, data_dir).withColumn(
        "load_date", times.load_date(run_date)
    )


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the bad ratings and their load date to the report schema, filling missing columns with nulls."""
    return frames.align_columns(stamp_load_date(spark, data_dir), REPORT_SCHEMA)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every form to the rating table's schema, adding a rejection ``reason`` for invalid rows."""
    mapping = RatingMapping()
    return mapping.apply(_read_forms(spark, data_dir), "delivery_id").withColumn(
        "reason", reject_reason(mapping.checks())
    )


def response_facts(
    spark: SparkSession, data_dir: str, since: str | None = None
) -> DataFrame:
    """Transform the landed keyed pages into rating table rows, without deduplicating or accessing a target."""
    return RatingMapping().transform(
        _read_landed_records(spark, data_dir, KEYED_FEED), since
    )


# Flattening and joining questionnaires


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the array columns from the delivered questionnaires."""
    return _read_questionnaires(spark, data_dir).drop("additional_params", "answer")


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each question entry to one column per nested field, without exploding its options array."""
    entries = _read_questionnaires(spark, data_dir).selectExpr(
        "delivery_id", "posexplode(answer) AS (pos, entry)"
    )
    return frames.flatten_columns(
        entries.select("delivery_id", "pos", "entry.*"), separator="_"
    )


def explode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed pages into one row per question entry."""
    return unnest.explode_answers(
        _read_landed_records(spark, data_dir, NESTED_FEED, "id", "answer"),
        "fetch_id",
        "pos",
    ).drop("options")


def filter_has_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to question entries with a non-null options array, including empty arrays."""
    return (
        _read_question_entries(spark, data_dir)
        .filter("options IS NOT NULL")
        .drop("options")
    )


def explode_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per option, with its raw answer value and a ``selected`` flag."""
    return unnest.explode_options(
        _read_question_entries(spark, data_dir), "delivery_id"
    )


def filter_selected_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to selected options, keeping their raw answer values."""
    return explode_options(spark, data_dir).filter("selected").drop("selected")


def explode_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parameter, with its raw name and value."""
    return unnest.explode_params(_read_questionnaires(spark, data_dir), "delivery_id")


def first_param_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null value per response and parameter name, with its delivery ID and position."""
    params = unnest.get_non_null_params(_read_questionnaires(spark, data_dir))
    return first_per_key(params, ["answer_id", "name"], ["delivery_id", "pos"])


def pivot_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the owner and ticket parameters into columns for each response that has either."""
    return unnest.pivot_params(
        unnest.get_non_null_params(_read_questionnaires(spark, data_dir)),
        ["ownerid", "ticket"],
    )


def join_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the flattened responses to their owner and ticket parameters."""
    tables = split_responses(_read_questionnaires(spark, data_dir))
    return tables["responses"].join(
        tables["params"].withColumnRenamed("answer_id", "id"), "id", "left"
    )


def join_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the flattened responses to their question entries."""
    tables = split_responses(_read_questionnaires(spark, data_dir))
    return tables["responses"].join(
        tables["questions"].withColumnRenamed("answer_id", "id"), "id", "left"
    )


def join_selected_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the flattened question entries to their selected options."""
    tables = split_responses(_read_questionnaires(spark, data_dir))
    return tables["questions"].join(
        tables["options"], ["answer_id", "question_id"], "left"
    )


def sql_over_frames(
    spark: SparkSession, data_dir: str, statement: str = JOIN_FLAT_TABLES_SQL
) -> DataFrame:
    """Run SQL over the four flattened tables without persisting them."""
    return spark.sql(
        statement, **split_responses(_read_questionnaires(spark, data_dir))
    )


def answers_long(
    spark: SparkSession, data_dir: str, since: str | None = None
) -> DataFrame:
    """Transform the landed nested pages into answer table rows, without deduplicating or accessing a target."""
    return AnswerMapping().transform(
        _read_landed_records(spark, data_dir, NESTED_FEED), since
    )


# Writing


def typed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the answer table by appending every valid delivered questionnaire, and read it back."""
    load = Targets(spark, new_temp_path(spark, "targets")).load(AnswerMapping())
    return load.append_all(_read_questionnaires(spark, data_dir))


def report_log_append(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append the delivered bad ratings to a copy of the report log, and return all rows with their sort keys."""
    load = create_load_on_copy(spark, data_dir, ReportMapping(run_date))
    load.append_all(_read_forms(spark, data_dir))
    return load.target.read()


def incremental_load(
    spark: SparkSession, data_dir: str, lookback_seconds: int = WEEK_SECONDS
) -> DataFrame:
    """Append new delivered forms to a copy of the rating table, applying a lookback window to its cursor."""
    return create_load_on_copy(
        spark, data_dir, RatingMapping(), lookback_seconds
    ).append_new(_read_forms(spark, data_dir))


def incremental_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered questionnaires into a copy of the answer table, and return the appended rows."""
    return replay_load(spark, data_dir, "nested_responses", AnswerMapping())


def manifest_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest path's download URL and content to store, or its last status code and error."""
    table_names = ("file_manifest", "link_replies", "download_replies")
    manifest, link_replies, downloads = (
        read_table(spark, data_dir, name) for name in table_names
    )
    status = get_file_status(
        manifest, link_replies, compute_download_metadata(downloads)
    )
    fetched = join_on(
        status,
        downloads.select("download_id", "href", "content"),
        ["download_id"],
        "left",
    )
    return fetched.select("path", "href", "status_code", "content", "error")


def binary_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested files and return the file failures table."""
    targets = Targets(spark, new_temp_path(spark, "targets"))
    RunContext(data_dir, targets, RUN_DATE).load_files()
    return targets.file_failures.read()


QUERIES = (
    max_cursor,
    last_row_cursor,
    report_log_scan,
    row_counts,
    jdbc_query_scan,
    slice_cursor_text,
    format_cursor,
    date_time_parts,
    epoch_to_timestamp,
    split_timestamp_text,
    compose_timestamp,
    shift_hours,
    decode_pages,
    explode_records,
    union_batches,
    order_responses,
    select_paths,
    rename_columns,
    filter_completed,
    filter_answer,
    filter_since,
    split_ticket_tokens,
    split_ticket_once,
    stamp_load_date,
    align_columns,
    conform_types,
    response_facts,
    drop_columns,
    flatten_records,
    explode_answers,
    filter_has_options,
    explode_options,
    filter_selected_options,
    explode_params,
    first_param_value,
    pivot_params,
    join_params,
    join_answers,
    join_selected_options,
    sql_over_frames,
    answers_long,
    typed_append,
    report_log_append,
    incremental_load,
    incremental_stream,
    manifest_fetch,
    binary_sink,
)
