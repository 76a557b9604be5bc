"""Maintenance queries that deduplicate the target tables or prepare them for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.records import RATING_QUESTION, get_answer
from feedloom.functions.times import epoch_to_timestamp, descending_time_key
from feedloom.loading.mappings import ReportMapping
from feedloom.operators.joins import join_on, split_hot_keys
from feedloom.operators.ordered import (
    collapse_runs,
    descending_sort_keys,
    add_row_number,
)
from feedloom.operators.picking import get_earliest_deliveries
from feedloom.schemas import ANSWER_STORE, REPORT_SORT_KEYS, RATING_STORE, REPORT_SCHEMA
from feedloom.sinks.exports import export_parquet, read_ordered_csv, write_ordered_csv
from feedloom.sinks.table import ParquetTable
from feedloom.sources.tables import read_table, create_working_copy
from feedloom.workspace import checkpoint, new_temp_path


def compact_ratings(table: ParquetTable) -> DataFrame:
    """Keep and return the latest row per response with ``n_copies``, breaking ties by the lowest string values."""
    value_columns = [name for name in RATING_STORE.schema.names if name != "id"]
    sort_key = F.struct(
        F.isnull("mscw_dttm"), descending_time_key("mscw_dttm"), *value_columns
    )
    latest = (
        table.read()
        .groupBy("id")
        .agg(F.min(sort_key).alias("kept"), F.count("*").alias("n_copies"))
    )
    return table.replace(
        latest.select("id", *[f"kept.{name}" for name in value_columns], "n_copies")
    )


def repair_answers(table: ParquetTable) -> DataFrame:
    """Keep the distinct rows of each response's latest version by finish time and return them with ``n_copies``."""
    regular_rows, hot_key_rows = split_hot_keys(table.read(), ["id"])
    return table.replace(
        _repair_regular_keys(regular_rows).unionByName(_repair_hot_keys(hot_key_rows))
    )


def _repair_regular_keys(df: DataFrame) -> DataFrame:
    """Drop outdated versions and duplicates in one shuffle by id, where a response's rows compress well together."""
    value_columns = [name for name in df.columns if name not in ("id", "finish_date")]
    latest_first_window = Window.partitionBy("id").orderBy(
        F.desc_nulls_last("finish_date"), *value_columns
    )
    running_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    duplicates_window = latest_first_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    ranked = df.withColumns(
        {
            "last_finish": F.max("finish_date").over(running_window),
            "place": F.row_number().over(running_window),
            "n_copies": F.count("*").over(duplicates_window),
        }
    )
    # The n duplicates of a row have consecutive row numbers, exactly one of which is a multiple of n.
    return ranked.filter("finish_date <=> last_finish AND place % n_copies = 0").drop(
        "last_finish", "place"
    )


def _repair_hot_keys(df: DataFrame) -> DataFrame:
    """Repair a bounded number of skewed ids across all tasks, pre-aggregating duplicates before the shuffle."""
    latest_versions = df.groupBy("id").agg(F.max("finish_date").alias("finish_date"))
    current = join_on(
        df, F.broadcast(latest_versions), ["id", "finish_date"], "left_semi"
    )
    return current.groupBy(*ANSWER_STORE.schema.names).agg(
        F.count("*").alias("n_copies")
    )


def rating_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a copy of the rating table with one row per response."""
    return compact_ratings(create_working_copy(spark, data_dir, "rating_store"))


def answer_store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a copy of the answer table without duplicate rows or outdated versions."""
    return repair_answers(create_working_copy(spark, data_dir, "answer_store"))


def report_log_export(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    after_batch: int | None = None,
) -> DataFrame:
    """Export the report log as ordered CSV files for a spreadsheet and return the lines read back from them.

    With ``after_batch``, only later batches are exported, for appending to a sheet that contains the earlier ones.
    Line numbers are then offset to match their position in that sheet.
    """
    output_dir = export_dir or new_temp_path(spark, "report-csv")
    lines = read_table(spark, data_dir, "report_log")
    line_offset = 0
    if after_batch is not None:
        line_offset = lines.filter(F.col("batch_id") <= after_batch).count()
        lines = lines.filter(F.col("batch_id") > after_batch)
    write_ordered_csv(lines, REPORT_SORT_KEYS, REPORT_SCHEMA.names, output_dir)
    return read_ordered_csv(spark, output_dir, REPORT_SCHEMA).withColumn(
        "line_number", F.col("line_number") + line_offset
    )


def import_report(report: ParquetTable, csv_location: str) -> DataFrame:
    """Seed an empty report with a headerless spreadsheet CSV as its first batch, so later loads append after it."""
    if not report.is_empty():
        raise ValueError(f"{report.location} already holds a report.")
    lines = read_ordered_csv(
        report.spark, csv_location, REPORT_SCHEMA, any_line_end=True
    )
    return ReportMapping().append(
        lines.selectExpr("*", "line_number AS arrival_id", "0 AS pos"), report
    )


def responses_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each questionnaire response a zero-based pagination offset within its survey, newest first."""
    responses = get_earliest_deliveries(
        read_table(spark, data_dir, "nested_responses"), "survey_id", "start_date"
    )
    sort_keys = [*descending_sort_keys("start_date"), *descending_sort_keys("id")]
    return add_row_number(
        checkpoint(responses), ["survey_id"], sort_keys, "place"
    ).select(
        "id",
        "survey_id",
        F.expr("place - 1 AS record_offset"),
        "start_date",
        epoch_to_timestamp("start_date").alias("started_at"),
    )


def response_change_history(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each rating form, with a validity period for each version.

    A delivery starts a new version if its status, submission time or rating differs from the previous delivery.
    """
    deliveries = read_table(spark, data_dir, "keyed_responses").withColumn(
        "rating", get_answer(RATING_QUESTION)
    )
    tracked_columns = ["status", "date_submitted", "rating"]
    versions = checkpoint(
        collapse_runs(
            deliveries,
            ["id"],
            ["delivery_id"],
            tracked_columns,
            F.min_by("received_at", "delivery_id").alias("valid_from"),
            F.count("*").alias("n_copies"),
        )
    )
    next_versions = versions.filter("run > 1").selectExpr(
        "id", "run - 1 AS run", "valid_from AS valid_to"
    )
    history = versions.join(next_versions, ["id", "run"], "left").selectExpr(
        "id",
        "CAST(run AS INT) AS version",
        *tracked_columns,
        "valid_from",
        "valid_to",
        "n_copies",
    )
    return export_parquet(
        history, history_dir or new_temp_path(spark, "change-history")
    )


QUERIES = (
    rating_store_compact,
    answer_store_repair,
    report_log_export,
    responses_newest_first,
    response_change_history,
)
