"""Data quality audits for records that are rejected, missed or loaded incorrectly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.records import is_bad, is_complete
from feedloom.functions.text import as_integer
from feedloom.functions.times import (
    DESK_SHIFT_HOURS,
    DESK_UTC_OFFSET_HOURS,
    day_of,
    desk_time,
    seconds_between,
    shift_hours,
    split_timestamp_text,
    zone_offset_hours,
)
from feedloom.loading.mappings import AnswerMapping, RatingMapping
from feedloom.operators.checks import list_violations
from feedloom.operators.frames import union_batches
from feedloom.operators.ordered import running_max, add_running_aggregates
from feedloom.operators.picking import get_earliest_deliveries, get_latest_deliveries
from feedloom.operators.spans import events_to_spans, merge_spans
from feedloom.sources.tables import read_table
from feedloom.workspace import checkpoint

LOOKBACK_SECONDS = (0, 3_600, 86_400, 604_800, 2_592_000)


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List target schema violations per delivery and column, using the same checks as the loads."""
    return union_batches(
        list_violations(
            mapping.apply(
                read_table(spark, data_dir, mapping.feed.responses_table), "delivery_id"
            ),
            mapping.checks(),
            f"'{mapping.feed.name}' AS feed",
            "delivery_id",
        )
        for mapping in (RatingMapping(), AnswerMapping())
    )


def missed_by_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses that were never loaded and are older than the cursor, so incremental loads will skip them."""
    keyed_df = read_table(spark, data_dir, "keyed_responses").filter(is_complete())
    keyed_df = keyed_df.select(
        as_integer("id").alias("id"), desk_time("date_submitted").alias("mscw_dttm")
    )
    nested_df = read_table(spark, data_dir, "nested_responses")
    return _find_missed_responses(
        "keyed", keyed_df, read_table(spark, data_dir, "rating_store"), "mscw_dttm"
    ).unionByName(
        _find_missed_responses(
            "nested",
            nested_df,
            read_table(spark, data_dir, "answer_store"),
            "start_date",
        )
    )


def _find_missed_responses(
    feed_name: str, deliveries_df: DataFrame, target_df: DataFrame, time_col: str
) -> DataFrame:
    cursor = target_df.agg(F.max(time_col)).scalar()
    delivery_stats_df = deliveries_df.groupBy("id").agg(
        F.count(time_col).alias("n_copies"), F.max(time_col).alias("newest")
    )
    return (
        delivery_stats_df.filter(F.isnotnull("id") & (F.col("newest") < cursor))
        .join(target_df.select("id").distinct(), "id", "left_anti")
        .select(
            F.lit(feed_name).alias("feed"),
            "id",
            "n_copies",
            F.try_subtract(cursor, "newest").cast("bigint").alias("seconds_behind"),
        )
    )


def lookback_coverage(
    spark: SparkSession, data_dir: str, lookbacks: Sequence[int] = LOOKBACK_SECONDS
) -> DataFrame:
    """Count the late-arriving responses that a start-time cursor would miss for each lookback window.

    A response is missed if, on arrival, its start time is more than the lookback behind the latest one seen.
    """
    started_df = read_table(spark, data_dir, "nested_responses").filter(
        "start_date IS NOT NULL"
    )
    responses_df = checkpoint(
        get_earliest_deliveries(started_df, "survey_id", "start_date").drop("id")
    )
    lag_sql = "CAST(cursor AS DECIMAL(20)) - start_date"
    missed_count_aggs = [
        F.expr(
            f"struct({seconds:d}L AS lookback_seconds, count_if({lag_sql} > {seconds:d}) AS n_missed)"
        )
        for seconds in lookbacks
    ]
    return (
        add_running_aggregates(
            responses_df, [], ["delivery_id"], cursor=running_max("start_date")
        )
        .groupBy("survey_id")
        .agg(
            F.count("*").alias("n_responses"),
            F.array(*missed_count_aggs).alias("outcomes"),
        )
        .selectExpr("*", "inline(outcomes)")
        .select("survey_id", "lookback_seconds", "n_responses", "n_missed")
        .withColumn("missed_share", F.expr("n_missed / n_responses"))
    )


def report_fact_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the report log with the bad ratings in the rating table, by id.

    An id matches if both sides have a row with the same ticket and agent. The report truncates agent names
    at the first underscore, so the table's names are truncated too. The two sides are unioned and counted
    rather than joined, since an id may be duplicated on both.
    """
    report_df = read_table(spark, data_dir, "report_log").filter("id IS NOT NULL")
    facts_df = read_table(spark, data_dir, "rating_store").filter(is_bad("survey"))
    combined_df = report_df.selectExpr(
        "id", "ticket_number", "agent", "1 AS n_report", "0 AS n_facts"
    ).union(
        facts_df.selectExpr(
            "CAST(id AS STRING)",
            "ticket_id",
            "substring_index(agent_name, '_', 1)",
            "0",
            "1",
        )
    )
    count_aggs = [
        F.sum("n_report").alias("n_report"),
        F.sum("n_facts").alias("n_facts"),
    ]
    match_status_sql = """
        CASE
            WHEN sum(n_facts) = 0 THEN 'only_report'
            WHEN sum(n_report) = 0 THEN 'only_facts'
            WHEN bool_or(n_report > 0 AND n_facts > 0) THEN 'match'
            ELSE 'differs'
        END AS verdict
    """
    return (
        combined_df.groupBy("id", "ticket_number", "agent")
        .agg(*count_aggs)
        .groupBy("id")
        .agg(*count_aggs, F.expr(match_status_sql))
    )


def zone_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error in the loads' fixed offset and the number of misdated ratings, per day and time zone."""
    forms_df = get_latest_deliveries(
        read_table(spark, data_dir, "keyed_responses"), "status", "date_submitted"
    )
    _, _, zone = split_timestamp_text("date_submitted")
    offset_error_hours = zone_offset_hours("zone") + (
        DESK_SHIFT_HOURS - DESK_UTC_OFFSET_HOURS
    )
    corrected_day = day_of(F.expr("loaded_at - make_dt_interval(0, hours_late)"))
    return (
        forms_df.filter(is_complete())
        .select(zone.alias("zone"), desk_time("date_submitted").alias("loaded_at"))
        .filter("loaded_at IS NOT NULL")
        .withColumns(
            {"loaded_day": day_of("loaded_at"), "hours_late": offset_error_hours}
        )
        .groupBy("loaded_day", "zone")
        .agg(
            F.count("*").alias("n_responses"),
            F.max("hours_late").alias("hours_late"),
            F.sum((corrected_day != F.col("loaded_day")).cast("int")).alias(
                "n_wrong_day"
            ),
        )
    )


def load_gaps(
    spark: SparkSession, data_dir: str, gap_threshold_hours: int = 6
) -> DataFrame:
    """Find time gaps in the rating table and the timestamp to backfill from, in the feed's time zone.

    Ratings are pre-aggregated to a few rows per day, so only those rows need a global sort.
    """
    spans_df = merge_spans(
        events_to_spans(read_table(spark, data_dir, "rating_store"), [], "mscw_dttm"),
        [],
        gap_threshold_hours,
    )
    gaps_df = spans_df.select(
        F.col("ended_at").alias("gap_start"),
        F.lead("started_at").over(Window.orderBy("started_at")).alias("gap_end"),
    )
    return gaps_df.filter("gap_end IS NOT NULL").withColumns(
        {
            "gap_seconds": seconds_between("gap_start", "gap_end"),
            "reload_from": shift_hours("gap_start", -DESK_SHIFT_HOURS),
        }
    )


QUERIES = (
    contract_violations,
    missed_by_cursor,
    lookback_coverage,
    report_fact_reconcile,
    zone_shift_audit,
    load_gaps,
)
