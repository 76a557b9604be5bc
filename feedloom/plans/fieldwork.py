"""Survey fieldwork queries: completion rates, completion times and response quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.records import (
    get_entry_options,
    get_entry_text,
    get_first_param,
    is_selected,
)
from feedloom.functions.times import epoch_to_timestamp, week_of
from feedloom.operators.distributions import exact_percentiles
from feedloom.operators.joins import join_on
from feedloom.operators.picking import get_latest_deliveries
from feedloom.sources.tables import read_table
from feedloom.workspace import checkpoint


def completion_seconds() -> Column:
    """Return a response's duration in seconds, or null if it is unfinished or its finish precedes its start."""
    return F.expr(
        "if(finish_date >= start_date, try_subtract(finish_date, start_date), NULL) AS seconds"
    )


def survey_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report starts, completion rate and exact completion time percentiles per survey and week."""
    week_start = week_of(epoch_to_timestamp("start_date")).alias("week_start")
    deliveries = read_table(spark, data_dir, "nested_responses")
    responses = get_latest_deliveries(
        deliveries, "survey_id", week_start, completion_seconds()
    ).filter("week_start IS NOT NULL")
    weekly_stats = exact_percentiles(
        responses,
        ["survey_id", "week_start"],
        "seconds",
        median_seconds=50,
        p90_seconds=90,
    )
    return weekly_stats.selectExpr(
        "survey_id",
        "week_start",
        "n_rows AS n_started",
        "n_values AS n_finished",
        "n_values / n_rows AS finish_share",
        "median_seconds",
        "p90_seconds",
    )


def question_nonresponse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skip rate and drop-off count for each survey question."""

    def is_answered(entry: Column) -> Column:
        return F.exists(get_entry_options(entry), is_selected) | (
            F.trim(get_entry_text(entry)) != ""
        )

    responses = get_latest_deliveries(
        read_table(spark, data_dir, "nested_responses"),
        "survey_id",
        "finish_date",
        F.array_compact("answer.question_id").alias("shown"),
        F.filter("answer", is_answered)["question_id"].alias("answered"),
    )
    return (
        responses.selectExpr("*", "explode(array_distinct(shown)) AS question_id")
        .withColumn(
            "is_answered", F.expr("array_contains(answered, question_id) IS TRUE")
        )
        .groupBy("survey_id", "question_id")
        .agg(
            F.count("*").alias("n_shown"),
            F.count_if("is_answered").alias("n_answered"),
            F.expr("count_if(NOT is_answered) / count(*) AS skip_share"),
            F.expr(
                "count_if(finish_date IS NULL AND question_id = element_at(shown, -1)) AS n_stopped_here"
            ),
        )
    )


def suspect_responses(
    spark: SparkSession,
    data_dir: str,
    speed_factor: int = 3,
    min_straight_entries: int = 4,
) -> DataFrame:
    """Flag finished responses for speeding, straight-lining or repeat submission for the same ticket.

    Speeding means finishing more than ``speed_factor`` times as fast as the survey's median. Straight-lining means
    choosing the same option position in every single-selection entry, given at least ``min_straight_entries`` of them.
    """
    selections = F.transform(
        "answer", lambda entry: F.transform(get_entry_options(entry), is_selected)
    )
    single_selections = F.filter(
        selections, lambda flags: F.array_size(F.filter(flags, lambda flag: flag)) == 1
    )
    responses = checkpoint(
        get_latest_deliveries(
            read_table(spark, data_dir, "nested_responses"),
            "survey_id",
            "start_date",
            completion_seconds(),
            get_first_param("ticket").alias("ticket"),
            F.transform(
                single_selections, lambda flags: F.array_position(flags, True)
            ).alias("positions"),
        ).filter("seconds IS NOT NULL")
    )
    medians = exact_percentiles(responses, ["survey_id"], "seconds", median=50)
    repeated_tickets = (
        responses.filter("ticket <> ''")
        .groupBy("survey_id", "ticket")
        .agg(
            F.expr("min(struct(start_date, id)) AS first_sent"),
            F.count("*").alias("n_sent"),
        )
        .filter("n_sent > 1")
    )
    enriched = join_on(
        join_on(responses, medians, ["survey_id"]),
        repeated_tickets,
        ["survey_id", "ticket"],
        "left",
    )
    flagged = enriched.selectExpr(
        "id",
        "survey_id",
        "seconds",
        f"(try_multiply(seconds, {speed_factor:d}) < median) IS TRUE AS too_fast",
        f"(size(positions) >= {min_straight_entries:d} AND array_min(positions) = array_max(positions)) IS TRUE"
        " AS straight_line",
        "(first_sent.id <> id) IS TRUE AS repeat_ticket",
    )
    return flagged.filter("too_fast OR straight_line OR repeat_ticket")


QUERIES = (survey_completion, question_nonresponse, suspect_responses)
