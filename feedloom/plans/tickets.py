"""Ticket-level queries over ratings, questionnaires and reopened tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.records import is_bad
from feedloom.functions.times import (
    DESK_UTC_OFFSET_HOURS,
    epoch_to_timestamp,
    seconds_between,
    shift_hours,
)
from feedloom.operators.components import connected_components
from feedloom.operators.joins import join_on
from feedloom.operators.ordered import as_of_join
from feedloom.operators.unnest import get_non_null_params
from feedloom.plans.ratings import read_non_null_ratings, rating_counts
from feedloom.sources.tables import read_table
from feedloom.workspace import checkpoint


def ticket_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings per ticket, including the recovery time from its first bad rating to the next better one."""
    ratings = read_non_null_ratings(spark, data_dir, "survey", "mscw_dttm").filter(
        "ticket_id <> ''"
    )
    ratings = ratings.withColumn("is_bad", is_bad("survey"))
    sort_key = F.struct("mscw_dttm", "id", "survey")
    first_bad_at = F.expr("min(mscw_dttm) FILTER (WHERE is_bad) AS first_bad_at")
    tickets = (
        ratings.distinct()
        .groupBy("ticket_id")
        .agg(
            *rating_counts(),
            F.count_distinct("agent_name").alias("n_agents"),
            F.min(sort_key)["survey"].alias("first_rating"),
            F.max(sort_key)["survey"].alias("last_rating"),
            first_bad_at,
        )
    )
    first_bad_times = ratings.filter("is_bad").groupBy("ticket_id").agg(first_bad_at)
    recovery_times = (
        join_on(ratings.filter("NOT is_bad"), first_bad_times, ["ticket_id"])
        .filter("mscw_dttm > first_bad_at")
        .groupBy("ticket_id")
        .agg(
            F.min(seconds_between("first_bad_at", "mscw_dttm")).alias(
                "recovery_seconds"
            )
        )
    )
    return tickets.join(recovery_times, "ticket_id", "left")


def ticket_feedback_match(
    spark: SparkSession, data_dir: str, max_days: int = 30
) -> DataFrame:
    """As-of join each questionnaire to its ticket's latest rating within ``max_days`` before its start time."""
    questionnaires = (
        read_table(spark, data_dir, "answer_store")
        .filter("start_date IS NOT NULL AND ticket_value <> ''")
        .select("id", "ticket_value", "start_date")
        .distinct()
        .withColumn(
            "at", shift_hours(epoch_to_timestamp("start_date"), DESK_UTC_OFFSET_HOURS)
        )
    )
    ratings = read_non_null_ratings(spark, data_dir, "survey", "ticket_id").selectExpr(
        "ticket_id AS ticket_value", "mscw_dttm AS at", "id", "survey"
    )
    matched = as_of_join(
        checkpoint(questionnaires),
        ratings,
        ["ticket_value"],
        "at",
        ["id", "survey"],
        "latest",
    )
    with_recent_rating = matched.withColumn(
        "latest",
        F.expr(f"if(latest.at >= at - INTERVAL {max_days:d} DAYS, latest, NULL)"),
    )
    return with_recent_rating.selectExpr(
        "id",
        "ticket_value",
        "start_date",
        "latest.id AS rating_id",
        "latest.survey AS rating",
        "latest.at AS rated_at",
    )


def linked_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reopened tickets into cases: the connected components of tickets that share a response.

    Each response adds an edge from each of its tickets to its minimum ticket, which avoids generating all pairs.
    """
    params = get_non_null_params(read_table(spark, data_dir, "nested_responses"))
    response_tickets = checkpoint(
        params.filter("name = 'ticket' AND value <> ''")
        .selectExpr("answer_id", "value AS ticket")
        .distinct()
    )
    min_tickets = response_tickets.groupBy("answer_id").agg(
        F.min("ticket").alias("anchor")
    )
    edges = checkpoint(
        join_on(response_tickets, min_tickets, ["answer_id"]).drop("answer_id")
    )
    components = connected_components(edges).toDF("ticket", "case_ticket")
    tickets = checkpoint(
        edges.groupBy("ticket")
        .agg(F.expr("count_if(ticket = anchor) AS n_anchored"))
        .join(components, "ticket", "left")
        .withColumn("case_ticket", F.coalesce("case_ticket", "ticket"))
    )
    case_sizes = tickets.groupBy("case_ticket").agg(
        F.count("*").alias("case_size"), F.sum("n_anchored").alias("case_responses")
    )
    return join_on(tickets.drop("n_anchored"), case_sizes, ["case_ticket"])


QUERIES = (ticket_rating_history, ticket_feedback_match, linked_ticket_groups)
