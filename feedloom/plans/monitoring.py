"""Operational monitoring queries for feed API health, delivery latency and stale target rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.records import is_complete
from feedloom.functions.times import (
    day_of,
    epoch_to_timestamp,
    seconds_between,
    parse_utc_timestamp,
    week_of,
)
from feedloom.loading.mappings import RatingMapping
from feedloom.operators.distributions import exact_percentiles
from feedloom.operators.frames import union_batches
from feedloom.operators.joins import join_on
from feedloom.operators.picking import get_earliest_deliveries, last_per_key
from feedloom.schemas import FEEDS, KEYED_FEED, NESTED_FEED, RATING_STORE
from feedloom.sources.pages import decode_pages, read_pages
from feedloom.sources.tables import read_table


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per feed and day by outcome to detect service degradation.

    Requests are dated by their first attempt. ``n_recovered`` counts those whose first attempt could not be
    parsed but a retry could, and ``n_unanswered`` counts those with no parseable attempt.
    """
    attempts = union_batches(
        decode_pages(read_pages(spark, data_dir, feed), feed, ["id"]).selectExpr(
            f"'{feed.name}' AS feed",
            "pull_id",
            f"{feed.request_column} AS request",
            "fetch_id",
            "fetched_at",
            "fault",
        )
        for feed in FEEDS
    )
    requests = attempts.groupBy("feed", "pull_id", "request").agg(
        day_of(F.min_by("fetched_at", "fetch_id")).alias("day"),
        F.count("*").alias("n_tries"),
        F.expr("min_by(fault IS NULL, fetch_id) AS at_once"),
        F.expr("bool_or(fault IS NULL) AS answered"),
    )
    return requests.groupBy("feed", "day").agg(
        F.count("*").alias("n_requests"),
        F.sum("n_tries").alias("n_tries"),
        F.expr("count_if(answered AND NOT at_once) AS n_recovered"),
        F.expr("count_if(NOT answered) AS n_unanswered"),
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency percentiles from response completion to first delivery, per feed and arrival week.

    This shows how long late-arriving data can change a past day's metrics. Forms with an unknown time zone
    are excluded.
    """
    finish_times = [
        (KEYED_FEED, F.when(is_complete(), parse_utc_timestamp("date_submitted"))),
        (NESTED_FEED, epoch_to_timestamp("finish_date")),
    ]
    delays = []
    for feed, end_ts in finish_times:
        finished = read_table(spark, data_dir, feed.responses_table).filter(
            end_ts.isNotNull()
        )
        week = week_of("received_at").alias("week_start")
        delay = seconds_between(end_ts, "received_at").alias("delay")
        delays.append(
            get_earliest_deliveries(finished, week, delay)
            .drop("id")
            .withColumn("feed", F.lit(feed.name))
        )
    percentiles = {"median_seconds": 50, "p99_seconds": 99, "max_seconds": 100}
    weekly_stats = exact_percentiles(
        union_batches(delays), ["feed", "week_start"], "delay", **percentiles
    )
    return weekly_stats.selectExpr(
        "feed", "week_start", "n_rows AS n_responses", *percentiles
    )


def stale_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored ratings that differ from their latest delivery. Append-only loads never correct these.

    A rating is 'withdrawn' if its latest delivery is no longer complete, and 'edited' if that delivery matches
    no stored row. A merge applies edits, but leaves withdrawn ratings for manual review.
    """
    value_columns = [name for name in RATING_STORE.schema.names if name != "id"]
    deliveries = RatingMapping().apply(
        read_table(spark, data_dir, "keyed_responses"), "delivery_id"
    )
    latest = last_per_key(
        deliveries.filter("id IS NOT NULL"), ["id"], ["delivery_id"]
    ).select(
        "id",
        "delivery_id",
        F.when(is_complete(), "edited").otherwise("withdrawn").alias("change"),
        F.struct(*value_columns).alias("delivered"),
    )
    is_current = F.bool_or(F.struct(*value_columns) == F.col("delivered"))
    return (
        join_on(read_table(spark, data_dir, "rating_store"), latest, ["id"])
        .groupBy("id", "delivery_id", "change")
        .agg(F.count("*").alias("n_stored"), is_current.alias("is_current"))
        .filter("NOT is_current")
        .drop("is_current")
    )


QUERIES = (feed_health, delivery_delays, stale_ratings)
