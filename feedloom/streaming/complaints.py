"""Streaming views of complaints (bad ratings): open complaints, bursts per agent, and follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.records import (
    RATING_QUESTION,
    REASON_QUESTION,
    get_answer,
    get_first_param,
    is_bad,
    is_complete,
    get_ticket_variable,
)
from feedloom.functions.text import split_ticket_once
from feedloom.functions.times import (
    DESK_UTC_OFFSET_HOURS,
    desk_time,
    epoch_to_timestamp,
    descending_time_key,
    shift_hours,
)
from feedloom.operators.frames import union_batches
from feedloom.operators.joins import KeySet, join_on
from feedloom.operators.ordered import running_min, add_running_aggregates, total
from feedloom.operators.picking import last_per_key
from feedloom.operators.spans import events_to_spans, merge_spans
from feedloom.schemas import LONG, TEXT, TIME, struct
from feedloom.sinks.table import ParquetTable
from feedloom.streaming.job import StreamJob, deduplicate_stream
from feedloom.streaming.replay import Replay
from feedloom.workspace import checkpoint, staged

OPEN_COMPLAINTS_SCHEMA = struct(
    ticket_id=TEXT, id=TEXT, agent_name=TEXT, reason=TEXT, rated_at=TIME
)
BURSTS_SCHEMA = struct(
    agent_name=TEXT, started_at=TIME, ended_at=TIME, n_complaints=LONG
)
FOLLOWUPS_SCHEMA = struct(
    id=TEXT, ticket_id=TEXT, rated_at=TIME, n_followups=LONG, first_followup_at=TIME
)


def extract_valid_ratings(deliveries: DataFrame) -> DataFrame:
    """Return the completed rating forms that have a rating and a valid timestamp."""
    ticket, agent = split_ticket_once(get_ticket_variable())
    ratings = deliveries.filter(is_complete()).select(
        "delivery_id",
        "id",
        ticket.alias("ticket_id"),
        agent.alias("agent_name"),
        get_answer(REASON_QUESTION).alias("reason"),
        desk_time("date_submitted").alias("rated_at"),
        is_bad(get_answer(RATING_QUESTION)).alias("is_bad"),
    )
    return ratings.filter("rated_at IS NOT NULL AND is_bad IS NOT NULL")


def keep_open_complaints(deliveries: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains a call-back list of tickets whose latest rating is bad.

    The state store holds every ticket's latest rating, including good ones, so a late-arriving older bad
    rating cannot reopen a ticket.
    """
    spark = deliveries.sparkSession
    table = ParquetTable(
        spark,
        f"{folder}/open_complaints",
        OPEN_COMPLAINTS_SCHEMA,
        compacted_by="ticket_id",
    )
    ratings = extract_valid_ratings(deliveries).filter("ticket_id <> ''")

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with staged(spark, batch) as latest_ratings:
            table.merge(
                latest_ratings.filter("is_bad"), KeySet(latest_ratings, ["ticket_id"])
            )

    return StreamJob(
        last_per_key(ratings, ["ticket_id"], ["rated_at", "delivery_id"]),
        process_batch,
        table,
        folder,
    )


def keep_complaint_bursts(
    deliveries: DataFrame, folder: str, gap_hours: int = 6
) -> StreamJob:
    """Build a job that sessionizes each agent's bad ratings into bursts, split by gaps of more than ``gap_hours``.

    New complaints are merged with stored bursts within that gap, so a late-arriving one can bridge two bursts.
    """
    spark = deliveries.sparkSession
    table = ParquetTable(
        spark, f"{folder}/bursts", BURSTS_SCHEMA, compacted_by="agent_name"
    )
    ratings = extract_valid_ratings(deliveries).filter("is_bad AND agent_name <> ''")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(spark, batch) as new:
            if table.has_batch(batch_id):
                return
            bounds = new.groupBy("agent_name").agg(
                shift_hours(F.min("rated_at"), -gap_hours).alias("low")
            )
            existing = (
                KeySet(new, ["agent_name"])
                .matching(table.read())
                .withColumnRenamed("n_complaints", "n_events")
            )
            candidates = (
                join_on(existing, bounds, ["agent_name"])
                .filter("ended_at >= low")
                .drop("low")
            )
            spans = checkpoint(
                candidates.unionByName(events_to_spans(new, ["agent_name"], "rated_at"))
            )
        bursts = merge_spans(spans, ["agent_name"], gap_hours).withColumnRenamed(
            "n_events", "n_complaints"
        )
        table.merge(bursts, KeySet(spans, ["agent_name", "started_at"]), batch_id)

    return StreamJob(
        deduplicate_stream(ratings.select("id", "agent_name", "rated_at")),
        process_batch,
        table,
        folder,
    )


def keep_complaint_followups(
    ratings: DataFrame, questionnaires: DataFrame, folder: str, hours: int = 72
) -> StreamJob:
    """Build a job that counts, for each bad rating, the questionnaires started on its ticket in the next ``hours``.

    Both feeds are appended to one events table, so either side may arrive first. Each batch recomputes only the
    complaints close in time to its own events on the same ticket. A stream-stream join would instead emit every
    pair for a high-volume ticket, and without a watermark could not report complaints that have no follow-up.
    """
    spark = ratings.sparkSession
    complaints = (
        extract_valid_ratings(ratings)
        .filter("is_bad")
        .selectExpr("ticket_id", "id", "rated_at AS at")
    )
    followup_starts = questionnaires.select(
        get_first_param("ticket").alias("ticket_id"),
        F.col("id").alias("followup_id"),
        shift_hours(epoch_to_timestamp("start_date"), DESK_UTC_OFFSET_HOURS).alias(
            "at"
        ),
    )
    event_stream = union_batches([complaints, followup_starts]).filter(
        "ticket_id <> '' AND at IS NOT NULL"
    )
    events = ParquetTable(
        spark, f"{folder}/events", event_stream.schema, compacted_by="ticket_id"
    )
    table = ParquetTable(
        spark, f"{folder}/followups", FOLLOWUPS_SCHEMA, compacted_by="ticket_id"
    )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        if not events.has_batch(batch_id):
            events.append(df.distinct(), batch_id)
        bounds = df.groupBy("ticket_id").agg(
            shift_hours(F.min("at"), -hours).alias("low"), F.max("at").alias("high")
        )
        candidates = join_on(
            KeySet(df, ["ticket_id"]).matching(events.read()), bounds, ["ticket_id"]
        ).filter(
            f"at BETWEEN low AND if(followup_id IS NULL, high, high + INTERVAL {hours:d} HOURS)"
        )
        counts = checkpoint(
            _count_followups(
                checkpoint(_build_sweep_points(candidates.drop("low", "high"), hours))
            )
        )
        table.merge(counts, KeySet(counts, ["ticket_id", "id", "rated_at"]))

    return StreamJob(event_stream, process_batch, table, folder)


def _build_sweep_points(events: DataFrame, hours: int) -> DataFrame:
    """Return the distinct events plus +1/-1 sweep-line points at the boundaries of each follow-up interval.

    A questionnaire follows up every complaint in the ``hours`` before its start. Overlapping intervals from
    multiple starts of the same questionnaire are merged to avoid double counting.
    """
    followup_keys = ["ticket_id", "followup_id"]
    start_spans = events_to_spans(
        events.filter("followup_id IS NOT NULL"), followup_keys, "at"
    )
    boundaries = merge_spans(start_spans, followup_keys, hours).selectExpr(
        "ticket_id",
        f"stack(2, ended_at, 1, started_at - INTERVAL {hours:d} HOURS, -1) AS (at, step)",
    )
    return union_batches([events.distinct().withColumn("step", F.lit(0)), boundaries])


def _count_followups(points: DataFrame) -> DataFrame:
    """Count each complaint's follow-ups using running aggregates per ticket in descending time order.

    Intervals are inclusive, so on ties complaints sort after +1 points and questionnaire starts, before -1 points.
    """
    sort_keys = [descending_time_key("at"), F.expr("-step"), F.isnull("followup_id")]
    next_start = running_min(F.expr("if(followup_id IS NULL, NULL, at)"))
    totals = add_running_aggregates(
        points,
        ["ticket_id"],
        sort_keys,
        n_followups=total("step"),
        next_start=next_start,
    )
    return totals.filter("step = 0 AND followup_id IS NULL").selectExpr(
        "id",
        "ticket_id",
        "at AS rated_at",
        "n_followups",
        "if(n_followups > 0, next_start, NULL) AS first_followup_at",
    )


def stream_open_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating forms into the call-back list, and return the tickets that are still open."""
    replay = Replay(spark, data_dir)
    return replay.run(
        keep_open_complaints(replay.stream("keyed_responses"), replay.folder)
    )


def stream_complaint_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating forms into bursts of complaints per agent, and return the final bursts."""
    replay = Replay(spark, data_dir)
    return replay.run(
        keep_complaint_bursts(replay.stream("keyed_responses"), replay.folder)
    )


def stream_complaint_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds, and return each complaint with its follow-up count and first follow-up time."""
    replay = Replay(spark, data_dir)
    streams = replay.stream("keyed_responses"), replay.stream("nested_responses")
    return replay.run(keep_complaint_followups(*streams, replay.folder))


QUERIES = (stream_open_complaints, stream_complaint_bursts, stream_complaint_followups)
