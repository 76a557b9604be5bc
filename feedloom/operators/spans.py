"""Sessionize events into spans of activity separated by inactivity gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.times import day_of, shift_hours


def events_to_spans(
    events_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Convert each event with a non-null time to a span with ``started_at``, ``ended_at`` and ``n_events``."""
    timestamped_df = events_df.filter(F.isnotnull(time_col))
    return timestamped_df.selectExpr(
        *keys, f"{time_col} AS started_at", f"{time_col} AS ended_at", "1L AS n_events"
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], max_gap_hours: int
) -> DataFrame:
    """Merge each key's spans that are at most ``max_gap_hours`` apart.

    Spans that start in the same time bucket of that length always belong together and are merged before the
    shuffle. The window therefore processes one row per key and bucket, even for hot keys.
    """
    span_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_events").alias("n_events"),
    ]
    epoch_hour = F.unix_date(day_of("started_at")).cast("long") * 24 + F.hour(
        "started_at"
    )
    buckets_df = spans_df.groupBy(
        *keys, F.floor(epoch_hour / max_gap_hours).alias("slot")
    ).agg(*span_aggs)

    key_window = Window.partitionBy(*keys).orderBy("slot")
    max_previous_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn(
            "after_pause",
            F.col("started_at") > shift_hours(max_previous_end, max_gap_hours),
        )
        .withColumn("span", F.count_if("after_pause").over(key_window))
        .groupBy(*keys, "span")
        .agg(*span_aggs)
        .drop("span")
    )
