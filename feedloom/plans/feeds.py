"""Queries over the landed API pages: pagination, quarantine, completeness and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.documents import DOCUMENT, with_variant
from feedloom.functions.records import COMPLETE, RATING_QUESTION, get_answer
from feedloom.loading.load import QUARANTINE_SCHEMA
from feedloom.operators.frames import union_batches
from feedloom.operators.joins import join_on
from feedloom.schemas import FEEDS, KEYED_FEED, NESTED_FEED
from feedloom.sinks.table import ParquetTable
from feedloom.sources.numbered import PAGE_SIZE, plan_pages, scan_numbered
from feedloom.sources.offsets import scan_offsets
from feedloom.sources.pages import (
    check_pull_completeness,
    decode_pages,
    get_first_readable_replies,
    read_pages,
)
from feedloom.workspace import checkpoint, new_temp_path, written

_LEVELS_PER_PASS = 10
_JSON_TYPE = """
    CASE
        WHEN json_type IS NOT NULL THEN json_type
        WHEN members IS NOT NULL THEN 'object'
        WHEN elements IS NOT NULL THEN 'array'
        WHEN value IS NULL THEN 'null'
        ELSE decode(schema_of_variant(value), 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number')
    END
"""


def page_plan(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """List the expected pages for each pull of the keyed feed and flag those that have landed."""
    decoded = decode_pages(read_pages(spark, data_dir, KEYED_FEED), KEYED_FEED, ["id"])
    return plan_pages(
        checkpoint(get_first_readable_replies(decoded, KEYED_FEED)), page_size
    )


def paged_json_scan(
    spark: SparkSession,
    data_dir: str,
    since: str | None = "2024-09-25 00:00:00",
    status: str = COMPLETE,
    page_size: int = PAGE_SIZE,
    unanswered_dir: str | None = None,
) -> DataFrame:
    """Read the keyed feed's planned pages, keeping responses with ``status`` submitted at or after ``since``.

    Probe requests and planned pages with no readable reply are written to ``unanswered_dir``.
    """
    scan = scan_numbered(
        read_pages(spark, data_dir, KEYED_FEED), since, status, page_size
    )
    scan.unanswered.write.parquet(
        unanswered_dir or new_temp_path(spark, "unanswered-pages")
    )
    rating = get_answer(RATING_QUESTION).alias("rating")
    return scan.records.select(
        "pull_id", "page", "pos", "id", "date_submitted", "country", rating
    )


def offset_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested feed by offset, returning the records of complete pulls and one error row per stalled pull."""
    scan = scan_offsets(read_pages(spark, data_dir, NESTED_FEED), ["id", "start_date"])
    return union_batches([scan.records, scan.failures])


def page_quarantine(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine unreadable replies with their bodies, and report the reason and whether another attempt succeeded."""
    replies = checkpoint(
        union_batches(
            decode_pages(read_pages(spark, data_dir, feed), feed, ["id"]).selectExpr(
                f"'{feed.name}' AS feed",
                "fetch_id",
                "pull_id",
                f"{feed.request_column} AS request",
                "status_code",
                "fault AS reason",
                "if(fault IS NULL, NULL, body) AS body",
            )
            for feed in FEEDS
        )
    )
    unreadable = replies.filter("reason IS NOT NULL")
    quarantine = ParquetTable(
        spark, quarantine_dir or new_temp_path(spark, "quarantine"), QUARANTINE_SCHEMA
    )
    quarantine.append_missing(unreadable, ["fetch_id", "feed"])

    join_keys = ["feed", "pull_id", "request"]
    succeeded = (
        replies.filter("reason IS NULL")
        .selectExpr(*join_keys, "true AS recovered")
        .distinct()
    )
    return (
        join_on(unreadable, succeeded, join_keys, "left")
        .fillna({"recovered": False})
        .drop("request", "body")
    )


def pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pull's distinct response count with the total reported by the API."""
    return union_batches(
        check_pull_completeness(read_pages(spark, data_dir, feed), feed).selectExpr(
            f"'{feed.name}' AS feed", "*"
        )
        for feed in FEEDS
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type observed in the records, with first-seen and last-seen timestamps.

    Each body is parsed once and flattened level by level. One pass covers the feeds' current nesting depth.
    Deeper values are serialized to JSON for another pass, so any depth is supported.
    """
    pending = union_batches(
        with_variant(read_pages(spark, data_dir, feed)).selectExpr(
            f"'{feed.name}' AS feed",
            "1L AS n_values",
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
            "'' AS path",
            "STRING(NULL) AS json_type",
            f"explode(try_variant_get({DOCUMENT}, '$.{feed.list_field}', 'array<variant>')) AS value",
        )
        for feed in FEEDS
    )
    group_keys = ["feed", "path", "json_type"]
    aggregations = [F.sum("n_values"), F.min("first_seen"), F.max("last_seen")]
    columns = [*group_keys, "n_values", "first_seen", "last_seen"]
    pass_results = []
    while not pass_results or not pending.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            pending = _expand_json_containers(pending)
        # Keep only paths inside records that are JSON objects; these start with a dot.
        values = pending.filter("startswith(path, '.')").withColumn(
            "value", F.to_json("value")
        )
        pass_results.append(
            written(
                values.groupBy("value", *group_keys)
                .agg(*aggregations)
                .toDF("value", *columns)
            )
        )
        pending = (
            pass_results[-1]
            .filter("json_type IS NULL")
            .withColumn("value", F.parse_json("value"))
        )
    typed = (
        union_batches(pass_results)
        .filter("json_type IS NOT NULL")
        .withColumn("path", F.expr("substring(path, 2)"))
    )
    return typed.groupBy(*group_keys).agg(*aggregations).toDF(*columns)


def _expand_json_containers(df: DataFrame) -> DataFrame:
    """Replace each ``value`` with its ``json_type`` and add an untyped row per object member or array element."""
    passthrough_columns = ["feed", "n_values", "first_seen", "last_seen"]
    unpacked = df.selectExpr(
        "*",
        "try_cast(value AS map<string, variant>) AS members",
        "try_cast(value AS array<variant>) AS elements",
    ).selectExpr(
        *passthrough_columns,
        "path",
        f"{_JSON_TYPE} AS json_type",
        "map_keys(members) AS names",
        "concat(array(CAST(NULL AS VARIANT)), coalesce(map_values(members), elements)) AS itself_and_parts",
    )
    return unpacked.selectExpr(
        "*", "posexplode_outer(itself_and_parts) AS (pos, value)"
    ).selectExpr(
        *passthrough_columns,
        "if(pos > 0, concat(path, coalesce(concat('.', get(names, pos - 1)), '[]')), path) AS path",
        "if(pos > 0, NULL, json_type) AS json_type",
        "value",
    )


QUERIES = (
    page_plan,
    paged_json_scan,
    offset_json_scan,
    page_quarantine,
    pull_completeness,
    payload_schema_drift,
)
