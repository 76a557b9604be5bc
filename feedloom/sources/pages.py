"""Decode raw API pages from either feed.

A page is readable if its body is a single well-formed JSON object whose record list is an array, even an empty
one. The HTTP status is ignored because the services also return error bodies with status 200.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from feedloom.functions.documents import DOCUMENT, with_document
from feedloom.operators.frames import repartition_if_needed
from feedloom.schemas import LONG, Feed, struct
from feedloom.sources.tables import read_table
from feedloom.workspace import written


def read_pages(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw pages, repartitioning if needed so that parsing uses every core."""
    return repartition_if_needed(
        read_table(spark, data_dir, feed.pages_table), "fetch_id"
    )


def decode_pages(
    pages: DataFrame, feed: Feed, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse each page's JSON body and add the results as columns.

    ``total`` is the record count that the service reports for the whole pull, ``n_records`` is the count in
    this page, and ``records`` holds those records, optionally pruned to ``fields``. ``fault`` gives the reason
    a page is unreadable and is null for a readable one.
    """
    record_schema = (
        feed.record
        if fields is None
        else StructType([feed.record[name] for name in fields])
    )
    envelope_schema = struct(
        **{feed.total_field: LONG, feed.list_field: ArrayType(record_schema)}
    )
    records_col = f"{DOCUMENT}.{feed.list_field}"
    fault_expr = f"""
        CASE
            WHEN body IS NULL OR body = '' THEN 'no_body'
            WHEN {DOCUMENT} IS NULL THEN 'not_json'
            WHEN {records_col} IS NULL THEN 'no_records'
        END
    """
    return with_document(pages, envelope_schema).selectExpr(
        *pages.columns,
        f"{DOCUMENT}.{feed.total_field} AS total",
        f"array_size({records_col}) AS n_records",
        f"{records_col} AS records",
        f"{fault_expr} AS fault",
    )


def materialize_decoded_pages(
    pages: DataFrame, feed: Feed, fields: Sequence[str] | None = None
) -> DataFrame:
    """Decode pages once to shared storage, so envelope columns can be read without scanning the records."""
    return written(decode_pages(pages, feed, fields).drop("body"))


def get_first_readable_replies(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return each request with the ``fetch_id``, ``total`` and ``n_records`` of its first readable reply, if any."""
    reply = F.expr(
        "min_by(struct(fetch_id, total, n_records), if(fault IS NULL, fetch_id, NULL)) AS reply"
    )
    return (
        decoded.groupBy("pull_id", feed.request_column)
        .agg(reply)
        .select("pull_id", feed.request_column, "reply.*")
    )


def explode_records(
    decoded: DataFrame, *cols: str, keep_empty: bool = False
) -> DataFrame:
    """Explode decoded pages into one row per record, with ``cols``, ``pos`` and the record's fields.

    With ``keep_empty``, a page without records produces one row with a null ``pos``.
    """
    generator = "posexplode_outer" if keep_empty else "posexplode"
    return (
        decoded.selectExpr(*cols, f"{generator}(records) AS (pos, record)")
        .select("*", "record.*")
        .drop("record")
    )


def check_pull_completeness(pages: DataFrame, feed: Feed) -> DataFrame:
    """Count each pull's replies and records, and check them against the total in its first readable reply.

    A pull is complete if its distinct id count reaches the reported total. A plain record count is not enough,
    because a response submitted during a pull shifts the pagination and causes another to be returned twice.
    """
    decoded = decode_pages(pages, feed, ["id"])
    records = explode_records(
        decoded, "pull_id", "fetch_id", "total", "fault", keep_empty=True
    )
    counts = records.groupBy("pull_id").agg(
        F.expr("count_if(coalesce(pos, 0) = 0) AS n_replies"),
        F.count("fault").alias("n_unreadable"),
        F.expr("min_by(total, if(fault IS NULL, fetch_id, NULL)) AS announced"),
        F.count("pos").alias("n_records"),
        F.count_distinct("id").alias("n_ids"),
    )
    return counts.withColumn("is_complete", F.expr("(n_ids >= announced) IS TRUE"))
