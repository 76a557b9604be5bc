"""Join requested file paths to their downloads.

Fetching a remote file takes two requests: one resolves its path to a link, and the other downloads that link.
Transformations operate on IDs and checksums; binary content is joined last, only for the selected downloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from feedloom.functions.documents import DOCUMENT, with_document
from feedloom.operators.joins import KeySet, join_on
from feedloom.schemas import struct

# Error responses can also have content, and a zero-byte file counts as a successful download.
IS_SUCCESS = "status_code <=> 200 AND content IS NOT NULL"


def extract_download_links(link_replies: DataFrame) -> DataFrame:
    """Extract ``path`` and ``href`` from every response that contains a link, regardless of status code."""
    parsed_df = with_document(link_replies, struct(href=VariantType())).select(
        "path", f"{DOCUMENT}.href"
    )
    links_df = parsed_df.filter("schema_of_variant(href) = 'STRING'").withColumn(
        "href", F.col("href").cast("string")
    )
    return links_df.filter("href <> ''")


def path_links(link_replies: DataFrame) -> DataFrame:
    """Return the distinct ``(path, href)`` pairs."""
    return extract_download_links(link_replies).distinct()


def compute_download_metadata(downloads_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``n_bytes`` and ``sha256``. Both are null for failed downloads."""
    return downloads_df.selectExpr(
        "* EXCEPT (content)",
        f"if({IS_SUCCESS}, BIGINT(octet_length(content)), NULL) AS n_bytes",
        f"if({IS_SUCCESS}, sha2(content, 256), NULL) AS sha256",
    )


def summarise_downloads(links_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Aggregate download metadata to one row per path across all its links, omitting paths with no downloads.

    ``download_id``, ``n_bytes`` and ``sha256`` come from the latest successful download, or are null if none exists.
    ``n_successes`` and ``n_failures`` count attempts, and ``last_status`` is the status of the latest attempt.
    Downloads are pre-aggregated by link to avoid join fan-out between retries and paths that share a link.
    """
    attempts_df = metadata_df.selectExpr(
        "href",
        "if(n_bytes IS NULL, NULL, struct(download_id, n_bytes, sha256)) AS success",
        "struct(download_id, status_code) AS latest",
        "INT(n_bytes IS NOT NULL) AS n_successes",
        "INT(n_bytes IS NULL) AS n_failures",
    )
    aggs = [
        F.max("success").alias("success"),
        F.max("latest").alias("latest"),
        F.sum("n_successes").alias("n_successes"),
        F.sum("n_failures").alias("n_failures"),
    ]
    per_path_df = (
        join_on(links_df, attempts_df.groupBy("href").agg(*aggs), ["href"])
        .groupBy("path")
        .agg(*aggs)
    )
    return per_path_df.selectExpr(
        "path",
        "success.*",
        "n_successes",
        "n_failures",
        "latest.status_code AS last_status",
    )


def join_content(selected_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Join ``content`` onto the materialized ``selected_df``, skipping files outside its ``download_id`` range."""
    candidates_df = KeySet(selected_df, ["download_id"]).within_range(downloads_df)
    return selected_df.join(
        candidates_df.select("download_id", "content"), "download_id"
    )
