"""Ingest the requested files and report the status of each."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.loading.cursors import filter_since
from feedloom.operators.joins import KeySet
from feedloom.schemas import INT, TEXT, struct
from feedloom.session import in_background
from feedloom.sinks.table import ParquetTable
from feedloom.sources.files import (
    compute_download_metadata,
    path_links,
    summarise_downloads,
    join_content,
)
from feedloom.workspace import checkpoint

FILE_FAILURES_SCHEMA = struct(path=TEXT, status_code=INT, error=TEXT)

_ERROR_SQL = """
    CASE
        WHEN download_id IS NOT NULL THEN NULL
        WHEN n_links IS NULL THEN 'no download link'
        WHEN n_failures IS NULL THEN 'link never fetched'
        WHEN last_status IS NULL THEN 'download got no reply'
        WHEN last_status = 200 THEN 'download had no content'
        ELSE concat('download failed with status ', last_status)
    END
"""


def get_file_status(
    manifest: DataFrame, link_replies: DataFrame, download_metadata: DataFrame
) -> DataFrame:
    """Return each requested path's latest successful download, or else its last ``status_code`` and an ``error``."""
    links = path_links(link_replies)
    return (
        manifest.select("path")
        .dropna()
        .distinct()
        .join(
            links.groupBy("path").agg(F.count("href").alias("n_links")), "path", "left"
        )
        .join(summarise_downloads(links, download_metadata), "path", "left")
        .selectExpr(
            "path",
            "if(download_id IS NULL, last_status, 200) AS status_code",
            "n_bytes",
            "sha256",
            f"{_ERROR_SQL} AS error",
            "download_id",
        )
    )


def ingest_files(
    manifest: DataFrame,
    link_replies: DataFrame,
    downloads: DataFrame,
    store: ParquetTable,
    failures: ParquetTable,
    metadata_dir: str | None = None,
) -> DataFrame:
    """Store each requested path's latest successful download, and return a status for every path.

    A failed file produces a row with an ``error`` and does not block the others. ``failures`` is overwritten with
    the paths that have no successful download. If ``metadata_dir`` is set, download metadata is persisted there
    so that subsequent runs only read the content of new downloads.
    """
    metadata = compute_download_metadata(downloads)
    if metadata_dir:
        cache = ParquetTable(store.spark, metadata_dir, metadata.schema)
        cache.append(
            filter_since(
                metadata, "download_id", cache.greatest("download_id"), inclusive=False
            )
        )
        metadata = cache.read()
    status = checkpoint(get_file_status(manifest, link_replies, metadata))
    failed = status.filter("error IS NOT NULL").select(*FILE_FAILURES_SCHEMA.names)
    with in_background(store.spark, partial(failures.replace, failed)):
        upsert_files(status, downloads, store)
    return status.drop("download_id")


def upsert_files(
    candidates: DataFrame, downloads: DataFrame, store: ParquetTable
) -> None:
    """Upsert file content by ``path``, skipping paths already stored with the same or a later ``download_id``."""
    updates = candidates.select("path", "download_id").dropna()
    if not store.is_empty():
        stored = (
            KeySet(updates, ["path"])
            .matching(store.read())
            .selectExpr("path", "download_id AS stored_id")
        )
        updates = checkpoint(
            updates.join(stored, "path", "left").filter(
                "stored_id IS NULL OR download_id > stored_id"
            )
        )
    store.merge(join_content(updates, downloads), KeySet(updates, ["path"]))
