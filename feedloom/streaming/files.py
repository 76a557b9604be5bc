"""Maintain a table of current file contents from a stream of downloads."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.loading.cursors import filter_since
from feedloom.loading.files import upsert_files
from feedloom.operators.joins import KeySet
from feedloom.schemas import FILE_STORE, LONG, TEXT, struct
from feedloom.sinks.journal import Journal
from feedloom.sinks.table import ParquetTable
from feedloom.sources.files import (
    compute_download_metadata,
    path_links,
    summarise_downloads,
)
from feedloom.sources.tables import read_table
from feedloom.streaming.job import StreamJob
from feedloom.streaming.replay import Replay
from feedloom.workspace import staged

FILE_STATUS = struct(
    path=TEXT,
    download_id=LONG,
    n_bytes=LONG,
    sha256=TEXT,
    n_successes=LONG,
    n_failures=LONG,
)


def keep_files(
    downloads: DataFrame, read_link_replies: Callable[[], DataFrame], folder: str
) -> StreamJob:
    """Build a job that upserts each path's latest successful download into ``files`` and its counts into ``status``.

    The tables are separate so that a failed or older download does not rewrite file contents. A pull writes its
    links just before its downloads, so each batch first parses any new link replies into the ``links`` table.
    """
    spark = downloads.sparkSession
    files = ParquetTable(
        spark, f"{folder}/files", FILE_STORE.schema, compacted_by="path"
    )
    status = ParquetTable(spark, f"{folder}/status", FILE_STATUS, compacted_by="path")
    links = ParquetTable(
        spark, f"{folder}/links", struct(path=TEXT, href=TEXT), compacted_by="href"
    )
    journal = Journal(spark, f"{folder}/parsed_replies")

    def append_new_links() -> None:
        replies = filter_since(
            read_link_replies(),
            "lookup_id",
            journal.last()[1].get("lookup_id"),
            inclusive=False,
        )
        max_lookup_id = replies.agg(F.max("lookup_id").cast("string")).first()[0]
        if max_lookup_id is not None:
            links.append(path_links(replies))
            journal.add({"lookup_id": max_lookup_id})

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if status.has_batch(batch_id):
            return
        append_new_links()
        batch_links = KeySet(batch, ["href"]).matching(links.read()).distinct()
        summary = summarise_downloads(batch_links, compute_download_metadata(batch))
        with staged(spark, summary.select(*FILE_STATUS.names)) as updates:
            upsert_files(updates, batch, files)
            affected_paths = KeySet(updates, ["path"])
            new_status = (
                affected_paths.matching(status.read())
                .unionByName(updates)
                .groupBy("path")
                .agg(
                    F.max(F.struct("download_id", "n_bytes", "sha256")).alias(
                        "success"
                    ),
                    F.sum("n_successes").alias("n_successes"),
                    F.sum("n_failures").alias("n_failures"),
                )
            )
            status.merge(new_status.select("*", "success.*"), affected_paths, batch_id)

    return StreamJob(downloads, process_batch, status, folder)


def stream_file_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the downloads into a table of current files, and return each path's final status."""
    replay = Replay(spark, data_dir)
    read_link_replies = partial(read_table, spark, data_dir, "link_replies")
    return replay.run(
        keep_files(replay.stream("download_replies"), read_link_replies, replay.folder)
    )


QUERIES = (stream_file_store,)
