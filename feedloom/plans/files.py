"""Queries over the files downloaded from remote storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import enclosing_folders
from feedloom.loading.files import ingest_files
from feedloom.loading.jobs import Targets
from feedloom.operators.joins import join_on
from feedloom.operators.ordered import collapse_runs
from feedloom.schemas import FILE_STORE
from feedloom.sources.files import (
    compute_download_metadata,
    path_links,
    summarise_downloads,
    join_content,
)
from feedloom.sources.tables import read_table
from feedloom.workspace import checkpoint, new_temp_path


def bulk_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest successful download of every requested path and return each path's status."""
    targets = Targets(spark, new_temp_path(spark, "targets"))
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("file_manifest", "link_replies", "download_replies")
    ]
    return ingest_files(*inputs, targets.table(FILE_STORE), targets.file_failures)


def file_version_history(
    spark: SparkSession, data_dir: str, contents_dir: str | None = None
) -> DataFrame:
    """Return each file's version history and store the content of every version.

    A download starts a new version if its content differs from the previous download. Content is written to
    ``contents_dir``, deduplicated by ``sha256`` across paths and versions. Paths with the same links share a
    history, so it is computed once per link set and joined back to the paths at the end.
    """
    downloads = read_table(spark, data_dir, "download_replies")
    fetched = checkpoint(
        compute_download_metadata(downloads).filter("n_bytes IS NOT NULL")
    )
    links = path_links(read_table(spark, data_dir, "link_replies"))
    links = checkpoint(
        join_on(links, fetched.select("href").distinct(), ["href"], "left_semi")
    )
    # XOR the hashes into a 128-bit digest of the link set to avoid collecting the links into an array.
    digest = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(salt), "href")).alias(salt)
            for salt in ("high", "low")
        ]
    )
    paths = links.groupBy("path").agg(digest.alias("link_set"))
    link_sets = join_on(links, paths, ["path"]).select("link_set", "href").distinct()
    successful_downloads = checkpoint(
        join_on(fetched, link_sets, ["href"]).drop("href", "status_code")
    )

    first_downloads = checkpoint(
        successful_downloads.groupBy("sha256").agg(
            F.min("download_id").alias("download_id")
        )
    )
    contents = join_content(first_downloads, downloads).select("sha256", "content")
    contents.write.parquet(contents_dir or new_temp_path(spark, "file-versions"))

    versions = collapse_runs(
        successful_downloads,
        ["link_set"],
        ["download_id"],
        ["n_bytes", "sha256"],
        F.min_by("replied_at", "download_id").alias("first_seen"),
        F.count("*").alias("n_downloads"),
        F.max("download_id").alias("last_download"),
    )
    latest = successful_downloads.groupBy("link_set").agg(
        F.max("download_id").alias("latest_download")
    )
    return join_on(
        join_on(versions, latest, ["link_set"]), paths, ["link_set"]
    ).selectExpr(
        "path",
        "CAST(run AS INT) AS version",
        "n_bytes",
        "sha256",
        "first_seen",
        "n_downloads",
        "last_download = latest_download AS is_current",
    )


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current file counts and sizes to every folder level, before and after deduplicating by content."""
    links = path_links(read_table(spark, data_dir, "link_replies"))
    download_metadata = compute_download_metadata(
        read_table(spark, data_dir, "download_replies")
    )
    files = summarise_downloads(links, download_metadata).dropna(subset="sha256")
    return (
        files.select(
            F.explode(enclosing_folders("path")).alias("folder"), "sha256", "n_bytes"
        )
        .groupBy("folder", "sha256", "n_bytes")
        .agg(F.count("*").alias("n_copies"))
        .groupBy("folder")
        .agg(
            F.sum("n_copies").alias("n_files"),
            F.expr("sum(n_copies * n_bytes) AS n_bytes"),
            F.count("*").alias("n_contents"),
            F.sum("n_bytes").alias("distinct_bytes"),
        )
    )


QUERIES = (bulk_file_ingest, file_version_history, folder_usage)
