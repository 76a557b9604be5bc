"""Read pulls of the nested feed, which uses offset pagination."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.chains import follow_chains
from feedloom.operators.joins import join_on
from feedloom.schemas import NESTED_FEED
from feedloom.sources.pages import (
    explode_records,
    get_first_readable_replies,
    materialize_decoded_pages,
)
from feedloom.workspace import checkpoint


@dataclass(frozen=True)
class OffsetScan:
    """Records from complete pulls, and the ``pull_id``, ``page_offset`` and ``error`` of each failed pull."""

    records: DataFrame
    failures: DataFrame


def scan_offsets(
    pages_df: DataFrame, fields: Sequence[str] | None = None
) -> OffsetScan:
    """Traverse each pull from offset 0, advancing by each page's record count up to the first response's total.

    For retried requests, the first parseable response is used. A pull fails with ``missing_page`` if a required
    offset has no response, or with ``empty_page`` if an empty page prevents it from advancing. Failed pulls
    return no records, because loading only the newest would advance the target's cursor past the rest.
    Traversal uses only per-page record counts, so records are never grouped by pull.
    """
    decoded_df = materialize_decoded_pages(pages_df, NESTED_FEED, fields)
    requests_df = checkpoint(get_first_readable_replies(decoded_df, NESTED_FEED))
    pulls_df = requests_df.groupBy("pull_id").agg(
        F.expr(
            "max(coalesce(total, 0)) FILTER (WHERE page_offset = 0 AND fetch_id IS NOT NULL) AS announced"
        )
    )
    page_ranges_df = checkpoint(
        join_on(requests_df, pulls_df, ["pull_id"])
        .filter(
            "n_records > 0 AND page_offset BETWEEN 0 AND greatest(announced, 1) - 1"
        )
        .selectExpr(
            "pull_id",
            "fetch_id",
            "page_offset AS start",
            "try_add(page_offset, n_records) AS end",
        )
    )
    reachable_df = checkpoint(
        page_ranges_df.join(
            follow_chains(page_ranges_df, "pull_id"), ["pull_id", "start"], "left_semi"
        )
    )
    progress_df = pulls_df.join(
        reachable_df.groupBy("pull_id").agg(F.max("end").alias("end")),
        "pull_id",
        "left",
    ).selectExpr(
        "pull_id",
        "coalesce(end, 0) AS page_offset",
        "coalesce(end, 0) >= announced AS is_complete",
    )

    failures_df = (
        progress_df.filter("is_complete IS NOT TRUE")
        .join(requests_df, ["pull_id", "page_offset"], "left")
        .selectExpr(
            "pull_id",
            "page_offset",
            "if(fetch_id IS NULL, 'missing_page', 'empty_page') AS error",
        )
    )
    selected_df = join_on(
        reachable_df, progress_df.filter("is_complete"), ["pull_id"], "left_semi"
    ).select("fetch_id")
    responses_df = decoded_df.join(selected_df, "fetch_id", "left_semi")
    return OffsetScan(
        explode_records(responses_df, "pull_id", "page_offset"), failures_df
    )
