"""Read pulls of the keyed feed, whose pages are numbered.

A pull starts with a probe, page 0, whose total tells how many pages follow. The probe's own page count is
ignored because the service works it out for another page size. Of several tries of one request, the first
readable reply counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.records import COMPLETE, is_complete
from feedloom.functions.times import source_time
from feedloom.operators.joins import join_on
from feedloom.schemas import KEYED_FEED
from feedloom.sources.pages import (
    explode_records,
    get_first_readable_replies,
    materialize_decoded_pages,
)
from feedloom.workspace import checkpoint

# The most records that the service puts into one page.
PAGE_SIZE = 500
_PAGES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class NumberedScan:
    """The records that the pulls delivered, and the ``(pull_id, page)`` requests that got no usable reply."""

    records: DataFrame
    unanswered: DataFrame


def plan_pages(requests: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The pages that each probed pull needs, their ``expected_records``, and whether they have ``landed``.

    ``requests`` are the pulls' first replies. Pages are listed chunk by chunk, so that one very long pull is
    listed by many tasks.
    """
    chunks = (
        _compute_page_counts(requests, page_size)
        .selectExpr(
            "*", f"explode(sequence(1L, n_pages, {_PAGES_PER_CHUNK})) AS first_page"
        )
        .repartition("pull_id", "first_page")
    )
    planned = chunks.selectExpr(
        "pull_id",
        "total",
        f"explode(sequence(first_page, least(first_page + {_PAGES_PER_CHUNK - 1}, n_pages))) AS page",
    )
    return planned.join(requests.drop("total"), ["pull_id", "page"], "left").selectExpr(
        "pull_id",
        "page",
        f"least({page_size:d}, total - (page - 1) * {page_size:d}) AS expected_records",
        "fetch_id IS NOT NULL AS landed",
    )


def scan_numbered(
    pages: DataFrame,
    since: str | None = None,
    status: str = COMPLETE,
    page_size: int = PAGE_SIZE,
) -> NumberedScan:
    """Read the planned pages of every pull, keeping records with ``status`` from the time ``since`` on.

    The replies that count are chosen from their envelopes, so that no records are grouped by pull.
    """
    decoded = materialize_decoded_pages(pages, KEYED_FEED)
    requests = checkpoint(get_first_readable_replies(decoded, KEYED_FEED))
    chosen = join_on(
        requests, _compute_page_counts(requests, page_size), ["pull_id"]
    ).filter("page BETWEEN 1 AND n_pages")
    submitted = source_time("date_submitted")
    in_time = (
        submitted.isNotNull()
        if since is None
        else submitted >= F.lit(since).cast("timestamp_ntz")
    )
    replies = decoded.join(chosen.select("fetch_id").dropna(), "fetch_id", "left_semi")
    records = explode_records(replies, "pull_id", "page").filter(
        is_complete(status) & in_time
    )

    probes = requests.groupBy("pull_id").agg(
        F.expr("bool_or(page = 0 AND fetch_id IS NOT NULL) AS landed")
    )
    needed = plan_pages(requests, page_size).drop("expected_records")
    unanswered = (
        needed.unionByName(probes.withColumn("page", F.lit(0)))
        .filter("NOT landed")
        .drop("landed")
    )
    return NumberedScan(records, unanswered)


def _compute_page_counts(requests: DataFrame, page_size: int) -> DataFrame:
    probes = requests.filter("page = 0 AND total > 0")
    return probes.selectExpr(
        "pull_id", "total", f"(total - 1) div {page_size:d} + 1 AS n_pages"
    )
