"""Extract the main text of web pages by removing lines shared with pages at adjacent URLs.

Within a host, pages are sorted by path, and each is compared with the two on either side. The lines of each pair are
aligned by longest common subsequence. Lines shared with neighbours are treated as the site template and removed.
Markup heuristics then remove boilerplate that varies between pages, such as adverts and comments.

The sorted pages are range-partitioned into equal-sized blocks to spread large hosts across tasks. Pages near a block
boundary are replicated to the adjacent block as line hashes, so the result does not depend on the boundaries. Each
page is parsed once and shuffled once in compressed form, and each task keeps a sliding window of five pages.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.llm.alignment import common_subsequence
from feedloom.llm.markup import ARTICLE, FURNITURE, MAIN, UNMARKED, extract_text_lines
from feedloom.llm.tasks import (
    ROW_KEY,
    column,
    limit_arrow_batch_size,
    slice_batches,
    sanitise_text,
    with_row_key,
)
from feedloom.llm.url_templates import extract_host_and_path
from feedloom.operators.ordered import get_num_boundaries, add_row_number
from feedloom.workspace import written

_SORT_KEY = ("host", "path", "key")
_NEIGHBOURS_PER_SIDE = 2
_PAGES_PER_BATCH = 256
# Article or main markup is trusted only if it covers at least this fraction of the remaining text.
_MIN_MARKED_SHARE = 0.25


@dataclass(frozen=True)
class Page:
    """The hash and zone of each text line in a page."""

    hashes: list[int]
    zones: bytes

    def content(self) -> set[int]:
        """Return the hashes of lines not marked as boilerplate."""
        return {
            line_hash
            for line_hash, zone in zip(self.hashes, self.zones, strict=True)
            if zone != FURNITURE
        }

    def article_places(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(index, hash, offset)`` twice per article line: offset from the article's start, then its end."""
        indices = [index for index, zone in enumerate(self.zones) if zone == ARTICLE]
        for position, index in enumerate(indices):
            yield from (
                (index, self.hashes[index], offset)
                for offset in (position, position - len(indices))
            )


def find_template_lines(page: Page, neighbours: Sequence[Page]) -> set[int]:
    """Return the indices of lines shared with enough neighbours to count as site template.

    Neighbours containing all of the page's content are ignored as duplicates. At least half of the rest must share a
    line. Articles can share lines by chance, so a line in a marked article only counts if all four neighbours have it
    at the same offset from the start or end of their article.
    """
    content_hashes = page.content()
    reference_pages = [
        other for other in neighbours if not content_hashes.issubset(other.hashes)
    ]
    votes = Counter(
        index
        for other in reference_pages
        for index in common_subsequence(page.hashes, other.hashes)
    )
    non_article_indices = {
        index
        for index in votes
        if page.zones[index] != ARTICLE and 2 * votes[index] >= len(reference_pages)
    }
    article_indices = {
        index
        for index in votes
        if page.zones[index] == ARTICLE and votes[index] == 2 * _NEIGHBOURS_PER_SIDE
    }
    if article_indices:
        shared_hash_offsets = set.intersection(
            *[
                {entry[1:] for entry in other.article_places()}
                for other in reference_pages
            ]
        )
        article_indices &= {
            entry[0]
            for entry in page.article_places()
            if entry[1:] in shared_hash_offsets
        }
    return non_article_indices | article_indices


def build_main_text(
    lines: Sequence[str], zones: bytes, template_indices: set[int]
) -> str:
    """Join the non-template lines of the most specific zone with at least ``_MIN_MARKED_SHARE`` of the content."""
    candidates = [
        (lines[index], zone)
        for index, zone in enumerate(zones)
        if zone != FURNITURE and index not in template_indices
    ]
    min_chars = _MIN_MARKED_SHARE * sum(len(line) for line, _ in candidates)
    for min_zone in (ARTICLE, MAIN, UNMARKED):
        main_lines = [line for line, zone in candidates if zone >= min_zone]
        if sum(map(len, main_lines)) >= min_chars:
            break
    return " ".join(main_lines)


def extract_main_text(
    pages_df: DataFrame,
    min_block_pages: int = 64,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text``, ``n_chars`` and number of removed ``n_shared_lines``.

    Text blocks are joined with one space and never truncated. Null HTML produces empty text. Pages with no host, or
    with only duplicates as neighbours, are cleaned using markup alone. Pages with equal paths are ordered by id.
    Rows with null or duplicate ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    input_df = pages_df.select(
        column(id_column), column(url_column), sanitise_text(html_column)
    ).toDF("page_id", "url", "text")
    host, path = extract_host_and_path(sanitise_text("url"))
    keyed_df = (
        with_row_key(input_df, "page_id")
        .withColumnRenamed(ROW_KEY, "key")
        .withColumns({"host": host, "path": path})
    )
    boundaries = pages_df.sparkSession.sparkContext.broadcast(
        _compute_block_boundaries(written(keyed_df.select(*_SORT_KEY)), min_block_pages)
    )

    passthrough_fields = keyed_df.drop("text").schema.fields
    parsed_schema = (
        StructType(passthrough_fields)
        .add("block", "integer")
        .add("hashes", "binary")
        .add("zones", "binary")
    )
    parsed_schema = parsed_schema.add("lines", "binary").toNullable()
    result_schema = (
        StructType(passthrough_fields[:2])
        .add("text", "string")
        .add("n_chars", "long")
        .add("n_shared_lines", "long")
    )
    parsed_arrow_schema = to_arrow_schema(parsed_schema)
    result_arrow_schema = to_arrow_schema(result_schema)

    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = [
                row
                for page in batch.to_pylist()
                for row in _parse_into_blocks(page, *boundaries.value)
            ]
            yield pa.RecordBatch.from_pylist(rows, parsed_arrow_schema)

    def diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_starts = (
            (batch, start)
            for batch in batches
            for start in range(0, len(batch), _PAGES_PER_BATCH)
        )
        rows = (
            row
            for batch, start in slice_starts
            for row in batch.slice(start, _PAGES_PER_BATCH).to_pylist()
        )
        groups = groupby(rows, key=lambda row: (row["block"], row["host"]))
        results = (
            result for _, group in groups for result in _diff_sorted_pages(group)
        )
        for chunk in batched(results, _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), result_arrow_schema)

    parsed_df = limit_arrow_batch_size(keyed_df).mapInArrow(parse_pages, parsed_schema)
    return (
        parsed_df.repartition("block")
        .sortWithinPartitions("block", *_SORT_KEY)
        .mapInArrow(diff_pages, result_schema)
    )


def _compute_block_boundaries(
    sort_keys_df: DataFrame, min_block_pages: int
) -> list[list[tuple]]:
    """Return three lists of sort keys: the first after each boundary, and the first and last in its overlap region."""
    n_pages = sort_keys_df.count()
    block_size = max(
        min_block_pages,
        2 * _NEIGHBOURS_PER_SIDE,
        -(-n_pages // get_num_boundaries(sort_keys_df.sparkSession)),
    )
    numbered_df = add_row_number(
        sort_keys_df, [], list(_SORT_KEY), "number"
    ).withColumn("number", F.col("number") - 1)
    overlap_df = numbered_df.where(
        (F.col("number") + _NEIGHBOURS_PER_SIDE) % block_size < 2 * _NEIGHBOURS_PER_SIDE
    )
    key_by_index = {
        index: tuple(sort_key)
        for index, *sort_key in overlap_df.select("number", *_SORT_KEY).collect()
    }
    block_starts = range(block_size, n_pages, block_size)
    return [
        [key_by_index[min(start + offset, n_pages - 1)] for start in block_starts]
        for offset in (0, -_NEIGHBOURS_PER_SIDE, _NEIGHBOURS_PER_SIDE - 1)
    ]


def _parse_into_blocks(
    page: dict,
    boundaries: list[tuple],
    overlap_starts: list[tuple],
    overlap_ends: list[tuple],
) -> Iterator[dict]:
    """Yield the parsed page for its own block, plus a copy without text for any block that needs it as a neighbour."""
    lines = extract_text_lines(page.pop("text"))
    encoded_lines = [line.encode() for line, _ in lines]
    page["hashes"] = b"".join(map(xxhash.xxh3_64_digest, encoded_lines))
    page["zones"] = bytes(zone for _, zone in lines)

    sort_key = tuple(page[name] for name in _SORT_KEY)
    block = bisect_right(boundaries, sort_key)
    yield page | {
        "block": block,
        "lines": zstandard.compress(b"\n".join(encoded_lines), 1),
    }
    if block > 0 and sort_key <= overlap_ends[block - 1]:
        yield page | {"block": block - 1}
    if block < len(boundaries) and sort_key >= overlap_starts[block]:
        yield page | {"block": block + 1}


def _diff_sorted_pages(rows: Iterable[dict]) -> Iterator[dict]:
    """Diff each page in one (block, host) group against its neighbours and yield its row with the main text added."""
    entries = (
        (row, Page(np.frombuffer(row["hashes"], np.uint64).tolist(), row["zones"]))
        for row in rows
    )
    window = deque(
        repeat(None, _NEIGHBOURS_PER_SIDE), maxlen=2 * _NEIGHBOURS_PER_SIDE + 1
    )
    for entry in chain(entries, repeat(None, _NEIGHBOURS_PER_SIDE)):
        window.append(entry)
        if len(window) < window.maxlen:
            continue
        row, page = window[_NEIGHBOURS_PER_SIDE]
        if row["lines"] is None:
            continue
        neighbours = [
            other
            for _, other in filter(None, window)
            if other is not page and row["host"]
        ]
        template_indices = find_template_lines(page, neighbours)
        text = build_main_text(
            zstandard.decompress(row["lines"]).decode().split("\n"),
            page.zones,
            template_indices,
        )
        yield row | {
            "text": text,
            "n_chars": len(text),
            "n_shared_lines": len(template_indices),
        }
