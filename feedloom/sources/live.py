"""Fetch pages and files from the live APIs.

Each fetch returns a lazy DataFrame of responses, one row per attempt, in request order within each task. API
results can change between evaluations, so the DataFrame must be written once and read back, as ``loading.pulls`` does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.functions.records import COMPLETE
from feedloom.schemas import (
    BYTES,
    INT,
    KEYED_FEED,
    LONG,
    NESTED_FEED,
    TEXT,
    TIME,
    struct,
)
from feedloom.sources.http import Client, Connection, Endpoint, Reply, Request
from feedloom.sources.numbered import PAGE_SIZE

_PAGE_REPLY_SCHEMA = struct(fetched_at=TIME, status_code=INT, body=TEXT)
_FILE_REPLY_SCHEMA = struct(
    path=TEXT, href=TEXT, replied_at=TIME, status_code=INT, body=TEXT, content=BYTES
)


@dataclass(frozen=True)
class NumberedService:
    """Page-numbered API for the keyed feed. A probe returns the total, then pages are fetched independently."""

    endpoint: Endpoint
    client: Client = field(default_factory=Client)
    status: str = COMPLETE
    page_size: int = PAGE_SIZE

    feed = KEYED_FEED

    def probe(self, spark: SparkSession, since: str | None) -> DataFrame:
        """Fetch the probe (page 0), using the same filters as the data pages so that its total matches them."""
        return self._fetch(spark.range(1, numPartitions=1), since)

    def rest(
        self, spark: SparkSession, since: str | None, total: int, _n_received: int
    ) -> DataFrame:
        """Fetch all pages needed to cover ``total`` records."""
        n_pages = -(-total // self.page_size)
        return self._fetch(
            spark.range(1, n_pages + 1, numPartitions=self.client.connections), since
        )

    def request(self, page: int, since: str | None) -> Request:
        """Build the request for a page. The query parameter names are defined by the API."""
        params = {"page": max(page, 1), "resultsperpage": self.page_size if page else 1}
        filters = [("date_submitted", ">=", since), ("status", "=", self.status)]
        for index, condition in enumerate(
            condition for condition in filters if condition[-1] is not None
        ):
            for part, value in zip(
                ("field", "operator", "value"), condition, strict=True
            ):
                params[f"filter[{part}][{index}]"] = value
        return self.endpoint.request(params)

    def _fetch(self, pages_df: DataFrame, since: str | None) -> DataFrame:
        def fetch_page(connection: Connection, page: int) -> Iterator[tuple]:
            for response in connection.fetch(
                self.request(page, since),
                _make_list_field_validator(self.feed.list_field),
            ):
                yield page, response.at, response.status_code, response.text

        return _map_with_client(
            pages_df,
            self.client,
            fetch_page,
            struct(struct(page=LONG), _PAGE_REPLY_SCHEMA),
        )


@dataclass(frozen=True)
class OffsetService:
    """Offset-paginated API for one survey of the nested feed. The server controls the page size."""

    endpoint: Endpoint
    survey_id: int
    client: Client = field(default_factory=Client)
    # API report settings: the answer type, which options to include, and newest-first ordering.
    options: Mapping[str, object] = field(
        default_factory=lambda: {
            "answer_type": "v",
            "options_with_answers_only": True,
            "dir": "DESC",
        }
    )

    feed = NESTED_FEED

    def probe(self, spark: SparkSession, since: str | None) -> DataFrame:
        """Fetch the first page."""
        return self._fetch(spark.range(1, numPartitions=1), since, stretch=1, total=1)

    def rest(
        self, spark: SparkSession, since: str | None, total: int, n_received: int
    ) -> DataFrame:
        """Fetch the pages after the first.

        Each task paginates through one offset range, advancing by the number of records received and stopping
        at an empty page. It may overlap slightly with the next range, which only produces duplicate records.
        """
        page_size = max(n_received, 1)
        stretch = page_size * max(
            -(-(total - n_received) // (page_size * self.client.connections)), 1
        )
        start_offsets_df = spark.range(
            n_received, total, stretch, numPartitions=self.client.connections
        )
        return self._fetch(start_offsets_df, since, stretch, total)

    def request(self, offset: int, since: str | None) -> Request:
        """Build the request for a page. The JSON field names are defined by the API."""
        date_filter = {} if since is None else {"date_from": since}
        return self.endpoint.request(
            body={
                "survey_id": self.survey_id,
                "offset": offset,
                **date_filter,
                **self.options,
            }
        )

    def _fetch(
        self, start_offsets_df: DataFrame, since: str | None, stretch: int, total: int
    ) -> DataFrame:
        def fetch_offset_range(connection: Connection, offset: int) -> Iterator[tuple]:
            end_offset = min(offset + stretch, total)
            while offset < end_offset:
                responses = connection.fetch(
                    self.request(offset, since),
                    _make_list_field_validator(self.feed.list_field),
                )
                for response in responses:
                    yield self.survey_id, offset, response.at, response.status_code, response.text
                records = responses[-1].json_field(self.feed.list_field, list)
                if not records:
                    return
                offset += len(records)

        response_schema = struct(
            struct(survey_id=LONG, page_offset=LONG), _PAGE_REPLY_SCHEMA
        )
        return _map_with_client(
            start_offsets_df, self.client, fetch_offset_range, response_schema
        )


@dataclass(frozen=True)
class FileService:
    """Remote file storage API. One request resolves a path to a link, and a second downloads it."""

    endpoint: Endpoint
    client: Client = field(default_factory=Client)

    def fetch(self, paths_df: DataFrame) -> DataFrame:
        """Return the link lookup and download responses for each ``path``. Only download rows have an ``href``.

        Links expire, so each is downloaded right after its lookup. A link may point to any host, so no
        credentials are sent with the download.
        """

        def fetch_file(connection: Connection, path: str) -> Iterator[tuple]:
            request = self.endpoint.request({"path": path})
            link_responses = connection.fetch(
                request, lambda response: bool(response.json_field("href", str))
            )
            for response in link_responses:
                yield path, None, response.at, response.status_code, response.text, None
            if href := link_responses[-1].json_field("href", str):
                for response in connection.fetch(
                    Request(href), lambda response: response.status_code == 200
                ):
                    yield path, href, response.at, response.status_code, None, response.content

        repartitioned_df = paths_df.select("path").repartition(self.client.connections)
        return _map_with_client(
            repartitioned_df, self.client, fetch_file, _FILE_REPLY_SCHEMA
        )


def _make_list_field_validator(field_name: str) -> Callable[[Reply], bool]:
    return lambda response: response.json_field(field_name, list) is not None


def _map_with_client(
    df: DataFrame,
    client: Client,
    fetch_fn: Callable[[Connection, object], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply ``fetch_fn`` to each value of a single-column DataFrame and return the rows it yields.

    Rows are emitted one at a time, so a task only holds the responses to one request in memory.
    """
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = Connection(client)
        for batch in batches:
            for input_value in batch.column(0).to_pylist():
                for row in fetch_fn(connection, input_value):
                    yield pa.record_batch(
                        [[value] for value in row], schema=arrow_schema
                    )

    return df.mapInArrow(fetch_partition, schema)
