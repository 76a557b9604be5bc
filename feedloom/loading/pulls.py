"""Pull new data from the live services and land the raw replies for batch and streaming loads."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.loading.jobs import Targets
from feedloom.loading.mappings import AnswerMapping, RatingMapping, ReportMapping
from feedloom.operators.frames import align_columns
from feedloom.schemas import (
    BOOLEAN,
    FEEDS,
    FILE_STORE,
    LONG,
    TABLE_SCHEMAS,
    TEXT,
    struct,
)
from feedloom.session import run_concurrently
from feedloom.sinks.exports import export_parquet
from feedloom.sinks.table import scan_parquet
from feedloom.sources.files import IS_SUCCESS
from feedloom.sources.live import FileService, NumberedService, OffsetService
from feedloom.sources.pages import check_pull_completeness
from feedloom.sources.tables import ensure_landing_folder, get_table_location
from feedloom.workspace import resolve_hadoop_path, staged

PULLS_SCHEMA = struct(
    source=TEXT,
    survey_id=LONG,
    date_from=TEXT,
    n_replies=LONG,
    n_expected=LONG,
    n_received=LONG,
    is_complete=BOOLEAN,
    published=BOOLEAN,
)
_FILE_TABLES = (
    ("link_replies", "lookup_id", "href IS NULL"),
    ("download_replies", "download_id", "href IS NOT NULL"),
)


@dataclass(frozen=True)
class PullResult:
    """Summary of one pull, with the number of responses or files expected and the distinct count received."""

    source: str
    survey_id: int | None
    date_from: str | None
    n_replies: int
    n_expected: int | None
    n_received: int
    is_complete: bool
    published: bool = False


@dataclass(frozen=True)
class LandingZone:
    """A data directory for raw replies. Each table supports only one writer at a time.

    Replies are staged under ``held`` and published with a single rename, so readers never see a partial batch.
    """

    spark: SparkSession
    folder: str

    def pull_feed(
        self, services: Sequence[NumberedService | OffsetService], since: str | None
    ) -> list[PullResult]:
        """Fetch a feed's surveys sequentially, and publish them only if every pull is complete.

        The surveys share their target's cursor, so loading any of them could advance it past missing responses.
        """
        if not services:
            return []
        batch_id = uuid.uuid4().hex
        pulls = [self._hold_pages(service, since, batch_id) for service in services]
        if not all(pull.is_complete for pull in pulls):
            return pulls
        self._publish(services[0].feed.pages_table, batch_id)
        return [replace(pull, published=True) for pull in pulls]

    def pull_files(self, service: FileService, manifest: DataFrame) -> PullResult:
        """Look up and download each distinct manifest path, and publish all replies, including failures."""
        batch_id = uuid.uuid4().hex
        paths = manifest.filter("path <> ''").select("path").distinct()
        with staged(self.spark, _numbered(service.fetch(paths), "turn", 0)) as replies:
            for table, id_column, predicate in _FILE_TABLES:
                reply_id = F.col("turn") + self._next_ids(table, id_column)[0]
                self._hold(
                    replies.filter(predicate).withColumn(id_column, reply_id),
                    table,
                    batch_id,
                )
            n_paths = paths.count()
            n_replies = replies.count()
            n_received = replies.filter(IS_SUCCESS).count()
        self._publish("link_replies", batch_id)
        self._publish("download_replies", batch_id)
        return PullResult(
            "files",
            None,
            None,
            n_replies,
            n_paths,
            n_received,
            n_received == n_paths,
            published=True,
        )

    @property
    def _held_folder(self) -> str:
        return f"{self.folder}/held"

    def _hold_pages(
        self, service: NumberedService | OffsetService, since: str | None, batch_id: str
    ) -> PullResult:
        feed = service.feed
        fetch_id, pull_id = self._next_ids(feed.pages_table, "fetch_id", "pull_id")

        def stage(replies: DataFrame, first_id: int) -> DataFrame:
            pages = _numbered(replies, "fetch_id", first_id).withColumn(
                "pull_id", F.lit(pull_id)
            )
            return self._hold(
                pages, feed.pages_table, f"{batch_id}/{pull_id}-{first_id}"
            )

        probe = stage(service.probe(self.spark, since), fetch_id)
        stats = check_pull_completeness(probe, feed).first()
        rest = stage(
            service.rest(self.spark, since, stats.announced or 0, stats.n_records),
            fetch_id + stats.n_replies,
        )
        pull = check_pull_completeness(probe.union(rest), feed).first()
        survey_id = getattr(service, "survey_id", None)
        return PullResult(
            feed.name,
            survey_id,
            since,
            pull.n_replies,
            pull.announced,
            pull.n_ids,
            pull.is_complete,
        )

    def _next_ids(self, table: str, *columns: str) -> Sequence[int]:
        folders = [
            ensure_landing_folder(self.spark, folder, table)
            for folder in (self.folder, self._held_folder)
        ]
        landed = scan_parquet(self.spark, folders, TABLE_SCHEMAS[table])
        return landed.selectExpr(
            *[f"coalesce(max({column}), 0) + 1" for column in columns]
        ).first()

    def _hold(self, replies: DataFrame, table: str, subdir: str) -> DataFrame:
        """Write replies to the staging directory and return the stored rows, so the requests run only once."""
        folder = f"{get_table_location(self._held_folder, table)}/{subdir}"
        return export_parquet(align_columns(replies, TABLE_SCHEMAS[table]), folder)

    def _publish(self, table: str, batch_id: str) -> None:
        fs, staging_path = resolve_hadoop_path(
            self.spark, f"{get_table_location(self._held_folder, table)}/{batch_id}"
        )
        _, target_path = resolve_hadoop_path(
            self.spark, f"{get_table_location(self.folder, table)}/{batch_id}"
        )
        if not fs.rename(staging_path, target_path):
            raise OSError(f"Could not publish {staging_path}.")


def get_feed_start_times(
    targets: Targets, lookback_seconds: int = 0
) -> dict[str, str | None]:
    """Return the earliest start time required by each feed's targets, or None if any needs the full history."""
    start_times = {feed.name: [] for feed in FEEDS}
    for mapping in (ReportMapping(), RatingMapping(), AnswerMapping()):
        start_times[mapping.feed.name].append(
            targets.load(mapping, lookback_seconds).feed_time()
        )
    return {
        feed: None if None in times else min(times)
        for feed, times in start_times.items()
    }


def pull_all_sources(
    landing: LandingZone,
    targets: Targets,
    feeds: Sequence[NumberedService | OffsetService],
    files: tuple[FileService, DataFrame] | None = None,
    lookback_seconds: int = 0,
    skip_stored_files: bool = False,
) -> DataFrame:
    """Pull each feed from its targets' cursors and download the manifest's files. Return one row per pull.

    Services are queried concurrently. Surveys on the same service share its rate limit, so they run sequentially.
    Changes to a file can only be detected by downloading it. For immutable files, set ``skip_stored_files`` to
    request only those missing from the file store.
    """
    start_times = get_feed_start_times(targets, lookback_seconds)

    def pull_feed(name: str) -> list[PullResult]:
        return landing.pull_feed(
            [service for service in feeds if service.feed.name == name],
            start_times[name],
        )

    def pull_files() -> list[PullResult]:
        if not files:
            return []
        service, manifest = files
        if skip_stored_files:
            manifest = manifest.select("path").subtract(
                targets.table(FILE_STORE).read().select("path")
            )
        return [landing.pull_files(service, manifest)]

    pulls_by_service = run_concurrently(
        landing.spark, *[partial(pull_feed, name) for name in start_times], pull_files
    )
    pulls = [pull for service_pulls in pulls_by_service for pull in service_pulls]
    columns = {
        name: [asdict(pull)[name] for pull in pulls] for name in PULLS_SCHEMA.names
    }
    return landing.spark.createDataFrame(pa.table(columns), PULLS_SCHEMA)


def _numbered(replies: DataFrame, id_column: str, first_id: int) -> DataFrame:
    """Assign reply IDs, offset by ``first_id``, that increase with each retry of a request."""
    return replies.withColumn(id_column, F.monotonically_increasing_id() + first_id)
