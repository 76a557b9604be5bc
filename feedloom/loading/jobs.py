"""Define and run the four scheduled load jobs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedloom.loading.files import FILE_FAILURES_SCHEMA, ingest_files
from feedloom.loading.load import Load
from feedloom.loading.mappings import (
    AnswerMapping,
    RatingMapping,
    RecordMapping,
    ReportMapping,
    Target,
)
from feedloom.operators.frames import repartition_if_needed
from feedloom.schemas import (
    ANSWER_STORE,
    DATE,
    FILE_STORE,
    LONG,
    RATING_STORE,
    REPORT_LOG,
    TEXT,
    TIME,
    TableSpec,
    struct,
)
from feedloom.session import run_concurrently
from feedloom.sinks.database import DatabaseTable
from feedloom.sinks.journal import Journal
from feedloom.sinks.table import ParquetTable
from feedloom.sources.tables import read_table, get_table_location, get_table_paths
from feedloom.workspace import qualify_path

_log = logging.getLogger(__name__)

JOB_RUNS_SCHEMA = struct(
    job=TEXT,
    started_at=TIME,
    run_date=DATE,
    rows_before=LONG,
    rows_after=LONG,
    error=TEXT,
)


@dataclass(frozen=True)
class Targets:
    """Load targets: Parquet tables in ``folder``, or optionally a database for the rating and answer tables."""

    spark: SparkSession
    folder: str
    database_url: str | None = field(default=None, repr=False)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    database_names: Mapping[str, str] = field(default_factory=dict)

    def table(self, spec: TableSpec) -> Target:
        """Return the target table for ``spec``."""
        if self.database_url and spec in (RATING_STORE, ANSWER_STORE):
            name = self.database_names.get(spec.name, spec.name)
            return DatabaseTable(
                self.spark, self.database_url, name, spec, self.credentials
            )
        return ParquetTable(
            self.spark,
            get_table_location(self.folder, spec.name),
            spec.schema,
            spec.by_day,
        )

    def load(
        self,
        mapping: RecordMapping,
        lookback_seconds: int | None = 0,
        strict: bool = False,
    ) -> Load:
        """Build the ``Load`` for a mapping's target table."""
        folder = f"{self.folder}/loads/{mapping.layout.name}"
        return Load(
            mapping, self.table(mapping.layout), folder, lookback_seconds, strict
        )

    def start_from(self, data_dir: str, *specs: TableSpec) -> Targets:
        """Seed missing or empty Parquet targets from the tables in ``data_dir``."""
        for spec in specs:
            table = self.table(spec)
            if isinstance(table, ParquetTable) and table.is_empty():
                table.start_from(get_table_paths(self.spark, data_dir, spec.name))
        return self

    @property
    def file_failures(self) -> ParquetTable:
        """Table of requested paths that could not be ingested."""
        return ParquetTable(
            self.spark,
            get_table_location(self.folder, "file_failures"),
            FILE_FAILURES_SCHEMA,
        )

    @property
    def job_runs(self) -> ParquetTable:
        """Audit table with the result of every job run."""
        return ParquetTable(
            self.spark, get_table_location(self.folder, "job_runs"), JOB_RUNS_SCHEMA
        )


@dataclass(frozen=True)
class RunContext:
    """The input directory, targets and shared load options for one run."""

    data_dir: str
    targets: Targets
    run_date: date
    lookback_seconds: int = 0
    strict: bool = False
    n_slices: int = 1
    rereads: bool = False

    def load_pages(self, mapping: RecordMapping, n_slices: int = 1) -> None:
        """Append new records from the landed pages of a mapping's feed.

        Pages already processed by a run with the same lookback are skipped, so cost scales with new data rather
        than the full history. Set ``rereads`` to reprocess all pages.
        """
        spark = self.targets.spark
        load = self.targets.load(mapping, self.lookback_seconds, self.strict)
        progress = Journal(spark, self._progress_dir(mapping.layout))
        pages = read_table(spark, self.data_dir, mapping.feed.pages_table)
        last_run = {} if self.rereads else progress.last()[1]
        if (
            last_run.get("lookback_seconds") == self.lookback_seconds
            and not load.target.is_empty()
        ):
            pages = pages.filter(F.col("fetch_id") > last_run["fetch_id"])
        max_fetch_id = pages.agg(F.max("fetch_id")).first()[0]
        if max_fetch_id is None:
            return
        if n_slices == 1:
            load.append_new(repartition_if_needed(pages, "fetch_id"))
        else:
            for slice_number, _ in enumerate(load.append_in_slices(pages, n_slices), 1):
                _log.info(
                    "Published slice %d of %d to %s",
                    slice_number,
                    n_slices,
                    mapping.layout.name,
                )
        progress.add(
            {"lookback_seconds": self.lookback_seconds, "fetch_id": max_fetch_id}
        )

    def load_files(self) -> None:
        """Ingest the files listed in the manifest."""
        table_names = ("file_manifest", "link_replies", "download_replies")
        inputs = [
            read_table(self.targets.spark, self.data_dir, name) for name in table_names
        ]
        store = self.targets.table(FILE_STORE)
        failures = self.targets.file_failures
        ingest_files(*inputs, store, failures, self._progress_dir(FILE_STORE))

    def _progress_dir(self, spec: TableSpec) -> str:
        """Return a target's progress directory for this input. IDs are not comparable across input directories."""
        source_id = uuid.uuid5(
            uuid.NAMESPACE_URL, qualify_path(self.targets.spark, self.data_dir)
        )
        return f"{self.targets.folder}/loads/{spec.name}/inputs/{source_id}"


@dataclass(frozen=True)
class JobResult:
    """The result of a job run. Target row counts are None if the job failed before computing them."""

    job: str
    started_at: datetime
    run_date: date
    rows_before: int | None
    rows_after: int | None
    error: str | None


JOBS: Mapping[str, tuple[TableSpec, Callable[[RunContext], None]]] = {
    "negative_feedback_report": (
        REPORT_LOG,
        lambda run: run.load_pages(ReportMapping(run.run_date)),
    ),
    "response_facts_load": (
        RATING_STORE,
        lambda run: run.load_pages(RatingMapping(), run.n_slices),
    ),
    "answers_long_load": (
        ANSWER_STORE,
        lambda run: run.load_pages(AnswerMapping(), run.n_slices),
    ),
    "bulk_file_ingest": (FILE_STORE, RunContext.load_files),
}


def run_jobs(run: RunContext, names: Sequence[str] = tuple(JOBS)) -> list[JobResult]:
    """Run the named jobs concurrently and record their results. A failed job does not stop the others."""
    spark = run.targets.spark
    results = run_concurrently(
        spark,
        *[partial(_run_job, run, name, *JOBS[name]) for name in dict.fromkeys(names)],
    )
    results_df = spark.createDataFrame(
        pa.Table.from_pylist([asdict(result) for result in results]), JOB_RUNS_SCHEMA
    )
    run.targets.job_runs.append(results_df.coalesce(1))
    return results


def _run_job(
    run: RunContext, name: str, spec: TableSpec, job: Callable[[RunContext], None]
) -> JobResult:
    started_at = datetime.now(UTC).replace(tzinfo=None)
    target = run.targets.table(spec)
    rows_before = rows_after = error = None
    try:
        rows_before = target.read().count()
        job(run)
        rows_after = target.read().count()
    except Exception as exc:
        _log.exception("Job %s failed", name)
        error = f"{type(exc).__name__}: {exc}".splitlines()[0]
    return JobResult(name, started_at, run.run_date, rows_before, rows_after, error)
