"""Test that streaming results match batch results regardless of micro-batch boundaries or crashes."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedloom.catalog import get_all_queries
from feedloom.loading.jobs import Targets
from feedloom.loading.mappings import AnswerMapping, RatingMapping, ReportMapping
from feedloom.plans.loads import RUN_DATE
from feedloom.schemas import FILE_STORE
from feedloom.sinks.table import MAX_WRITES, ParquetTable
from feedloom.sources.tables import read_table
from feedloom.streaming import files as file_streams
from feedloom.streaming import replay
from feedloom.streaming.complaints import (
    keep_complaint_bursts,
    keep_complaint_followups,
    keep_open_complaints,
)
from feedloom.streaming.counts import keep_hourly_ratings, keep_option_counts
from feedloom.streaming.files import keep_files
from feedloom.streaming.job import StreamJob, read_landing_stream
from feedloom.streaming.loads import build_load_job
from tests.awkward import EdgeCaseGenerator
from tests.builders import (
    GOOD,
    make_arrow_table,
    make_deliveries,
    download,
    make_form,
    make_df,
    make_keyed_page,
    link,
    make_nested_page,
    make_questionnaire,
)
from tests.compare import (
    assert_same_result,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

LOAD_JOBS = {
    "stream_response_facts": ("keyed_pages", RatingMapping()),
    "stream_answers_long": ("nested_pages", AnswerMapping()),
    "stream_negative_feedback": (
        "keyed_responses",
        ReportMapping(RUN_DATE, needs_time=False),
    ),
}
VIEW_JOBS = {
    "stream_hourly_ratings": (keep_hourly_ratings, ["keyed_responses"], []),
    "stream_option_counts": (keep_option_counts, ["nested_responses"], []),
    "stream_open_complaints": (keep_open_complaints, ["keyed_responses"], []),
    "stream_complaint_bursts": (keep_complaint_bursts, ["keyed_responses"], []),
    "stream_complaint_followups": (
        keep_complaint_followups,
        ["keyed_responses", "nested_responses"],
        [],
    ),
    "stream_file_store": (keep_files, ["download_replies"], ["link_replies"]),
}

# Locations of tables that have already had a crash injected during their job's current batch.
CRASHED_TABLES: set[str] = set()


class Interrupted(Exception):
    """Simulated crash raised immediately after a table commit."""


def crash_after_changes(publish: Callable) -> Callable:
    def publish_and_crash(table: ParquetTable, base, paths, *args) -> None:
        publish(table, base, paths, *args)
        if table.location in paths[-1] and table.location not in CRASHED_TABLES:
            CRASHED_TABLES.add(table.location)
            raise Interrupted

    return publish_and_crash


def run_with_injected_crashes(job: StreamJob, folder: Path) -> int:
    """Run the job, allowing one new crash per table in the folder, and return the number of restarts needed."""
    CRASHED_TABLES.difference_update(
        [
            location
            for location in list(CRASHED_TABLES)
            if location.startswith(str(folder))
        ]
    )
    for n_crashes in range(8):
        try:
            job.catch_up()
            return n_crashes
        except StreamingQueryException as exc:
            assert "Interrupted" in str(exc)
    raise AssertionError("The stream never got through its batch.")


def ingest_in_batches(
    job: StreamJob, data_dir: str, landing_dir: Path, tables: list[str], in_order: bool
) -> None:
    """Write each table to the landing directory in three batches, running the job with injected crashes after each."""
    for part, name in itertools.product(range(3), tables):
        rows = pq.read_table(f"{data_dir}/{name}.parquet")
        shuffled_indices = Random(0).sample(range(len(rows)), len(rows))
        rows = (
            rows.sort_by(rows.column_names[0])
            if in_order
            else rows.take(shuffled_indices)
        )
        batch_size = len(rows) // 3 + 1
        pq.write_table(
            rows.slice(part * batch_size, batch_size),
            landing_dir / f"{name}.parquet" / f"{part}.parquet",
        )
        assert run_with_injected_crashes(job, landing_dir.parent) >= 1


def check_stream(spark, name: str, data_dir: str, folder: Path) -> None:
    expected = run_sql(get_reference_sql(get_all_queries()[name]), data_dir)
    landing_dir = folder / "landing"
    if name in LOAD_JOBS:
        source, mapping = LOAD_JOBS[name]
        load = (
            Targets(spark, str(folder))
            .start_from(data_dir, mapping.layout)
            .load(mapping)
        )
        initial_version = load.target.version()
        ingest_in_batches(
            build_load_job(read_landing_stream(spark, str(landing_dir), source), load),
            data_dir,
            landing_dir,
            [source],
            True,
        )
        assert load.rejects.read().count() == load.rejects.read().distinct().count()
        result_df = load.target.appended_since(initial_version).select(
            *expected.column_names
        )
    else:
        build_job, streaming_tables, static_tables = VIEW_JOBS[name]
        streams = [
            read_landing_stream(spark, str(landing_dir), table)
            for table in streaming_tables
        ]
        job = build_job(
            *streams,
            *[partial(read_table, spark, data_dir, table) for table in static_tables],
            str(folder),
        )
        ingest_in_batches(job, data_dir, landing_dir, streaming_tables, False)
        result_df = job.table.read()
    assert_same_result(result_df, expected)


class TestInterruptedStreams:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
        data_dir = EdgeCaseGenerator(seed=3).write(tmp_path_factory.mktemp("awkward"))
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(5) as pool:
            monkeypatch.setattr(
                ParquetTable, "_publish", crash_after_changes(ParquetTable._publish)
            )
            yield {
                name: pool.submit(
                    check_stream, session, name, data_dir, tmp_path_factory.mktemp(name)
                )
                for name in [*VIEW_JOBS, *LOAD_JOBS]
            }

    @pytest.mark.parametrize("name", [*VIEW_JOBS, *LOAD_JOBS])
    def test_recovers_without_data_loss_or_duplicates(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize("name", [*LOAD_JOBS, "incremental_stream"])
def test_deduplication_keeps_earliest_record_across_out_of_order_batches(
    spark, tmp_path, monkeypatch, name
):
    delivery_ids = Random(1).sample(range(24), 24)
    forms = {n: make_form(n % 3 + n // 12 * 3, country=str(n)) for n in delivery_ids}
    questionnaires = {
        n: make_questionnaire(n % 3 + n // 12 * 3, 0, status=str(n))
        for n in delivery_ids
    }
    tables = {
        "keyed_pages": [make_keyed_page(n, [record]) for n, record in forms.items()],
        "nested_pages": [
            make_nested_page(n, [record]) for n, record in questionnaires.items()
        ],
        "keyed_responses": [
            {"delivery_id": n, **record} for n, record in forms.items()
        ],
        "nested_responses": [
            {"delivery_id": n, **record} for n, record in questionnaires.items()
        ],
    }
    for table, part in itertools.product(
        [*tables, "rating_store", "answer_store", "report_log"], range(4)
    ):
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])[part::4]),
            folder / f"{part}.parquet",
        )

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(replay, "MAX_BYTES_PER_BATCH", 1)
    appended_df = get_all_queries()[name](session, str(tmp_path))
    appended_rows = collect_sorted_rows(
        appended_df, "country" if "country" in appended_df.columns else "status"
    )
    assert sorted(int(delivery_id) for (delivery_id,) in appended_rows) == [
        0,
        1,
        2,
        12,
        13,
        14,
    ]


def feed(job: StreamJob, landing_dir: Path, name: str, rows: list[dict]):
    """Write rows to the landing directory, process all pending input, and return the job's output DataFrame."""
    folder = landing_dir / f"{name}.parquet"
    pq.write_table(
        make_arrow_table(name, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )
    job.catch_up()
    return job.table.read()


def iter_table_snapshots(
    build_job: Callable, spark, folder: Path, *forms: dict
) -> Iterator:
    """Stream forms through keyed_responses one at a time, yielding a snapshot of the job's table after each."""
    job = build_job(
        read_landing_stream(spark, str(folder), "keyed_responses"), str(folder / "job")
    )
    return (
        feed(job, folder, "keyed_responses", [delivery])
        for delivery in make_deliveries(*forms)
    )


def test_update_retracts_previous_version_from_aggregates(spark, tmp_path):
    versions = [
        make_form(1, "2024-01-01 00:10:00"),
        make_form(1, "2024-01-01 01:10:00", GOOD),
        make_form(1, status="Deleted"),
    ]
    snapshots = iter_table_snapshots(keep_hourly_ratings, spark, tmp_path, *versions)
    assert [
        collect_sorted_rows(df.selectExpr("hour(hour_start)", "n_ratings", "n_bad"))
        for df in snapshots
    ] == [
        [(8, 1, 1)],
        [(9, 1, 0)],
        [],
    ]


def test_better_rating_closes_complaint_and_late_rating_does_not_reopen_it(
    spark, tmp_path
):
    ratings = [
        make_form(1, "2024-01-01 00:00:00"),
        make_form(2, "2024-01-03 00:00:00", GOOD),
        make_form(3, "2024-01-02 00:00:00"),
    ]
    snapshots = iter_table_snapshots(keep_open_complaints, spark, tmp_path, *ratings)
    assert [collect_sorted_rows(df, "id") for df in snapshots] == [[("1",)], [], []]


def test_late_complaint_merges_two_bursts(spark, tmp_path):
    complaints = [
        make_form(hour, f"2024-01-01 {hour:02d}:00:00") for hour in (0, 12, 6)
    ]
    snapshots = iter_table_snapshots(
        keep_complaint_bursts, spark, tmp_path, *complaints
    )
    assert [collect_sorted_rows(df, "n_complaints") for df in snapshots] == [
        [(1,)],
        [(1,), (1,)],
        [(3,)],
    ]


def test_file_store_uses_new_links_and_ignores_failed_or_stale_downloads(
    spark, tmp_path
):
    links = [link(1, "a", "x")]
    downloads_df = read_landing_stream(spark, str(tmp_path), "download_replies")
    job = keep_files(
        downloads_df,
        lambda: make_df(spark, "link_replies", links),
        str(tmp_path / "job"),
    )
    feed(job, tmp_path, "download_replies", [download(5, "x", b"current")])
    links.append(link(2, "b", "y"))
    second_batch = [
        download(4, "x", b"older"),
        download(6, "x", b"error page", 503),
        download(7, "y", b"new"),
    ]
    feed(job, tmp_path, "download_replies", second_batch)
    file_store = ParquetTable(spark, f"{job.folder}/files", FILE_STORE.schema)
    assert collect_sorted_rows(file_store.read()) == [
        ("a", 5, b"current"),
        ("b", 7, b"new"),
    ]


def test_file_store_bounds_directory_count_and_parses_each_link_reply_once(
    spark, tmp_path, monkeypatch
):
    links = []
    parsed_ids = []
    original_path_links = file_streams.path_links

    def path_links_spy(replies_df):
        parsed_ids.extend(collect_sorted_rows(replies_df, "lookup_id"))
        return original_path_links(replies_df)

    monkeypatch.setattr(file_streams, "path_links", path_links_spy)
    downloads_df = read_landing_stream(spark, str(tmp_path), "download_replies")
    job = keep_files(
        downloads_df,
        lambda: make_df(spark, "link_replies", links),
        str(tmp_path / "job"),
    )
    for batch_id in range(20):
        links.append(link(batch_id, f"path {batch_id}", f"link {batch_id}"))
        job.apply(
            make_df(
                spark,
                "download_replies",
                [download(batch_id, f"link {batch_id}", b"bytes")],
            ),
            batch_id,
        )
    assert (
        parsed_ids == [(batch_id,) for batch_id in range(20)]
        and job.table.read().count() == 20
    )
    for name in ("files", "status", "links"):
        files = (
            ParquetTable(spark, f"{job.folder}/{name}", FILE_STORE.schema)
            .read()
            .inputFiles()
        )
        assert len({Path(file).parent for file in files}) <= MAX_WRITES
