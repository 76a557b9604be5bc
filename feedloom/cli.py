"""Pull, load, stream and analyse help-desk feedback."""

from __future__ import annotations

import os
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from feedloom.catalog import get_all_queries, get_query_description, parse_query_params
from feedloom.loading.jobs import JOBS, RunContext, Targets, run_jobs
from feedloom.loading.mappings import AnswerMapping, RatingMapping, ReportMapping
from feedloom.loading.pulls import LandingZone, pull_all_sources
from feedloom.plans.maintenance import compact_ratings, import_report, repair_answers
from feedloom.schemas import ANSWER_STORE, FILE_STORE, RATING_STORE, REPORT_LOG
from feedloom.session import build_session
from feedloom.sinks.exports import export_parquet
from feedloom.sources.http import Client, Endpoint
from feedloom.sources.live import FileService, NumberedService, OffsetService
from feedloom.sources.tables import read_table
from feedloom.streaming.complaints import (
    keep_complaint_bursts,
    keep_complaint_followups,
    keep_open_complaints,
)
from feedloom.streaming.counts import keep_hourly_ratings, keep_option_counts
from feedloom.streaming.files import keep_files
from feedloom.streaming.job import StreamJob, read_landing_stream
from feedloom.streaming.loads import build_load_job

_DATABASE_VARIABLES = {
    "user": "FEEDLOOM_DATABASE_USER",
    "password": "FEEDLOOM_DATABASE_PASSWORD",
}

_LOAD_STREAMS = {
    "rating_store": ("keyed_pages", RatingMapping()),
    "answer_store": ("nested_pages", AnswerMapping()),
    "report_log": ("keyed_responses", ReportMapping(needs_time=False)),
}
_VIEW_STREAMS: Mapping[str, tuple[Callable[..., StreamJob], Sequence[str]]] = {
    "hourly_ratings": (keep_hourly_ratings, ["keyed_responses"]),
    "option_counts": (keep_option_counts, ["nested_responses"]),
    "open_complaints": (keep_open_complaints, ["keyed_responses"]),
    "complaint_bursts": (keep_complaint_bursts, ["keyed_responses"]),
    "complaint_followups": (
        keep_complaint_followups,
        ["keyed_responses", "nested_responses"],
    ),
}
_TARGETS = {
    layout.name: layout
    for layout in (RATING_STORE, ANSWER_STORE, REPORT_LOG, FILE_STORE)
}
_MERGES = {"rating_store": RatingMapping(), "answer_store": AnswerMapping()}
_REWRITES = {
    "rating_store": (RATING_STORE, compact_ratings),
    "answer_store": (ANSWER_STORE, repair_answers),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 if a job failed or a pull was not published."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in get_all_queries().items():
            print(f"{name:30}{get_query_description(query)}")
        return 0
    return options.command(build_session(), options) or 0


def _run_pull(spark: SparkSession, options: Namespace) -> int:
    """Fetch new data from the live services into the input folder."""
    services = tomllib.loads(options.services.read_text(encoding="utf-8"))
    client = Client(**services.get("client", {}))
    feeds = (
        [NumberedService(Endpoint(**services["keyed"]), client)]
        if "keyed" in services
        else []
    )
    if nested_config := services.get("nested"):
        survey_ids = nested_config.pop("survey_ids")
        feeds += [
            OffsetService(Endpoint(**nested_config), survey_id, client)
            for survey_id in survey_ids
        ]
    file_source = None
    if "files" in services:
        file_source = FileService(Endpoint(**services["files"]), client), read_table(
            spark, options.input, "file_manifest"
        )
    landing_zone = LandingZone(spark, options.input)
    targets = _build_targets(spark, options)
    summary_df = pull_all_sources(
        landing_zone,
        targets,
        feeds,
        file_source,
        options.lookback,
        options.skip_stored_files,
    )
    summary_df.show(len(feeds) + 1, truncate=False)
    return int(not summary_df.filter("NOT published").isEmpty())


def _run_load(spark: SparkSession, options: Namespace) -> int:
    """Incrementally load new data from the input folder into the target tables."""
    targets = _build_targets(spark, options)
    context = RunContext(
        options.input,
        targets,
        options.run_date,
        options.lookback,
        options.strict,
        options.slices,
    )
    results = run_jobs(context, options.jobs)
    for result in results:
        if result.error:
            print(f"{result.job}: failed: {result.error}")
        else:
            print(f"{result.job}: {result.rows_after - result.rows_before} rows added")
    return int(any(result.error for result in results))


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the latest delivered version of each response into a target table."""
    mapping = _MERGES[options.table]
    loader = _build_targets(spark, options).load(mapping, options.lookback)
    merged_df = loader.merge(
        read_table(spark, options.input, mapping.feed.responses_table)
    )
    print(f"{options.table}: {merged_df.count()} responses merged")


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a Parquet target by removing duplicate rows and outdated versions, then list unused folders."""
    layout, rewrite = _REWRITES[options.table]
    table = Targets(spark, options.targets).table(layout)
    print(f"{options.table}: {rewrite(table).count()} rows kept")
    for folder in table.unused_folders():
        print(f"no longer needed: {folder}")


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Write the current rows of a Parquet target to a new folder, as plain Parquet that any tool can read."""
    exported_df = export_parquet(
        Targets(spark, options.targets).table(_TARGETS[options.table]).read(),
        options.output,
    )
    print(f"{options.table}: {exported_df.count()} rows exported")


def _run_import_report(spark: SparkSession, options: Namespace) -> None:
    """Import the rows of a report previously maintained in a spreadsheet."""
    imported_df = import_report(
        Targets(spark, options.targets).table(REPORT_LOG), options.csv
    )
    print(f"report_log: {imported_df.count()} lines added")


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table as files land in the input folder."""
    stream_dir = f"{options.targets}/streams/{options.table}"
    if options.table in _LOAD_STREAMS:
        source, mapping = _LOAD_STREAMS[options.table]
        stream_df = read_landing_stream(spark, options.input, source, max_bytes=None)
        job = build_load_job(stream_df, _build_targets(spark, options).load(mapping))
    elif options.table in _VIEW_STREAMS:
        build_job, sources = _VIEW_STREAMS[options.table]
        job = build_job(
            *[read_landing_stream(spark, options.input, source) for source in sources],
            stream_dir,
        )
    else:
        read_links = partial(read_table, spark, options.input, "link_replies")
        job = keep_files(
            read_landing_stream(spark, options.input, "download_replies"),
            read_links,
            stream_dir,
        )
    job.start(options.every).awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run one query, and write its result as Parquet or show its first rows."""
    query = get_all_queries()[options.name]
    result_df = query(spark, options.input, **parse_query_params(query, options.set))
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _build_targets(spark: SparkSession, options: Namespace) -> Targets:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _DATABASE_VARIABLES.items()
        if env_var in os.environ
    }
    table_names = {
        RATING_STORE.name: options.rating_table,
        ANSWER_STORE.name: options.answer_table,
    }
    targets = Targets(
        spark, options.targets, options.database, credentials, table_names
    )
    if options.start_from:
        targets.start_from(options.start_from, REPORT_LOG, RATING_STORE, ANSWER_STORE)
    return targets


def _build_parser() -> ArgumentParser:
    input_args = ArgumentParser(add_help=False)
    input_args.add_argument(
        "--input",
        required=True,
        metavar="DIR",
        help="folder that holds the input tables",
    )
    target_args = ArgumentParser(add_help=False)
    target_args.add_argument(
        "--targets", required=True, metavar="DIR", help="folder that holds the targets"
    )
    load_args = ArgumentParser(add_help=False, parents=[input_args, target_args])
    load_args.add_argument(
        "--database",
        metavar="URL",
        help="JDBC address for the rating and answer tables",
    )
    load_args.add_argument(
        "--rating-table",
        default=RATING_STORE.name,
        metavar="NAME",
        help="its name in the database",
    )
    load_args.add_argument(
        "--answer-table",
        default=ANSWER_STORE.name,
        metavar="NAME",
        help="its name in the database",
    )
    load_args.add_argument(
        "--start-from",
        metavar="DIR",
        help="existing tables from which new Parquet targets begin",
    )

    parser = ArgumentParser(prog="feedloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)

    def add_command(
        name: str, command: Callable, parent: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=[parent]
        )
        subparser.set_defaults(command=command)
        return subparser

    pull_parser = add_command("pull", _run_pull, load_args)
    pull_parser.add_argument(
        "--services",
        required=True,
        type=Path,
        metavar="FILE",
        help="TOML file naming the services",
    )
    pull_parser.add_argument(
        "--skip-stored-files",
        action="store_true",
        help="do not download stored files again",
    )

    load_parser = add_command("load", _run_load, load_args)
    load_parser.add_argument(
        "--jobs",
        nargs="+",
        choices=JOBS,
        default=list(JOBS),
        help="the jobs to run; all by default",
    )
    load_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="the date for report lines",
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail a job instead of setting unfit records aside",
    )
    load_parser.add_argument(
        "--slices",
        type=int,
        default=1,
        metavar="N",
        help="publish a backlog in N parts, newest first",
    )

    merge_parser = add_command("merge", _run_merge, load_args)
    merge_parser.add_argument("table", choices=_MERGES)

    for command_parser, default in (
        (pull_parser, 0),
        (load_parser, 0),
        (merge_parser, None),
    ):
        command_parser.add_argument(
            "--lookback",
            type=int,
            default=default,
            metavar="SECONDS",
            help="reach behind the cursor",
        )

    add_command("tidy", _run_compact, target_args).add_argument(
        "table", choices=_REWRITES
    )
    add_command("import-report", _run_import_report, target_args).add_argument(
        "csv", help="a CSV file or folder, without headers"
    )

    export_parser = add_command("export", _run_export, target_args)
    export_parser.add_argument("table", choices=_TARGETS)
    export_parser.add_argument(
        "--output", required=True, metavar="DIR", help="a new folder for the rows"
    )

    stream_parser = add_command("stream", _run_stream, load_args)
    stream_parser.add_argument(
        "table", choices=[*_LOAD_STREAMS, *_VIEW_STREAMS, "files"]
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; by default, stop once caught up",
    )

    query_parser = add_command("query", _run_query, input_args)
    query_parser.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="NAME",
        help="a name that 'list' shows",
    )
    query_parser.add_argument(
        "--output", metavar="DIR", help="a new folder for the result"
    )
    query_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="keyword arguments of the query",
    )
    return parser
