"""Tests for the CLI, using the shared test SparkSession."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from feedloom import cli
from feedloom.catalog import get_all_queries, parse_query_params
from feedloom.loading.jobs import Targets
from feedloom.schemas import RATING_STORE
from feedloom.sinks.database import DatabaseTable, embedded_database
from feedloom.sources.tables import read_table
from tests.builders import (
    BAD,
    GOOD,
    make_arrow_table,
    make_deliveries,
    make_form,
    make_df,
    make_keyed_page,
    make_nested_page,
    make_questionnaire,
    write_tables,
)
from tests.compare import collect_sorted_rows
from tests.test_live import CLIENT


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def run(*args: object) -> int:
    return cli.main([str(arg) for arg in args])


def test_list_prints_every_query_with_description(capsys):
    assert run("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_failed_job_is_recorded_and_other_jobs_continue(spark, tmp_path, capsys):
    pages = {
        "keyed_pages": [make_keyed_page(1, [make_form(1), make_form("preview")])],
        "nested_pages": [make_nested_page(1, [make_questionnaire(1, 0)])],
    }
    data_dir = write_tables(tmp_path / "in", **pages)
    targets_dir = str(tmp_path / "out")

    assert (
        run(
            "load",
            "--input",
            data_dir,
            "--targets",
            targets_dir,
            "--run-date",
            "2024-02-29",
            "--strict",
        )
        == 1
    )
    assert (
        "response_facts_load: failed: RejectedRecordsError" in capsys.readouterr().out
    )
    assert collect_sorted_rows(
        Targets(spark, targets_dir)
        .job_runs.read()
        .selectExpr("job", "rows_after", "error IS NULL")
    ) == [
        ("answers_long_load", 1, True),
        ("bulk_file_ingest", 0, True),
        ("negative_feedback_report", 2, True),
        ("response_facts_load", None, False),
    ]
    assert (
        collect_sorted_rows(read_table(spark, targets_dir, "report_log"), "load_date")
        == [(date(2024, 2, 29),)] * 2
    )

    assert (
        run(
            "load",
            "--input",
            data_dir,
            "--targets",
            targets_dir,
            "--jobs",
            "response_facts_load",
        )
        == 0
    )
    assert capsys.readouterr().out == "response_facts_load: 1 rows added\n"


def test_load_parses_only_new_pages_unless_lookback_increases(spark, tmp_path):
    (tmp_path / "keyed_pages.parquet").mkdir()
    command = [
        "load",
        "--input",
        tmp_path,
        "--targets",
        tmp_path,
        "--jobs",
        "response_facts_load",
    ]
    for page_number, records in [
        (1, [make_form(1)]),
        (2, [make_form(2), make_form(3, "2024-10-01 11:59:00")]),
    ]:
        page = make_arrow_table("keyed_pages", [make_keyed_page(page_number, records)])
        pq.write_table(page, tmp_path / f"keyed_pages.parquet/{page_number}.parquet")
        assert run(*command) == 0
    run_paths = set((tmp_path / "loads/rating_store/runs").iterdir())
    assert (
        run(*command) == 0
        and set((tmp_path / "loads/rating_store/runs").iterdir()) == run_paths
    )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "rating_store"), "id"
    ) == [(1,), (2,)]
    assert run(*command, "--lookback", 60, "--slices", 2) == 0
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "rating_store"), "id"
    ) == [(1,), (2,), (3,)]


def test_load_appends_new_rows_to_existing_database_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", keyed_pages=[make_keyed_page(1, [make_form(1), make_form(2)])]
    )
    with embedded_database(spark) as url:
        existing_table = DatabaseTable(spark, url, "feedback.ratings", RATING_STORE)
        existing_table.append(
            make_df(spark, "rating_store", [{"id": 1, "survey": "stored"}])
        )
        database_args = [
            "--database",
            url,
            "--rating-table",
            existing_table.name,
            "--jobs",
            "response_facts_load",
        ]
        assert (
            run(
                "load",
                "--input",
                data_dir,
                "--targets",
                tmp_path / "out",
                *database_args,
            )
            == 0
        )
        assert collect_sorted_rows(existing_table.read(), "id", "survey") == [
            (1, "stored"),
            (2, BAD),
        ]


def test_queries_read_target_tables_written_by_other_commands(spark, tmp_path):
    existing_rows = [
        {"id": 1, "survey": "old"},
        {"id": 2, "survey": GOOD},
        {"id": 2, "survey": GOOD},
    ]
    data_dir = write_tables(
        tmp_path / "in",
        rating_store=existing_rows,
        keyed_responses=make_deliveries(make_form(1)),
    )
    targets_dir = tmp_path / "out"
    assert (
        run(
            "merge",
            "rating_store",
            "--input",
            data_dir,
            "--targets",
            targets_dir,
            "--start-from",
            data_dir,
        )
        == 0
    )
    assert (
        run(
            "export",
            "rating_store",
            "--targets",
            targets_dir,
            "--output",
            tmp_path / "plain",
        )
        == 0
    )
    exported_df = spark.read.parquet(str(tmp_path / "plain"))
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        read_table(spark, str(targets_dir), "rating_store")
    )
    assert collect_sorted_rows(exported_df, "id", "survey") == [
        (1, BAD),
        (2, GOOD),
        (2, GOOD),
    ]
    assert run("tidy", "rating_store", "--targets", targets_dir) == 0
    assert read_table(spark, str(targets_dir), "rating_store").count() == 2
    assert (
        run(
            "query",
            "geo_rating_rollup",
            "--input",
            targets_dir,
            "--output",
            tmp_path / "result",
        )
        == 0
    )
    totals_df = spark.read.parquet(str(tmp_path / "result")).filter("level = 'all'")
    assert collect_sorted_rows(totals_df, "n_responses", "n_bad") == [(2, 1)]


def test_imported_report_supports_incremental_load_and_export(spark, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    targets_dir = tmp_path / "out"
    lines = [
        f"{response_id},2024-10-01 12:00:00 EST,,100,kim,{BAD},,,,2024-10-02\r\n"
        for response_id in (1, 2)
    ]
    csv_path.write_bytes("".join(lines).encode("utf-8-sig"))
    forms = [make_form(2), make_form(3), make_form(4, "2024-09-30 00:00:00")]
    data_dir = write_tables(tmp_path / "in", keyed_pages=[make_keyed_page(1, forms)])

    assert run("import-report", csv_path, "--targets", targets_dir) == 0
    assert (
        run(
            "load",
            "--input",
            data_dir,
            "--targets",
            targets_dir,
            "--jobs",
            "negative_feedback_report",
        )
        == 0
    )
    query_args = ["--set", "after_batch=1", f"export_dir={tmp_path / 'csv'}"]
    assert (
        run(
            "query",
            "report_log_export",
            "--input",
            targets_dir,
            "--output",
            tmp_path / "result",
            *query_args,
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "line_number", "id"
    ) == [(3, "3")]
    assert collect_sorted_rows(
        read_table(spark, str(targets_dir), "report_log"), "id"
    ) == [("1",), ("2",), ("3",)]
    with pytest.raises(ValueError, match="already holds"):
        run("import-report", csv_path, "--targets", targets_dir)


def test_parses_query_params_as_declared_types():
    queries = get_all_queries()
    assert parse_query_params(queries["lookback_coverage"], ["lookbacks=0,60"]) == {
        "lookbacks": [0, 60]
    }
    assert parse_query_params(
        queries["response_facts_first_load"], ["strict=false"]
    ) == {"strict": False}
    assert parse_query_params(
        queries["rating_volume_forecast"], ["start=2025-01-01"]
    ) == {"start": date(2025, 1, 1)}
    with pytest.raises(ValueError, match="no setting 'colour'"):
        parse_query_params(queries["worst_agents"], ["colour=red"])


def test_stream_resumes_across_invocations(spark, tmp_path):
    (tmp_path / "keyed_pages.parquet").mkdir()
    for page_number in (1, 2):
        page = make_keyed_page(page_number, [make_form(1), make_form(page_number)])
        pq.write_table(
            make_arrow_table("keyed_pages", [page]),
            tmp_path / f"keyed_pages.parquet/{page_number}.parquet",
        )
        assert (
            run("stream", "rating_store", "--input", tmp_path, "--targets", tmp_path)
            == 0
        )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "rating_store"), "id"
    ) == [(1,), (2,)]


@pytest.mark.parametrize(("survey_id", "exit_status"), [(9, 0), (13, 1)])
def test_incomplete_pull_exits_nonzero(tmp_path, monkeypatch, survey_id, exit_status):
    monkeypatch.setattr(cli, "Client", lambda **_: CLIENT)
    config_path = tmp_path / "services.toml"
    config_path.write_text(
        f'[nested]\nurl = "https://nested.invalid"\nsurvey_ids = [{survey_id}]\n'
    )
    assert (
        run(
            "pull",
            "--services",
            config_path,
            "--input",
            tmp_path,
            "--targets",
            tmp_path,
        )
        == exit_status
    )
