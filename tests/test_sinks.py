"""Tests for Parquet tables, database tables and exports."""

from __future__ import annotations

import csv
import json
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedloom.operators.joins import KeySet
from feedloom.plans import files as file_plans
from feedloom.plans.files import file_version_history
from feedloom.plans.loads import database_append_and_query
from feedloom.plans.reshaping import (
    answers_long_joined,
    params_pivot,
    responses_renested,
)
from feedloom.plans.steps import jdbc_query_scan
from feedloom.schemas import LONG, RATING_STORE, TEXT, TIME, struct
from feedloom.sinks.database import DatabaseTable, embedded_database
from feedloom.sinks.exports import read_ordered_csv, write_ordered_csv
from feedloom.sinks.journal import ConcurrentWriteError, Journal
from feedloom.sinks.table import MAX_WRITES, ParquetTable
from tests.builders import (
    make_deliveries,
    download,
    entry,
    make_df,
    link,
    make_questionnaire,
    write_tables,
)
from tests.compare import collect_sorted_rows, session_settings

NOTES_SCHEMA = struct(id=LONG, note=TEXT)


def notes(spark, *rows):
    return spark.createDataFrame(list(rows), NOTES_SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "отчёты 100% a+b"), NOTES_SCHEMA)


def test_missing_table_reads_as_empty_with_all_columns(table):
    assert table.read().columns == NOTES_SCHEMA.names
    assert table.read().isEmpty() and table.greatest("id") is None


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append(notes(spark, (1, "kept")))
    failing_df = spark.range(8, numPartitions=8).withColumn(
        "note", F.expr("if(id = 7, raise_error('lost'), 'new')")
    )
    for write in (
        table.append,
        table.replace,
        lambda df: table.merge(df, KeySet(spark.range(8), ["id"])),
    ):
        with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
            write(failing_df)
        assert collect_sorted_rows(table.read()) == [(1, "kept")]
    (old_file,) = table.read().inputFiles()
    (new_file,) = table.replace(notes(spark, (2, "new"))).inputFiles()
    assert collect_sorted_rows(table.read()) == [(2, "new")]
    unused_folders = [Path(folder).name for folder in table.unused_folders()]
    assert (
        Path(old_file).parent.name in unused_folders
        and Path(new_file).parent.name not in unused_folders
    )


def test_merge_rewrites_only_files_with_matching_keys(spark, table):
    untouched_files = table.append(notes(spark, (1, "a"), (9, "b"))).inputFiles()
    table.append(notes(spark, (2, "old"), (2, "old"), (3, "bystander"), (4, "removed")))
    snapshot_df = table.read()
    table.merge(
        notes(spark, (2, "new"), (5, "added")),
        KeySet(notes(spark, (2, ""), (4, ""), (5, "")), ["id"]),
    )
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, "new"),
        (3, "bystander"),
        (5, "added"),
        (9, "b"),
    ]
    assert set(snapshot_df.inputFiles()) & set(table.read().inputFiles()) == set(
        untouched_files
    )
    assert snapshot_df.count() == 6


def test_updating_highest_keys_rewrites_few_files(spark, table):
    initial_df = spark.range(20_000).selectExpr("id", "'old' AS note").repartition("id")
    updates_df = spark.range(19_900, 20_000).selectExpr("id", "'new' AS note")
    many_files_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, many_files_conf):
        table.merge(initial_df, KeySet(initial_df, ["id"]))
    files_before = set(table.read().inputFiles())
    table.merge(updates_df, KeySet(updates_df, ["id"]))
    assert (
        len(files_before) == 32
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert collect_sorted_rows(table.read().groupBy("note").count()) == [
        ("new", 100),
        ("old", 19_900),
    ]


def test_compaction_limits_write_count_and_skips_large_writes(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), NOTES_SCHEMA, compacted_by="id")
    large_write_files = table.append(
        spark.range(100, 50_000).selectExpr("id", "STRING(id) AS note")
    ).inputFiles()
    for batch_id in range(20):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len(table.version().paths) <= MAX_WRITES
    assert table.has_batch(19) and set(large_write_files) <= set(
        table.read().inputFiles()
    )
    assert collect_sorted_rows(table.read().filter("id < 100"), "id") == [
        (n,) for n in range(20)
    ]


def test_merge_into_shallow_clone_leaves_source_unchanged(spark, table, tmp_path):
    source_dir = tmp_path / "original"
    notes(spark, (1, "a"), (2, "b")).write.parquet(str(source_dir))
    contents_before = {path: path.read_bytes() for path in source_dir.iterdir()}
    updates_df = notes(spark, (1, "changed"))
    table.start_from([str(source_dir)]).merge(updates_df, KeySet(updates_df, ["id"]))
    assert collect_sorted_rows(table.read()) == [(1, "changed"), (2, "b")]
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == contents_before


def test_table_includes_existing_parquet_files_at_its_location(spark, table):
    notes(spark, (1, "plain"), (2, "plain")).write.parquet(table.location)
    table.append(notes(spark, (3, "appended")))
    table.merge(notes(spark, (2, "merged")), KeySet(notes(spark, (2, "")), ["id"]))
    assert collect_sorted_rows(table.read()) == [
        (1, "plain"),
        (2, "merged"),
        (3, "appended"),
    ]


def test_table_can_be_copied_to_another_location(spark, table, tmp_path):
    for row_id in (1, 2):
        table.append(
            spark.createDataFrame([(row_id, "a"), (row_id + 10, "b")], NOTES_SCHEMA)
        )
    table.merge(notes(spark, (2, "merged")), KeySet(notes(spark, (2, "")), ["id"]))
    copy_df = ParquetTable(
        spark,
        str(shutil.copytree(table.location, tmp_path / "elsewhere")),
        NOTES_SCHEMA,
    ).read()
    assert collect_sorted_rows(copy_df) == collect_sorted_rows(table.read()) and all(
        "/elsewhere/" in file for file in copy_df.inputFiles()
    )


def test_table_partitioned_by_day_prunes_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), struct(id=LONG, at=TIME), by_day="at")
    rows = [(1, datetime(2024, 1, 1, 23)), (2, datetime(2024, 1, 2)), (3, None)]
    table.append(spark.createDataFrame(rows, table.schema))
    updates_df = spark.createDataFrame([(1, datetime(2024, 1, 2, 1))], table.schema)
    table.merge(updates_df, KeySet(updates_df, ["id"]))
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,), (3,)]
    day_df = ParquetTable(spark, table.location, table.schema).read_days(
        date(2024, 1, 2), date(2024, 1, 2)
    )
    assert collect_sorted_rows(day_df, "id") == [(1,), (2,)]
    assert (
        "PartitionFilters: [isnotnull(day"
        in day_df._jdf.queryExecution().executedPlan().toString()
    )


def test_table_from_unpartitioned_files_is_partitioned_by_day_after_rewrite(
    spark, tmp_path
):
    table = ParquetTable(
        spark, str(tmp_path / "table"), struct(id=LONG, at=TIME), by_day="at"
    )
    rows = [(1, datetime(2024, 1, 1, 23)), (2, datetime(2024, 1, 2)), (3, None)]
    spark.createDataFrame(rows, table.schema).write.parquet(str(tmp_path / "plain"))
    day = date(2024, 1, 2)
    assert collect_sorted_rows(
        table.start_from([str(tmp_path / "plain")]).read_days(day, day), "id"
    ) == [(2,)]

    table.replace(table.read())
    table.append(spark.createDataFrame([(4, datetime(2024, 1, 2, 23))], table.schema))
    day_df = table.read_days(day, day)
    assert (
        collect_sorted_rows(day_df, "id") == [(2,), (4,)] and table.read().count() == 4
    )
    assert (
        "PartitionFilters: [isnotnull(day"
        in day_df._jdf.queryExecution().executedPlan().toString()
    )


def test_journal_rejects_concurrent_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add({"writer": "first"}, after=0)
    with pytest.raises(ConcurrentWriteError):
        journal.add({"writer": "second"}, after=0)
    assert journal.last() == (1, {"writer": "first"})


def test_journal_returns_latest_entry_at_any_length(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.last() == (0, {})
    for entry_number in range(1, 20):
        journal.add({"number": entry_number})
        assert journal.last() == (entry_number, {"number": entry_number})


@pytest.fixture
def database(spark):
    with embedded_database(spark) as url:
        yield DatabaseTable(spark, url, "ratings", RATING_STORE)


@pytest.fixture
def java_in_new_york(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


@pytest.mark.usefixtures("java_in_new_york")
def test_database_round_trips_boundary_values(spark, database):
    rows = [
        {
            "id": -(2**63),
            "city": "😀" * 100,
            "survey": " ",
            "mscw_dttm": datetime(2024, 3, 10, 2, 30, 0, 1),
        },
        {"id": 2**63 - 1, "city": " Niš ", "survey": ""},
    ]
    assert database.greatest("mscw_dttm") is None and database.read().isEmpty()
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for row in [*rows, rows[1]]:
            database.append(make_df(spark, "rating_store", [row]))
        assert database.greatest("mscw_dttm") == "2024-03-10 02:30:00.000001"
        assert collect_sorted_rows(
            database.read(), "id", "city", "survey", "mscw_dttm"
        ) == [
            tuple(rows[0].values()),
            *[(2**63 - 1, " Niš ", None, None)] * 2,
        ]
    assert collect_sorted_rows(
        database.query("SELECT MAX(HOUR(mscw_dttm)) AS stored_hour FROM ratings")
    ) == [(2,)]
    assert database.query("SELECT * FROM ratings").columns == [
        name.upper() for name in RATING_STORE.schema.names
    ]


def test_failed_database_append_inserts_no_rows(spark, database):
    df = make_df(
        spark, "rating_store", [{"id": i, "city": "x" * 40 * i} for i in range(8)]
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="truncation"):
        database.append(df)
    assert database.read().isEmpty()
    assert collect_sorted_rows(
        database.query("SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    ) == [("RATINGS",)]


def test_retried_insert_tasks_do_not_duplicate_rows(spark, database, monkeypatch):
    original_save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: (original_save(writer), original_save(writer)),
    )
    database.append(make_df(spark, "rating_store", [{"id": 1}, {"id": 1}, {"id": 2}]))
    assert collect_sorted_rows(database.read(), "id") == [(1,), (1,), (2,)]


def test_queries_leave_existing_database_table_unchanged(spark, tmp_path):
    rows = [{"id": 1, "mscw_dttm": datetime(2024, 5, 1)}]
    data_dir = write_tables(tmp_path, rating_store=rows * 3)
    with embedded_database(spark) as url:
        existing_table = DatabaseTable(spark, url, RATING_STORE.name, RATING_STORE)
        existing_table.append(make_df(spark, "rating_store", rows))
        for _ in range(2):
            assert collect_sorted_rows(
                jdbc_query_scan(spark, data_dir, url), "n_rows"
            ) == [(1,)]
            assert database_append_and_query(spark, data_dir, url).count() == 3
        assert existing_table.read().count() == 1


def test_oracle_append_uses_oracle_sql_dialect(spark, monkeypatch):
    statements = []
    monkeypatch.setattr(DatabaseTable, "exists", lambda _table: False)
    monkeypatch.setattr(
        DatabaseTable,
        "_execute",
        lambda _table, statement: statements.append(statement),
    )
    monkeypatch.setattr(DataFrameWriter, "save", lambda _writer: None)
    layout = replace(
        RATING_STORE, schema=struct(NOTES_SCHEMA, sent=TIME), widths={"note": 5}
    )
    # The JDBC URL is a placeholder; no connection is opened.
    DatabaseTable(spark, "jdbc:oracle:thin:@db.invalid", "notes", layout).append(
        notes(spark, (1, "a"))
    )
    staging_table = statements[-1].split()[-1]
    assert statements == [
        "CREATE TABLE notes (id NUMBER(19), note VARCHAR2(5 CHAR), sent TIMESTAMP)",
        f"CREATE TABLE {staging_table} (id NUMBER(19), note VARCHAR2(5 CHAR), sent VARCHAR2(30 CHAR), row_key NUMBER(19))",
        "INSERT INTO notes (id, note, sent) SELECT id, CASE WHEN LENGTH(note) > 0 THEN note END, "
        "CASE WHEN LENGTH(sent) > 0 THEN TO_TIMESTAMP(sent, 'YYYY-MM-DD HH24:MI:SS.FF') END "
        f"FROM (SELECT DISTINCT row_key, id, note, sent FROM {staging_table}) staged",
        f"DROP TABLE {staging_table}",
    ]


cells = st.one_of(
    st.none(),
    st.text(
        st.sampled_from(list("a,\"\\\r\n\t #'\x00\ufeff\x85\u2028ё😀")), max_size=6
    ),
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(st.tuples(cells, cells), min_size=30, max_size=80))
@example(
    lines=[
        ("\ufeffa", "NULL"),
        (None, None),
        ("#", "\r"),
        ("\x00", '""'),
        (" ", "\r\n"),
    ]
)
def test_csv_round_trip_preserves_order_and_text(spark, tmp_path_factory, lines):
    output_dir = tmp_path_factory.mktemp("csv") / "out"
    schema = struct(a=TEXT, b=TEXT)
    df = spark.createDataFrame(
        [(*line, n) for n, line in enumerate(lines)][::-1], struct(schema, n=LONG)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_ordered_csv(df, ["n"], schema.names, str(output_dir))
    expected = [(n, a or None, b or None) for n, (a, b) in enumerate(lines, 1)]
    assert (
        collect_sorted_rows(read_ordered_csv(spark, str(output_dir), schema))
        == expected
    )

    files = sorted(output_dir.glob("*.csv"))
    csv_reader_rows = []
    for file in files:
        with file.open(encoding="utf-8", newline="") as stream:
            csv_reader_rows += csv.reader(stream)
    assert len(files) > 1 and csv_reader_rows == [[a or "", b or ""] for a, b in lines]


def test_params_pivot_creates_column_per_name_and_enforces_max_columns(spark, tmp_path):
    first = make_questionnaire(
        1, 0, params=[("a.b", "1"), ("A.B", "ignored"), ("Метка", ""), ("x `y`", "3")]
    )
    second = make_questionnaire(2, 0, params=[("a.b", "4")])
    data_dir = write_tables(
        tmp_path / "in", nested_responses=make_deliveries(first, second)
    )
    with pytest.raises(ValueError, match="more than 2 names"):
        params_pivot(spark, data_dir, str(tmp_path / "wide"), max_columns=2)
    cells_df = params_pivot(spark, data_dir, str(tmp_path / "wide"))
    assert collect_sorted_rows(cells_df) == [
        (1, "a.b_value", "1"),
        (1, "x `y`_value", "3"),
        (1, "метка_value", ""),
        (2, "a.b_value", "4"),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "wide"))) == [
        (1, "1", "3", ""),
        (2, "4", None, None),
    ]


def test_params_pivot_writes_single_table_for_many_names(spark, tmp_path):
    responses = make_deliveries(
        *[make_questionnaire(n, 0, params=[(f"name{n}", "x")]) for n in range(501)]
    )
    cells_df = params_pivot(
        spark,
        write_tables(tmp_path / "in", nested_responses=responses),
        str(tmp_path / "wide"),
    )
    assert collect_sorted_rows(cells_df) == [
        (n, f"name{n}_value", "x") for n in range(501)
    ]
    assert pq.read_table(tmp_path / "wide").shape == (501, 502)


def test_custom_sql_reads_persisted_flat_tables(spark, tmp_path):
    response = make_questionnaire(1, 0, entry(5, A="true", B="false"), entry(5, C="1"))
    data_dir = write_tables(tmp_path / "in", nested_responses=make_deliveries(response))
    result_df = answers_long_joined(
        spark, data_dir, "SELECT option_name FROM {options}", str(tmp_path / "flat")
    )
    assert collect_sorted_rows(result_df) == [("A",), ("C",)]
    assert {path.name for path in (tmp_path / "flat").iterdir()} == {
        "responses",
        "params",
        "questions",
        "options",
    }


def test_json_export_writes_one_line_per_response(spark, tmp_path):
    rows = [
        {
            "id": 1,
            "survey_id": 9,
            "question_id": 5,
            "answer_text": "a\nb",
            "option_name": name,
        }
        for name in "BAB"
    ]
    responses_renested(
        spark, write_tables(tmp_path / "in", answer_store=rows), str(tmp_path / "out")
    )
    (line,) = [
        line
        for file in Path(tmp_path, "out").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert json.loads(line)["questions"] == [
        {"question_id": 5, "answer_text": "a\nb", "options": ["A", "B"]}
    ]


def test_version_history_stores_content_of_every_version(spark, tmp_path):
    contents = [b"one", b"one", b"", b"one"]
    data_dir = write_tables(
        tmp_path / "in",
        link_replies=[link(1, "a", "x"), link(2, "a", "x")],
        download_replies=[
            download(i, "x", content) for i, content in enumerate(contents)
        ],
    )
    versions_df = file_version_history(spark, data_dir, str(tmp_path / "bytes"))
    joined_df = versions_df.join(spark.read.parquet(str(tmp_path / "bytes")), "sha256")
    assert collect_sorted_rows(
        joined_df, "version", "content", "n_downloads", "is_current"
    ) == [
        (1, b"one", 2, False),
        (2, b"", 1, False),
        (3, b"one", 1, True),
    ]


def test_version_history_avoids_join_fan_out_for_shared_links(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_collapse_runs = file_plans.collapse_runs

    def collapse_runs_spy(df, *args):
        row_counts.append(df.count())
        return original_collapse_runs(df, *args)

    monkeypatch.setattr(file_plans, "collapse_runs", collapse_runs_spy)
    links = [*[link(n, f"path {n}", "x") for n in range(40)], link(40, "path 0", "y")]
    downloads = [
        *[download(n, "x", b"same") for n in range(50)],
        download(50, "y", b"other"),
    ]
    versions_df = file_version_history(
        spark, write_tables(tmp_path, link_replies=links, download_replies=downloads)
    )
    actual = collect_sorted_rows(
        versions_df.groupBy("version", "n_downloads", "is_current").count()
    )
    assert actual == [
        (1, 50, False, 1),
        (1, 50, True, 39),
        (2, 1, True, 1),
    ] and row_counts == [101]
