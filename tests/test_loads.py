"""Tests for loads on synthetic pages, covering output rows, rejected records and idempotency."""

from __future__ import annotations

import json
from datetime import date, datetime
from itertools import islice

import pytest

from feedloom.loading.files import ingest_files
from feedloom.loading.jobs import Targets
from feedloom.loading.load import Load, RejectedRecordsError
from feedloom.loading.mappings import AnswerMapping, RatingMapping, ReportMapping
from feedloom.plans.loads import (
    create_load_on_copy,
    response_facts_first_load,
    scheduled_load_run,
)
from feedloom.plans.maintenance import compact_ratings, repair_answers
from feedloom.plans.steps import manifest_fetch, order_responses, sql_over_frames
from feedloom.schemas import FILE_STORE, REPORT_SORT_KEYS
from feedloom.sinks.database import embedded_database
from feedloom.sinks.table import ParquetTable
from feedloom.sources.pages import read_pages
from feedloom.sources.tables import read_table, create_working_copy
from tests.builders import (
    BAD,
    GOOD,
    make_deliveries,
    download,
    entry,
    make_form,
    make_df,
    make_keyed_page,
    link,
    make_nested_page,
    make_questionnaire,
    write_tables,
)
from tests.compare import collect_sorted_rows

RUN_DATE = date(2025, 1, 1)
FORMS = [
    make_form(
        1,
        "2024-01-15 10:00:00 EST",
        country="Serbia",
        city="Niš",
        answers={"28": "a28", "30": "a30", "31": "a31"},
    ),
    make_form(
        2, "2024-01-31 18:30:00 EST", country="Latvia", city="Riga", ticket="101_lee_jr"
    ),
    make_form(3, "2024-07-15 12:00:00 EDT", GOOD, country="Latvia", ticket="102"),
    make_form(4, "2024-07-16 00:00:00 EDT", None, url_variables=[]),
    make_form(5, "2024-12-31 16:00:00 EST", "плохо", ticket="103_"),
    make_form(6, "2024-02-01 09:00:00 EST", status="Partial"),
    make_form(7, "2024-01-15 09:59:59 EST"),
]
QUESTIONNAIRES = [
    make_questionnaire(13, 1_700_000_200),
    make_questionnaire(
        12,
        1_700_000_100,
        entry(1, Speed=False, Price="true", Tone=2),
        entry(2),
        params=[("Ticket", "T2")],
    ),
    make_questionnaire(
        11,
        1_700_000_000,
        entry(1, Speed=True, Price=1, Tone=None),
        entry(2, "Спасибо"),
        params=[("ticket", None), ("ticket", "T9"), ("ticket", "T1"), ("ownerid", 42)],
    ),
]


@pytest.fixture
def targets(spark, tmp_path):
    return Targets(spark, str(tmp_path / "targets"))


@pytest.fixture(params=["parquet", "database"])
def any_targets(request, spark, targets):
    if request.param == "parquet":
        yield targets
    else:
        with embedded_database(spark) as url:
            yield Targets(spark, targets.folder, url)


def keyed_pages(spark, *pages):
    return make_df(
        spark,
        "keyed_pages",
        [make_keyed_page(number, records) for number, records in enumerate(pages, 1)],
    )


def delivered(spark, *records):
    return make_df(
        spark,
        "nested_responses" if "answer" in records[0] else "keyed_responses",
        make_deliveries(*records),
    )


def test_incremental_rating_load_includes_rows_at_cursor_timestamp(spark, any_targets):
    load = any_targets.load(RatingMapping())
    load.append_new(keyed_pages(spark, [make_form(0, "2024-01-15 10:00:00 EST")]))
    assert collect_sorted_rows(load.append_new(keyed_pages(spark, FORMS))) == [
        (1, "Complete", "Serbia", "Niš", BAD, "100", "kim", datetime(2024, 1, 15, 18)),
        (
            2,
            "Complete",
            "Latvia",
            "Riga",
            BAD,
            "101",
            "lee_jr",
            datetime(2024, 2, 1, 2, 30),
        ),
        (3, "Complete", "Latvia", None, GOOD, "102", None, datetime(2024, 7, 15, 20)),
        (4, "Complete", None, None, None, None, None, datetime(2024, 7, 16, 8)),
        (5, "Complete", None, None, "плохо", "103", "", datetime(2025, 1, 1)),
    ]
    assert load.feed_time() == "2024-12-31 16:00:00"
    assert load.append_new(keyed_pages(spark, FORMS)).isEmpty()
    assert collect_sorted_rows(load.append_all(keyed_pages(spark, FORMS)), "id") == [
        (5,)
    ]
    assert load.target.read().count() == 7


def test_questionnaires_are_deduplicated_and_flattened(spark, any_targets):
    load = any_targets.load(AnswerMapping())
    load.append_new(
        make_df(
            spark,
            "nested_pages",
            [make_nested_page(1, QUESTIONNAIRES), make_nested_page(2, QUESTIONNAIRES)],
        )
    )
    columns = [
        "id",
        "ownerid_value",
        "ticket_value",
        "question_id",
        "answer_text",
        "option_name",
    ]
    assert collect_sorted_rows(load.target.read(), *columns) == [
        (11, 42, "T9", 1, None, "Price"),
        (11, 42, "T9", 1, None, "Speed"),
        (11, 42, "T9", 2, "Спасибо", None),
        (12, None, "T2", 1, None, None),
        (12, None, "T2", 2, None, None),
        (13, None, None, None, None, None),
    ]
    assert load.feed_time() == "2023-11-14 22:16:40"


def test_report_load_resumes_from_last_row_and_preserves_arrival_order(spark, targets):
    load = targets.load(ReportMapping(RUN_DATE))
    load.append_new(
        keyed_pages(
            spark,
            [
                make_form(9, "2024-06-01 00:00:00"),
                make_form(8, "2024-01-15 10:00:00 EST"),
            ],
        )
    )
    assert collect_sorted_rows(
        load.append_new(keyed_pages(spark, FORMS[1:], FORMS))
    ) == [
        (
            "1",
            "2024-01-15 10:00:00 EST",
            "Serbia",
            "100",
            "kim",
            BAD,
            "a28",
            "a31",
            "a30",
            RUN_DATE,
        ),
        (
            "2",
            "2024-01-31 18:30:00 EST",
            "Latvia",
            "101",
            "lee",
            BAD,
            None,
            None,
            None,
            RUN_DATE,
        ),
    ]
    assert [
        row[-1]
        for row in collect_sorted_rows(load.target.read(), *REPORT_SORT_KEYS, "id")
    ] == ["9", "8", "2", "1"]
    assert load.feed_time() == "2024-01-15 10:00:00"


def test_rating_question_and_time_offset_are_configurable(spark, targets):
    load = targets.load(
        RatingMapping(question="5", shift_hours=-1), lookback_seconds=60
    )
    appended = load.append_new(
        delivered(spark, make_form(1, "2024-01-01 00:30:00", answers={"5": "fine"}))
    )
    assert collect_sorted_rows(appended, "survey", "mscw_dttm") == [
        ("fine", datetime(2023, 12, 31, 23, 30))
    ]
    assert load.feed_time() == "2024-01-01 00:29:00"


def test_invalid_input_is_quarantined_once_with_reason(spark, targets):
    invalid = [
        make_form("preview"),
        make_form(2, "2024-11-31 00:00:00", city="x" * 101),
        make_form("skipped", status="Partial"),
    ]
    # The truncated JSON body is synthetic test data.
    pages = keyed_pages(
        spark, [make_form(1, city="😀" * 100), *invalid], '{"data":[{"id', []
    )
    load = targets.load(RatingMapping())
    for _ in range(2):
        load.append_new(pages)
    assert collect_sorted_rows(load.target.read(), "id") == [(1,)]
    assert collect_sorted_rows(
        load.quarantine.read(), "fetch_id", "reason", "body"
    ) == [(2, "not_json", '{"data":[{"id')]
    assert [
        (pos, reason, json.loads(record)["id"])
        for _, pos, reason, record in collect_sorted_rows(load.rejects.read())
    ] == [
        (1, "id: not_integer", "preview"),
        (2, "mscw_dttm: bad_time; city: too_long", "2"),
    ]


def test_invalid_row_rejects_entire_response_but_not_later_version(spark, targets):
    load = targets.load(AnswerMapping())
    responses = [
        make_questionnaire(1, 0, entry(1, "fits"), entry(2, "x" * 2001)),
        make_questionnaire(1, 0, entry(1, "second copy", **{"x" * 1001: "false"})),
        make_questionnaire(2, 0, params=[("ownerid", "abc")]),
    ]
    assert collect_sorted_rows(
        load.append_new(delivered(spark, *responses)), "id", "answer_text"
    ) == [(1, "second copy")]
    assert collect_sorted_rows(load.rejects.read(), "reason") == [
        ("answer_text: too_long",),
        ("ownerid_value: not_integer",),
    ]


def test_strict_load_publishes_nothing_if_any_record_is_rejected(spark, targets):
    load = targets.load(RatingMapping(), strict=True)
    with pytest.raises(RejectedRecordsError, match="1 records"):
        load.append_new(delivered(spark, make_form(1), make_form("preview")))
    assert load.target.version().number == 0 and load.rejects.read().count() == 1
    assert load.append_new(delivered(spark, make_form(1))).count() == 1


def test_initial_load_is_partitioned_by_day(spark, tmp_path):
    forms = make_deliveries(
        make_form(1, "2024-01-01 15:59:59"), make_form(2, "2024-01-01 16:00:00")
    )
    files = response_facts_first_load(
        spark, write_tables(tmp_path, keyed_responses=forms)
    ).inputFiles()
    assert sorted(file.split("/")[-2] for file in files) == [
        "day=2024-01-01",
        "day=2024-01-02",
    ]


@pytest.mark.parametrize("n_finished_slices", [1, 2, 4])
def test_interrupted_load_resumes_without_gaps_or_duplicates(
    spark, any_targets, n_finished_slices
):
    load = any_targets.load(AnswerMapping())
    load.append_new(
        delivered(spark, make_questionnaire(100, 5, entry(1, A="true", B="true")))
    )
    backlog = delivered(
        spark,
        *[make_questionnaire(n, n, entry(1, A="true", B="true")) for n in range(25)],
    )

    attempt = load.append_in_slices(backlog, n_slices=4)
    list(islice(attempt, n_finished_slices))
    attempt.close()
    assert (load.target.greatest("start_date"), load.cursor()) == ("24", "5")
    assert collect_sorted_rows(
        load.target.read().groupBy("id").count().select("count").distinct()
    ) == [(2,)]

    load.append_new(backlog)
    assert collect_sorted_rows(load.target.read().groupBy("id").count()) == [
        (n, 2) for n in [*range(5, 25), 100]
    ]
    assert load.cursor() == "24"


def test_sliced_load_keeps_rows_with_tied_or_null_start_dates(spark, targets):
    load = targets.load(AnswerMapping())
    backlog = delivered(
        spark,
        *[
            make_questionnaire(n, start)
            for n, start in enumerate([None, 7, 7, 7, 7, 1, 9])
        ],
    )
    list(load.append_in_slices(backlog, n_slices=4))
    assert collect_sorted_rows(load.target.read(), "id") == [(n,) for n in range(7)]


def test_merge_upserts_entire_responses_atomically(spark, targets, monkeypatch):
    load = targets.load(AnswerMapping(), lookback_seconds=10)
    load.append_new(
        delivered(
            spark,
            *[
                make_questionnaire(n, n, entry(1, A="true", B="true"))
                for n in (89, 90, 100)
            ],
        )
    )
    original_rows = collect_sorted_rows(load.target.read())
    updates = delivered(
        spark,
        *[
            make_questionnaire(n, n, entry(1, A="false", B="true"))
            for n in (89, 90, 500)
        ],
    )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(ParquetTable, "_publish", lambda *_: 1 / 0)
        load.merge(updates)
    assert collect_sorted_rows(load.target.read()) == original_rows

    for _ in range(2):
        load.merge(updates)
        merged = collect_sorted_rows(load.target.read(), "id", "option_name")
        assert merged == [
            (89, "A"),
            (89, "B"),
            (90, "B"),
            (100, "A"),
            (100, "B"),
            (500, "B"),
        ]


def test_repeated_merge_does_not_restore_stale_version(spark, targets):
    load = targets.load(AnswerMapping(), lookback_seconds=10)
    load.append_new(delivered(spark, make_questionnaire(9, 100)))
    responses = [
        make_questionnaire(1, 195, status="older"),
        make_questionnaire(1, 95, status="newer"),
        make_questionnaire(2, 200),
    ]
    for _ in range(2):
        load.merge(delivered(spark, *responses))
        assert collect_sorted_rows(load.target.read().filter("id = 1"), "status") == [
            ("newer",)
        ]


def test_second_scheduled_run_reparses_pages(spark, tmp_path, monkeypatch):
    page_counts, append_new = [], Load.append_new

    def spy_append_new(load, pages):
        page_counts.append(pages.count())
        return append_new(load, pages)

    monkeypatch.setattr(Load, "append_new", spy_append_new)
    pages = {
        "keyed_pages": [make_keyed_page(1, FORMS)],
        "nested_pages": [make_nested_page(1, QUESTIONNAIRES)],
    }
    run_summary = scheduled_load_run(spark, write_tables(tmp_path, **pages))
    assert (
        collect_sorted_rows(run_summary, "rows_added_again") == [(0,)] * 4
        and page_counts == [1] * 6
    )


def test_responses_are_sorted_newest_first(spark, tmp_path):
    responses = [
        make_questionnaire(response_id, start)
        for response_id, start in [(1, 5), (2, None), (3, 9), (4, 5), (4, 5)]
    ]
    ordered = order_responses(
        spark, write_tables(tmp_path, nested_responses=make_deliveries(*responses))
    )
    assert [row.delivery_id for row in ordered.collect()] == [3, 4, 5, 1, 2]


def test_failed_fetch_reports_status_and_error(spark, tmp_path):
    tables = {
        "link_replies": [link(1, "a", "x")],
        "download_replies": [download(1, "x", b"error page", 503)],
    }
    fetched = manifest_fetch(
        spark, write_tables(tmp_path, file_manifest=[{"path": "a"}], **tables)
    )
    assert collect_sorted_rows(fetched) == [
        ("a", None, 503, None, "download failed with status 503")
    ]


@pytest.mark.parametrize(
    "mapping",
    [RatingMapping(), AnswerMapping(), ReportMapping()],
    ids=lambda m: m.layout.name,
)
def test_append_new_is_idempotent_and_preserves_existing_rows(
    spark, data_root, mapping
):
    data_dir = str(data_root / "sf0.001")
    load = create_load_on_copy(spark, data_dir, mapping)
    pages = read_pages(spark, data_dir, mapping.feed)
    original = read_table(spark, data_dir, mapping.layout.name)
    n_added = load.append_new(pages).count()
    assert n_added > 0 and load.append_new(pages).isEmpty()
    assert original.exceptAll(load.target.read()).isEmpty()
    assert load.target.read().count() == original.count() + n_added


@pytest.mark.parametrize(
    ("name", "rewrite"),
    [("rating_store", compact_ratings), ("answer_store", repair_answers)],
)
def test_table_maintenance_is_idempotent(spark, data_root, name, rewrite):
    table = create_working_copy(spark, str(data_root / "sf0.001"), name)
    ids = collect_sorted_rows(table.read().select("id").distinct())
    deduplicated = collect_sorted_rows(rewrite(table).drop("n_copies"))
    assert collect_sorted_rows(rewrite(table)) == [(*row, 1) for row in deduplicated]
    assert (
        collect_sorted_rows(table.read()) == deduplicated
        and collect_sorted_rows(table.read().select("id").distinct()) == ids
    )


def test_flattening_matches_sql_join_when_question_ids_are_unique(spark, tmp_path):
    responses = [
        make_questionnaire(1, 0, entry(1, A="true", B="1", C="0"), entry(2, "text")),
        make_questionnaire(2, 0),
    ]
    data_dir = write_tables(tmp_path, nested_responses=make_deliveries(*responses))
    flattened = AnswerMapping().transform(
        read_table(spark, data_dir, "nested_responses")
    )
    assert collect_sorted_rows(flattened) == collect_sorted_rows(
        sql_over_frames(spark, data_dir)
    )


def test_downloads_with_cached_digests_are_not_reread(spark, targets):
    inputs = make_df(spark, "file_manifest", [{"path": "a"}]), make_df(
        spark, "link_replies", [link(1, "a", "x")]
    )
    outputs = (
        targets.table(FILE_STORE),
        targets.file_failures,
        f"{targets.folder}/digests",
    )
    for contents, n_bytes in [
        ([b"1"], 1),
        ([b"never read"], 1),
        ([b"never read", b"22"], 2),
    ]:
        downloads = make_df(
            spark,
            "download_replies",
            [download(n, "x", content) for n, content in enumerate(contents)],
        )
        assert collect_sorted_rows(
            ingest_files(*inputs, downloads, *outputs), "n_bytes"
        ) == [(n_bytes,)]
    assert collect_sorted_rows(targets.table(FILE_STORE).read(), "content") == [
        (b"22",)
    ]


def test_file_ingestion_deduplicates_paths_and_isolates_failures(spark, targets):
    manifest = make_df(
        spark,
        "file_manifest",
        [{"path": path} for path in ("good", "good", "gone", "unlinked", None)],
    )
    links = make_df(
        spark,
        "link_replies",
        [link(1, "good", "g"), link(2, "gone", "x"), link(3, "unlinked", None)],
    )
    initial = [
        download(1, "g", b"old"),
        download(2, "g", b"error page", 500),
        download(3, "x", b"", 404),
    ]
    store = targets.table(FILE_STORE)
    for downloads, content in [
        (initial, b"old"),
        (initial, b"old"),
        ([*initial, download(4, "g", b"")], b""),
        (initial, b""),
    ]:
        ingest_files(
            manifest,
            links,
            make_df(spark, "download_replies", downloads),
            store,
            targets.file_failures,
        )
        assert collect_sorted_rows(store.read(), "path", "content") == [
            ("good", content)
        ]
    assert collect_sorted_rows(targets.file_failures.read()) == [
        ("gone", 404, "download failed with status 404"),
        ("unlinked", None, "no download link"),
    ]
