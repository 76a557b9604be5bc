"""Tests for decoding landed pages and scanning paginated pulls. The malformed bodies are synthetic."""

from __future__ import annotations

import pytest

from feedloom.loading.load import QUARANTINE_SCHEMA
from feedloom.plans.feeds import page_quarantine, paged_json_scan, payload_schema_drift
from feedloom.schemas import KEYED_FEED, NESTED_FEED
from feedloom.sinks.table import ParquetTable
from feedloom.sources.numbered import plan_pages, scan_numbered
from feedloom.sources.offsets import scan_offsets
from feedloom.sources.pages import (
    decode_pages,
    explode_records,
    get_first_readable_replies,
)
from tests.builders import (
    make_form,
    make_df,
    make_keyed_page,
    make_nested_page,
    make_questionnaire,
    write_tables,
)
from tests.compare import collect_sorted_rows

EXPECTED_ERROR_BY_BODY = {
    None: "no_body",
    "": "no_body",
    " ": "not_json",
    '{"data":[{"id":"1"}': "not_json",
    '{"data":[]} and more': "not_json",
    '{"data":[]}{"data":[]}': "not_json",
    '{"data":[]},1': "not_json",
    "{'data':[]}": "not_json",
    '{"data":[NaN]}': "not_json",
    '{"data":[1,]}': "not_json",
    "null": "no_records",
    '[{"data":[]}]': "no_records",
    '{"data":"[]"}': "no_records",
    '{"Data":[]}': "no_records",
    ' {"data":[]}\n': None,
    '{"data":[1,null,[]]}': None,
    '{"data":null,"data":[]}': None,
}


def test_page_body_must_be_single_json_object_with_records_array(spark):
    pages_df = make_df(
        spark,
        "keyed_pages",
        [make_keyed_page(i, body) for i, body in enumerate(EXPECTED_ERROR_BY_BODY)],
    )
    assert (
        dict(collect_sorted_rows(decode_pages(pages_df, KEYED_FEED), "body", "fault"))
        == EXPECTED_ERROR_BY_BODY
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    records = [
        {
            "id": 12,
            "status": True,
            "country": {"code": "RS"},
            "city": "Niš",
            "url_variables": [],
        },
        "not a record",
        {"id": "3", "survey_data": {"22": [], "35": {"answer": 9}}},
    ]
    decoded_df = explode_records(
        decode_pages(
            make_df(spark, "keyed_pages", [make_keyed_page(1, records)]), KEYED_FEED
        )
    )
    assert collect_sorted_rows(
        decoded_df.selectExpr(
            "pos", "id", "status", "country", "city", "survey_data['35'].answer"
        )
    ) == [
        (0, "12", None, None, "Niš", None),
        (1, None, None, None, None, None),
        (2, "3", None, None, None, "9"),
    ]


def test_integer_fields_accept_only_integers(spark):
    records = [{"id": value} for value in (5, "5", 5.5, True, 2**63)]
    decoded_df = explode_records(
        decode_pages(
            make_df(spark, "nested_pages", [make_nested_page(1, records)]),
            NESTED_FEED,
            ["id"],
        )
    )
    assert [response_id for _, response_id in collect_sorted_rows(decoded_df)] == [
        5,
        None,
        None,
        None,
        None,
    ]


def test_quarantine_preserves_raw_bodies_and_is_idempotent(spark, tmp_path):
    pages = {
        "keyed_pages": [make_keyed_page(1, "<p>Busy</p>")],
        "nested_pages": [make_nested_page(1, "")],
    }
    data_dir = write_tables(tmp_path / "in", **pages)
    for _ in range(2):
        page_quarantine(spark, data_dir, str(tmp_path / "quarantine"))
    quarantine_df = ParquetTable(
        spark, str(tmp_path / "quarantine"), QUARANTINE_SCHEMA
    ).read()
    expected = [("keyed", "not_json", "<p>Busy</p>"), ("nested", "no_body", "")]
    assert collect_sorted_rows(quarantine_df, "feed", "reason", "body") == expected


def test_schema_drift_detection_handles_invalid_unicode_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, keyed_pages=[make_keyed_page(1, [{"half \ud83d": [1]}])]
    )
    drift_df = payload_schema_drift(spark, data_dir)
    assert collect_sorted_rows(drift_df, "path", "json_type") == [
        ("half ?", "array"),
        ("half ?[]", "number"),
    ]


def test_pages_are_planned_from_total_record_count(spark):
    totals = [0, 500, 501, 1200, 125_000_001]
    probes_df = make_df(
        spark,
        "keyed_pages",
        [make_keyed_page(total, [], total, pull_id=total, page=0) for total in totals],
    )
    planned_df = plan_pages(
        get_first_readable_replies(decode_pages(probes_df, KEYED_FEED), KEYED_FEED)
    )
    summary_df = planned_df.groupBy("pull_id").agg(
        {"page": "max", "expected_records": "sum"}
    )
    assert collect_sorted_rows(
        summary_df, "pull_id", "max(page)", "sum(expected_records)"
    ) == [
        (500, 1, 500),
        (501, 2, 501),
        (1200, 3, 1200),
        (125_000_001, 250_001, 125_000_001),
    ]


PAGINATED_PULLS = [
    make_keyed_page(1, [], total=5, page=0),
    make_keyed_page(2, "<p>Busy</p>", page=1),
    make_keyed_page(
        3, [make_form(1, "2024-01-01 00:00:00"), make_form(2, status="Partial")], page=1
    ),
    make_keyed_page(4, [make_form(99)], page=1),
    make_keyed_page(5, [make_form(3)], page=3),
    make_keyed_page(6, [make_form(98)], page=4),
    make_keyed_page(7, [make_form(97)], page=1, pull_id=2),
]


@pytest.mark.parametrize(
    ("options", "ids"),
    [
        ({}, ["1", "3"]),
        ({"since": "2024-10-01 12:00:00"}, ["3"]),
        ({"status": "Partial"}, ["2"]),
    ],
)
def test_numbered_scan_reads_first_readable_reply_per_planned_page(spark, options, ids):
    scan = scan_numbered(
        make_df(spark, "keyed_pages", PAGINATED_PULLS), page_size=2, **options
    )
    assert [
        response_id for (response_id,) in collect_sorted_rows(scan.records, "id")
    ] == ids


def test_numbered_scan_reports_unanswered_probes_and_pages(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", keyed_pages=PAGINATED_PULLS)
    report_dir = str(tmp_path / "unanswered")
    paged_json_scan(spark, data_dir, page_size=2, unanswered_dir=report_dir)
    assert collect_sorted_rows(spark.read.parquet(report_dir), "pull_id", "page") == [
        (1, 2),
        (2, 0),
    ]


def test_stalled_pull_fails_and_emits_no_records(spark):
    def make_page(pull_id, offset, n_records, total):
        records = [
            make_questionnaire(pull_id * 10 + offset + i, 0) for i in range(n_records)
        ]
        return make_nested_page(
            pull_id * 10 + offset, records, total, pull_id=pull_id, page_offset=offset
        )

    increasing_total_pages = [
        make_page(1, 0, 2, 3),
        make_page(1, 1, 1, 3),
        make_page(1, 2, 1, 9),
        make_page(1, 3, 1, 9),
    ]
    stalled_pages = [
        make_page(2, 0, 2, 3),
        make_page(2, 2, 0, 3),
        make_page(3, 0, 2, 3),
        make_page(4, 1, 1, 1),
    ]
    scan = scan_offsets(
        make_df(
            spark,
            "nested_pages",
            [*increasing_total_pages, *stalled_pages, make_page(5, 0, 0, 0)],
        )
    )
    assert collect_sorted_rows(scan.records, "page_offset", "pos", "id") == [
        (0, 0, 10),
        (0, 1, 11),
        (2, 0, 12),
    ]
    assert collect_sorted_rows(scan.failures) == [
        (2, 2, "empty_page"),
        (3, 2, "missing_page"),
        (4, 0, "missing_page"),
    ]
